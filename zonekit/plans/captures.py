"""From a folder of raw capture files straight to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonekit.operators import messages
from zonekit.plans import reports
from zonekit.sources import export, inbox
from zonekit.session import work_path
from zonekit.tables import next_version, read_table, table_path


def load_capture_store(spark: SparkSession, files: DataFrame, out: str) -> str:
    """Load capture files and keep them as a store that every report reads; returns its folder.

    ``files`` is what :func:`zonekit.sources.inbox.import_files` takes.  Files
    loaded by an earlier run into ``out`` are not read again.  Unusable files are
    listed with their status and unusable zone rows are set aside with a reason;
    :func:`zonekit.sources.inbox.imported` reads both from ``<out>/loaded``.  Each
    run leaves a new store beside the earlier ones.
    """
    inbox.import_files(spark, files, f"{out}/loaded")
    store = next_version(spark, f"{out}/stores")
    for name, table in inbox.capture_tables(spark, f"{out}/loaded").items():
        table.write.parquet(table_path(store, name))
    return store


def profile_capture_files(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """The self-time profile of every usable capture file, also written as one CSV report per file.

    Columns are those of ``zone_profile``, led by the file's ``path``.
    """
    store = load_capture_store(spark, files, out)
    profile = reports.zone_profile(spark, store)
    profile.write.parquet(f"{store}/profile")
    written = spark.read.schema(profile.schema).parquet(f"{store}/profile")
    export.write_lines_per_capture(export.profile_lines(written), f"{store}/reports")
    return written.withColumnRenamed("capture_id", "path")


def profile_capture_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """:func:`profile_capture_files` for all files in a folder, whatever their size.

    Tasks open the files where they lie, so the folder must be mounted on every
    machine.  A path starts with ``file:``, as Spark lists it.
    """
    return profile_capture_files(spark, inbox.listed_files(spark, folder), out)


def log_message_context(spark: SparkSession, folder: str) -> DataFrame:
    """What every thread was doing when each log message of the store's raw capture files was written."""
    out = work_path(spark, "message-captures")
    store = load_capture_store(spark, read_table(spark, folder, "capture_files"), out)
    logged = inbox.imported(spark, f"{out}/loaded", "messages").withColumnRenamed("path", "capture_id")
    found = messages.message_context(logged.withColumnRenamed("row_id", "message_id"), read_table(spark, store, "zones"),
                                     read_table(spark, store, "zone_texts"))
    return found.withColumnRenamed("capture_id", "path")
