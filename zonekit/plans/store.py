"""Queries over the capture store listing, catalogs, CSV reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonekit.operators import approx, profile, timeline
from zonekit.session import work_path
from zonekit.sources import csv as csv_ops
from zonekit.sources import export, inbox, store
from zonekit.tables import read_table

DUMP_TABLE = "tmticks"
# Columns of each capture-file table as a dump prints them, in file order.
DUMP_COLUMNS = {
    "zones": ["start_tsc", "end_tsc", "depth", "line", "flags", "thread_id", "process_id",
              "lock_ptr", "fullname_id", "filename_id", "path_id"],
    "zone_texts": ["id", "content"],
    "ticks": ["tick", "tsc"],
    "session_info": ["ticks_per_second"],
}


def capture_validate(spark: SparkSession, folder: str) -> DataFrame:
    """One status per requested capture file."""
    return store.capture_validate(read_table(spark, folder, "capture_manifest"),
                                  read_table(spark, folder, "file_heads"))


def unrequested_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store files no request names."""
    return store.unrequested_files(read_table(spark, folder, "file_heads"),
                                   read_table(spark, folder, "capture_manifest"))


def capture_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables each capture file holds."""
    return store.capture_tables(read_table(spark, folder, "capture_catalog"))


def capture_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each capture holds the four report tables."""
    return store.capture_schema_check(read_table(spark, folder, "capture_catalog"))


def capture_table_dump(spark: SparkSession, folder: str, table: str = DUMP_TABLE) -> DataFrame:
    """One capture table dumped as a CSV file per capture whose catalog lists it.

    Returns the dumped lines; the files are under a fresh work folder.
    """
    catalog = read_table(spark, folder, "capture_catalog")
    holders = store.catalog_has_table(catalog, table)
    if holders.isEmpty():
        raise ValueError(f"no capture catalog lists a table named {table!r}")
    name = store.store_table_for(table)
    data = read_table(spark, folder, name).join(holders, "capture_id", "left_semi")
    out = work_path(spark, f"dump-{name}")
    export.table_dump_lines(data, DUMP_COLUMNS[name], holders).write.parquet(f"{out}/lines")
    snapshot = spark.read.parquet(f"{out}/lines")
    export.write_dump_per_capture(snapshot, ",".join(DUMP_COLUMNS[name]), f"{out}/files")
    return snapshot


def capture_files_import(spark: SparkSession, folder: str) -> DataFrame:
    """Load the capture files of the inbox into new analysis tables; returns each file's status and counts."""
    listed = inbox.import_files(spark, read_table(spark, folder, "capture_files"), work_path(spark, "inbox"))
    return listed.select("path", "status", "n_zones", "n_texts", "n_ticks", "n_sessions", "n_rejected")


def capture_file_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Dump every table of every capture file in the inbox as CSV; returns the lines."""
    return inbox.dump_files(spark, read_table(spark, folder, "capture_files"), work_path(spark, "inbox-dump"))


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The self-time profile of every usable capture (valid file, all four tables)."""
    usable = store.usable_captures(read_table(spark, folder, "capture_manifest"),
                                   read_table(spark, folder, "file_heads"),
                                   read_table(spark, folder, "capture_catalog"))
    zones = read_table(spark, folder, "zones").join(usable, "capture_id", "left_semi")
    texts = read_table(spark, folder, "zone_texts").join(usable, "capture_id", "left_semi")
    return profile.zone_profile(zones, texts)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Exported CSV report lines as rows of text cells, header first."""
    return csv_ops.csv_rows(read_table(spark, folder, "csv_lines"))


def natural_type(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV data cell typed as integer, float or text."""
    return csv_ops.natural_type(read_table(spark, folder, "csv_lines"))


def csv_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred kind of each CSV column per file."""
    return csv_ops.csv_column_profile(read_table(spark, folder, "csv_lines"))


def csv_natural_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV report sorted by its first column in natural order."""
    return csv_ops.csv_natural_sort(read_table(spark, folder, "csv_lines"), column=1)


def csv_sort_index(spark: SparkSession, folder: str) -> DataFrame:
    """Row orders of every CSV report by each of its headings, both ways."""
    return csv_ops.csv_sort_index(read_table(spark, folder, "csv_lines"))


def csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Write every CSV report as a typed table of its own; returns where each one lies."""
    written = csv_ops.import_csv_tables(read_table(spark, folder, "csv_lines"), work_path(spark, "csv-import"))
    return spark.createDataFrame(sorted(written.items()), "path string, table_path string")


def totals_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capture totals report: writes one CSV file per capture, returns its lines."""
    totals = profile.zone_totals(read_table(spark, folder, "zones"),
                                 read_table(spark, folder, "zone_texts"))
    return export.export_report(spark, export.totals_lines(totals), work_path(spark, "totals-csv"))


def profile_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capture profile report: writes one CSV file per capture, returns its lines."""
    prof = profile.zone_profile(read_table(spark, folder, "zones"),
                                read_table(spark, folder, "zone_texts"))
    return export.export_report(spark, export.profile_lines(prof), work_path(spark, "profile-csv"))


def timeline_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each capture's timeline as CSV files with the report's labels; returns their lines."""
    tl = timeline.zone_timeline(read_table(spark, folder, "zones"),
                                read_table(spark, folder, "zone_texts"),
                                read_table(spark, folder, "ticks"),
                                read_table(spark, folder, "session_info"))
    out = work_path(spark, "timeline-csv")
    tl.write.parquet(f"{out}/rows")
    snapshot = spark.read.parquet(f"{out}/rows")
    export.write_timeline(snapshot, f"{out}/files")
    return export.timeline_lines(snapshot)


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles per capture and name."""
    return approx.duration_percentiles(read_table(spark, folder, "zones"),
                                       read_table(spark, folder, "zone_texts"))


def corpus_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration percentiles in ms per name over all captures."""
    return approx.corpus_duration_percentiles(read_table(spark, folder, "zones"),
                                              read_table(spark, folder, "zone_texts"),
                                              read_table(spark, folder, "ticks"),
                                              read_table(spark, folder, "session_info"))


def zone_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated instance counts per name."""
    return approx.zone_stats_approx(read_table(spark, folder, "zones"),
                                    read_table(spark, folder, "zone_texts"))


def approx_heavy_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names dominating each capture by count."""
    return approx.approx_heavy_names(read_table(spark, folder, "zones"),
                                     read_table(spark, folder, "zone_texts"))
