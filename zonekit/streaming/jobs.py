"""Streaming jobs that keep tables current as capture data lands.

Every job reads its input with ``readStream`` (files are picked up as they
arrive), keeps its progress and any operator state under a checkpoint
folder, and writes idempotently, so a stopped job restarted on the same
checkpoint neither loses nor repeats rows:

* appends write only rows whose key the table lacks, so rows repeated by the
  input or by a replayed batch are written once.  The table itself tells which
  keys were seen, and only those of the captures in a batch are read;
* table updates run in ``foreachBatch`` and are written so that replaying a
  batch gives the same table: replaced rows, recomputed captures, per-batch
  delta partitions keyed by batch id, or an idempotent (minimum) merge.  A
  table whose new state builds on the old one is kept in versions, so a stop
  while a batch is written loses nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonekit.functions import duration, total
from zonekit.operators.profile import zone_profile
from zonekit.operators.sizing import broadcast_if_small, tasks_for
from zonekit.operators.zones import named
from zonekit.plans.corpus import INGEST_KEYS
from zonekit.session import path_exists
from zonekit.sources.store import file_status
from zonekit.tables import (
    NAME_TOTALS,
    SCHEMAS,
    ZONE_PROFILE,
    append_new,
    check_schema,
    read_appended,
    read_captures,
    read_latest,
    replace_captures,
    table_path,
    write_version,
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A store table as a stream, with its schema enforced.

    The table is ``<folder>/<name>.parquet``: a folder of files, or one file.
    """
    path = table_path(folder, name)
    check_schema(spark.read.parquet(path), SCHEMAS[name], name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path) or not path.startswith("/"):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of the streams given to a job on disk unless the session chose a provider; an unset choice may read as empty."""
    key = "spark.sql.streaming.stateStore.providerClass"
    chosen = spark.conf.get(key, "")
    if not chosen or chosen.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def zone_totals_stream(spark: SparkSession, zones: DataFrame, texts: DataFrame, out: str) -> DataFrame:
    """Running cycles per (capture, name) while zones stream in.

    Each batch appends the zones not seen before to ``out/zones``.  Then the
    totals of the captures it touched are summed from their zones there and
    replaced in ``out/totals``, so a replayed batch writes the same values again.
    """
    _use_rocksdb(spark)
    zones_path, totals_path = f"{out}/zones", f"{out}/totals"
    zones = zones.select("capture_id", "zone_id", "fullname_id", "start_tsc", "end_tsc")

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, zones_path, INGEST_KEYS["zones"])
        touched = broadcast_if_small(batch.select("capture_id").distinct())
        current = read_appended(spark, zones_path, zones.schema).join(touched, "capture_id", "left_semi")
        replace_captures(named(current, texts, name="fullname").groupBy("capture_id", "fullname")
                         .agg(total(duration()).alias("time")), totals_path)

    _run(zones.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    return read_captures(spark, totals_path, NAME_TOTALS)


def zone_profile_stream(spark: SparkSession, zones: DataFrame, texts: DataFrame, out: str) -> DataFrame:
    """Keep each capture's self-time profile current while its zones stream in.

    Each batch is appended to the zones at ``out/zones``; earlier batches are
    not rewritten.  Then the profiles of the captures the batch touched are
    recomputed from all their zones and replaced in ``out/profile``.  Zones
    repeated by the input or by a replayed batch collapse on their key there,
    and a child arriving before its parent is counted once the parent lands.
    """
    zones_path, profile_path = f"{out}/zones", f"{out}/profile"
    stored = T.StructType([*SCHEMAS["zones"].fields, T.StructField("batch", T.LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.repartitionByRange(tasks_for(batch), "capture_id", "zone_id").write.mode("append")
         .partitionBy("capture_id").parquet(f"{zones_path}/batch={batch_id}"))
        landed = spark.read.schema(stored).parquet(zones_path)
        touched = broadcast_if_small(landed.filter(F.col("batch") == batch_id).select("capture_id").distinct())
        current = landed.drop("batch").join(touched, "capture_id", "left_semi")
        replace_captures(zone_profile(current, texts.join(touched, "capture_id", "left_semi")), profile_path)

    _run(zones.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    return read_captures(spark, profile_path, ZONE_PROFILE)


def requests_daily_stream(spark: SparkSession, manifest: DataFrame, out: str) -> DataFrame:
    """Requests and distinct paths per calendar day of ``listed_at``; late rows kept.

    Each batch writes its per-(day, path) counts to its own ``batch_id``
    partition of ``out/deltas``; a replayed batch overwrites its partition, so
    nothing is counted twice.  The daily table is aggregated from the deltas.
    """
    deltas = f"{out}/deltas"

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.to_date("listed_at").alias("day"), "path")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("batch_id", F.lit(batch_id).cast("long")))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(deltas))

    _run(manifest.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    if not path_exists(spark, deltas):
        return spark.createDataFrame([], "day date, n_rows bigint, n_paths bigint")
    return (spark.read.parquet(deltas).groupBy("day")
            .agg(F.sum("n").cast("long").alias("n_rows"),
                 F.count_distinct("path").alias("n_paths")))


def capture_ingest_stream(spark: SparkSession, streams: dict[str, DataFrame], out: str) -> DataFrame:
    """Append the four capture tables to ``out/<table>`` partitioned by capture.

    A row is written only if the table lacks its key, so neither a repeat
    arriving in a later batch than its first copy nor a replayed batch is
    written again.  Read the tables with ``tables.read_appended``.  Returns
    rows written per capture and table.
    """
    _use_rocksdb(spark)
    result = spark.createDataFrame([], "capture_id string, table_name string, rows_written bigint")
    for table, stream in streams.items():
        target = f"{out}/{table}"

        def apply(batch: DataFrame, batch_id: int, target: str = target, keys: list[str] = INGEST_KEYS[table]) -> None:
            append_new(batch, target, keys)

        _run(stream.writeStream.foreachBatch(apply), f"{out}/checkpoints/{table}")
        result = result.unionByName(
            read_appended(spark, target, stream.schema).groupBy("capture_id").agg(F.count(F.lit(1)).alias("rows_written"))
            .select("capture_id", F.lit(table).alias("table_name"), "rows_written"))
    return result


def capture_validate_stream(spark: SparkSession, manifest: DataFrame, file_heads: DataFrame,
                            out: str) -> DataFrame:
    """Status of each distinct requested path, kept current as requests stream in.

    Each batch is merged into the status table at ``out/status`` taking the
    earliest ``listed_at`` per path; the merge is idempotent, so a replayed
    batch changes nothing and a path requested again gives no second row.
    """
    status_path = f"{out}/status"
    heads = file_heads.select("path", "size_bytes", "head")

    def apply(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("path").agg(F.min("listed_at").alias("first_listed_at"))
        old = read_latest(spark, status_path)
        if old is not None:
            firsts = (firsts.unionByName(old.select("path", "first_listed_at")).groupBy("path")
                      .agg(F.min("first_listed_at").alias("first_listed_at")))
        status = (firsts.join(heads, "path", "left")
                  .select("path", file_status(F.col("size_bytes"), F.col("head")).alias("status"),
                          "first_listed_at"))
        write_version(status, status_path)

    _run(manifest.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    found = read_latest(spark, status_path)
    empty = "path string, status string, first_listed_at timestamp_ntz"
    return spark.createDataFrame([], empty) if found is None else found
