"""Table schemas and loading.

A capture store holds one Parquet table per kind of data.  Every capture
table carries ``capture_id``; times inside a capture are raw cycle counts.
Reading goes through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonekit.operators.sizing import broadcast_if_small, tasks_for
from zonekit.session import folder_names, path_exists

ZONES = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("thread_id", T.LongType()),
    T.StructField("process_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("start_tsc", T.LongType()),
    T.StructField("end_tsc", T.LongType()),
    T.StructField("line", T.LongType()),
    T.StructField("flags", T.LongType()),
    T.StructField("lock_ptr", T.LongType()),
    T.StructField("fullname_id", T.LongType()),
    T.StructField("filename_id", T.LongType()),
    T.StructField("path_id", T.LongType()),
])

ZONE_TEXTS = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("content", T.StringType()),
])

TICKS = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("tick", T.LongType()),
    T.StructField("tsc", T.LongType()),
])

SESSION_INFO = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("ticks_per_second", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("platform", T.StringType()),
    T.StructField("build_label", T.StringType()),
])

CAPTURE_CATALOG = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tbl_name", T.StringType()),
    T.StructField("rootpage", T.LongType()),
    T.StructField("sql", T.StringType()),
])

CAPTURE_MANIFEST = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("capture_id", T.StringType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])

FILE_HEADS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("head", T.BinaryType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

CSV_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Tables the streams maintain.
NAME_TOTALS = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("fullname", T.StringType()),
    T.StructField("time", T.LongType()),
])

ZONE_PROFILE = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("excl", T.LongType()),
    T.StructField("incl", T.LongType()),
    T.StructField("num_inst", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("thread", T.LongType()),
    T.StructField("num_parts", T.LongType()),
    T.StructField("min_depth", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
])

SCHEMAS = {
    "zones": ZONES,
    "zone_texts": ZONE_TEXTS,
    "ticks": TICKS,
    "session_info": SESSION_INFO,
    "capture_catalog": CAPTURE_CATALOG,
    "capture_manifest": CAPTURE_MANIFEST,
    "file_heads": FILE_HEADS,
    "csv_lines": CSV_LINES,
}

# The capture tables a report needs, by their names inside a capture file.
CAPTURE_FILE_TABLES = {
    "zones": "tmzones",
    "zone_texts": "tmexpandedtext",
    "ticks": "tmticks",
    "session_info": "tmsessioninfo",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a store folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_by_capture(spark: SparkSession, path: str) -> DataFrame:
    """Read a table partitioned by ``capture_id``, with the ids as the texts they are.

    Spark would otherwise guess a type from the folder names and turn the ids
    ``007`` and ``7`` into one number.
    """
    found = spark.read.parquet(path).schema
    text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "capture_id" else f.dataType) for f in found])
    return spark.read.schema(text).parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    found = (n.removeprefix("version=") for n in folder_names(spark, path) if n.startswith("version="))
    return sorted(int(n) for n in found if n.isdigit())


def _complete(spark: SparkSession, path: str, version: int) -> bool:
    return path_exists(spark, f"{path}/version={version}/_SUCCESS")


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder beside the earlier versions of a table or store."""
    return f"{path}/version={max(_versions(spark, path), default=0) + 1}"


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a table kept by :func:`write_version` that was written to its end."""
    for n in reversed(_versions(spark, path)):
        if _complete(spark, path, n):
            return spark.read.parquet(f"{path}/version={n}")
    return None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole table by writing its next version beside the earlier ones; returns it.

    The version before stays readable until the new one is complete, so a job
    that stops half-way loses nothing, and ``df`` may read the table itself.
    """
    target = next_version(df.sparkSession, path)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_captures(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table kept by :func:`replace_captures`: each capture as it was last written to the end.

    Empty if nothing has been written yet.
    """
    done = [n for n in _versions(spark, path) if _complete(spark, path, n)]
    if not done:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
    rows = spark.read.schema(stored).parquet(path).filter(F.col("version").isin(done))
    if len(done) > 1:
        newest = rows.groupBy("capture_id").agg(F.max("version").alias("version"))
        rows = rows.join(broadcast_if_small(newest), ["capture_id", "version"])
    return rows.select(*schema.names)


def replace_captures(df: DataFrame, path: str) -> None:
    """Replace in the table at ``path`` the captures that ``df`` holds; others stay as they are.

    The captures are written as a new version beside the earlier ones, which
    readers see once it is complete.  A job that stops half-way loses nothing,
    and ``df`` may read the table itself.  Earlier versions are not deleted.
    """
    df.write.partitionBy("capture_id").parquet(next_version(df.sparkSession, path))


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table kept by :func:`append_new`: the rows of every append that was written to the end."""
    done = [n for n in _versions(spark, path) if _complete(spark, path, n)]
    if not done:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
    return spark.read.schema(stored).parquet(path).filter(F.col("version").isin(done)).select(*schema.names)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append to the table at ``path`` the rows whose key it lacks, one per key; copies are identical.

    Earlier rows are only read for the captures that ``df`` holds, and never
    rewritten.  Appending the same rows again adds nothing, also after a job
    that stopped half-way.
    """
    spark, tasks = df.sparkSession, tasks_for(df)
    if any(_complete(spark, path, n) for n in _versions(spark, path)):
        captures = broadcast_if_small(df.select(F.col("capture_id").alias("_capture")).distinct())
        known = (read_appended(spark, path, df.schema).join(captures, F.col("capture_id").eqNullSafe(F.col("_capture")), "left_semi")
                 .select(*(F.col(k).alias(f"_{k}") for k in keys)))
        df = df.join(known, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys)), "left_anti")
    (df.repartitionByRange(tasks, *keys).dropDuplicates(keys).write.partitionBy("capture_id")
     .parquet(next_version(spark, path)))


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Fail unless ``df`` has exactly the expected column names and types."""
    have = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if have != want:
        raise ValueError(f"table {table!r} has columns {have}, expected {want}")
    return df


@dataclass(frozen=True)
class Capture:
    """The four capture tables of a store, as DataFrames keyed by ``capture_id``."""

    zones: DataFrame
    texts: DataFrame
    ticks: DataFrame
    session_info: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Capture":
        return cls(
            zones=read_table(spark, folder, "zones"),
            texts=read_table(spark, folder, "zone_texts"),
            ticks=read_table(spark, folder, "ticks"),
            session_info=read_table(spark, folder, "session_info"),
        )
