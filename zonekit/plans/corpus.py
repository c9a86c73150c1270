"""Corpus jobs that write tables: ingest, zone merge, dictionary upsert, corpus run.

Tables are Parquet folders partitioned by ``capture_id``, and rerunning a job
replaces exactly the captures it touches.  Tables written from their inputs
alone use dynamic partition overwrite; a stop is mended by running the job
again.  Tables whose new state builds on the old one (merged zones, the name
dictionary) are kept in versions, so that a stop loses nothing.

Deduplication ranges the rows by ``(capture_id, key)`` before removing
repeats: the range shuffle both groups the copies of a row together and keeps
each task to a few captures, so the partitioned write makes few files per
capture, and a large capture still spreads over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.operators.profile import zone_profile
from zonekit.session import path_exists, remove_own_path, work_path
from zonekit.sources import export, store
from zonekit.tables import (
    SCHEMAS,
    check_schema,
    read_by_capture,
    read_captures,
    read_latest,
    read_table,
    replace_captures,
    write_version,
)

INGEST_KEYS = {
    "zones": ["capture_id", "zone_id"],
    "zone_texts": ["capture_id", "id"],
    "session_info": ["capture_id", "row_id"],
    "ticks": ["capture_id", "tick", "tsc"],
}


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def dedupe(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key; copies are identical, so any one is exact."""
    n = _partitions(df.sparkSession)
    return df.repartitionByRange(n, *keys).dropDuplicates(keys)


def write_partitioned(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("capture_id").parquet(path))


def capture_ingest(spark: SparkSession, inputs: dict[str, DataFrame], out: str) -> DataFrame:
    """Load the four capture tables into ``out/<table>``, checked and deduplicated.

    Fails when an input's columns or types differ from the expected schema.
    Returns ``capture_id, table_name, rows_read, rows_written``.
    """
    for table, df in inputs.items():
        check_schema(df, SCHEMAS[table], table)
    parts = []
    for table, df in inputs.items():
        target = f"{out.rstrip('/')}/{table}"
        write_partitioned(dedupe(df, INGEST_KEYS[table]), target)
        read = df.groupBy("capture_id").agg(F.count(F.lit(1)).alias("rows_read"))
        written = (read_by_capture(spark, target).groupBy("capture_id")
                   .agg(F.count(F.lit(1)).alias("rows_written")))
        parts.append(read.join(written, "capture_id", "left")
                     .select("capture_id", F.lit(table).alias("table_name"), "rows_read",
                             F.coalesce(F.col("rows_written"), F.lit(0)).cast("long").alias("rows_written")))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def merge_zones(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Upsert zone rows into the table at ``target`` keyed by ``(capture_id, zone_id)``.

    New keys are inserted, existing keys take the update's values, no key is
    deleted, and merging the same rows again changes nothing.  Only the
    captures present in ``updates`` are rewritten.  The table is kept in
    versions: read it with ``tables.read_captures``.
    """
    keys = INGEST_KEYS["zones"]
    cols = SCHEMAS["zones"].names
    touched = updates.select("capture_id").distinct()
    old = read_captures(spark, target, SCHEMAS["zones"]).join(touched, "capture_id", "left_semi")
    rows = (updates.select(*cols).withColumn("_prio", F.lit(1))
            .unionByName(old.select(*cols).withColumn("_prio", F.lit(0))))
    merged = (rows.repartitionByRange(_partitions(spark), *keys)
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col("_prio")).alias("_row"))
              .select(*keys, "_row.*")
              .select(*cols))
    replace_captures(merged, target)
    return read_captures(spark, target, SCHEMAS["zones"])


def name_usage(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Per name text referenced by zones: captures using it and (capture, id) pairs."""
    used = zones.select("capture_id", F.col("fullname_id").alias("id")).distinct()
    t = texts.select("capture_id", "id", "content").dropDuplicates(["capture_id", "id"])
    pairs = t.join(used, ["capture_id", "id"], "left_semi")
    return pairs.groupBy(F.col("content").alias("name")).agg(
        F.count_distinct("capture_id").alias("n_captures"),
        F.count(F.lit(1)).alias("n_ids"))


def merge_name_dictionary(spark: SparkSession, zones: DataFrame, texts: DataFrame,
                          target: str) -> DataFrame:
    """Upsert the global name dictionary at ``target``.

    Texts already present keep their ``global_id`` and take the new counts;
    new texts get fresh ids above the current maximum; no text is deleted.
    The dictionary is kept in versions: read it with ``tables.read_latest``.
    """
    usage = name_usage(zones, texts)
    old = read_latest(spark, target)
    if old is not None:
        base = old.agg(F.max("global_id")).first()[0]
        base = -1 if base is None else int(base)
        kept = (old.alias("o").join(usage.alias("u"), "name", "left")
                .select(F.col("o.global_id").alias("global_id"), "name",
                        F.coalesce(F.col("u.n_captures"), F.col("o.n_captures")).alias("n_captures"),
                        F.coalesce(F.col("u.n_ids"), F.col("o.n_ids")).alias("n_ids")))
        new = usage.join(old.select("name"), "name", "left_anti")
    else:
        base = -1
        kept = None
        new = usage
    new = new.select((F.lit(base + 1) + F.monotonically_increasing_id()).alias("global_id"),
                     "name", "n_captures", "n_ids")
    result = new if kept is None else kept.unionByName(new)
    return write_version(result, target)


def run_corpus_profile(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Validate requests, skip bad captures and report the profile of each usable one.

    Writes ``out/status`` (one status per requested path), ``out/profile``
    (Parquet, per capture) and ``out/reports`` (one CSV report per capture).
    A rerun skips captures whose profile is already written.
    """
    manifest = read_table(spark, folder, "capture_manifest")
    heads = read_table(spark, folder, "file_heads")
    catalog = read_table(spark, folder, "capture_catalog")
    store.capture_validate(manifest, heads).write.mode("overwrite").parquet(f"{out}/status")
    usable = store.usable_captures(manifest, heads, catalog)
    profile_path = f"{out}/profile"
    if path_exists(spark, profile_path):
        done = read_by_capture(spark, profile_path).select("capture_id").distinct()
        usable = usable.join(done, "capture_id", "left_anti")
    listed = work_path(spark, "usable-captures")
    usable.write.parquet(listed)
    usable = spark.read.parquet(listed)
    if not usable.isEmpty():
        zones = read_table(spark, folder, "zones").join(usable, "capture_id", "left_semi")
        texts = read_table(spark, folder, "zone_texts").join(usable, "capture_id", "left_semi")
        prof = zone_profile(zones, texts)
        staging = work_path(spark, "corpus-profile")
        prof.write.mode("overwrite").parquet(staging)
        written = spark.read.parquet(staging)
        export.write_lines_per_capture(export.profile_lines(written), f"{out}/reports")
        write_partitioned(written, profile_path)
        remove_own_path(spark, staging)
    cols = ["capture_id", "rank", "excl", "incl", "num_inst", "name", "thread", "num_parts",
            "min_depth", "max_depth"]
    if not path_exists(spark, profile_path):
        return zone_profile(read_table(spark, folder, "zones").limit(0),
                            read_table(spark, folder, "zone_texts").limit(0))
    return read_by_capture(spark, profile_path).select(*cols)


def ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the store's four capture tables into a fresh analysis folder."""
    inputs = {t: read_table(spark, folder, t) for t in INGEST_KEYS}
    return capture_ingest(spark, inputs, work_path(spark, "ingest"))


def zones_merge_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the store's zone rows into a new, empty zones table."""
    return merge_zones(spark, read_table(spark, folder, "zones"), work_path(spark, "zones-table"))


def name_dictionary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build the global name dictionary from the store into a new dictionary table."""
    return merge_name_dictionary(spark, read_table(spark, folder, "zones"),
                                 read_table(spark, folder, "zone_texts"),
                                 work_path(spark, "name-dictionary-table"))


def corpus_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the corpus profile job into a fresh output folder."""
    return run_corpus_profile(spark, folder, work_path(spark, "corpus-run"))
