"""Breakdowns of time by call edge, thread, source file, duration and instance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonekit.functions import duration, total
from zonekit.operators.clock import session_first_row
from zonekit.operators.profile import sums_per_name, zone_profile, zone_rows
from zonekit.operators.slices import SLICE_ROWS, Slice, by_slice, decoded
from zonekit.operators.zones import distinct_zones, named

TOP_SALTS = 1024  # first-stage groups per name for the top-k; bounds any one sort


def call_edges(zones: DataFrame, texts: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per (parent name, child name): pairs, distinct parents and child cycles.

    Inside a slice one pair per parent and child name is marked; a parent that
    touches several slices is counted by its id.
    """
    def visit(s: Slice) -> dict:
        parent, child = (x[s.home[s.pairs[1]]] for x in s.pairs)
        name, names = s.names("fullname_id")
        cycles, known = s.durations
        new_parent = np.zeros(len(parent), bool)
        new_parent[np.unique(parent * (len(names) + 1) + name[child] + 1, return_index=True)[1]] = True
        return {"parent_name": decoded(name[parent], names), "child_name": decoded(name[child], names),
                "open_id": pa.array(s.ids[parent], mask=~s.open[parent]), "new_parent": new_parent,
                "child_dur": pa.array(cycles[child], mask=~known[child])}
    pairs = by_slice(zones, visit, "parent_name string, child_name string, open_id long, new_parent boolean, child_dur long",
                     texts, ["fullname_id"], slice_rows)
    names = ["capture_id", "parent_name", "child_name"]
    parts = pairs.groupBy(*names, "open_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if("new_parent").alias("n_parents"),
        F.count("child_dur").alias("n_known"), F.sum(F.col("child_dur").cast("decimal(38,0)")).alias("child_tsc"))
    return parts.groupBy(*names).agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.sum(F.when(F.col("open_id").isNull(), F.col("n_parents")).otherwise(1)).alias("n_parents"),
        F.when(F.sum("n_known") == 0, F.lit(0)).otherwise(F.sum("child_tsc").try_cast("long")).alias("child_tsc"))


def thread_profile(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Total and self cycles per (thread, name)."""
    sums = sums_per_name(zone_rows(zones, texts).filter("name is not null"), ["thread_id", "name"])
    return sums.select("capture_id", "thread_id", "name", "n_zones", F.col("total").alias("total_tsc"),
                       F.try_subtract("total", "childsum").alias("self_tsc"))


def file_self_time(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Self cycles per decoded source file (NULL file for unknown ids)."""
    sums = sums_per_name(zone_rows(zones, texts, "filename_id"), ["name"])
    return sums.select("capture_id", F.col("name").alias("file"), "n_zones", F.try_subtract("total", "childsum").alias("self_tsc"))


def zone_top_instances(zones: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest instances per (capture, name), ties by zone id.

    A name may hold a large share of all zones, so the top-k runs in two
    stages: first within ``(capture, name, salt)`` groups, then over the at
    most ``k * TOP_SALTS`` survivors of each name.
    """
    z = distinct_zones(zones, ["fullname_id", "thread_id", "start_tsc", "end_tsc"])
    z = named(z.filter(F.col("end_tsc").isNotNull()), texts).withColumn("duration_tsc", duration())
    order = [F.col("duration_tsc").desc(), F.col("zone_id")]
    salt = F.pmod(F.xxhash64("zone_id"), F.lit(TOP_SALTS))
    first = (z.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy("capture_id", "name", "_salt").orderBy(*order)))
             .filter(F.col("_r") <= k))
    top = first.withColumn("rank", F.row_number().over(
        Window.partitionBy("capture_id", "name").orderBy(*order))).filter(F.col("rank") <= k)
    return top.select("capture_id", "name", "rank", "zone_id", "thread_id", "start_tsc",
                      "duration_tsc")


def zone_duration_histogram(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Zone counts and cycles per name in power-of-two duration buckets.

    ``bucket`` is ``-1`` for zero-length zones, else ``floor(log2(d))`` computed
    exactly from the bit length of ``d``.
    """
    z = distinct_zones(zones, ["fullname_id", "start_tsc", "end_tsc"])
    z = named(z, texts).withColumn("d", duration()).filter(F.col("d") >= 0)
    bucket = F.when(F.col("d") == 0, F.lit(-1)).otherwise(F.length(F.bin(F.col("d"))) - 1)
    return (z.withColumn("bucket", bucket.cast("int"))
            .groupBy("capture_id", "name", "bucket")
            .agg(F.count(F.lit(1)).alias("n_zones"), total("d").alias("sum_tsc")))


def profile_compare(zones: DataFrame, texts: DataFrame, base: str, test: str) -> DataFrame:
    """Two captures' profiles side by side per name, with differences."""
    z = zones.filter(F.col("capture_id").isin(base, test))
    t = texts.filter(F.col("capture_id").isin(base, test))
    prof = zone_profile(z, t).select("capture_id", "name", "excl", "incl")
    b = prof.filter(F.col("capture_id") == base).select(
        "name", F.col("excl").alias("base_excl"), F.col("incl").alias("base_incl"))
    s = prof.filter(F.col("capture_id") == test).select(
        "name", F.col("excl").alias("test_excl"), F.col("incl").alias("test_incl"))
    return (b.join(s, "name", "full")
            .withColumn("d_excl", F.col("test_excl") - F.col("base_excl"))
            .withColumn("d_incl", F.col("test_incl") - F.col("base_incl"))
            .select("name", "base_excl", "base_incl", "test_excl", "test_incl", "d_excl", "d_incl"))


def first_and_last_capture(zones: DataFrame) -> tuple[str | None, str | None]:
    """Smallest and largest capture id having zones (one aggregate row)."""
    row = zones.agg(F.min("capture_id"), F.max("capture_id")).first()
    return row[0], row[1]


def profile_across_captures(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Each name's profile share summarised over all captures whose profile has it."""
    prof = zone_profile(zones, texts)
    return prof.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.avg("incl").alias("mean_incl"), F.min("incl").alias("min_incl"),
        F.max("incl").alias("max_incl"),
        F.avg("excl").alias("mean_excl"), F.min("excl").alias("min_excl"),
        F.max("excl").alias("max_excl"))


def profile_by_build(zones: DataFrame, texts: DataFrame, session_info: DataFrame) -> DataFrame:
    """Mean profile shares per (platform, build, name) over the captures of a build."""
    prof = zone_profile(zones, texts)
    builds = session_first_row(session_info).select("capture_id", "platform", "build_label")
    return (prof.join(builds, "capture_id", "left")
            .groupBy("platform", "build_label", "name").agg(
                F.count(F.lit(1)).alias("n_captures"),
                F.avg("incl").alias("mean_incl"),
                F.avg("excl").alias("mean_excl")))


def zone_profile_by_depth(zones: DataFrame, texts: DataFrame) -> DataFrame:
    return zone_profile(zones, texts, by_depth=True)
