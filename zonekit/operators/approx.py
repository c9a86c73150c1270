"""Approximate aggregates for corpus-scale summaries.

Percentiles use Spark's ``percentile_approx`` (a mergeable quantile summary
with partial aggregation); the accuracy parameter bounds the rank error at
about ``1 / accuracy`` of the group size.  Distinct counts use a mergeable
HyperLogLog sketch (``hll_sketch_agg``) with ``2^16`` buckets: small groups
are kept as exact hash lists and large ones have a relative standard error
near 0.4%, far inside the stated 5%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonekit.functions import duration
from zonekit.operators.clock import clock_rate
from zonekit.operators.sizing import broadcast_if_small
from zonekit.operators.zones import distinct_zones, named

PERCENTILE_ACCURACY = 10000  # rank error about n / 10000, far inside 1% of n + 1
SKETCH_LG_K = 16  # log2 of the HyperLogLog bucket count


def duration_percentiles(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of zone duration per (capture, name)."""
    z = distinct_zones(zones, ["fullname_id", "start_tsc", "end_tsc"])
    z = named(z.filter(F.col("end_tsc").isNotNull()), texts).withColumn("d", duration())
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = z.groupBy("capture_id", "name").agg(F.count(F.lit(1)).alias("n_zones"), q.alias("q"))
    return out.select("capture_id", "name", "n_zones", F.col("q")[0].alias("p50_tsc"),
                      F.col("q")[1].alias("p90_tsc"), F.col("q")[2].alias("p99_tsc"))


def corpus_duration_percentiles(zones: DataFrame, texts: DataFrame, ticks: DataFrame,
                                session_info: DataFrame) -> DataFrame:
    """Approximate p50, p95 and p99 of each name's duration in ms over all captures."""
    z = distinct_zones(zones, ["fullname_id", "start_tsc", "end_tsc"])
    rate = broadcast_if_small(clock_rate(ticks, session_info).select("capture_id", "rate")
                              .filter(F.col("rate").isNotNull()))
    z = named(z.filter(F.col("end_tsc").isNotNull()), texts).join(rate, "capture_id")
    z = z.withColumn("ms", duration().cast("double") * F.lit(1000.0) / F.col("rate"))
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = z.groupBy("name").agg(F.count(F.lit(1)).alias("n_zones"), q.alias("q"))
    return out.select("name", "n_zones", F.col("q")[0].alias("p50_ms"),
                      F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"))


def zone_stats_approx(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Zone count, estimated distinct starts and depth range per (capture, name)."""
    z = named(distinct_zones(zones, ["fullname_id", "start_tsc", "depth"]), texts)
    return z.groupBy("capture_id", "name").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.hll_sketch_estimate(F.hll_sketch_agg("start_tsc", SKETCH_LG_K)).alias("approx_num_inst"),
        F.min("depth").alias("min_depth"),
        F.max("depth").alias("max_depth"))


HEAVY_SHARE = 0.015  # report names holding at least 1.5% of a capture's named zones


def approx_heavy_names(zones: DataFrame, texts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Names holding a large share of each capture's named zones, with their counts.

    One aggregation pass: counts per (capture, name) are combined map-side, so
    the state per task is one counter per name seen, and the threshold sits
    between the must-report (2%) and must-not-report (1%) shares.
    """
    z = named(distinct_zones(zones, ["fullname_id"]), texts)
    counts = z.groupBy("capture_id", "name").agg(F.count(F.lit(1)).alias("est_count"))
    return (counts.withColumn("_n", F.sum("est_count").over(Window.partitionBy("capture_id")))
            .filter(F.col("est_count") >= F.lit(share) * F.col("_n"))
            .select("capture_id", "name", "est_count"))
