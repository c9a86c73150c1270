"""Zone timelines in wall-clock units and the per-capture overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.functions import duration, duration_millis, start_seconds
from zonekit.operators.clock import clock_rate, interpolated_seconds
from zonekit.operators.sizing import broadcast_if_small
from zonekit.operators.zones import distinct_texts, distinct_zones, named

# Column labels of the timeline CSV report.
TIMELINE_LABELS = ["name", "thread id", "start time", "duration (ms)", "depth"]


def zone_timeline(zones: DataFrame, texts: DataFrame, ticks: DataFrame,
                  session_info: DataFrame) -> DataFrame:
    """One row per zone: name, thread, start in seconds, duration in ms, depth.

    The per-capture rate is broadcast (its size is checked), so the zones are
    never shuffled by capture; zones of a capture without a rate keep NULL times.
    """
    z = distinct_zones(zones, ["fullname_id", "thread_id", "start_tsc", "end_tsc", "depth"])
    rate = broadcast_if_small(clock_rate(ticks, session_info).select("capture_id", "rate"))
    return (named(z, texts, how="left")
            .join(rate, "capture_id", "left")
            .select("capture_id", "zone_id", "name", "thread_id",
                    start_seconds(F.col("start_tsc"), F.col("rate")).alias("start_s"),
                    duration_millis(duration(), F.col("rate")).alias("duration_ms"),
                    "depth"))


def zone_timeline_interpolated(zones: DataFrame, ticks: DataFrame,
                               session_info: DataFrame) -> DataFrame:
    """Zone bounds in seconds, interpolated between the clock samples around them."""
    z = distinct_zones(zones, ["start_tsc", "end_tsc"])
    return interpolated_seconds(z, ticks, session_info).select(
        "capture_id", "zone_id", "start_s", "end_s")


def capture_summary(zones: DataFrame, texts: DataFrame, ticks: DataFrame,
                    session_info: DataFrame) -> DataFrame:
    """One overview row per capture with zones."""
    z = distinct_zones(zones, ["thread_id", "fullname_id", "start_tsc", "end_tsc"])
    t = distinct_texts(texts).select("capture_id", F.col("id").alias("fullname_id"),
                                     F.col("content").alias("name"))
    zn = z.join(t, ["capture_id", "fullname_id"], "left")
    summary = zn.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.count_distinct("thread_id").alias("n_threads"),
        F.count_distinct("name").alias("n_names"),
        F.count(F.when(F.col("end_tsc").isNull(), 1)).alias("n_open"),
        F.count(F.when(F.col("name").isNull(), 1)).alias("n_unnamed"),
        (F.max("end_tsc") - F.min("start_tsc")).alias("elapsed_tsc"))
    rate = clock_rate(ticks, session_info).select("capture_id", "rate")
    return (summary.join(rate, "capture_id", "left")
            .withColumn("elapsed_s", F.try_divide(F.col("elapsed_tsc").cast("double"), F.col("rate")))
            .select("capture_id", "n_zones", "n_threads", "n_names", "n_open", "n_unnamed",
                    "elapsed_tsc", "rate", "elapsed_s"))
