"""Thread activity: the union of each thread's top-level zones, and its gaps.

Rows are ordered by start within ``(capture, thread)``; ``prior_max`` is the
largest end among earlier rows.  A row starting after ``prior_max`` opens a
new merged interval, leaving the gap ``(prior_max, start)``; each row adds
``max(0, end - max(start, prior_max))`` to the covered length.  The running
maximum is bucketed, so a busy main thread is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.functions import share_of_span
from zonekit.operators.ordered import with_prior_max
from zonekit.operators.profile import capture_elapsed
from zonekit.operators.zones import distinct_zones

THREAD = ["capture_id", "thread_id"]


def _root_intervals(zones: DataFrame) -> DataFrame:
    z = distinct_zones(zones, ["thread_id", "depth", "start_tsc", "end_tsc"])
    roots = z.filter((F.col("depth") == 0) & F.col("end_tsc").isNotNull()
                     & (F.col("end_tsc") >= F.col("start_tsc")))
    return with_prior_max(roots, THREAD, ["start_tsc", "end_tsc", "zone_id"], "end_tsc")


def thread_idle_gaps(zones: DataFrame) -> DataFrame:
    """Gaps between consecutive merged top-level intervals of each thread."""
    r = _root_intervals(zones)
    return (r.filter(F.col("prior_max").isNotNull() & (F.col("start_tsc") > F.col("prior_max")))
            .select("capture_id", "thread_id",
                    F.col("prior_max").alias("gap_start_tsc"),
                    F.col("start_tsc").alias("gap_end_tsc"),
                    (F.col("start_tsc") - F.col("prior_max")).alias("gap_tsc")))


def thread_busy_share(zones: DataFrame) -> DataFrame:
    """Covered time of each thread's top-level zones, in parts per 100000 of the span."""
    r = _root_intervals(zones)
    covered = r.select(*THREAD, F.greatest(
        F.lit(0).cast("long"),
        F.col("end_tsc") - F.greatest(F.col("start_tsc"), F.col("prior_max"))).alias("add"))
    busy = covered.groupBy(*THREAD).agg(F.sum("add").alias("busy_tsc"))
    z = distinct_zones(zones, ["thread_id", "depth"])
    threads = z.groupBy(*THREAD).agg(F.count(F.when(F.col("depth") == 0, 1)).alias("n_roots"))
    return (threads.join(busy, THREAD, "left")
            .join(capture_elapsed(zones), "capture_id", "left")
            .select(*THREAD, "n_roots",
                    F.coalesce(F.col("busy_tsc"), F.lit(0).cast("long")).alias("busy_tsc"),
                    share_of_span(F.coalesce(F.col("busy_tsc"), F.lit(0).cast("long")),
                                  F.col("elapsed_tsc")).alias("busy_share")))
