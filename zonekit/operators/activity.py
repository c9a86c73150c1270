"""How many threads are active at once: lock contention, parallelism, activity over time.

A thread's zones are first reduced to disjoint stretches, so nested and
overlapping zones count once.  Each stretch raises a counter at its start and
lowers it at its end; the running total between two changes is the number of
threads active there.  Both steps run in buckets of time, so neither a busy
thread nor a hot lock is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions import integral_divide, share_of_span
from zonekit.operators.ordered import with_prior_max, with_running_total
from zonekit.operators.profile import capture_elapsed
from zonekit.operators.sizing import broadcast_if_small
from zonekit.operators.zones import distinct_zones, named

SLICES = 100


def busy_stretches(zones: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, thread_id, begin, end)``: stretches in which a thread had a zone open, none overlapping another."""
    ordered = with_prior_max(zones.filter("end_tsc > start_tsc"), [*keys, "thread_id"],
                             ["start_tsc", "end_tsc", "zone_id"], "end_tsc")
    return ordered.select(*keys, "thread_id", F.greatest("start_tsc", "prior_max").alias("begin"),
                          F.col("end_tsc").alias("end")).filter("end > begin")


def threads_active(zones: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, n_active, tsc)``: cycles during which exactly ``n_active`` threads had a zone open.

    ``zones`` are distinct.  Open and empty zones count for nothing, and only
    numbers of threads above zero that occur are listed.
    """
    keys = list(keys)
    changes = busy_stretches(zones, keys).select(*keys, F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    steps = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).filter("change <> 0")
    levels = with_running_total(steps, keys, "at", "change", name="n_active")
    return (levels.filter("n_active > 0").groupBy(*keys, "n_active")
            .agg(F.sum(F.col("next_at") - F.col("at")).alias("tsc")))


def lock_contention(zones: DataFrame) -> DataFrame:
    """Per lock: its zones and threads, the cycles it was held, and those shared by several threads."""
    lock = ["capture_id", "lock_ptr"]
    held = distinct_zones(zones, ["lock_ptr", "thread_id", "start_tsc", "end_tsc"]).filter("lock_ptr <> 0")
    users = held.groupBy(*lock).agg(F.count(F.lit(1)).alias("n_zones"),
                                    F.count_distinct("thread_id").alias("n_threads"))
    times = threads_active(held, lock).groupBy(*lock).agg(
        F.sum("tsc").alias("held_tsc"),
        F.sum(F.when(F.col("n_active") > 1, F.col("tsc"))).alias("contended_tsc"),
        F.max("n_active").alias("peak_threads"))
    found = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("held_tsc", "contended_tsc", "peak_threads")]
    return users.join(times, lock, "left").select(*lock, "n_zones", "n_threads", *found)


def capture_parallelism(zones: DataFrame) -> DataFrame:
    """Cycles of each capture's span during which exactly ``n_busy`` threads ran a top-level zone."""
    spans = capture_elapsed(zones).filter("elapsed_tsc > 0")
    roots = distinct_zones(zones, ["thread_id", "depth", "start_tsc", "end_tsc"]).filter("depth = 0")
    busy = threads_active(roots, ["capture_id"])
    covered = busy.groupBy("capture_id").agg(F.sum("tsc").alias("covered"))
    idle = spans.join(covered, "capture_id", "left").select(
        "capture_id", F.lit(0).cast("long").alias("n_active"),
        (F.col("elapsed_tsc") - F.coalesce("covered", F.lit(0))).alias("tsc")).filter("tsc > 0")
    return busy.unionByName(idle).join(spans, "capture_id").select(
        "capture_id", F.col("n_active").alias("n_busy"), "tsc",
        share_of_span(F.col("tsc"), F.col("elapsed_tsc")).alias("share"))


def _exact(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def zone_activity_heatmap(zones: DataFrame, texts: DataFrame, slices: int = SLICES) -> DataFrame:
    """Zones and cycles of each name in each of ``slices`` equal parts of its capture.

    Zones are summed by the slices they begin and end in before they are spread
    over the slices between, so a long capture costs no more rows than a short one.
    """
    spans = zones.groupBy("capture_id").agg(F.min("start_tsc").alias("first"),
                                            (F.max("end_tsc") - F.min("start_tsc")).alias("span"))
    timed = distinct_zones(zones, ["fullname_id", "start_tsc", "end_tsc"]).filter(
        "end_tsc > start_tsc and fullname_id is not null")
    begin, end = _exact(F.col("start_tsc") - F.col("first")), _exact(F.col("end_tsc") - F.col("first"))

    def slice_before(cycle: Column) -> Column:
        """The slice holding the last cycle before ``cycle``."""
        return integral_divide(cycle * slices - 1, _exact("span")).cast("int")

    def edge(number: Column) -> Column:
        """Where a slice starts, in cycles since the capture's start."""
        return _exact(integral_divide(_exact(number) * _exact("span"), F.lit(slices)))

    groups = (timed.join(broadcast_if_small(spans), "capture_id")
              .groupBy("capture_id", "fullname_id", "span", slice_before(begin + 1).alias("from_slice"),
                       slice_before(end).alias("to_slice"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(begin).alias("begins"), F.sum(end).alias("ends")))
    spread = groups.withColumn("slice", F.explode(F.sequence("from_slice", "to_slice")))
    upper = F.when(F.col("slice") == F.col("to_slice"), _exact("ends")).otherwise(
        _exact(_exact("n") * edge(F.col("slice") + 1)))
    lower = F.when(F.col("slice") == F.col("from_slice"), _exact("begins")).otherwise(
        _exact(_exact("n") * edge(F.col("slice"))))
    cells = spread.select("capture_id", "fullname_id", "slice", "n", (upper - lower).cast("long").alias("tsc"))
    return (named(cells.filter("tsc > 0"), texts).groupBy("capture_id", "name", "slice")
            .agg(F.sum("n").alias("n_zones"), F.sum("tsc").alias("tsc")))
