"""Slow frames: top-level zones that took longer than usual, and what made them slow.

A capture's frames with one name form a group.  A frame's self cycles per name
are set against their mean over the group.  All sums and comparisons are exact:
instead of dividing by the group's size, both sides are multiplied by it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.operators.hierarchy import sums_below_top
from zonekit.operators.sizing import broadcast_if_small
from zonekit.operators.slices import SLICE_ROWS, Slice, by_slice, decoded, sum_of_halves
from zonekit.session import work_path

GROUP = ["capture_id", "frame_name", "has_name"]


def _exact(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def _mean_excess(scaled: Column, size: Column) -> Column:
    """``scaled / size`` truncated toward zero; the remainder goes first, as decimal quotients are rounded."""
    return ((scaled - scaled % size) / size).try_cast("long")


def _parts(zones: DataFrame, texts: DataFrame, slice_rows: int) -> DataFrame:
    """Self cycles per frame and name beneath it, each row with its frame's name and duration."""
    def visit(s: Slice) -> dict:
        root, number, names, sums = sums_below_top(s, s.closed & (s.end >= s.start))
        cycles, known = s.durations
        own, _ = s.names("fullname_id")
        return {"root_zone_id": s.ids[root], "duration_tsc": pa.array(cycles[root], mask=~known[root]),
                "frame": decoded(own[root], names), "cause": decoded(number, names), "high": sums["high"], "low": sums["low"]}
    rows = by_slice(zones, visit, "root_zone_id long, duration_tsc long, frame string, cause string, high long, low long",
                    texts, ["fullname_id"], slice_rows)
    return rows.groupBy("capture_id", "root_zone_id", "duration_tsc", "frame", "cause").agg(
        F.coalesce(sum_of_halves().try_cast("long"), F.lit(0)).alias("self_tsc"))


def slow_frame_causes(zones: DataFrame, texts: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per frame above its group's mean duration: the excess, and the name beneath it with the largest one.

    Frames are depth-0 zones that are not reversed; those without a text form a
    group too.  Names are weighed by their self cycles in the frame; a name that
    a frame lacks counts as 0 there.  ``cause`` is NULL for zones without a text.

    The rows per frame and name are written once, to the shared checkpoint
    folder, as both the means and the frames that exceed them need them.
    """
    path = work_path(zones.sparkSession, "frame-parts")
    _parts(zones, texts, slice_rows).write.parquet(path)
    parts = zones.sparkSession.read.parquet(path).select(
        "capture_id", F.coalesce("frame", F.lit("")).alias("frame_name"), F.col("frame").isNotNull().alias("has_name"),
        "root_zone_id", "duration_tsc", F.coalesce("cause", F.lit("")).alias("cause_name"), F.col("cause").isNull().alias("unnamed"),
        _exact("self_tsc").alias("self_tsc"), F.col("frame").eqNullSafe(F.col("cause")).alias("own"))
    # Every frame has one row for its own name, which stands for the frame.
    group = Window.partitionBy(*GROUP)
    usual = broadcast_if_small(
        parts.groupBy(*GROUP, "cause_name", "unnamed").agg(
            F.sum("self_tsc").alias("name_tsc"), F.count_if("own").alias("n"), F.sum(F.when(F.col("own"), _exact("duration_tsc"))).alias("own_tsc"))
        .select(*GROUP, "cause_name", "unnamed", "name_tsc", _exact(F.sum("n").over(group)).alias("n"),
                _exact(F.sum("own_tsc").over(group)).alias("group_tsc")))
    slow = parts.join(usual, [*GROUP, "cause_name", "unnamed"]).filter(_exact("duration_tsc") * F.col("n") > F.col("group_tsc"))
    scaled = F.col("self_tsc") * F.col("n") - F.col("name_tsc")
    worst = slow.groupBy(*GROUP, "root_zone_id", "duration_tsc", "n", "group_tsc").agg(
        F.min(F.struct((-scaled).alias("less"), "unnamed", "cause_name")).alias("worst"))
    return worst.select(
        "capture_id", "root_zone_id", F.when(F.col("has_name"), F.col("frame_name")).alias("name"), "duration_tsc",
        _mean_excess(_exact("duration_tsc") * F.col("n") - F.col("group_tsc"), F.col("n")).alias("excess_tsc"),
        F.when(~F.col("worst.unnamed"), F.col("worst.cause_name")).alias("cause"),
        _mean_excess(-F.col("worst.less"), F.col("n")).alias("cause_tsc"))
