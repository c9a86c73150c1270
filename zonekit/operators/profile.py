"""Per-name reports: totals, span, instance statistics and the self-time profile.

Every group includes ``capture_id``; names are the dictionary texts, compared
as exact strings, so ids sharing a text merge into one group.  Aggregations
are partial (map-side) before their shuffle, which keeps a hot name id from
crowding one task; the per-capture rank is a window over the already
aggregated rows (one per name), never over zones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.functions import duration, share_of_span, total
from zonekit.operators.sizing import broadcast_if_small
from zonekit.operators.slices import SLICE_ROWS, Slice, by_slice, decoded
from zonekit.operators.zones import distinct_zones, named

PROFILE_COLUMNS = ["capture_id", "rank", "excl", "incl", "num_inst", "name", "thread",
                   "num_parts", "min_depth", "max_depth"]


def rank_within_capture(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1.. within each capture in the given order."""
    w = Window.partitionBy("capture_id").orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def rank_zones(report: DataFrame, metric: str, name: str = "name") -> DataFrame:
    """Rank a per-name report within each capture: ``metric`` descending, NULL last, then name."""
    return rank_within_capture(report, [F.col(metric).desc_nulls_last(), F.col(name)])


def capture_elapsed(zones: DataFrame) -> DataFrame:
    """``max(end_tsc) - min(start_tsc)`` per capture over all its zones, named or not."""
    return zones.groupBy("capture_id").agg(
        F.try_subtract(F.max("end_tsc"), F.min("start_tsc")).alias("elapsed_tsc"))


def zone_totals(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Raw cycles per name text, ranked largest first (NULL last, then by name)."""
    z = distinct_zones(zones, ["fullname_id", "start_tsc", "end_tsc"])
    totals = (named(z, texts, name="fullname")
              .groupBy("capture_id", "fullname")
              .agg(total(duration()).alias("time")))
    ranked = rank_within_capture(totals, [F.col("time").desc_nulls_last(), F.col("fullname")])
    return ranked.select("capture_id", "rank", "time", "fullname")


def zone_inclusive_totals(zones: DataFrame) -> DataFrame:
    """Cycles and zone count per name id, before any child subtraction."""
    z = distinct_zones(zones, ["fullname_id", "start_tsc", "end_tsc"])
    return z.groupBy("capture_id", "fullname_id").agg(
        total(duration()).alias("total_tsc"),
        F.count(F.lit(1)).alias("n_zones"))


def zone_inclusive_totals_by_depth(zones: DataFrame) -> DataFrame:
    """Cycles and zone count per (name id, depth), before any child subtraction."""
    z = distinct_zones(zones, ["fullname_id", "depth", "start_tsc", "end_tsc"])
    return z.groupBy("capture_id", "fullname_id", "depth").agg(
        total(duration()).alias("total_tsc"),
        F.count(F.lit(1)).alias("n_zones"))


def attach_zone_totals(zones: DataFrame, totals: DataFrame, by_depth: bool = False) -> DataFrame:
    """Inner-join zones to their name id's pre-aggregated totals (and depth's, if split).

    ``totals`` is :func:`zone_inclusive_totals` (or the by-depth variant); it
    has one row per key, so the join never fans out.
    """
    keys = ["capture_id", "fullname_id"] + (["depth"] if by_depth else [])
    return zones.join(totals.select(*keys, "total_tsc"), keys)


def zones_with_totals(zones: DataFrame) -> DataFrame:
    """Every zone with a name id, beside the id's total cycles overall and at the zone's own depth.

    The totals are summed per depth once, and those sums again per id.  They are
    broadcast while small, so that a hot name's zones need no shuffle.
    """
    by_depth = broadcast_if_small(zone_inclusive_totals_by_depth(zones).filter("fullname_id is not null"))
    overall = by_depth.groupBy("capture_id", "fullname_id").agg(total("total_tsc").alias("total_tsc"))
    z = distinct_zones(zones, ["fullname_id", "depth"])
    deep = attach_zone_totals(z, by_depth, by_depth=True).withColumnRenamed("total_tsc", "depth_total_tsc")
    return attach_zone_totals(deep, broadcast_if_small(overall)).select(
        "capture_id", "zone_id", "fullname_id", "depth", "total_tsc", "depth_total_tsc")


def zone_rows(zones: DataFrame, texts: DataFrame, id_column: str = "fullname_id", by_depth: bool = False,
              slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Zones with their name, duration, and the number and cycles of their children.

    A zone that touches several slices has a row for each slice where children
    of it start; these rows share its ``open_id``, and ``home`` marks the one
    that stands for the zone itself.  ``new_start`` marks one zone per name (and
    depth, if split) and start.
    """
    def visit(s: Slice) -> dict:
        n_children, child_tsc = s.child_totals()
        name, names = s.names(id_column)
        order = np.lexsort((s.start, s.depth * by_depth, name, ~s.home))
        differs = np.ones(len(s), bool)
        differs[1:] = np.any([np.diff(k[order]) != 0 for k in (s.start, s.depth * by_depth, name)], axis=0)
        new_start = np.zeros(len(s), bool)
        new_start[order] = differs
        cycles, known = s.durations
        found = pa.table({
            "name": decoded(name, names), "thread_id": s.thread, "depth": s.depth,
            "dur": pa.array(cycles, mask=~(known & s.home)), "n_children": n_children, "child_tsc": child_tsc,
            "home": s.home, "open_id": pa.array(s.ids, mask=~s.open), "new_start": new_start & s.home})
        found = found.filter(pa.array(s.home | (n_children > 0)))
        return dict(zip(found.column_names, found.columns))
    return by_slice(zones, visit, "name string, thread_id long, depth long, dur long, n_children long, child_tsc long, "
                    "home boolean, open_id long, new_start boolean", texts, [id_column], slice_rows)


def sums_per_name(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals of :func:`zone_rows` per capture and ``keys``; sums that do not fit a BIGINT are NULL."""
    def exact(cycles: str) -> Column:
        return F.sum(F.col(cycles).cast("decimal(38,0)"))
    childless = F.count(F.when(F.col("home") & (F.col("n_children") == 0), 1))
    parts = rows.groupBy("capture_id", *keys, "open_id").agg(
        exact("dur").alias("total"), exact("child_tsc").alias("childsum"), F.count_if("home").alias("n_zones"),
        F.count_if("new_start").alias("num_inst"), F.min("thread_id").alias("thread"), F.sum("n_children").alias("n"),
        childless.alias("childless"), F.min("depth").alias("least"), F.max("depth").alias("most"))
    num_parts = F.when(F.col("open_id").isNull(), F.col("n") + F.col("childless")).otherwise(F.greatest("n", F.lit(1)))
    return parts.groupBy("capture_id", *keys).agg(
        *(F.sum(c).try_cast("long").alias(c) for c in ("total", "childsum")), F.sum("n_zones").alias("n_zones"),
        F.sum("num_inst").alias("num_inst"), F.min("thread").alias("thread"), F.sum(num_parts).alias("num_parts"),
        F.min("least").cast("int").alias("min_depth"), F.max("most").cast("int").alias("max_depth"))


def profile_from_rows(rows: DataFrame, elapsed: DataFrame, by_depth: bool = False) -> DataFrame:
    """The self-time profile from per-zone rows (see :func:`zone_rows`)."""
    groups = sums_per_name(rows.filter("name is not null"), ["name", "depth"] if by_depth else ["name"])
    prof = (groups.join(elapsed, "capture_id")
            .withColumn("excl", share_of_span(F.try_subtract("total", "childsum"),
                                              F.col("elapsed_tsc")))
            .withColumn("incl", share_of_span(F.col("total"), F.col("elapsed_tsc"))))
    order = [F.col("excl").desc_nulls_last(), F.col("name")]
    if by_depth:
        order.append(F.col("min_depth"))
    return rank_within_capture(prof, order).select(*PROFILE_COLUMNS)


def zone_profile(zones: DataFrame, texts: DataFrame, by_depth: bool = False) -> DataFrame:
    """Self time (``excl``) and total time (``incl``) per name, in parts per 100000.

    Children are reduced to one row per parent before any join, so a parent's
    duration counts once however many children it has; child time is summed,
    not unioned, and ``excl`` is not clamped.  ``by_depth`` splits each name by
    nesting level to untangle recursion.
    """
    return profile_from_rows(zone_rows(zones, texts, by_depth=by_depth), capture_elapsed(zones), by_depth)


def zone_stats(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct starts, joined parent-child rows, a thread and the depth range per name."""
    return sums_per_name(zone_rows(zones, texts).filter("name is not null"), ["name"]).select(
        "capture_id", "name", "num_inst", "num_parts", "thread", "min_depth", "max_depth")
