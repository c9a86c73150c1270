"""Data-quality checks on zones, dictionaries and clock samples.

Each audit is one row per capture (or per defect) built from aggregations
with map-side partial combining; no check collects a capture into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.operators.clock import distinct_samples
from zonekit.operators.nesting import NEST_COLUMNS
from zonekit.operators.ordered import with_next
from zonekit.operators.slices import SLICE_ROWS, Slice, by_slice, spans_holding
from zonekit.operators.zones import distinct_texts, distinct_zones

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters A-Z only, leaving every other character as is."""
    return F.translate(col, UPPER, LOWER)


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing space characters (U+0020) only."""
    return F.trim(col)


def orphan_zones(zones: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Nested zones (depth > 0) without a parent, with the reason.

    ``open`` when the zone has no end; ``overhang`` when a zone one level up
    holds its start but ends too early; otherwise ``no_container``.
    """
    def visit(s: Slice) -> dict:
        holder, held = s.holders(to_end=False)
        overhangs, contained = np.zeros((2, len(s)), bool)
        overhangs[held] = True
        contained[held[s.end[held] <= s.end[holder]]] = True
        reason = np.where(~s.closed, "open", np.where(overhangs, "overhang", "no_container"))
        kept = s.home & (s.depth > 0) & ~contained
        return {"zone_id": s.ids[kept], "thread_id": s.thread[kept], "depth": s.depth[kept].astype(np.int32),
                "reason": pa.array(reason[kept].tolist(), pa.string())}
    return by_slice(zones, visit, "zone_id long, thread_id long, depth int, reason string", slice_rows=slice_rows)


def overlapping_children(zones: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Pairs of children of one parent whose spans overlap by a positive length.

    Of two that overlap, one holds the other's start, as does their parent, so
    the pair is found in the slice where the later one starts.
    """
    def visit(s: Slice) -> dict:
        parent, child = (x[s.end[s.pairs[1]] > s.start[s.pairs[1]]] for x in s.pairs)
        later = np.flatnonzero(s.home[child])
        start = s.start[child[later]]
        a, b = spans_holding(parent, s.start[child], s.end[child], parent[later], start, start)
        parent, a, b = parent[a], child[a], child[later[b]]
        kept = (s.end[a] > s.start[b]) & ((s.start[a] < s.start[b]) | (a < b))
        parent, a, b = parent[kept], a[kept], b[kept]
        cycles = np.minimum(s.end[a], s.end[b]) - s.start[b]
        return {"parent_zone_id": s.ids[parent], "zone_id_a": s.ids[np.minimum(a, b)], "zone_id_b": s.ids[np.maximum(a, b)],
                "overlap_tsc": pa.array(cycles, mask=cycles < 0)}  # beyond 64 bits
    return by_slice(zones, visit, "parent_zone_id long, zone_id_a long, zone_id_b long, overlap_tsc long", slice_rows=slice_rows)


def zone_quality_audit(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Counts of each kind of zone defect per capture."""
    raw = zones.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_rows"))
    z = distinct_zones(zones, NEST_COLUMNS + ["fullname_id"])
    t = distinct_texts(texts).select("capture_id", F.col("id").alias("fullname_id"),
                                     F.lit(True).alias("_known"))
    zt = z.join(t, ["capture_id", "fullname_id"], "left")
    counts = zt.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.count(F.when(F.col("end_tsc").isNull(), 1)).alias("n_open"),
        F.count(F.when(F.col("end_tsc") == F.col("start_tsc"), 1)).alias("n_zero"),
        F.count(F.when(F.col("end_tsc") < F.col("start_tsc"), 1)).alias("n_negative"),
        F.count(F.when(F.col("fullname_id").isNull(), 1)).alias("n_null_name"),
        F.count(F.when(F.col("fullname_id").isNotNull() & F.col("_known").isNull(), 1))
        .alias("n_unknown_name"))
    orphans = (orphan_zones(zones).groupBy("capture_id")
               .agg(F.count(F.lit(1)).alias("n_orphan")))
    return (raw.join(counts, "capture_id").join(orphans, "capture_id", "left")
            .select("capture_id", "n_rows", "n_zones",
                    (F.col("n_rows") - F.col("n_zones")).alias("n_repeated"),
                    "n_open", "n_zero", "n_negative", "n_null_name", "n_unknown_name",
                    F.coalesce(F.col("n_orphan"), F.lit(0)).cast("long").alias("n_orphan")))


def text_dictionary_audit(texts: DataFrame, zones: DataFrame) -> DataFrame:
    """Dictionary repeats, shared texts, near-duplicates, empties and missing ids."""
    raw = texts.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_rows"))
    t = distinct_texts(texts)
    ids = t.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(F.col("content") == "", 1)).alias("n_empty"))
    per_text = t.groupBy("capture_id", "content").agg(F.count(F.lit(1)).alias("_ids"))
    shared = per_text.groupBy("capture_id").agg(
        F.count(F.when(F.col("_ids") >= 2, 1)).alias("n_shared_texts"))
    folded = per_text.withColumn("_fold", ascii_lower(trim_spaces(F.col("content"))))
    fold_sizes = folded.groupBy("capture_id", "_fold").agg(F.count(F.lit(1)).alias("_variants"))
    collisions = (folded.join(fold_sizes, ["capture_id", "_fold"])
                  .groupBy("capture_id")
                  .agg(F.count(F.when(F.col("_variants") >= 2, 1)).alias("n_folded_collisions")))
    used = (zones.select("capture_id", F.explode(F.array("fullname_id", "filename_id", "path_id")).alias("id"))
            .filter(F.col("id").isNotNull()).distinct())
    missing = (used.join(t.select("capture_id", "id"), ["capture_id", "id"], "left_anti")
               .groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_missing_ids")))
    captures = (texts.select("capture_id").distinct()
                .unionByName(zones.select("capture_id").distinct()).distinct())
    out = captures
    for part in (raw, ids, shared, collisions, missing):
        out = out.join(part, "capture_id", "left")
    cols = ["n_rows", "n_ids", "n_shared_texts", "n_folded_collisions", "n_empty", "n_missing_ids"]
    return out.select("capture_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in cols])


def clock_audit(ticks: DataFrame, session_info: DataFrame) -> DataFrame:
    """Clock-sample defects per capture and whether calibration is possible."""
    raw = ticks.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_rows"))
    s = distinct_samples(ticks)
    distinct = s.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    shared = (s.groupBy("capture_id", "tick").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("capture_id").agg(F.count(F.when(F.col("_n") >= 2, 1)).alias("n_shared_ticks")))
    linked = with_next(s, ["capture_id"], ["tick", "tsc"], ["tsc"])
    backwards = linked.groupBy("capture_id").agg(
        F.count(F.when(F.col("next_tsc") < F.col("tsc"), 1)).alias("n_backwards"))
    sessions = session_info.groupBy("capture_id").agg(
        F.count_distinct("row_id").alias("n_session_rows"))
    captures = (ticks.select("capture_id").distinct()
                .unionByName(session_info.select("capture_id").distinct()).distinct())
    out = captures
    for part in (raw, distinct, shared, backwards, sessions):
        out = out.join(part, "capture_id", "left")
    cols = ["n_rows", "n_distinct", "n_shared_ticks", "n_backwards", "n_session_rows"]
    out = out.select("capture_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in cols])
    return out.withColumn("usable", (F.col("n_distinct") >= 3) & (F.col("n_session_rows") >= 1))
