"""Clock calibration: relate cycle counts to wall time.

A capture samples its timer (``tick``) and cycle counter (``tsc``) together.
The calibrated rate takes the two samples at zero-based positions ``n div 2``
and ``n div 2 + 1`` of the distinct samples ordered by tick, then tsc, and
scales the slope by the session's ``ticks_per_second``.  One rate serves the
whole capture.  A capture with fewer than three samples, equal middle ticks,
no session row or a zero rate gets a NULL rate, so one bad capture cannot fail
a corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.functions import integral_divide
from zonekit.operators.ordered import positions, with_next
from zonekit.operators.sizing import broadcast_if_small


def session_first_row(session_info: DataFrame) -> DataFrame:
    """Each capture's session header: its lowest-``row_id`` row, plus ``n_rows``."""
    cols = ["ticks_per_second", "started_at", "platform", "build_label"]
    first = session_info.groupBy("capture_id").agg(
        F.min_by(F.struct(*cols), F.col("row_id")).alias("_row"),
        F.count_distinct("row_id").alias("n_rows"))
    return first.select("capture_id", *[F.col(f"_row.{c}").alias(c) for c in cols], "n_rows")


def ticks_per_second(session_info: DataFrame) -> DataFrame:
    return session_first_row(session_info).select("capture_id", "ticks_per_second")


def distinct_samples(ticks: DataFrame) -> DataFrame:
    return ticks.select("capture_id", "tick", "tsc").distinct()


def clock_rate(ticks: DataFrame, session_info: DataFrame) -> DataFrame:
    """``capture_id, n_ticks, rate`` for every capture in ticks or session_info."""
    samples = distinct_samples(ticks)
    counts = samples.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_ticks"))
    wanted = counts.filter(F.col("n_ticks") >= 3).select(
        "capture_id", integral_divide(F.col("n_ticks"), F.lit(2)).alias("mid"))
    wanted = (wanted.select("capture_id", F.col("mid").alias("pos"))
              .unionByName(wanted.select("capture_id", (F.col("mid") + 1).alias("pos"))))
    mids = positions(samples, ["capture_id"], ["tick", "tsc"], wanted)
    pair = mids.groupBy("capture_id").agg(
        F.min_by(F.struct("tick", "tsc"), "pos").alias("a"),
        F.max_by(F.struct("tick", "tsc"), "pos").alias("b"))
    tps = ticks_per_second(session_info)
    # Counters can exceed 2^53, so they are subtracted before they become doubles.
    slope = (F.col("b.tsc") - F.col("a.tsc")).cast("double")
    dtick = (F.col("b.tick") - F.col("a.tick")).cast("double")
    raw = F.when(dtick != 0, slope / dtick) * F.col("ticks_per_second").cast("double")
    return (counts.join(pair, "capture_id", "left")
            .join(tps, "capture_id", "full")
            .select("capture_id",
                    F.coalesce(F.col("n_ticks"), F.lit(0)).cast("long").alias("n_ticks"),
                    F.when(raw != 0, raw).alias("rate")))


def clock_rate_fit(ticks: DataFrame, session_info: DataFrame) -> DataFrame:
    """Least-squares cycles-per-tick slope over all distinct samples, times the tick rate."""
    samples = distinct_samples(ticks)
    fit = samples.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count_distinct("tick").alias("_n_tick_values"),
        F.regr_slope(F.col("tsc").cast("double"), F.col("tick").cast("double")).alias("_slope"))
    tps = ticks_per_second(session_info)
    return (fit.join(tps, "capture_id", "left")
            .select("capture_id", "n_ticks",
                    F.when(F.col("_n_tick_values") >= 2,
                           F.col("_slope") * F.col("ticks_per_second").cast("double")).alias("rate")))


def clock_segments(ticks: DataFrame, session_info: DataFrame) -> DataFrame:
    """Piecewise-linear clock segments per capture, for interpolated times.

    Points are distinct samples ordered by tsc, then tick.  For distinct tsc
    values ``v0 < ... < vm``, a cycle value ``x`` in ``[v_i, v_i+1)`` uses the
    last point at ``v_i`` and the first at ``v_i+1``; below ``v0`` the first
    points at ``v0`` and ``v1``; at or above ``vm`` the last points at
    ``v_m-1`` and ``vm``.  Each segment covers ``[lo, hi]`` of clamped x values:
    x is clamped to ``[v0 - 1, vm]`` before lookup.
    """
    samples = distinct_samples(ticks)
    per_value = samples.groupBy("capture_id", "tsc").agg(
        F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"))
    linked = with_next(per_value, ["capture_id"], "tsc", ["tsc", "first_tick", "last_tick"])
    bounds = per_value.groupBy("capture_id").agg(
        F.min("tsc").alias("v0"), F.max("tsc").alias("vm"), F.count(F.lit(1)).alias("n_values"))
    tps = ticks_per_second(session_info)
    seg = linked.filter(F.col("next_tsc").isNotNull()).join(broadcast_if_small(bounds), "capture_id")
    middle = seg.select(
        "capture_id", F.col("tsc").alias("lo"), (F.col("next_tsc") - 1).alias("hi"),
        F.col("tsc").alias("a_tsc"), F.col("last_tick").alias("a_tick"),
        F.col("next_tsc").alias("b_tsc"), F.col("next_first_tick").alias("b_tick"))
    below = seg.filter(F.col("tsc") == F.col("v0")).select(
        "capture_id", (F.col("v0") - 1).alias("lo"), (F.col("v0") - 1).alias("hi"),
        F.col("tsc").alias("a_tsc"), F.col("first_tick").alias("a_tick"),
        F.col("next_tsc").alias("b_tsc"), F.col("next_first_tick").alias("b_tick"))
    above = seg.filter(F.col("next_tsc") == F.col("vm")).select(
        "capture_id", F.col("vm").alias("lo"), F.col("vm").alias("hi"),
        F.col("tsc").alias("a_tsc"), F.col("last_tick").alias("a_tick"),
        F.col("next_tsc").alias("b_tsc"), F.col("next_last_tick").alias("b_tick"))
    segments = middle.unionByName(below).unionByName(above)
    return (segments.join(tps, "capture_id")
            .join(broadcast_if_small(bounds.select("capture_id", "v0", "vm", "n_values")), "capture_id"))


def interpolated_seconds(zones: DataFrame, ticks: DataFrame, session_info: DataFrame,
                         columns: tuple[str, ...] = ("start_tsc", "end_tsc")) -> DataFrame:
    """Add ``<column>_s``: each cycle column converted through the clock segments.

    Segments are exploded over bins of about one segment width and the lookup is
    an equi-join on ``(capture_id, bin)`` with the range test as a residual.
    """
    seg = clock_segments(ticks, session_info)
    width = (seg.groupBy("capture_id").agg(
        F.greatest(F.lit(1).cast("long"),
                   integral_divide(F.max("hi").cast("decimal(38,0)") - F.min("lo"),
                                   F.count(F.lit(1))).cast("long")).alias("width")))
    seg = seg.join(broadcast_if_small(width), "capture_id")
    seg = seg.withColumn("bin", F.explode(F.sequence(integral_divide(F.col("lo"), F.col("width")),
                                                     integral_divide(F.col("hi"), F.col("width")))))
    lookup_keys = seg.select("capture_id", "v0", "vm", "width").distinct()
    seg = broadcast_if_small(seg)
    out = zones.join(broadcast_if_small(lookup_keys), "capture_id", "left")
    for col in columns:
        x = F.col(col)
        cx = F.least(F.greatest(x, F.col("v0") - 1), F.col("vm"))
        s = seg.select(
            F.col("capture_id").alias("_c"), F.col("bin").alias("_bin"),
            F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
            F.col("a_tsc").alias("_a_tsc"), F.col("a_tick").alias("_a_tick"),
            F.col("b_tsc").alias("_b_tsc"), F.col("b_tick").alias("_b_tick"),
            F.col("ticks_per_second").alias("_tps"))
        out = out.withColumn("_cx", cx).withColumn("_xbin", integral_divide(F.col("_cx"), F.col("width")))
        cond = ((out["capture_id"] == s["_c"]) & (out["_xbin"] == s["_bin"])
                & (out["_cx"] >= s["_lo"]) & (out["_cx"] <= s["_hi"]))
        out = out.join(s, cond, "left")
        secs = ((F.col("_a_tick").cast("double")
                 + (x - F.col("_a_tsc")).cast("double")
                 * (F.col("_b_tick") - F.col("_a_tick")).cast("double")
                 / (F.col("_b_tsc") - F.col("_a_tsc")).cast("double"))
                / F.col("_tps").cast("double"))
        out = out.withColumn(f"{col[:-4] if col.endswith('_tsc') else col}_s", secs).drop(
            "_c", "_bin", "_lo", "_hi", "_a_tsc", "_a_tick", "_b_tsc", "_b_tick", "_tps",
            "_cx", "_xbin")
    return out.drop("v0", "vm", "width")
