"""Changes over a corpus of captures: since when a name has taken a different share of time.

The captures of a platform are put in order of their start.  A name's shares
form a series with one value per capture, most of them 0.  The best cut into an
earlier and a later part can only lie beside a capture that has the name: while
shares are 0, the gain of a cut is a convex function of its place.  So only
captures that have the name are listed, never one row per name and capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.operators.clock import session_first_row
from zonekit.operators.profile import capture_elapsed, zone_profile
from zonekit.operators.sizing import broadcast_if_small


def _exact(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def _whole_quotient(number: Column, by: Column) -> Column:
    """The whole part of an exact quotient of numbers that are not negative."""
    return _exact((number - number % by) / by)


def profile_change_points(zones: DataFrame, texts: DataFrame, session_info: DataFrame) -> DataFrame:
    """The strongest lasting change of each name's ``excl`` share on each platform.

    Captures count if they have a session row and a positive span.  The cut is
    where the squared differences from the means of both parts have the smallest
    sum, the earliest such cut of several; ``explained`` is the share of the
    variation that it removes.  Names whose share never varies have no row.
    """
    spans = capture_elapsed(zones).filter("elapsed_tsc > 0").select("capture_id")
    platform = F.when(F.col("platform").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "platform"))
    by_start = Window.partitionBy("series").orderBy("started_at", "capture_id")
    captures = broadcast_if_small(
        session_first_row(session_info).join(spans, "capture_id").withColumn("series", platform)
        .select("series", "platform", "capture_id", "build_label", F.row_number().over(by_start).alias("place"),
                F.count(F.lit(1)).over(Window.partitionBy("series")).alias("n")))
    shares = (zone_profile(zones, texts).filter("excl <> 0").select("capture_id", "name", "excl")
              .join(captures.select("series", "capture_id", "place", "n"), "capture_id"))

    series = Window.partitionBy("series", "name")
    x = _exact(F.col("excl"))
    sums = (shares.withColumn("before", F.sum(x).over(series.orderBy("place")))
            .withColumn("all", F.sum(x).over(series)).withColumn("squares", F.sum(x * x).over(series)))
    cuts = sums.select("series", "name", "n", "all", "squares", F.inline(F.array(
        F.struct((F.col("place") - 1).alias("k"), (F.col("before") - x).alias("first")),
        F.struct(F.col("place").alias("k"), F.col("before").alias("first"))))).filter("k > 0 and k < n")
    # A cut after k captures removes gain / (sides * n) from the sum of squares.
    apart = F.col("first") * F.col("n") - F.col("all") * F.col("k")
    sides = _exact(F.col("k")) * (F.col("n") - F.col("k"))
    variation = F.col("squares") * F.col("n") - F.col("all") * F.col("all")
    measured = (cuts.withColumn("gain", _exact(apart * apart)).withColumn("sides", _exact(sides))
                .withColumn("variation", _exact(variation)).filter("variation > 0"))
    # Exact order of the quotients gain / sides: their whole parts, then 25 digits of the rest.
    rest = _exact((F.col("gain") % F.col("sides")) * F.lit("1" + "0" * 25).cast("decimal(26,0)"))
    ranked = F.struct(_whole_quotient(F.col("gain"), F.col("sides")).alias("whole"),
                      _whole_quotient(rest, F.col("sides")).alias("part"), (-F.col("k")).alias("early"))
    best = measured.groupBy("series", "name").agg(F.max_by(F.struct("k", "first", "n", "all", "gain", "sides", "variation"), ranked).alias("c"))
    found = best.select("series", "name", "c.*").withColumn("place", F.col("k") + 1)
    return found.join(captures.drop("n"), ["series", "place"]).select(
        "platform", "name", "capture_id", "build_label", F.col("k").cast("long").alias("n_before"),
        (F.col("n") - F.col("k")).cast("long").alias("n_after"),
        (F.col("first").cast("double") / F.col("k")).alias("mean_before"),
        ((F.col("all") - F.col("first")).cast("double") / (F.col("n") - F.col("k"))).alias("mean_after"),
        (F.col("gain").cast("double") / F.col("sides").cast("double") / F.col("variation").cast("double")).alias("explained"))
