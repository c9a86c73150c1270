"""Call-tree recovery by interval containment.

``c`` is a direct child of ``p`` when both are in the same capture and thread,
``c.depth = p.depth + 1``, ``p.start <= c.start <= p.end`` and
``c.end <= p.end``.  Bounds are inclusive, NULL bounds match nothing, and a
child may have several parents (a zero-length zone on a shared boundary).

Joining on ``(capture, thread, depth)`` alone is quadratic within each key and
runs a hot thread in one task.  Instead parents are put in classes by duration,
each class with time bins that suit it: a parent spans at most five bins, and
a child looks up the one bin of its start in every class that its capture and
level has, three or four as a rule.  The join is an equi-join on ``(capture,
thread, parent depth, class, bin)`` with the exact containment test as a
residual.  Durations may be as uneven as they like: a long parent never widens
the bins of short ones.  Where few parents of a class face many children, those
are dealt over several copies of the parent, so one root zone with all children
is no single task's work.  Every (parent, child) pair meets in one class, bin
and share, so none is produced twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions import duration, total
from zonekit.operators.sizing import broadcast_if_small
from zonekit.operators.zones import distinct_zones

NEST_COLUMNS = ["capture_id", "zone_id", "thread_id", "depth", "start_tsc", "end_tsc"]
JOIN_KEYS = ["capture_id", "thread_id", "p_depth", "klass", "bin", "share"]
CLASS_BITS = 6  # durations of a class differ by less than a factor of 2 ** CLASS_BITS
SHARE_CHILDREN = 64  # children per parent and share, about
MAX_SHARES = 4096
LONGEST = 2 ** 63 - 1


def duration_class(bits: int = CLASS_BITS) -> Column:
    """The class of a zone that is not reversed; it holds for any bounds a BIGINT can have."""
    return F.floor(F.log2(F.coalesce(duration(), F.lit(LONGEST)).cast("double") + 1) / bits).cast("int")


def time_bin(column: str, bits: int = CLASS_BITS) -> Column:
    """The time bin of a cycle count in class ``klass``: a quarter of the class's longest duration.

    A shift of 64 bits would count as none, and 62 leave four bins in all.
    """
    shift = F.least(F.greatest((F.col("klass") + 1) * bits - 2, F.lit(0)), F.lit(62))
    return F.call_function("shiftright", F.col(column), shift)


def parent_classes(zones: DataFrame, bits: int = CLASS_BITS) -> DataFrame:
    """``capture_id, depth, klass, shares`` for the duration classes among each level's parents.

    Counted from raw (possibly repeated) rows; the shares only tune the join.
    Reversed zones have no class, as they hold nothing, but count as children.
    """
    klass = F.when(F.col("end_tsc") >= F.col("start_tsc"), duration_class(bits))
    counts = zones.groupBy("capture_id", "depth", klass.alias("klass")).agg(F.count(F.lit(1)).alias("n"))
    kids = counts.groupBy("capture_id", F.try_subtract("depth", F.lit(1)).alias("depth")).agg(F.sum("n").alias("n_children"))
    shares = F.ceil(F.col("n_children") / F.col("n") / SHARE_CHILDREN)
    return (counts.filter("klass is not null").join(kids, ["capture_id", "depth"])
            .select("capture_id", "depth", "klass", F.least(shares, F.lit(MAX_SHARES)).cast("int").alias("shares")))


def containment_pairs(zones: DataFrame, parent_columns: Sequence[str] = (),
                      child_columns: Sequence[str] = (), require_end: bool = True,
                      bits: int = CLASS_BITS) -> DataFrame:
    """All direct (parent, child) pairs, each once.

    Returns ``capture_id, parent_zone_id, child_zone_id, child_dur`` plus the
    requested parent columns (prefixed ``parent_``) and child columns
    (prefixed ``child_``).  With ``require_end=False`` the test drops
    ``c.end <= p.end``: it pairs each zone with the zones one level up whose
    span holds its start, contained or overhanging.

    ``zones`` may hold repeated rows.  Each side is hash-partitioned on the
    join keys and its copies are removed inside that partitioning, so the
    join needs no further shuffle and no separate de-duplication pass.
    """
    z = zones.select(*dict.fromkeys(NEST_COLUMNS + list(parent_columns) + list(child_columns)))
    classes = broadcast_if_small(parent_classes(zones, bits))

    parents = (
        z.filter(F.col("end_tsc").isNotNull() & (F.col("end_tsc") >= F.col("start_tsc")))
        .withColumn("klass", duration_class(bits))
        .join(classes, ["capture_id", "depth", "klass"])
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select(
            "capture_id", "thread_id", "klass", "share",
            F.col("depth").alias("p_depth"),
            F.col("zone_id").alias("parent_zone_id"),
            F.col("start_tsc").alias("p_start"),
            F.col("end_tsc").alias("p_end"),
            *[F.col(c).alias(f"parent_{c}") for c in parent_columns],
            F.explode(F.sequence(time_bin("start_tsc", bits), time_bin("end_tsc", bits))).alias("bin"),
        )
        .repartition(*JOIN_KEYS).distinct()
    )
    children = (
        z.filter(F.col("end_tsc").isNotNull() & (F.col("depth") >= 1))
        .withColumn("p_depth", F.col("depth") - 1)
        .join(classes.withColumnRenamed("depth", "p_depth"), ["capture_id", "p_depth"])
        .select(
            "capture_id", "thread_id", "p_depth", "klass",
            F.pmod(F.xxhash64("zone_id"), F.col("shares")).cast("int").alias("share"),
            F.col("zone_id").alias("child_zone_id"),
            F.col("start_tsc").alias("c_start"),
            F.col("end_tsc").alias("c_end"),
            *[F.col(c).alias(f"child_{c}") for c in child_columns],
            time_bin("start_tsc", bits).alias("bin"),
        )
        .repartition(*JOIN_KEYS).distinct()
    )
    cond = (F.col("p_start") <= F.col("c_start")) & (F.col("c_start") <= F.col("p_end"))
    if require_end:
        cond = cond & (F.col("c_end") <= F.col("p_end"))
    pairs = parents.join(children, JOIN_KEYS).filter(cond)
    return pairs.select(
        "capture_id", "parent_zone_id", "child_zone_id",
        duration("c_start", "c_end").alias("child_dur"),
        *[f"parent_{c}" for c in parent_columns],
        *[f"child_{c}" for c in child_columns],
    )


def child_totals(pairs: DataFrame) -> DataFrame:
    """Per parent: ``n_children`` and ``child_tsc`` (sum of child durations)."""
    return pairs.groupBy("capture_id", F.col("parent_zone_id").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("n_children"),
        total("child_dur").alias("child_tsc"),
    )


def with_child_totals(z: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct zones with ``n_children`` and ``child_tsc`` (0 without children)."""
    return (z.join(child_totals(pairs), ["capture_id", "zone_id"], "left")
            .withColumn("child_tsc", F.when(F.col("n_children").isNull(), F.lit(0)).otherwise(F.col("child_tsc")))
            .withColumn("n_children", F.coalesce(F.col("n_children"), F.lit(0))))


def zone_children(zones: DataFrame) -> DataFrame:
    """Every (parent, child) pair, plus one row with a NULL child per childless zone."""
    z = distinct_zones(zones, NEST_COLUMNS)
    pairs = containment_pairs(zones)
    return (z.select("capture_id", F.col("zone_id").alias("parent_zone_id"))
            .join(pairs.select("capture_id", "parent_zone_id", "child_zone_id"),
                  ["capture_id", "parent_zone_id"], "left"))


def zone_self_time(zones: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Per zone: duration, number and total duration of direct children, self time.

    ``self_tsc = duration_tsc - child_tsc``, not clamped; NULL for an open zone.
    """
    z = distinct_zones(zones, NEST_COLUMNS + list(extra_columns))
    pairs = containment_pairs(zones)
    return (with_child_totals(z, pairs)
            .withColumn("duration_tsc", duration())
            .withColumn("self_tsc", F.try_subtract("duration_tsc", "child_tsc")))
