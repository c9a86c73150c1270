"""Order-dependent steps per key without putting a whole key in one task.

A window partitioned by capture sorts the capture in one task, and one capture
may hold a large share of all rows.  These helpers cut each key's order range
into buckets, work inside ``(key, bucket)`` windows and stitch the buckets
together through small per-bucket summary tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonekit.operators.sizing import broadcast_if_small
from zonekit.session import checkpoint_root


def with_buckets(df: DataFrame, keys: Sequence[str], order_col: str,
                 buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: a monotone bucket of ``order_col`` within each key.

    Buckets are the partitions of a range partitioning by key and order, whose
    bounds come from a sample: they hold similar numbers of rows whatever the
    values, and rows with equal values share one.  The result is checkpointed,
    which fixes the bounds for every later use.
    """
    checkpoint_root(df.sparkSession)
    by = [*keys, order_col]
    ranged = df.repartitionByRange(*by) if buckets is None else df.repartitionByRange(buckets, *by)
    return ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint()


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              wanted: DataFrame, buckets: int | None = None) -> DataFrame:
    """Rows of ``df`` at given zero-based positions in ``order`` within each key.

    ``wanted`` has the key columns and ``pos``.  The first order column is
    bucketed; rows with equal first order values share a bucket, so ties are
    ordered by the remaining columns inside one window.  Only the buckets that
    hold a wanted position are sorted.
    """
    keys = list(keys)
    b = with_buckets(df, keys, order[0], buckets)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    hits = (counts.join(wanted, keys)
            .filter((F.col("pos") >= F.col("_before")) & (F.col("pos") < F.col("_before") + F.col("_n")))
            .select(*keys, "_bucket", "_before", "pos"))
    hits = broadcast_if_small(hits)
    chosen = b.join(hits.select(*keys, "_bucket", "_before").distinct(), keys + ["_bucket"])
    wb = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    chosen = chosen.withColumn("pos", F.row_number().over(wb) - 1 + F.col("_before"))
    return chosen.join(hits.select(*keys, "pos"), keys + ["pos"]).drop("_bucket", "_before")


def with_next(df: DataFrame, keys: Sequence[str], order: str | Sequence[str],
              carry: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each carried column: its value on the next row in order.

    ``order`` is one column or a list; rows are bucketed on the first one, and
    the full list must order the rows of a key without ties.  The last row of a
    key gets NULLs.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    b = with_buckets(df, keys, order[0], buckets)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_inner", F.lead(F.lit(1)).over(w).isNotNull())
    for c in carry:
        b = b.withColumn(f"next_{c}", F.lead(c).over(w))
    firsts = b.groupBy(*keys, "_bucket").agg(
        F.min_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order)).alias("_first"))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    firsts = firsts.withColumn("_next_first", F.lead("_first").over(wk)).drop("_first")
    b = b.join(broadcast_if_small(firsts), keys + ["_bucket"])
    for c in carry:
        b = b.withColumn(f"next_{c}", F.when(F.col("_inner"), F.col(f"next_{c}"))
                         .otherwise(F.col(f"_next_first.{c}")))
    return b.drop("_bucket", "_next_first", "_inner")


def with_prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   name: str = "prior_max", buckets: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over the rows before this one in order.

    NULL for the first row of a key.  Buckets on the first order column; the
    bucket maxima are combined through a small prefix table.
    """
    keys = list(keys)
    order = list(order)
    b = with_buckets(df, keys, order[0], buckets)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_inside", F.max(value).over(w))
    tops = b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_top"))
    wk = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_before", F.max("_top").over(wk)).drop("_top")
    b = b.join(broadcast_if_small(tops), keys + ["_bucket"])
    return b.withColumn(name, F.greatest(F.col("_inside"), F.col("_before"))).drop(
        "_bucket", "_inside", "_before")


def with_running_total(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       name: str = "total", buckets: int | None = None) -> DataFrame:
    """Add ``name``, the sum of ``value`` up to this row, and ``next_<order>``, where the next row lies.

    ``order`` has no ties within a key; ``next_<order>`` is NULL on the last row.
    """
    keys = list(keys)
    b = with_buckets(df, keys, order, buckets)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    b = (b.withColumn("_inside", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_next", F.lead(order).over(w)))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    edges = b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum"), F.min(order).alias("_first"))
    edges = edges.select(
        *keys, "_bucket", F.lead("_first").over(wk).alias("_after"),
        F.coalesce(F.sum("_sum").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return (b.join(broadcast_if_small(edges), keys + ["_bucket"])
            .withColumn(name, F.col("_inside") + F.col("_before"))
            .withColumn(f"next_{order}", F.coalesce("_next", "_after"))
            .drop("_bucket", "_inside", "_next", "_after", "_before"))


def with_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    name: str = "row_no", buckets: int | None = None) -> DataFrame:
    """Add ``name``: 1-based row number in ``order`` within each key."""
    keys = list(keys)
    order = list(order)
    b = with_buckets(df, keys, order[0], buckets)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wk = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(wk), F.lit(0))).drop("_n")
    b = b.join(broadcast_if_small(counts), keys + ["_bucket"])
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return b.withColumn(name, F.row_number().over(w) + F.col("_before")).drop("_bucket", "_before")


def with_sorted_rank(df: DataFrame, keys: Sequence[str], order: Sequence, name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position in ``order`` within each key, for any sort key.

    The rows are sorted once across the cluster by ``keys`` then ``order``
    (range partitioning, so a large key spans many tasks) and checkpointed so
    the partition boundaries stay fixed.  Each row's position is the count of
    the key's rows in earlier partitions, taken from a small per-partition
    table, plus its offset inside its own partition.
    """
    keys = list(keys)
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*[F.col(k) for k in keys], *order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_seq", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    spans = ordered.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_seq").alias("_first"))
    wk = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(wk), F.lit(0))).drop("_n")
    out = ordered.join(broadcast_if_small(spans), keys + ["_part"])
    return (out.withColumn(name, F.col("_before") + (F.col("_seq") - F.col("_first")) + 1)
            .drop("_part", "_seq", "_first", "_before"))
