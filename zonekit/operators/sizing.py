"""Size-checked broadcasting.

Small per-capture tables (clock rates, bin widths) are joined to the zones,
which are large and skewed by capture.  Hash-partitioning the zones by capture
would put a whole capture in one task, so these tables are broadcast, but only
after their size has been measured.  Beyond the limit the join is left to
Spark, whose adaptive skew handling splits oversized partitions.

A table to be measured is checkpointed, so that measuring and joining compute it
once.  Nothing is cached: Spark answers later queries from a cached plan even
when new files have landed under the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.session import checkpoint_root

BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
ROWS_PER_TASK = 2 ** 17


def _row_bytes(df: DataFrame) -> int:
    """About the size of a row in memory: 8 bytes a field, 32 more for a text."""
    return 16 + sum(40 if kind == "string" else 8 for _, kind in df.dtypes)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df``, a table of numbers and short keys, when it is at most ``max_bytes``."""
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= max_bytes // _row_bytes(df) else kept


def broadcast_if_bytes_small(df: DataFrame, text_columns: list[str],
                             max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its measured size is at most ``max_bytes``.

    The size is the text bytes of ``text_columns`` plus 32 bytes per row for
    the other fields.  Dictionaries grow with the number of captures, so this
    decides at run time instead of trusting the planner's file-size estimate.
    """
    size = F.lit(0)
    for c in text_columns:
        size = size + F.coalesce(F.octet_length(c), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    total = (row["b"] or 0) + 32 * row["n"]
    return F.broadcast(df) if total <= max_bytes else df


def tasks_for(df: DataFrame) -> int:
    """Over how many tasks to deal the rows of ``df``, so that what one task holds does not grow with the table."""
    return max(1, -(-df.count() // ROWS_PER_TASK))


def shuffle_tasks(df: DataFrame) -> int:
    """:func:`tasks_for`, but no fewer than can run at once."""
    return max(df.sparkSession.sparkContext.defaultParallelism, tasks_for(df))
