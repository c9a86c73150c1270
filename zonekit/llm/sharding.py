"""Balanced shards by sampled splitters.

Records are ordered by a key (here a hash of the text, so copies lie side by
side) and cut into many ranges at quantiles of a size-weighted key sample.  A
key too heavy for one range is subdivided by record id.  Each range then knows
its exact size, which places every record on one global byte axis; shards are
equal stretches of that axis, so their sizes differ by little more than one
record, whatever the skew.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonekit.llm.common import staged, table

LEAST_RANGES = 256
RANGE_ROWS = 1_000_000  # about, beyond that many ranges; one task sorts a range
SAMPLE_ROWS = 16384  # at least, and 64 for each range


def _splitters(rows: DataFrame, total: int, ranges: int, sample_rows: int) -> list[tuple[int, int]]:
    """At most ``ranges - 1`` boundaries ``(key, id hash)``, from a sample of about ``sample_rows`` records.

    A record enters the sample with probability proportional to its size.  A
    boundary with id hash ``min`` starts a new key; one inside a key subdivides it.
    """
    step = max(total // sample_rows, 1)
    # A stable draw: one in ``step`` bytes, whichever record holds that byte.
    draws = F.floor((F.pmod(F.xxhash64("key", "tie", F.lit(1)), F.lit(step)) + F.col("size")) / step)
    picked = rows.select("key", "tie", draws.alias("w")).filter("w > 0")
    sample = sorted((r.key, r.tie, r.w) for r in picked.collect())
    weight = sum(w for _, _, w in sample)
    keys: dict[int, int] = {}
    for key, _, w in sample:
        keys[key] = keys.get(key, 0) + w
    smallest, limit, cuts, filled, last = -(2 ** 63), weight / ranges, [], 0.0, None
    for key, tie, w in sample:
        new_key, heavy = key != last, keys[key] > limit
        if (new_key or heavy) and filled >= limit or new_key and heavy and filled:
            cuts.append((key, smallest if new_key else tie))
            filled = 0.0
        filled += w
        last = key
    return cuts


def _range_of(cuts: list[tuple[int, int]]) -> Column:
    """The number of splitters at or below the record's ``(key, tie)``, found in two steps."""
    if not cuts:
        return F.lit(0)

    def bounds(part: list[tuple[int, int]]) -> Column:
        return F.array(*(F.struct(F.lit(k).cast("long").alias("key"), F.lit(t).cast("long").alias("tie")) for k, t in part))

    def passed(splitters: Column) -> Column:
        return F.size(F.filter(splitters, lambda b: b <= F.struct("key", "tie")))

    width = isqrt(len(cuts)) + 1
    blocks = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    block = passed(bounds([b[0] for b in blocks])) - 1
    inside = F.get(F.array(*map(bounds, blocks)), block)
    return F.when(block < 0, 0).otherwise(block * width + passed(inside))


def balanced_shards(records: DataFrame, shards: int, id_column: str, key: Column, size: Column,
                    carry: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """``(<id>, size, *carry, shard, slot)`` for every record, shards being nearly equal in total size.

    ``key`` (``bigint``) orders the records; those with equal keys stay in one
    shard while they weigh under a hundredth of a shard, heavier groups are
    split.  ``slot`` numbers a shard's records from 0.  ``size`` must be positive.
    The number of ``ranges`` grows with the records unless it is given.
    """
    carry = carry or []
    rows = staged(records.select(F.col(id_column).alias("id"), key.alias("key"), size.cast("long").alias("size"),
                                 F.xxhash64(id_column).alias("tie"), *carry), "shard-keys")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranges = ranges or max(LEAST_RANGES, count // RANGE_ROWS)
    cuts = _splitters(rows, total, ranges, max(SAMPLE_ROWS, 64 * ranges))
    ranged = rows.withColumn("range", _range_of(cuts))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).collect()
    offsets, at = [], 0
    for r in sorted(sizes):
        offsets.append((r["range"], at))
        at += r.bytes
    spark = records.sparkSession
    begins = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], "range int, begin long"))

    order = Window.partitionBy("range").orderBy("key", "tie", "id")
    group = Window.partitionBy("range", "key")
    placed = (ranged.join(begins, "range")
              .withColumn("start", F.col("begin") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("start", F.coalesce("start", "begin")))
    weight = F.sum("size").over(group)
    middle = F.when(weight * 100 * shards <= total, F.min("start").over(group) + weight / 2).otherwise(
        F.col("start") + F.col("size") / 2)
    placed = placed.withColumn("shard", F.least(F.floor(middle / max(total, 1) * shards), F.lit(shards - 1)).cast("int"))
    # Ranges lie in key order, so a shard's records are numbered range by range.
    counts = placed.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("shard", "range", (F.sum("n").over(Window.partitionBy("shard").orderBy("range")) - F.col("n")).alias("first"))
    within = F.row_number().over(Window.partitionBy("range", "shard").orderBy("key", "tie", "id")) - 1
    numbered = placed.withColumn("within", within).join(F.broadcast(first), ["shard", "range"])
    return numbered.select(F.col("id").alias(id_column), "size", *carry, "shard",
                           (F.col("first") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place in it; shards hold nearly equal numbers of bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        (F.octet_length(text) + 1).cast("long").alias("bytes"))
    placed = balanced_shards(docs, shards, "doc_id", F.col("text_key"), F.col("bytes"), carry=["text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
