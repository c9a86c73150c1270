"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words: its weight's share of the corpus,
but at most ``most_repeats`` times what the source holds, the excess going to
the others by weight.  The mix is made of blocks of equally many words.  Output
shards fill in turn: after each one the blocks so far are apportioned to the
sources by the highest quotients ``target / (2 * blocks + 1)``, so that every
shard has a whole number of blocks of each source and no rounding adds up.

Blocks are stretches of the source's documents in a seeded random order, read
round and round.  The first blocks of that order are a random selection, and
the same seed gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonekit.llm.common import staged, table
from zonekit.operators.sizing import broadcast_if_small

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SHARDS = 8
BLOCK_WORDS = 1024
LEAST_BLOCKS = 200  # blocks in the smallest source; smaller blocks follow targets more closely
BUCKET_ROWS = 2_000


def word_count(text: Column) -> Column:
    """The number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources take the ``weights`` in turn, by code point, null last.  Targets
    are ``min(limit, level * weight)`` with the one level that makes them add up
    to the whole size: the largest one found when the sources that reach their
    limit first are set aside one by one.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - spent) / open_weight
    return (sizes.withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod("place", F.lit(len(weights))) + 1))
            .withColumn("limit", F.col("source_size") * most_repeats)
            .withColumn("level", level)
            .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "place", "target"))


def shard_quotas(targets: DataFrame, blocks: int, shards: int = SHARDS) -> DataFrame:
    """``place, shard, upto``: blocks of each source in the first ``shard + 1`` shards together.

    ``targets`` has ``place`` and ``target``.  Only seats that the quotients can
    decide are compared, about two a source: a source's seats differ from its
    exact share by no more than half the number of sources times that share, and
    one half.
    """
    live = targets.filter("target > 0").select("place", "target")
    everything = Window.partitionBy()
    share = F.col("target") / F.sum("target").over(everything)
    slack = F.count(F.lit(1)).over(everything) / 2
    seats = F.floor(F.lit(blocks) * (F.col("shard") + 1) / shards + 0.5)
    bounds = (live.withColumn("share", share).withColumn("slack", slack)
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .withColumn("seats", seats)
              .withColumn("sure", F.greatest(F.floor(F.col("share") * (F.col("seats") - F.col("slack")) - 1), F.lit(0)))
              .withColumn("most", F.floor(F.col("share") * (F.col("seats") + F.col("slack")) + 2))
              .withColumn("left", F.col("seats") - F.sum("sure").over(Window.partitionBy("shard"))))
    asked = bounds.withColumn("seat", F.explode(F.sequence("sure", "most")))
    highest = Window.partitionBy("shard").orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), "place")
    won = asked.withColumn("won", (F.row_number().over(highest) <= F.col("left")).cast("long"))
    return won.groupBy("place", "shard").agg((F.first("sure") + F.sum("won")).alias("upto"))


def mixed_documents(docs: DataFrame, size: Column, id_column: str = "doc_id", source: str = "source",
                    weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS, shards: int = SHARDS,
                    seed: int = 1) -> DataFrame:
    """One row per document row: what the mix takes of it.

    Columns: ``<id>``, ``size``, ``source_size``, ``target`` (words wanted of
    its source), ``taken`` (words the mix holds of it, repeats counted), and for
    :func:`mixed_pieces` ``begin``, its first word in the source's random order,
    and ``upto``, the words of its source in the shards up to each.

    ``size`` counts a document's words and must not be null.  A null source is a
    source like any other.  Documents without words are listed and take
    nothing; an empty table gives an empty result.  A source at its limit takes
    the whole blocks that fit.
    """
    rows = staged(docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), size.cast("long").alias("size")),
                  "mix-sizes")
    sizes = staged(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")), "mix-sources")
    known = sizes.agg(F.sum("source_size").alias("total"), F.min(F.when(F.col("source_size") > 0, F.col("source_size"))).alias("least"),
                      F.max("n").alias("most_rows")).first()
    block = max(1, min(BLOCK_WORDS, (known.least or 0) // LEAST_BLOCKS))
    targets = source_targets(sizes.drop("n"), weights, most_repeats)
    quotas = shard_quotas(targets, round((known.total or 0) / block), shards)
    fits = F.floor(F.col("source_size") * most_repeats / block)
    words = (F.least(F.col("upto"), fits) * block).cast("long")
    shares = (targets.join(quotas, "place", "left").groupBy("place", "source", "source_size", "target")
              .agg(F.array_sort(F.collect_list(words)).alias("upto")))

    buckets = (known.most_rows or 0) // BUCKET_ROWS + 1
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
              .withColumn("first", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .join(shares.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "first", "source_size", "target", "upto"))
    order = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size")
    inside = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (dealt.withColumn("inside", inside)
              .join(broadcast_if_small(starts), F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
              .withColumn("begin", F.col("first") + F.col("inside")))
    total = F.when(F.size("upto") > 0, F.element_at("upto", -1)).otherwise(F.lit(0))
    rounds = F.expr("coalesce(_total div nullif(source_size, 0), 0)")
    rest = F.col("_total") - F.col("_rounds") * F.col("source_size")
    taken = F.col("_rounds") * F.col("size") + F.least(F.greatest(rest - F.col("begin"), F.lit(0)), F.col("size"))
    return (placed.withColumn("_total", total).withColumn("_rounds", rounds)
            .select(F.col("id").alias(id_column), "size", "source_size", "target", taken.alias("taken"), "begin", "upto"))


def mixed_pieces(mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``<id>, shard, first_word, n_words``: the stretches of documents that make up each shard.

    ``mixed`` is the result of :func:`mixed_documents`.  Words are counted from
    0; a document that the mix repeats has a stretch for every time.
    """
    ends = mixed.select("*", F.posexplode("upto").alias("shard", "end")).withColumn(
        "from", F.coalesce(F.when(F.col("shard") > 0, F.try_element_at("upto", F.col("shard"))), F.lit(0)))
    # The rounds through the source's documents in which the shard is being filled.
    rounds = F.sequence(F.expr("from div source_size"), F.expr("(end - 1) div source_size"))
    at = F.col("begin") + F.col("round") * F.col("source_size")
    first = F.greatest(F.col("from") - at, F.lit(0))
    last = F.least(F.col("end") - at, F.col("size"))
    return (ends.filter("end > from and size > 0").withColumn("round", F.explode(rounds))
            .select(id_column, "shard", first.alias("first_word"), (last - first).alias("n_words"))
            .filter("n_words > 0"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = table(spark, folder, "documents")
    return mixed_documents(docs, word_count(F.col("text"))).select("doc_id", "size", "source_size", "target", "taken")
