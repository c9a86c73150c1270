"""Exact duplicates: group by a 128-bit content hash, then compare bytes.

Texts are equal when they are identical after deleting ASCII white space.  Only
texts whose hash occurs more than once are compared: they are grouped by hash
and bytes, copies collapsing in every map task before anything is shuffled,
however many there are.  Texts whose hashes collide differ in their bytes and
become groups of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm.common import staged, table
from zonekit.operators.sizing import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return reduce(lambda left, space: F.replace(left, F.lit(space), F.lit("")), WHITE_SPACE,
                  F.coalesce(text, F.lit("")))


def md5_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _best() -> Column:
    """The row that stays: the most code points, then the smallest id (reversed by ``bitwise_not``, without overflow)."""
    return F.max(F.struct("_points", F.bitwise_not("id").alias("rid"))).alias("_best")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                     content_hash=md5_128) -> DataFrame:
    """One row per document row: which row of its group stays, and the group's size.

    Columns: ``<id>``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    The text with the most code points stays, ties going to the smallest id (a
    null id only if nothing else ties).  Null and empty texts are equal.
    ``content_hash`` may be any function of a column: weaker hashes give the
    same groups.
    """
    return _decided(docs, id_column, text, content_hash).drop("points").withColumnRenamed("id", id_column)


def _decided(docs: DataFrame, id_column: str, text: str, content_hash) -> DataFrame:
    norm = normalised(F.col(text))
    hashed = {"id": F.col(id_column), "_h": content_hash(norm), "_points": F.coalesce(F.length(text), F.lit(0))}
    light = staged(docs.select(*(c.alias(n) for n, c in hashed.items()), F.unhex(F.sha2(norm, 256)).alias("_sha")), "text-hashes")
    repeated = light.groupBy("_h").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_h")
    texts = docs.select(*(c.alias(n) for n, c in hashed.items()), norm.alias("bytes"))
    compared = staged(texts.join(broadcast_if_small(repeated), "_h", "left_semi").groupBy("_h", "bytes")
                      .agg(F.count(F.lit(1)).alias("_size"), _best()), "compared-texts")
    kinds = compared.groupBy("_h").agg(F.count(F.lit(1)).alias("kinds"), F.first("_size").alias("_size"), F.first("_best").alias("_best"))
    # Rows whose hash stands for one text find their group by it; the others need their bytes again.
    found = light.join(kinds.filter("kinds = 1"), "_h", "left")
    collided = kinds.filter("kinds > 1").select("_h")
    if not collided.isEmpty():
        clash = broadcast_if_small(collided)
        again = texts.withColumn("_sha", F.unhex(F.sha2("bytes", 256))).join(clash, "_h", "left_semi")
        found = found.join(clash, "_h", "left_anti").drop("kinds").unionByName(again.join(compared, ["_h", "bytes"]).drop("bytes"))
    alone = F.col("_size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.bitwise_not(F.col("_best.rid")))
    kept = alone | F.col("id").eqNullSafe(keep) & (F.col("_points") == F.col("_best._points"))
    return found.select("id", keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"), kept.alias("kept"),
                        F.lower(F.hex("_sha")).alias("text_sha256"), F.col("_points").alias("points"))


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, its columns unchanged.

    Which row stays is told by :func:`duplicate_groups`.  Rows without an id
    cannot be named and stay; a row repeated whole is left once.
    """
    extra = _decided(docs, id_column, text, md5_128).filter("not kept and id is not null").select(
        F.col("id").alias("_out_id"), F.unhex("text_sha256").alias("_out_sha"), F.col("points").alias("_out_points"))
    sha, points = F.unhex(F.sha2(normalised(F.col(text)), 256)), F.coalesce(F.length(text), F.lit(0))
    left = docs.join(extra, (docs[id_column] == extra["_out_id"]) & (sha == extra["_out_sha"])
                     & (points == extra["_out_points"]), "left_anti")
    repeated = docs.filter(F.col(id_column).isNotNull()).groupBy(id_column).count().filter("count > 1")
    if repeated.isEmpty():
        return left
    unnamed = left.filter(F.col(id_column).isNull())
    return left.filter(F.col(id_column).isNotNull()).dropDuplicates([id_column, text]).unionByName(unnamed)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-duplicate group of every document, and which document of it stays."""
    return duplicate_groups(table(spark, folder, "documents"))
