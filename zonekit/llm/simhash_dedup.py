"""Near-duplicate documents by SimHash, searched with multi-index hashing.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it set.  Fingerprints within a few bits of each other are
linked; documents connected by links form one group.

The search cuts fingerprints into segments.  By the pigeonhole principle two
fingerprints within ``max_bits`` differ little in at least one segment, so each
fingerprint looks up a small Hamming ball around each of its segments in a
table of segment values; the matches found are checked on all 64 bits.  Equal
fingerprints are merged first, so large groups of copies cost one row.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm.common import python_ready, staged, table
from zonekit.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
MOST_SEGMENTS = 3  # narrower segments are shared by too many near copies


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text; zero when it has no words.

    Words are lower-cased (A-Z only) runs of anything but ASCII white space; a
    text with fewer than ``words`` words is one shingle.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: 1 - words].tolist()
        hash64 = xxhash.xxh64_intdigest
        hashes = [hash64(joined[a:b], 42) for a, b in zip(starts, ends[words - 1:].tolist())]
    octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(octets), 65536):  # bounds memory for very long texts
        ones += np.unpackbits(octets[at:at + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(octets)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS,
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` with its SimHash as a ``bigint`` column ``name`` (null text counts as empty)."""
    python_ready(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text)))


def _segments(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """``(shift, width, radius)`` per segment, so that any pair within ``max_bits`` is found.

    With ``max_bits = radius * segments + rest``, a pair is within ``radius`` in
    one of the first ``rest + 1`` segments or within ``radius - 1`` in another.
    """
    radius, rest = divmod(max_bits, segments)
    cuts = [64 * i // segments for i in range(segments + 1)]
    found = [(a, b - a, radius if i <= rest else radius - 1)
             for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return [s for s in found if s[2] >= 0]


def best_segments(rows: int, max_bits: int = MAX_BITS) -> int:
    """How many segments cost ``rows`` evenly spread fingerprints the fewest lookups and candidates.

    Any number gives the same pairs: fewer segments take more lookups each, but
    are wider, so that their buckets stay small when there are many rows.
    """
    def cost(segments: int) -> float:
        return sum(comb(width, r) * (1 + rows / 2 ** width)
                   for _, width, radius in _segments(max_bits, segments) for r in range(radius + 1))

    return min(range(2, MOST_SEGMENTS + 1), key=cost)


def _flipped(segment: int, value: Column):
    return lambda mask: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(mask).alias("value"))


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS,
                      segments: int = MOST_SEGMENTS) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct ``fp bigint`` values.  More segments mean fewer
    lookups but larger buckets; :func:`best_segments` weighs them.
    """
    tables, probes = [], []
    for i, (shift, width, radius) in enumerate(_segments(max_bits, segments)):
        value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
        ball = [sum(1 << b for b in bits) for r in range(radius + 1)
                for bits in combinations(range(width), r)]
        tables.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        probes.append(F.transform(F.array(*map(F.lit, ball)).cast("array<bigint>"), _flipped(i, value)))
    stored = prints.select(F.col("fp").alias("b"), F.inline(F.array(*tables)))
    asked = prints.select(F.col("fp").alias("a"), F.inline(F.concat(*probes)))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    joined = asked.hint("merge").join(stored, ["segment", "value"])
    return joined.filter(near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(<id>, fp, component_id)`` per document row; ``component_id`` is the smallest linked id.

    Texts without words share fingerprint zero and link like any other.  Rows
    repeated under one id stay repeated; a null id never names a group, unless
    the group has no other.
    """
    prints = staged(with_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")),
                                     words=words, name="fp").select("id", "fp"), "fingerprints")
    groups = prints.groupBy("fp").agg(F.min("id").alias("first"))
    links = near_fingerprints(groups.select("fp"), max_bits, best_segments(prints.count(), max_bits))
    parts = connected_components(links).withColumnRenamed("node", "fp")
    roots = parts.select("component").distinct().select(F.col("component").alias("fp"), "component")
    linked = groups.join(parts.union(roots), "fp")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    merged = linked.join(lowest, "component").select("fp", "lowest")
    named = groups.join(merged, "fp", "left").select("fp", F.coalesce("lowest", "first").alias("component_id"))
    return prints.join(named, "fp").select(F.col("id").alias(id_column), "fp", "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                            words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of the smallest id of each near-duplicate group.

    Columns do not change.  Rows without an id cannot be named and stay.
    """
    groups = near_duplicate_groups(docs, id_column, text, words, max_bits)
    extra = groups.filter(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("_out_id"))
    return docs.join(extra, docs[id_column] == extra["_out_id"], "left_anti")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")
