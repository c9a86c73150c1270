"""Spelling variants: words one character apart, found through numbered trie nodes.

The words' beginnings form a trie and so do their endings, read backwards.
Both tries have their nodes numbered, so a beginning or an ending of any length
is one integer.  Leaving out a word's character at some position leaves a pair
(node of what comes before, node of what comes after).  Two words that differ in
that one character share the pair; a word that is the other plus one character
shares it with the pair that cuts the shorter word there without leaving
anything out.  Grouping by such pairs finds exactly the neighbours at distance
one, and a group is no larger than the alphabet plus one.

To number a trie the words are sorted over the cluster.  Inside a partition a
word starts new nodes where it departs from the word before; nodes that reach
over a partition's end are known from the partitions' first words alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.llm.common import python_ready, staged
from zonekit.session import checkpoint_root

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 5
LEAST_COUNT = 3
RATIO = 2  # a form is at least so many times as frequent as its variant
HELD_WORDS = 200_000  # distinct words a task holds before it passes their counts on
PART_BITS = 40  # numbers of nodes and words: the partition above, a running number below


def lower_ascii(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode("utf-8", "replace").lower().decode("utf-8")


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in all texts, A-Z in lower case."""
    python_ready(docs.sparkSession)

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for content in batch.column("text"):
                total.update(LETTERS.findall(lower_ascii(content.as_py() or "")))
                if len(total) > HELD_WORDS:
                    yield batch_of(total)
                    total = Counter()
        yield batch_of(total)

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _shared(a: str, b: str) -> int:
    """Length of the beginning that two words share."""
    if a == b[:len(a)]:
        return len(a)
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


class _Nodes:
    """Numbers the trie nodes of a partition's words, which must come in order.

    ``firsts`` has every partition's first word.  A node that some of those words
    pass through is named after the first of them, by its partition and the
    node's depth; other nodes lie inside one partition and get running numbers.
    """

    def __init__(self, part: int, firsts: dict[int, str]) -> None:
        parts = sorted(firsts)
        here = parts.index(part)
        self.part, self.word = part, firsts[part]
        self.following = parts[here + 1] if here + 1 < len(parts) else part
        self.next_word = firsts[self.following] if self.following != part else ""
        self.nodes = self._named(part, 0, len(self.word) + 1)
        self.fresh, depth = len(self.nodes), len(self.word)
        for earlier, later in zip(reversed(parts[:here]), reversed(parts[1:here + 1])):
            depth = min(depth, _shared(firsts[earlier], firsts[later]))
            self.nodes[:depth + 1] = self._named(earlier, 0, depth + 1)

    @staticmethod
    def _named(part: int, start: int, end: int) -> list[int]:
        return list(range(part << PART_BITS | start, part << PART_BITS | end))

    def of(self, word: str) -> list[int]:
        """The nodes of the word's beginnings, from none of it to all."""
        known = _shared(self.word, word)
        ahead = max(_shared(word, self.next_word), known)
        end = self.fresh + len(word) - ahead
        self.nodes = [*self.nodes[:known + 1], *self._named(self.following, known + 1, ahead + 1),
                      *self._named(self.part, self.fresh, end)]
        self.word, self.fresh = word, end
        return self.nodes


def trie_nodes(words: DataFrame) -> DataFrame:
    """Add to distinct ``word`` rows ``nodes``, the trie node of every beginning, and ``place``.

    ``nodes[i]`` stands for the first ``i`` characters: equal beginnings, and only
    those, have equal numbers.  ``place`` numbers the words in code-point order.
    """
    checkpoint_root(words.sparkSession)
    ordered = (words.repartitionByRange("word").sortWithinPartitions("word")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    firsts = {r.part: r.word for r in ordered.groupBy("part").agg(F.min("word").alias("word")).collect()}

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, place = None, 0
        for batch in batches:
            if trie is None and len(batch):
                part = int(batch["part"].iloc[0])
                trie, place = _Nodes(part, firsts), part << PART_BITS
            yield batch.drop(columns="part").assign(nodes=[trie.of(w) for w in batch["word"]],
                                                    place=range(place, place + len(batch)))
            place += len(batch)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    return ordered.mapInPandas(number, f"{kept}, nodes array<long>, place long")


def _pairs(words: DataFrame) -> DataFrame:
    """``before, after, cut, first, place, n`` for every position of every word.

    With ``cut`` one character is left out between the two nodes, else none.
    ``first`` is false where leaving out the character before gives the same word.
    """
    length = F.size("starts") - 1
    letters = F.split("word", "")
    left_out = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(
        F.get("starts", i).alias("before"), F.get("ends", length - 1 - i).alias("after"), F.lit(True).alias("cut"),
        ((i == 0) | (F.get("letters", i) != F.get("letters", i - 1))).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.get("starts", i).alias("before"), F.get("ends", length - i).alias("after"), F.lit(False).alias("cut"),
        F.lit(True).alias("first")))
    return words.withColumn("letters", letters).select("place", "n", F.inline(F.concat(left_out, whole)))


def _near(a: Column, b: Column) -> Column:
    """Whether two members of a pair's group are neighbours that no other group shows."""
    replaced = a["cut"] & b["cut"]
    inserted = (a["cut"] != b["cut"]) & a["first"] & b["first"]
    return (a["place"] != b["place"]) & (replaced | inserted)


def near_words(words: DataFrame) -> DataFrame:
    """``place, word, n, n_near, best``: each word's number of near words and the most frequent one.

    ``words`` has distinct ``word`` and ``n``.  Near means one character inserted,
    deleted or replaced.  ``best`` holds the near word's ``n`` and ``place``, ties
    going to the first in code-point order; it is null without near words.
    """
    starts = trie_nodes(words).withColumnRenamed("nodes", "starts")
    ends = trie_nodes(words.select(F.reverse("word").alias("word"))).select(
        F.reverse("word").alias("word"), F.col("nodes").alias("ends"))
    numbered = staged(starts.join(ends, "word"), "word-nodes")
    # A group holds the words that one character makes of a pair, and the pair itself as a word.
    groups = _pairs(numbered).groupBy("before", "after").agg(
        F.collect_list(F.struct("place", "n", "cut", "first")).alias("group")).filter(F.size("group") > 1)
    ranked = F.transform("group", lambda a: F.struct(
        a["place"].alias("place"),
        F.transform(F.filter("group", lambda b: _near(a, b)),
                    lambda b: F.struct(b["n"].alias("n"), (-b["place"]).alias("back"))).alias("near")))
    found = (groups.select(F.inline(ranked)).groupBy("place")
             .agg(F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best")))
    best = F.when(F.col("best").isNotNull(), F.struct(F.col("best.n").alias("n"), (-F.col("best.back")).alias("place")))
    return numbered.select("place", "word", "n").join(found, "place", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``place, root`` from ``(place, form)``: the last word that forms lead to.

    Every pass doubles the steps taken.  Forms are ever more frequent words, so
    chains end, after few steps.
    """
    at = staged(forms.select("place", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = at.select(F.col("place").alias("root"), F.col("root").alias("beyond"))
        moved = staged(at.join(ahead, "root", "left").select("place", F.coalesce("beyond", "root").alias("root"),
                                                             F.col("beyond").isNotNull().alias("moved")), "word-roots")
        at = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return at


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: the frequent spelling that each word seems to stand for.

    Words are runs of Latin letters with at least ``least_length`` characters and
    ``least_count`` occurrences (``n``) in all texts.  ``form`` is the near word
    with the largest ``n``, the first in code-point order if several have it,
    provided it is ``ratio`` (at least 2) times as frequent; else null.  ``root`` follows forms
    to their end and is the word itself without a form.

    Null texts hold no words; repeated rows count each time; an empty table gives
    an empty result.  Words may be of any length.
    """
    words = staged(word_counts(docs, text).filter((F.length("word") >= least_length) & (F.col("n") >= least_count)), "word-counts")
    near = staged(near_words(words), "near-words")
    formed = near.filter(F.col("best.n") >= F.col("n") * ratio).select("place", F.col("best.place").alias("form"), F.col("best.n").alias("form_n"))
    roots = _roots(formed)
    names = near.select("place", "word")
    linked = (formed.join(roots, "place")
              .join(names.select(F.col("place").alias("form"), F.col("word").alias("form_word")), "form")
              .join(names.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root"))
    return near.join(linked, "place", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
