"""Repeated passages across documents, through hashes of sampled suffixes.

Of all suffixes of all texts only those that start at a minimiser are kept: a
position whose next ``min_words / 2`` words hash lowest within some stretch of
``min_words``.  The choice depends on the words alone, so two copies of a
passage of ``min_words`` keep the same suffixes.  They are grouped by the hash
of their first words; those that start like none in another document are
dropped, which leaves a small part of the corpus.  Around the rest, every
stretch of ``min_words`` whose hash also occurs in another document counts as
repeated, and stretches that follow each other are joined.

Suffix beginnings and stretches are compared by 64-bit hashes, aggregated
before they are shuffled, so a passage in a third of all documents is no
burden to any one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonekit.llm.common import python_ready, staged, table

MIN_WORDS = 50

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _word_hashes(text: str | None) -> np.ndarray:
    """A hash per word; words are runs without ASCII white space, A-Z lower-cased."""
    hash64 = xxhash.xxh64_intdigest
    return np.array([hash64(w) for w in (text or "").encode("utf-8", "replace").lower().split()], np.uint64)


def _stretch_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            total = (total ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every window of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def minimisers(words: np.ndarray, min_words: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the suffixes to keep: at least one in any ``min_words`` words."""
    starts, width = _stretch_hashes(words, anchor_words), min_words - anchor_words + 1
    if len(starts) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest = _sliding(starts, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    kept = np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == starts)
    return kept, starts[kept]


def _repeated(hashes: DataFrame) -> DataFrame:
    """``(hash, first)`` of hashes that occur in at least two documents."""
    seen = hashes.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return seen.filter("first < last").select("hash", "first")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that a document with a smaller id has too.

    Columns: ``<id>``, ``first_id`` (the smallest id with these words),
    ``start_word`` (from 0) and ``n_words``.  Every such repeat is covered, by
    one row or by several that overlap or touch.  Rows sharing an id count as
    one document; rows with a null id are left out.
    """
    python_ready(docs.sparkSession)
    anchor_words = (min_words + 1) // 2
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")

    def keep_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(minimisers(_word_hashes(t.as_py()), min_words, anchor_words)[1])
                     for t in batch.column("text")]
            ids = np.repeat(batch.column("id").to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["id", "hash"])

    suffixes = staged(named.mapInArrow(keep_suffixes, "id long, hash long"), "suffixes")
    shared = suffixes.join(_repeated(suffixes), "hash").groupBy("id").agg(F.collect_set("hash").alias("shared"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = _word_hashes(batch.column("text")[i].as_py())
                at, hashes = minimisers(words, min_words, anchor_words)
                known = batch.column("shared")[i].values.to_numpy().view(np.uint64)
                at = at[np.isin(hashes, known)]
                stretches = _stretch_hashes(words, min_words)
                # Stretches that hold a shared suffix's first words whole.
                edges = np.zeros(len(stretches) + 1, np.int64)
                np.add.at(edges, np.maximum(at - (min_words - anchor_words), 0), 1)
                np.add.at(edges, np.minimum(at + 1, len(stretches)), -1)
                starts = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), batch.column("id")[i].as_py(), np.int64)),
                     pa.array(starts.astype(np.int32)), pa.array(stretches[starts].view(np.int64))],
                    ["id", "start", "hash"])

    stretches = staged(named.join(shared, "id").mapInArrow(extend, "id long, start int, hash long"), "stretches")
    again = stretches.join(_repeated(stretches), "hash").filter("id <> first").select("id", "first", "start").distinct()
    place = F.row_number().over(Window.partitionBy("id", "first").orderBy("start"))
    runs = again.withColumn("run", F.col("start") - place).groupBy("id", "first", "run").agg(
        F.min("start").alias("start_word"), (F.count(F.lit(1)) + min_words - 1).alias("n_words"))
    return runs.select(F.col("id").alias(id_column), F.col("first").alias("first_id"), "start_word", "n_words")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``(start, count)`` spans and the white space after them."""
    data = text.encode("utf-8", "replace")
    begins = [m.start() for m in WORD.finditer(data)] + [len(data)]
    kept, at = [], 0
    for start, count in sorted(spans):
        kept.append(data[at:max(begins[start], at)])
        at = max(at, begins[min(start + count, len(begins) - 1)])
    return b"".join([*kept, data[at:]]).decode("utf-8")


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each repeated passage left only in the document with the smallest id.

    Texts without repeats stay as they are, byte for byte; documents of which
    nothing is left are dropped.  Columns and other values do not change.
    """
    found = staged(repeated_passages(docs, id_column, text, min_words), "passages")
    spans = found.groupBy(F.col(id_column).alias("_cut_id")).agg(
        F.collect_list(F.struct("start_word", "n_words")).alias("_cut_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else cut_words(t, [(x["start_word"], x["n_words"]) for x in s])
                          for t, s in zip(texts, spans)], dtype=object)

    joined = docs.join(spans, docs[id_column] == F.col("_cut_id"), "left")
    changed = joined.withColumn(text, cut(F.col(text), F.col("_cut_spans")))
    left = F.col("_cut_spans").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")
    return changed.filter(left).select(*docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from one another."""
    found = repeated_passages(table(spark, folder, "documents"))
    return found.withColumnRenamed("first_id", "first_doc_id")
