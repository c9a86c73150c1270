"""Ranked lexical search: the best documents for each query text, by dense matrix products.

Query texts ("items") are handled in blocks small enough for one task.  A block
has a compact vocabulary, the terms of its items.  One pass over the documents
keeps each document's length and its counts of those terms; a second turns
batches of documents into dense tiles of term impacts and multiplies them with
tiles of the items' term counts.

Scores are whole numbers and must be exact, while the products run in float64,
which holds whole numbers below 2^53 exactly.  Vocabulary tiles are cut where
the largest possible partial sum would reach that bound, and partial sums are
added as 64-bit integers.  Each batch leaves its best documents per item, equal
scores by ascending id, so that ties never depend on where a document was read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonekit.llm.common import python_ready, staged, table

TOP = 10
BLOCK_BYTES = 2 ** 20  # query texts handled at once
TILE_TERMS = 2048
EXACT = 2 ** 53
SCALE = 1_000_000_000
MOST_IMPACT = SCALE // 1000  # of one term in a document, before its weight

# Every byte below 128 that is no digit or letter separates terms; A-Z become a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(TERM_BYTES).split()


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id, n_terms, found, counts`` per document with a term: its length and its counts of known terms."""
    schema = pa.schema([("id", pa.int64()), ("n_terms", pa.int64()), ("found", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                held = terms(text.as_py())
                if held:
                    found = Counter(map(number.get, held))
                    found.pop(None, None)
                    rows.append((doc_id, len(held), list(found.keys()), list(found.values())))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.mapInArrow(count, "id long, n_terms long, found array<int>, counts array<int>")


def _tiles(items: list[Counter], weights: list[int]) -> list[tuple[int, int, np.ndarray]]:
    """``(first term, number of terms, entries)`` tiles of the vocabulary whose products stay below 2^53.

    ``entries`` has a row ``(term - first term, item, count)`` for each term of an
    item.  An item that repeats one term so often that a single product could
    reach the bound has its count spread over several tiles.
    """
    holders: list[list[tuple[int, int]]] = [[] for _ in weights]
    for number, item in enumerate(items):
        for term, n in item.items():
            holders[term].append((number, n))
    tiles, entries, first, bound = [], [], 0, 0
    for term, weight in enumerate(weights):
        most, step = max(n for _, n in holders[term]), max((EXACT - 1) // max(weight * MOST_IMPACT, 1), 1)
        for start in range(0, most, step):
            size = min(most - start, step) * weight * MOST_IMPACT
            if entries and (bound + size >= EXACT or term - first == TILE_TERMS):
                tiles.append((first, term - first + 1, np.array(entries)))
                entries, first, bound = [], term, 0
            entries += [(term - first, item, min(n - start, step)) for item, n in holders[term] if n > start]
            bound += size
    return [*tiles, (first, len(weights) - first, np.array(entries))] if entries else tiles


def _product(tile: tuple[int, int, np.ndarray], shape: tuple[int, int], row: np.ndarray, term: np.ndarray,
             impact: np.ndarray) -> np.ndarray:
    """Documents by items: the part of their scores that the tile's terms give."""
    first, size, entries = tile
    inside = (term >= first) & (term < first + size)
    documents, items = np.zeros((shape[0], size)), np.zeros((size, shape[1]))
    documents[row[inside], term[inside] - first] = impact[inside]
    items[entries[:, 0], entries[:, 1]] = entries[:, 2]
    return (documents @ items).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> Iterator[tuple[int, int, int]]:
    """``(item, id, score)`` of the ``top`` highest positive scores per column, ties by ascending id."""
    if len(ids) > top:
        least = np.partition(scores, len(ids) - top, axis=0)[len(ids) - top]
        rows, columns = np.nonzero((scores >= np.maximum(least, 1)))
    else:
        rows, columns = np.nonzero(scores > 0)
    order = np.lexsort((ids[rows], -scores[rows, columns], columns))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(columns)) - np.searchsorted(columns, columns)
    keep = place < top
    yield from zip(columns[keep].tolist(), ids[rows[keep]].tolist(), scores[rows, columns][keep].tolist())


def _scored(found: DataFrame, items: list[Counter], weights: list[int], n_docs: int, n_terms: int, top: int) -> DataFrame:
    """``item, id, score``: each task's best documents for every item of a block."""
    shared = found.sparkSession.sparkContext.broadcast((_tiles(items, weights), np.array(weights, np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, weight = shared.value
        best: dict[int, list[tuple[int, int]]] = {}
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            length = batch.column("n_terms").to_numpy(zero_copy_only=False)
            lists = batch.column("found")
            row = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term = lists.flatten().to_numpy().astype(np.int64)
            count = batch.column("counts").flatten().to_numpy().astype(np.int64)
            m = 25 + (75 * length * n_docs) // n_terms
            impact = weight[term] * ((SCALE * count) // (1000 * count + 8 * m[row]))
            totals = np.zeros((len(ids), len(items)), np.int64)
            for tile in tiles:
                totals += _product(tile, totals.shape, row, term, impact)
            for item, doc_id, value in _best(totals, ids, top):
                best.setdefault(item, []).append((-value, doc_id))
            for item in best:
                best[item] = sorted(best[item])[:top]
        rows = [(item, doc_id, -value) for item, kept in best.items() for value, doc_id in kept]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "id", "score"])

    return found.mapInArrow(score, "item long, id long, score long")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The best of all tasks' results, in two steps so that no item gathers them all in one task."""
    order = [F.col("score").desc(), F.col("id")]
    some = Window.partitionBy("item", "part").orderBy(*order)
    final = Window.partitionBy("item").orderBy(*order)
    part = F.pmod(F.spark_partition_id(), F.lit(64))
    few = scored.withColumn("part", part).withColumn("place", F.row_number().over(some)).filter(F.col("place") <= top)
    return few.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= top).select("item", "rank", "id", "score")


def _search_block(docs: DataFrame, block: list, top: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    items = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)) for _, text in block]
    found = staged(_term_counts(docs, vocabulary), "search-terms")
    size = found.agg(F.count(F.lit(1)).alias("docs"), F.sum("n_terms").alias("terms")).first()
    holding = dict(found.select(F.explode("found").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * size.docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))]
    scored = _scored(found.filter("id is not null"), items, weights, size.docs, size.terms or 1, top)
    names = docs.sparkSession.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], "item long, item_id long")
    return _ranked(scored, top).join(F.broadcast(names), "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id",
           item_text: str = "text", top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for every item.

    A term weighs more the fewer documents hold it; its part in a score grows
    ever slower with its count in the document, and slower in long documents.
    Terms repeated in an item count each time.  Only scores above 0 are listed.

    Null texts hold no terms.  An item listed twice with the same text is ranked
    once.  Repeated document rows are ranked as separate documents.  Ids must be
    whole numbers; documents without one count in the statistics and are not
    listed.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    python_ready(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    asked = items.select(F.col(item_column).cast("long").alias("key"), F.col(item_text).cast("binary").alias("text")).filter("text is not null").distinct()
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    numbered = asked.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)))
    results = None
    for number in range(blocks):
        block = [(r.key, bytes(r.text)) for r in numbered.filter(F.col("block") == number).collect()]
        if block:
            found = staged(_search_block(texts, block, top), "search-results")
            results = found if results is None else results.unionByName(found)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if results is None else results


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
