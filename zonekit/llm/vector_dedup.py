"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least ``min_cosine`` lie within a distance
``epsilon``.  Vectors are projected on the leading principal axes of a sample,
sorted by their grid cell there (cells of side ``epsilon``, compared axis by
axis) and cut into blocks of consecutive vectors.  Intervals of that sequence
are joined recursively: a pair of intervals whose bounding boxes are further
apart than ``epsilon`` is skipped with all it contains.  Only the blocks of
surviving pairs meet, as whole matrices.

The projection never lengthens a distance, so the sample affects speed only.
Equal vectors are merged first and counted, so thousands of copies cost one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm.common import staged, table
from zonekit.llm.components import connected_components
from zonekit.session import ship_package

MIN_COSINE = 0.98
AXES = 8
BLOCK_ROWS = 1024
SAMPLE_VECTORS = 2000
# Interval levels as bits dropped from a block's place in the sequence, widest first.
LEVELS = (28, 24, 20, 4, 0)
PLACE_BITS = 20  # a partition's blocks are numbered below its own number


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.flatten() if isinstance(column, pa.Array) else column.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safely for very large and very small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _usable(vector: Column) -> Column:
    """Vectors that can be compared: no null or non-finite component, not empty or zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _principal_axes(vectors: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """Leading principal axes per vector length, from a bounded random sample."""
    rows = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(sample).collect()
    by_size: dict[int, list] = {}
    for row in rows:
        by_size.setdefault(len(row.vector), []).append(row.vector)
    axes = {}
    for size, found in by_size.items():
        points = unit(np.array(found, np.float64))
        axes[size] = np.linalg.svd(points - points.mean(axis=0), full_matrices=True)[2][:AXES]
    return axes


def _project(points: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the leading axes; a length the sample lacks uses its own first axes."""
    size = points.shape[1]
    basis = axes.get(size, np.eye(size)[:AXES])
    out = np.zeros((len(points), AXES))
    out[:, :len(basis)] = points @ basis.T
    return out


def _blocks(classes: DataFrame, epsilon: float, axes: dict[int, np.ndarray]) -> DataFrame:
    """Blocks of consecutive vectors in epsilon grid order, each of one label and length."""

    @F.pandas_udf("array<int>")
    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.floor(_project(unit(np.array([v], np.float64)), axes)[0] / epsilon).astype(int)
                          for v in vectors], dtype=object)

    order = ["label", "size", "cell", "id"]
    ordered = (classes.withColumn("size", F.size("vector")).withColumn("cell", cell("vector"))
               .repartitionByRange(*order).sortWithinPartitions(*order))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << PLACE_BITS
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("label", "size")])
            edges = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                for at in range(start, end, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, end - at))
                    size = int(keys[1][at])
                    points = _project(unit(_matrix(part.column("vector"), size)), axes)
                    values = {"block": place, "label": int(keys[0][at]), "size": size,
                              "low": points.min(axis=0).tolist(), "high": points.max(axis=0).tolist(),
                              "ids": part.column("id").to_numpy().tobytes(),
                              "copies": part.column("copies").to_numpy().tobytes(),
                              "vectors": part.column("vector").flatten().to_numpy(zero_copy_only=False).tobytes()}
                    place += 1
                    yield pa.RecordBatch.from_pylist([values])

    kind = ("block long, label long, size long, low array<double>, high array<double>, ids binary, copies binary, "
            "vectors binary")
    return staged(ordered.drop("cell").mapInArrow(cut, kind), "blocks")


def _near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs ``(a, b)``, ``a <= b``, of blocks whose boxes are within ``epsilon``, by recursion over intervals."""
    box = [*(f"low{i}" for i in range(AXES)), *(f"high{i}" for i in range(AXES))]
    flat = blocks.select("block", "label", "size", *(F.col("low")[i].alias(f"low{i}") for i in range(AXES)),
                         *(F.col("high")[i].alias(f"high{i}") for i in range(AXES)))

    def intervals(bits: int) -> DataFrame:
        return flat.groupBy("label", "size", F.shiftright("block", bits).alias("at")).agg(
            *((F.min if c.startswith("low") else F.max)(c).alias(c) for c in box))

    def side(level: DataFrame, name: str) -> DataFrame:
        return level.select("label", "size", *(F.col(c).alias(f"{name}_{c}") for c in ("at", *box)))

    gap = F.lit(0.0)
    for i in range(AXES):
        apart = F.greatest(F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"), F.lit(0.0))
        gap = gap + apart * apart
    near = (F.col("a_at") <= F.col("b_at")) & (gap <= epsilon * epsilon * (1 + 1e-9))
    pairs, above = None, None
    for bits in LEVELS:
        a, b = side(intervals(bits), "a"), side(intervals(bits), "b")
        if pairs is None:
            found = a.join(b, ["label", "size"])
        else:
            up = above - bits
            found = (pairs.join(a.withColumn("a_up", F.shiftright("a_at", up)), ["label", "size", "a_up"])
                     .join(b.withColumn("b_up", F.shiftright("b_at", up)), ["label", "size", "b_up"]))
        pairs = found.filter(near).select("label", "size", F.col("a_at").alias("a_up"), F.col("b_at").alias("b_up"))
        above = bits
    return pairs.select(F.col("a_up").alias("a"), F.col("b_up").alias("b"))


def _linked(a: dict, b: dict, same: bool, min_cosine: float, kind: str) -> Iterator[tuple[np.ndarray, ...]]:
    """``(id, linked copies, neighbour)`` for vectors of two blocks that link.

    The neighbours span the same connected parts as all links do, with at most
    one per vector and round, so a dense cluster does not emit all its pairs.
    """
    ids = [np.frombuffer(x["ids"], np.int64) for x in (a, b)]
    copies = [np.frombuffer(x["copies"], np.int64) for x in (a, b)]
    points = [unit(np.frombuffer(x["vectors"], kind).astype(np.float64).reshape(len(i), -1)) for x, i in zip((a, b), ids)]
    links = points[0] @ points[1].T >= min_cosine
    if same:
        np.fill_diagonal(links, False)
    if not links.any():
        return
    label = np.concatenate(ids)
    while True:  # each vector takes the smallest id seen among its neighbours until nothing changes
        left, right = label[:len(ids[0])].copy(), label[len(ids[0]):].copy()
        if same:
            left = right = np.minimum(left, right)
        rows, columns = np.nonzero(links)
        np.minimum.at(left, rows, right[columns])
        np.minimum.at(right, columns, left[rows])
        after = np.concatenate([left, right])
        if (after == label).all():
            break
        label = after
    counts = [links @ copies[1], links.T @ copies[0]]
    for i in range(1 if same else 2):
        some = counts[i] > 0
        yield ids[i][some], counts[i][some], label[i * len(ids[0]):][:len(ids[i])][some]


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(<id>, n_links, component_id, kept)`` per row of ``vectors``.

    Rows link when their labels are equal and the cosine of their vectors, in
    double precision, is at least ``min_cosine``.  ``component_id`` is the
    smallest id reachable.  Rows with a null label, or a vector that is null,
    zero or holds null or non-finite components, link with nothing, nor do
    vectors of different lengths.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("vector"))
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & _usable(F.col("vector"))
    key = F.xxhash64("vector")
    good = rows.filter(usable).withColumn("key", key)
    merged = good.groupBy("label", "key", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = staged(merged.select(F.col("first").alias("id"), "label", "key", "vector", "copies"), "vectors")
    kind = "f4" if dict(vectors.dtypes)[vector] == "array<float>" else "f8"
    epsilon = math.sqrt(2 - 2 * min_cosine)
    blocks = _blocks(classes.select("id", "label", "vector", "copies"), epsilon, _principal_axes(classes, SAMPLE_VECTORS))
    data = blocks.select("block", F.struct("ids", "copies", "vectors").alias("data"))
    pairs = (_near_blocks(blocks, epsilon)
             .join(data.select(F.col("block").alias("a"), F.col("data").alias("x")), "a")
             .join(data.select(F.col("block").alias("b"), F.col("data").alias("y")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for columns in _linked(row["x"], row["y"], row["a"] == row["b"], min_cosine, kind):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "n", "near"])

    links = staged(pairs.mapInArrow(compare, "id long, n long, near long"), "vector-links")
    parts = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    known = (classes.join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "key", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    found = good.join(known, ["label", "key", "vector"]).select("id", "n_links", "component_id")
    alone = rows.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).select(F.col("id").alias(id_column), "n_links", "component_id",
                                     F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(table(spark, folder, "embeddings"))
