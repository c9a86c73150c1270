"""Call trees that recur: zones with the same name over the same trees of children.

A tree is named by a hash of the sum of its name's hash and its children's trees'
hashes, so the order of children plays no part and a parent's children, however
many, are summed in partial steps.  The hashes have 128 bits.

Most zones lie in one slice of time with all that is beneath them (see
:mod:`zonekit.operators.slices`), so their trees are found there and leave the
slice summed up.  Only zones that are open at a cut get their trees from several
slices.  Those few are built from the deepest level up, a join per depth that occurs.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.operators.hierarchy import by_depth, checkpointed, depth_levels, union_all
from zonekit.operators.slices import SLICE_ROWS, Slice, by_slice, sum_of_halves
from zonekit.operators.zones import named

TREE = "tree1 long, tree2 long, zone_id long, name_id long, n_levels int, n long, high long, low long, depth int, parent_id long"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two numbers each."""
    x = a.astype(np.uint64)
    for more in (0x9E3779B97F4A7C15, b.astype(np.uint64)):
        x = x + more
        x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9
        x = (x ^ (x >> 27)) * 0x94D049BB133111EB
        x = x ^ (x >> 31)
    return x.astype(np.int64)


def _wrapping_sum(column: str) -> Column:
    """The sum modulo ``2 ** 64``, as numpy adds BIGINTs."""
    low, high = F.sum(F.col(column).bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftright(column, 32))
    return F.shiftleft(high + F.shiftright(low, 32), 32).bitwiseOR(low.bitwiseAND(0xFFFFFFFF))


def _slice_trees(s: Slice) -> dict:
    """The slice's whole trees, summed up, and with a ``depth`` what it adds to zones that are open at a cut.

    For those ``tree1`` and ``tree2`` are sums yet to be hashed; a row with a
    ``parent_id`` says that the zone, open too, is that parent's child.
    """
    name, names = s.names("fullname_id")
    texts = b"".join(blake2b(t.encode(), digest_size=16).digest() for t in names.to_pylist()) + b"no text".ljust(16)
    sums = np.where(s.home, np.frombuffer(texts, np.int64).reshape(-1, 2)[name].T, 0)
    parent, child = (x[s.home[s.pairs[1]]] for x in s.pairs)
    both_open = s.open[child]
    edges, parent, child = (parent[both_open], child[both_open]), parent[~both_open], child[~both_open]
    trees, under = np.zeros_like(sums), np.zeros(len(s), np.int32)
    order = np.argsort(-s.depth[child], kind="stable")
    parent, child = parent[order], child[order]
    depths = np.unique(s.depth)[::-1]
    ends = np.searchsorted(-s.depth[child], -depths, side="right")
    for depth, first, end in zip(depths, [0, *ends], ends):
        here = np.flatnonzero(s.depth == depth)
        trees[:, here] = _mixed(*sums[:, here]), _mixed(*sums[::-1, here])
        up, down = parent[first:end], child[first:end]
        np.add.at(sums[0], up, trees[0, down])
        np.add.at(sums[1], up, trees[1, down])
        np.maximum.at(under, up, under[down] + 1)

    cycles, known = s.durations
    unknown = ~(known & s.home)
    zones = pa.table({"zone_id": s.ids, "name_id": s.rows.column("fullname_id"), "high": pa.array(cycles >> 32, mask=unknown),
                      "low": pa.array(cycles & 0xFFFFFFFF, mask=unknown), "depth": s.depth.astype(np.int32)})

    def rows(kept: np.ndarray, hashes: np.ndarray, n_levels: np.ndarray) -> pa.Table:
        found = zones.filter(pa.array(kept))
        return (found.append_column("tree1", pa.array(hashes[0, kept])).append_column("tree2", pa.array(hashes[1, kept]))
                .append_column("n_levels", pa.array(n_levels[kept])))
    whole = rows(s.home & ~s.open, trees, under + 1).group_by(["tree1", "tree2"]).aggregate(
        [("zone_id", "min"), ("name_id", "max"), ("n_levels", "max"), ("zone_id", "count"), ("high", "sum"), ("low", "sum")])
    whole = whole.select(["tree1", "tree2", "zone_id_min", "name_id_max", "n_levels_max", "zone_id_count", "high_sum", "low_sum"])
    whole = whole.rename_columns(["tree1", "tree2", "zone_id", "name_id", "n_levels", "n", "high", "low"])
    opened = rows(s.open & (s.home | (under > 0)), sums, under)
    links = pa.table({"zone_id": s.ids[edges[1]], "parent_id": s.ids[edges[0]], "depth": s.depth[edges[1]].astype(np.int32)})
    found = pa.concat_tables([whole, opened, links], promote_options="default")
    return {c: found.column(c) for c in (field.split()[0] for field in TREE.split(", "))}


def _open_trees(rows: DataFrame) -> list[DataFrame]:
    """The trees of zones that are open at a cut, a table per depth."""
    hashed = F.pandas_udf(lambda a, b: pd.Series(_mixed(a.to_numpy(), b.to_numpy())), "long")
    done = []
    for depth in reversed(depth_levels(rows.filter("depth is not null"))):
        parts = rows.filter((F.col("depth") == depth) & F.col("parent_id").isNull()).drop("n", "depth", "parent_id")
        if done:
            links = rows.filter((F.col("depth") == depth + 1) & F.col("parent_id").isNotNull()).select("capture_id", "zone_id", "parent_id")
            below = links.join(done[-1].select("capture_id", "zone_id", "tree1", "tree2", "n_levels"), ["capture_id", "zone_id"])
            parts = parts.unionByName(below.drop("zone_id").withColumnRenamed("parent_id", "zone_id"), allowMissingColumns=True)
        sums = parts.groupBy("capture_id", "zone_id").agg(
            _wrapping_sum("tree1").alias("sum1"), _wrapping_sum("tree2").alias("sum2"), F.max("name_id").alias("name_id"),
            (F.max("n_levels") + 1).alias("n_levels"), F.max("high").alias("high"), F.max("low").alias("low"))
        done.append(checkpointed(sums.select(
            "capture_id", hashed("sum1", "sum2").alias("tree1"), hashed("sum2", "sum1").alias("tree2"), "zone_id", "name_id",
            "n_levels", F.lit(1).cast("long").alias("n"), "high", "low")))
    return done


def repeated_call_trees(zones: DataFrame, texts: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per call tree that two zones or more have, named after the first of them.

    Zones without a text count as having one common name.  ``total_tsc`` leaves
    out open zones; it is NULL if no duration is known or the sum does not fit.
    """
    rows = by_depth(by_slice(zones, _slice_trees, TREE, texts, ["fullname_id"], slice_rows), "depth", "call-trees")
    found = union_all(_open_trees(rows), rows.filter("depth is null").drop("depth", "parent_id"))
    # Zones of one tree and capture share their name's text, whichever of its ids they have.
    per_capture = found.repartition("tree1", "tree2").groupBy("tree1", "tree2", "capture_id").agg(
        F.min("zone_id").alias("zone_id"), F.max("name_id").alias("name_id"), F.max("n_levels").alias("n_levels"),
        *(F.sum(c).alias(c) for c in ("n", "high", "low")))
    trees = per_capture.groupBy("tree1", "tree2").agg(
        F.min(F.struct("capture_id", "zone_id", "name_id", "n_levels")).alias("first"), F.sum("n").alias("n_zones"),
        F.count(F.lit(1)).alias("n_captures"), sum_of_halves().try_cast("long").alias("total_tsc")).filter("n_zones > 1")
    return named(trees.select("first.*", "n_zones", "n_captures", "total_tsc"), texts, "name_id", how="left").select(
        "capture_id", "zone_id", "name", "n_levels", "n_zones", "n_captures", "total_tsc")
