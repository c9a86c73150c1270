"""Transitive call-tree questions: ancestors, roots, recursion and stacks.

A zone's whole chain of ancestors lies in its slice of time (see
:mod:`zonekit.operators.slices`), so each of these takes one shuffle of the zones.

What goes from the deepest zones up is built level by level instead.  A parent is always exactly one level up, so the rows for
depth ``d`` come from the direct pairs into depth ``d + 1`` joined with the
already finished rows of that depth.  The
loop runs once per depth that occurs (a few dozen as a rule), each step is an
ordinary shuffle join, and each finished level is checkpointed to the shared
checkpoint folder so that lineage stays short and a lost executor only
recomputes the current level.  Tables that every level reads are written in a
folder per depth, so a level scans only its own rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.operators.nesting import containment_pairs
from zonekit.operators.sizing import shuffle_tasks
from zonekit.operators.slices import SLICE_ROWS, Slice, by_slice, decoded, sum_of_halves
from zonekit.session import checkpoint_root, work_path


def checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def depth_levels(z: DataFrame) -> list[int]:
    """The depths that occur; a damaged depth far above the others costs one step, not all between."""
    return sorted(r.depth for r in z.select("depth").distinct().collect())


def by_depth(df: DataFrame, depth: str, name: str) -> DataFrame:
    """``df``, written to the shared checkpoint folder with a folder per value of ``depth``."""
    path = work_path(df.sparkSession, name)
    df.write.partitionBy(depth).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def pairs_with_depth(zones: DataFrame) -> DataFrame:
    return by_depth(containment_pairs(zones, child_columns=["depth"]), "child_depth", "zone-pairs")


def union_all(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts, empty)


def zone_ancestors(zones: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every (zone, ancestor) pair with its distance in parent steps."""
    def visit(s: Slice) -> dict:
        found = [(zone[s.home[zone]], above[s.home[zone]], distance) for distance, zone, above in s.ancestors()]
        none = [np.zeros(0, np.int64)]
        return {"zone_id": np.concatenate([s.ids[zone] for zone, _, _ in found] or none),
                "ancestor_zone_id": np.concatenate([s.ids[above] for _, above, _ in found] or none),
                "distance": np.concatenate([np.full(len(zone), distance) for zone, _, distance in found] or none).astype(np.int32)}
    return by_slice(zones, visit, "zone_id long, ancestor_zone_id long, distance int", slice_rows=slice_rows)


def sums_below_top(s: Slice, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, dict]:
    """What a slice adds per ``wanted`` top-level zone and name beneath it.

    Gives the places of the top-level zones, the numbers of the names and their
    texts (see :meth:`Slice.names`), and the zone counts and self cycles.
    """
    top = np.flatnonzero((s.depth == 0) & wanted)
    is_top = np.zeros(len(s), bool)
    is_top[top] = True
    found = [(top, top)] + [(zone[is_top[above]], above[is_top[above]]) for _, zone, above in s.ancestors()]
    zone, root = (np.concatenate(x) for x in zip(*found))
    name, names = s.names("fullname_id")
    kinds, which = np.unique(root * (len(names) + 1) + name[zone] + 1, return_inverse=True)
    self_tsc = s.self_cycles()
    cycles, known = self_tsc.fill_null(0).to_numpy(), np.asarray(self_tsc.is_valid())
    n_zones, n_known, high, low = np.zeros((4, len(kinds)), np.int64)
    for sums, values in ((n_zones, s.home), (n_known, known), (high, cycles >> 32), (low, cycles & 0xFFFFFFFF)):
        np.add.at(sums, which, values[zone].astype(np.int64))
    return kinds // (len(names) + 1), kinds % (len(names) + 1) - 1, names, {
        "n_zones": n_zones, **{c: pa.array(sums, mask=n_known == 0) for c, sums in (("high", high), ("low", low))}}


def root_breakdown(zones: DataFrame, texts: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per top-level zone and name beneath it: zone count and self cycles."""
    def visit(s: Slice) -> dict:
        root, number, names, sums = sums_below_top(s, np.ones(len(s), bool))
        return {"root_zone_id": s.ids[root], "name": decoded(number, names), **sums}
    rows = by_slice(zones, visit, "root_zone_id long, name string, n_zones long, high long, low long", texts, ["fullname_id"], slice_rows)
    return rows.groupBy("capture_id", "root_zone_id", "name").agg(
        F.sum("n_zones").alias("n_zones"), sum_of_halves().try_cast("long").alias("self_tsc"))


def recursion_report(zones: DataFrame, texts: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per name: zones, zones with a same-name ancestor, deepest same-name chain.

    The longest chain that ends at a zone is one longer than the longest that
    ends at any of its ancestors of the same name.
    """
    def visit(s: Slice) -> dict:
        name, names = s.names("fullname_id")
        same = [(zone[name[zone] == name[above]], above[name[zone] == name[above]]) for _, zone, above in s.ancestors()]
        zone, above = (np.concatenate(x) for x in zip(*same)) if same else np.zeros((2, 0), int)
        chain = np.ones(len(s), np.int32)
        for depth in np.unique(s.depth[zone]):
            here = s.depth[zone] == depth
            np.maximum.at(chain, zone[here], chain[above[here]] + 1)
        kept = s.home & (name >= 0)
        return {"name": decoded(name[kept], names), "chain": chain[kept]}
    return by_slice(zones, visit, "name string, chain int", texts, ["fullname_id"], slice_rows).groupBy("capture_id", "name").agg(
        F.count(F.lit(1)).alias("n_zones"), F.count_if(F.col("chain") >= 2).alias("n_recursive"),
        F.max("chain").alias("max_self_depth"))


def flame_graph_folded(zones: DataFrame, texts: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Folded stacks (``a;b;c``) with zone counts and summed self cycles.

    Each zone's stack parent is its containing zone with the smallest id; a
    zone without one starts its own stack.  Unknown names print as ``?``.
    Zones are summed per stack within their slice, so a stack's text is built
    and shuffled once per slice that has it.  More zones make more tasks for
    the stacks, whose texts may take more room than the zones.
    """
    def visit(s: Slice) -> dict:
        name, names = s.names("fullname_id")
        labels = ["?", *names.to_pylist()]
        up = np.full(len(s), len(s))
        np.minimum.at(up, s.pairs[1], s.pairs[0])
        stack, stacks = np.zeros(len(s) + 1, int), [""]
        for depth in np.unique(s.depth):
            here = np.flatnonzero(s.depth == depth)
            kinds, which = np.unique(stack[up[here]] * len(labels) + name[here] + 1, return_inverse=True)
            stack[here] = which + len(stacks)
            stacks += [f"{stacks[k // len(labels)]};{labels[k % len(labels)]}" for k in kinds.tolist()]
        self_tsc = s.self_cycles()
        cycles, known = self_tsc.fill_null(0).to_numpy(), np.asarray(self_tsc.is_valid())
        n_zones, n_known, high, low = np.zeros((4, len(stacks)), np.int64)
        for sums, values in ((n_zones, s.home & s.closed), (n_known, known), (high, cycles >> 32), (low, cycles & 0xFFFFFFFF)):
            np.add.at(sums, stack[:-1], values)
        kept = np.flatnonzero((n_zones > 0) | (high != 0) | (low != 0))
        return {"stack": pa.array([stacks[i][1:] for i in kept], pa.string()), "n_zones": n_zones[kept],
                **{c: pa.array(sums[kept], mask=n_known[kept] == 0) for c, sums in (("high", high), ("low", low))}}
    rows = by_slice(zones, visit, "stack string, n_zones long, high long, low long", texts, ["fullname_id"], slice_rows)
    return rows.repartition(shuffle_tasks(zones), "capture_id", "stack").groupBy("capture_id", "stack").agg(
        F.sum("n_zones").alias("n_zones"), sum_of_halves().try_cast("long").alias("self_tsc"))
