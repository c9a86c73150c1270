"""Nesting questions answered slice by slice, with one shuffle of the zones.

A capture is cut into slices of time of about ``SLICE_ROWS`` zones each, and a
zone is dealt to every slice that it touches.  A zone's parents, and theirs in
turn, all hold its start, so the slice in which it starts has its whole chain of
ancestors, and no level of the call tree needs a join of its own.  Only zones
that are open at a cut are copied: on each thread one per level.  The children of
such a zone may lie in several slices; what they add up to is put together
afterwards, under the zone's id (``open_id``).

Names are decoded inside the slices, which get their capture's dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.operators.nesting import CLASS_BITS, NEST_COLUMNS
from zonekit.operators.sizing import shuffle_tasks
from zonekit.session import ship_package

SLICE_ROWS = 65536


def _cuts(zones: DataFrame, slice_rows: int) -> DataFrame:
    """``capture_id, cuts, steps``: sorted start times at which slices begin; captures of one slice have no row.

    Every zone whose hash is a multiple of ``slice_rows`` begins one.  ``steps``
    are the falling powers of two that a binary search of the cuts takes.
    """
    chosen = zones.filter(F.pmod(F.xxhash64("capture_id", "zone_id"), F.lit(slice_rows)) == 0)
    cuts = chosen.groupBy("capture_id").agg(F.array_sort(F.collect_set("start_tsc")).alias("cuts"))
    highest = F.floor(F.log2(F.size("cuts"))).cast("int")
    return F.broadcast(cuts.withColumn("steps", F.transform(
        F.sequence(highest, F.lit(0), F.lit(-1)), lambda i: F.call_function("shiftleft", F.lit(1), i))))


def _slice_of(time: str) -> Column:
    """The number of cuts at or before ``time``."""
    def step(at: Column, width: Column) -> Column:
        return F.when(F.get("cuts", at + width - 1) <= F.col(time), at + width).otherwise(at)
    return F.coalesce(F.aggregate("steps", F.lit(0), step), F.lit(0))


def spans_holding(group: np.ndarray, start: np.ndarray, end: np.ndarray, within: np.ndarray, time: np.ndarray,
                  until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of spans and of times such that the span is of the group ``within``, holds ``time`` and reaches ``until``.

    Spans go by classes of duration: among those of like length in one group,
    few but the wanted ones lie between the first that reaches far enough and the
    last that starts early enough.
    """
    times = np.unique(np.concatenate([start, end, time, until]))
    begins, ends = (group * len(times) + np.searchsorted(times, t) for t in (start, end))
    latest, least = (within * len(times) + np.searchsorted(times, t) for t in (time, until))
    length = end.astype(np.uint64) - start.astype(np.uint64)
    klass = np.log2(length.astype(float) + 1) // CLASS_BITS
    spans, held = [np.zeros(0, int)], [np.zeros(0, int)]
    for k in np.unique(klass):
        at = np.flatnonzero(klass == k)
        at = at[np.argsort(begins[at], kind="stable")]
        low = np.searchsorted(np.maximum.accumulate(ends[at]), least)
        n = np.maximum(np.searchsorted(begins[at], latest, side="right") - low, 0)
        which = np.repeat(np.arange(len(time)), n)
        span = at[np.arange(len(which)) + np.repeat(low - np.cumsum(n) + n, n)]
        fits = ends[span] >= least[which]
        spans.append(span[fits])
        held.append(which[fits])
    return np.concatenate(spans), np.concatenate(held)


class Slice:
    """The zones that touch one slice of a capture, each once, in the order of their ids."""

    def __init__(self, rows: pa.Table, texts: pa.Table | None):
        _, once = np.unique(rows.column("zone_id").to_numpy(), return_index=True)
        self.rows = rows.take(pa.array(once)).combine_chunks()
        self.texts = texts
        self.ids, self.thread, self.depth, self.start = map(self.numbers, ("zone_id", "thread_id", "depth", "start_tsc"))
        self.closed = np.asarray(self.rows.column("end_tsc").is_valid())
        self.end = self.numbers("end_tsc")
        self.home = self.numbers("first") == self.numbers("slice")
        self.open = self.numbers("first") != self.numbers("last")

    def __len__(self) -> int:
        return len(self.ids)

    def numbers(self, column: str) -> np.ndarray:
        return self.rows.column(column).fill_null(0).to_numpy().astype(np.int64)

    @cached_property
    def durations(self) -> tuple[np.ndarray, np.ndarray]:
        """Cycles per zone, and whether they are known and fit 64 bits."""
        cycles = self.end - self.start
        return cycles, self.closed & (((self.end ^ self.start) & (self.end ^ cycles)) >= 0)

    def names(self, column: str) -> tuple[np.ndarray, pa.Array]:
        """A number per zone for the text of its id, -1 without one, and the texts by number."""
        texts = self.texts.combine_chunks()
        ids, once = np.unique(texts.column("id").to_numpy(), return_index=True)
        coded = pa.array(texts.column("content").to_pylist(), pa.string()).take(pa.array(once)).dictionary_encode()
        if not len(ids):
            return np.full(len(self), -1), coded.dictionary
        wanted = self.numbers(column)
        at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
        known = np.asarray(self.rows.column(column).is_valid()) & (ids[at] == wanted)
        return np.where(known, coded.indices.to_numpy()[at], -1), coded.dictionary

    def holders(self, to_end: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Places of all parents and their children; with ``to_end=False`` a child may outlast its parent."""
        levels, level = np.unique((np.unique(self.thread, return_inverse=True)[1] << 32) + self.depth, return_inverse=True)
        kids = np.flatnonzero(self.closed & (self.depth >= 1))
        above = np.searchsorted(levels, levels[level[kids]] - 1)
        nested = levels[above] == levels[level[kids]] - 1
        kids, above = kids[nested], above[nested]
        parents = np.flatnonzero(self.closed & (self.end >= self.start))
        start = self.start[kids]
        parent, child = spans_holding(level[parents], self.start[parents], self.end[parents],
                                      above, start, np.maximum(start, self.end[kids]) if to_end else start)
        return parents[parent], kids[child]

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return self.holders()

    def child_totals(self) -> tuple[np.ndarray, pa.Array]:
        """Per zone the children that start in this slice: their number and cycles (NULL if unknown or beyond 64 bits)."""
        parent, child = (x[self.home[self.pairs[1]]] for x in self.pairs)
        cycles, known = self.durations
        n, low, high, n_known = np.zeros((4, len(self)), np.int64)
        np.add.at(n, parent, 1)
        np.add.at(n_known, parent, known[child])
        np.add.at(low, parent, np.where(known, cycles, 0)[child] & 0xFFFFFFFF)
        np.add.at(high, parent, np.where(known, cycles, 0)[child] >> 32)
        high += low >> 32
        lost = ((n > 0) & (n_known == 0)) | (high < -2 ** 31) | (high >= 2 ** 31)
        return n, pa.array((high << 32) | (low & 0xFFFFFFFF), mask=lost)

    def self_cycles(self) -> pa.Array:
        """What this slice adds to each zone's self time: its duration, where it starts, less the children's cycles."""
        cycles, known = self.durations
        _, children = self.child_totals()
        own, less = np.where(self.home & known, cycles, 0), children.fill_null(0).to_numpy()
        rest = own - less
        fits = ((own ^ less) & (own ^ rest)) >= 0
        return pa.array(rest, mask=~(known & np.asarray(children.is_valid()) & fits))

    def ancestors(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per distance from 1 up: the places of zones and of their ancestors that many levels above."""
        parent, child = self.pairs
        order = np.argsort(child, kind="stable")
        parent, first = parent[order], np.searchsorted(child[order], np.arange(len(self) + 1))
        zone, above, distance = np.arange(len(self)), np.arange(len(self)), 0
        while len(zone):
            n = first[above + 1] - first[above]
            up = parent[np.arange(n.sum()) + np.repeat(first[above] - np.cumsum(n) + n, n)]
            zone, above = np.divmod(np.unique(np.repeat(zone, n) * len(self) + up), len(self))
            distance += 1
            if len(zone):
                yield distance, zone, above


def by_slice(zones: DataFrame, visit: Callable[[Slice], dict], schema: str, texts: DataFrame | None = None,
             columns: Sequence[str] = (), slice_rows: int = SLICE_ROWS) -> DataFrame:
    """What ``visit`` makes of every slice: columns of ``schema``, to which ``capture_id`` is added.

    Zones may come repeated.  With ``texts`` a slice can decode the ids in ``columns``.
    A task sorts all its slices at once, so more zones make more tasks, not larger ones.
    """
    ship_package(zones.sparkSession)
    cuts, tasks = _cuts(zones, slice_rows), shuffle_tasks(zones)
    until = F.when(F.col("end_tsc") > F.col("start_tsc"), _slice_of("end_tsc"))
    dealt = (zones.select(*dict.fromkeys([*NEST_COLUMNS, *columns])).join(cuts, "capture_id", "left")
             .withColumn("first", _slice_of("start_tsc")).withColumn("last", F.coalesce(until, "first")).drop("cuts", "steps")
             .withColumn("slice", F.explode(F.sequence("first", "last")))
             .repartition(tasks, "capture_id", "slice").groupBy("capture_id", "slice"))
    schema = f"capture_id string, {schema}"

    def visited(rows: pa.Table, names: pa.Table | None = None) -> pa.Table:
        found = visit(Slice(rows, names))
        capture = (rows if rows.num_rows else names).column("capture_id")[0]
        return pa.table({"capture_id": pa.repeat(capture, len(next(iter(found.values())))), **found})

    if texts is None:
        return dealt.applyInArrow(lambda rows: visited(rows), schema)
    dictionary = (texts.select("capture_id", "id", "content").join(cuts, "capture_id", "left")
                  .withColumn("slice", F.explode(F.sequence(F.lit(0), F.coalesce(F.array_size("cuts"), F.lit(0)))))
                  .drop("cuts", "steps").repartition(tasks, "capture_id", "slice").groupBy("capture_id", "slice"))
    return dealt.cogroup(dictionary).applyInArrow(lambda rows, names: visited(rows, names), schema)


def sum_of_halves(high: str = "high", low: str = "low") -> Column:
    """The exact sum of cycle counts that come as multiples of ``2 ** 32`` and the rest."""
    return F.sum(high).cast("decimal(20,0)") * F.lit(2 ** 32).cast("decimal(10,0)") + F.sum(low)


def decoded(numbers: np.ndarray, texts: pa.Array) -> pa.Array:
    """The texts for the numbers that :meth:`Slice.names` gives."""
    return texts.take(pa.array(numbers, pa.int64(), mask=numbers < 0))
