"""Serial bottlenecks: what ran while every other thread was idle.

First the stretches with exactly one busy thread are found, with that thread.
Then each thread's time is cut into buckets of bounded size; a zone is handed to
every bucket that it reaches into.  One sweep over a bucket finds the innermost
zone at each moment, so neither a busy thread nor a zone that lasts for a whole
capture is the work of one task.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.functions import share_of_span, total
from zonekit.operators.activity import busy_stretches
from zonekit.operators.ordered import with_buckets, with_running_total
from zonekit.operators.profile import capture_elapsed
from zonekit.operators.sizing import broadcast_if_small
from zonekit.operators.zones import distinct_zones, named
from zonekit.session import ship_package

BUCKET_ROWS = 200_000
THREAD = ["capture_id", "thread_id"]
ONE = "1" + "0" * 20  # one busy thread; its id, a BIGINT, is added and stays below half of this


def serial_stretches(zones: DataFrame) -> DataFrame:
    """``capture_id, thread_id, begin, end``: when only that thread ran a top-level zone.

    The number of busy threads and the sum of their ids are kept in one running
    total; where it shows one thread, the rest of it is that thread's id.
    """
    roots = distinct_zones(zones, ["thread_id", "depth", "start_tsc", "end_tsc"]).filter("depth = 0")
    one = F.lit(ONE).cast("decimal(38,0)")
    busy = (one + F.col("thread_id")).cast("decimal(38,0)")
    changes = busy_stretches(roots, ["capture_id"]).select("capture_id", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), busy.alias("change")),
        F.struct(F.col("end").alias("at"), (-busy).cast("decimal(38,0)").alias("change")))))
    steps = changes.groupBy("capture_id", "at").agg(F.sum("change").alias("change")).filter("change <> 0")
    levels = with_running_total(steps, ["capture_id"], "at", "change", name="busy")
    thread = F.col("busy") - one
    return levels.filter((F.abs(thread) < one / 2) & F.col("next_at").isNotNull()).select(
        "capture_id", thread.cast("long").alias("thread_id"), F.col("at").alias("begin"), F.col("next_at").alias("end"))


def _cycles_before(times: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many cycles of the sorted, disjoint stretches lie before each time."""
    whole = np.concatenate([[0], np.cumsum(ends - begins)])
    reached = np.searchsorted(begins, times, side="right")
    last = np.maximum(reached - 1, 0)
    return whole[reached] - np.where(reached > 0, np.maximum(ends[last] - times, 0), 0)


def _sweep(rows: pa.Table) -> pa.Table:
    """Serial cycles per name id in one bucket of one thread."""
    kinds = np.array(rows.column("depth").is_valid())
    start, end = (rows.column(c).to_numpy() for c in ("start_tsc", "end_tsc"))
    order = np.argsort(start[~kinds])
    begins, ends = start[~kinds][order], end[~kinds][order]
    held: dict[int | None, int] = {}
    if len(begins) and kinds.any():
        zones = rows.filter(pa.array(kinds))
        depth, ids, names = (zones.column(c).to_pylist() for c in ("depth", "zone_id", "fullname_id"))
        start, end = start[kinds], end[kinds]
        times = np.unique(np.concatenate([start, end]))
        cycles = np.diff(_cycles_before(times, begins, ends)).tolist()
        arriving, running, at = np.argsort(start, kind="stable").tolist(), [], 0
        for time, serial in zip(times.tolist(), cycles):
            while at < len(arriving) and start[arriving[at]] <= time:
                i = arriving[at]
                heappush(running, (-depth[i], -int(start[i]), ids[i], int(end[i]), names[i] is None, names[i] or 0))
                at += 1
            while running and running[0][3] <= time:
                heappop(running)
            if serial and running:
                name = None if running[0][4] else running[0][5]
                held[name] = held.get(name, 0) + serial
    capture = rows.column("capture_id")[:1].to_pylist() * len(held)
    return pa.table({"capture_id": pa.array(capture, pa.string()), "fullname_id": pa.array(list(held), pa.int64()),
                     "serial_tsc": pa.array(list(held.values()), pa.int64())})


def serial_bottlenecks(zones: DataFrame, texts: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Per name: the cycles its zones were innermost on the only busy thread, and their share of the span.

    Innermost is the zone of greatest depth, then latest start, then smallest
    id.  Zones without a text share a NULL name.  Open, empty and reversed zones
    count for nothing.
    """
    ship_package(zones.sparkSession)
    timed = distinct_zones(zones, ["thread_id", "depth", "start_tsc", "end_tsc", "fullname_id"]).filter("end_tsc > start_tsc")
    alone = serial_stretches(zones).select(
        *THREAD, F.col("begin").alias("start_tsc"), F.col("end").alias("end_tsc"),
        *(F.lit(None).cast(kind).alias(c) for c, kind in (("depth", "int"), ("zone_id", "long"), ("fullname_id", "long"))))
    rows = with_buckets(timed.unionByName(alone), THREAD, "start_tsc", zones.count() // bucket_rows + 8)
    begins = rows.groupBy(*THREAD, "_bucket").agg(F.min("start_tsc").alias("from"))
    buckets = broadcast_if_small(begins.groupBy(*THREAD).agg(F.array_sort(F.collect_list(F.struct("from", "_bucket"))).alias("all")))
    placed = rows.drop("_bucket").join(buckets, THREAD).select("*", F.posexplode("all").alias("i", "b"))
    until = F.coalesce(F.try_element_at("all", F.col("i") + 2)["from"], F.lit(2 ** 63 - 1))
    # Only the part inside the bucket counts there, but a zone keeps its own start for the order.
    inside = placed.withColumn("until", until).filter((F.col("start_tsc") < F.col("until")) & (F.col("end_tsc") > F.col("b.from")))
    clipped = inside.withColumn("end_tsc", F.least("end_tsc", "until")).withColumn(
        "start_tsc", F.when(F.col("depth").isNull(), F.greatest("start_tsc", "b.from")).otherwise(F.col("start_tsc")))
    swept = (clipped.withColumn("bucket", F.col("b._bucket")).select(*THREAD, "bucket", "depth", "zone_id", "fullname_id", "start_tsc", "end_tsc")
             .groupBy(*THREAD, "bucket").applyInArrow(_sweep, "capture_id string, fullname_id long, serial_tsc long"))
    spans = capture_elapsed(zones).filter("elapsed_tsc > 0")
    by_id = swept.groupBy("capture_id", "fullname_id").agg(total("serial_tsc").alias("serial_tsc"))
    return (named(by_id, texts, how="left").groupBy("capture_id", "name").agg(total("serial_tsc").alias("serial_tsc"))
            .join(spans, "capture_id").select("capture_id", "name", "serial_tsc",
                                              share_of_span(F.col("serial_tsc"), F.col("elapsed_tsc")).alias("share")))
