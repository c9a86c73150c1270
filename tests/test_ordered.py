"""Bucketed order helpers against brute force, with few buckets to force stitching."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import make_zones
from zonekit.operators import nesting, ordered

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-50, 50), st.integers(0, 9)),
                min_size=1, max_size=40)


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, x long, y long")


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.integers(1, 4))
def test_row_number(spark, rows, buckets):
    rows = list({(k, x): (k, x, y) for k, x, y in rows}.values())
    got = ordered.with_row_number(frame(spark, rows), ["k"], ["x"], buckets=buckets)
    exp = {}
    for k in {r[0] for r in rows}:
        for i, r in enumerate(sorted(r for r in rows if r[0] == k)):
            exp[(k, r[1])] = i + 1
    assert {(r["k"], r["x"]): r["row_no"] for r in got.collect()} == exp


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.integers(1, 4))
def test_next_and_prior_max(spark, rows, buckets):
    rows = list({(k, x, y): (k, x, y) for k, x, y in rows}.values())
    df = frame(spark, rows)
    nxt = ordered.with_next(df, ["k"], ["x", "y"], ["y"], buckets=buckets)
    pm = ordered.with_prior_max(df, ["k"], ["x", "y"], "y", buckets=buckets)
    for k in {r[0] for r in rows}:
        mine = sorted(r for r in rows if r[0] == k)
        exp_next = {(r[1], r[2]): (mine[i + 1][2] if i + 1 < len(mine) else None)
                    for i, r in enumerate(mine)}
        exp_pm = {(r[1], r[2]): (max(m[2] for m in mine[:i]) if i else None)
                  for i, r in enumerate(mine)}
        assert {(r["x"], r["y"]): r["next_y"] for r in nxt.filter(F.col("k") == k).collect()} == exp_next
        assert {(r["x"], r["y"]): r["prior_max"] for r in pm.filter(F.col("k") == k).collect()} == exp_pm


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.integers(1, 4))
def test_positions(spark, rows, buckets):
    rows = list({(k, x, y): (k, x, y) for k, x, y in rows}.values())
    df = frame(spark, rows)
    wanted = spark.createDataFrame([(k, p) for k in ("a", "b") for p in range(0, 6)], "k string, pos long")
    got = ordered.positions(df, ["k"], ["x", "y"], wanted, buckets=buckets)
    exp = set()
    for k in ("a", "b"):
        mine = sorted(r for r in rows if r[0] == k)
        exp |= {(k, p, mine[p][1], mine[p][2]) for p in range(0, 6) if p < len(mine)}
    assert {(r["k"], r["pos"], r["x"], r["y"]) for r in got.collect()} == exp


def test_sorted_rank_matches_window(spark):
    rows = [("a" if i % 3 else "b", (i * 37) % 11, i) for i in range(60)]
    df = frame(spark, rows)
    got = ordered.with_sorted_rank(df, ["k"], [F.col("x").desc(), F.col("y")])
    w = Window.partitionBy("k").orderBy(F.col("x").desc(), F.col("y"))
    exp = df.withColumn("rank", F.row_number().over(w))
    assert sorted(map(tuple, got.select("k", "x", "y", "rank").collect())) == \
        sorted(map(tuple, exp.select("k", "x", "y", "rank").collect()))


def test_busy_thread_spreads_over_join_partitions(spark):
    # One thread: 400 sequential frames, each with four children.
    rows, zid = [], 0
    for f in range(400):
        zid += 1
        parent = zid
        rows.append((parent, 7, 0, 1, f * 100, f * 100 + 90))
        for c in range(4):
            zid += 1
            rows.append((zid, 7, 1, 2, f * 100 + c * 20, f * 100 + c * 20 + 10))
    zones = make_zones(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = nesting.containment_pairs(zones)
        parts = pairs.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(r["count"] for r in parts) == 1600
    assert len(parts) >= 6
