"""Approximate queries checked against brute-force answers within their stated bounds."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import make_zones
from zonekit.operators import approx, sizing
from zonekit.operators.zones import distinct_zones
from zonekit.plans import store
from zonekit.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def named_durations(spark, folder) -> pd.DataFrame:
    z = read_table(spark, folder, "zones").dropDuplicates(["capture_id", "zone_id"]).toPandas()
    t = read_table(spark, folder, "zone_texts").dropDuplicates(["capture_id", "id"]).toPandas()
    m = z.merge(t, left_on=["capture_id", "fullname_id"], right_on=["capture_id", "id"])
    return m.rename(columns={"content": "name"})


def rank_ok(values, v, q, n) -> bool:
    """True when ``v`` is the value at some rank within the allowed distance of ceil(q n)."""
    target = math.ceil(q * n)
    slack = 0.01 * n + 1
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= slack for r in ranks)


def test_duration_percentiles_within_rank_bound(spark, folder):
    m = named_durations(spark, folder)
    m = m[m["end_tsc"].notna()].copy()
    m["d"] = (m["end_tsc"] - m["start_tsc"]).astype("int64")
    got = store.duration_percentiles(spark, folder).toPandas()
    groups = {k: sorted(g["d"].tolist()) for k, g in m.groupby(["capture_id", "name"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.capture_id, r.name)]
        assert r.n_zones == len(vals)
        for q, v in ((0.5, r.p50_tsc), (0.9, r.p90_tsc), (0.99, r.p99_tsc)):
            assert rank_ok(vals, v, q, len(vals)), (r.capture_id, r.name, q)


def test_zone_stats_approx_within_five_percent(spark, folder):
    m = named_durations(spark, folder)
    exact = m.groupby(["capture_id", "name"])["start_tsc"].nunique()
    got = store.zone_stats_approx(spark, folder).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact[(r.capture_id, r.name)]
        assert abs(r.approx_num_inst - e) <= 0.05 * e


def test_heavy_names_bounds(spark, folder):
    m = named_durations(spark, folder)
    counts = m.groupby(["capture_id", "name"]).size()
    totals = m.groupby("capture_id").size()
    got = store.approx_heavy_names(spark, folder).toPandas()
    reported = {(r.capture_id, r.name): r.est_count for r in got.itertuples()}
    for (cap, name), c in counts.items():
        n = totals[cap]
        if c >= 0.02 * n:
            assert (cap, name) in reported
        if c < 0.01 * n:
            assert (cap, name) not in reported
        if (cap, name) in reported:
            assert abs(reported[(cap, name)] - c) <= 0.005 * n


def test_corpus_percentiles_use_each_capture_rate(spark, folder):
    from zonekit.plans import reports

    rates = reports.clock_rate(spark, folder).toPandas().dropna(subset=["rate"])
    m = named_durations(spark, folder)
    m = m[m["end_tsc"].notna()].merge(rates, on="capture_id")
    m["ms"] = (m["end_tsc"] - m["start_tsc"]).astype("float64") * 1000.0 / m["rate"]
    groups = {k: sorted(g["ms"].tolist()) for k, g in m.groupby("name")}
    got = store.corpus_duration_percentiles(spark, folder).toPandas()
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[r.name]
        assert r.n_zones == len(vals)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            near = [x for x in vals if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-12)]
            assert near and rank_ok(vals, near[0], q, len(vals)), (r.name, q)


def test_percentile_accuracy_constant_is_tight_enough():
    assert 1 / approx.PERCENTILE_ACCURACY < 0.01


def test_more_zones_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    zones = make_zones(spark, [(i, 1, 0, 1, i, i + 1) for i in range(300)])
    per_task = distinct_zones(zones, ["fullname_id"]).groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.count(F.lit(1)), F.sum("count")).first()[1] == 300
    assert per_task.agg(F.max("count")).first()[0] < 40
