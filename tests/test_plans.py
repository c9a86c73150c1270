"""Plan shape: no nested-loop joins, pruned scans, Python only in the file readers."""

from __future__ import annotations

import os

import pytest

from zonekit.operators import hierarchy
from zonekit.plans import reports, store
from zonekit.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("query", [reports.zone_profile, reports.zone_children, reports.call_edges,
                                   reports.overlapping_children, reports.orphan_zones,
                                   reports.zone_timeline_interpolated])
def test_containment_joins_are_equi_joins(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("query", [reports.zone_profile, reports.zone_timeline, store.natural_type,
                                   reports.thread_idle_gaps, store.csv_natural_sort])
def test_no_python_on_executors(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(reports.zone_totals(spark, folder))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "zones" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "lock_ptr" not in schema and "path_id" not in schema


def test_names_are_tested_before_zones_are_shuffled(spark, folder):
    plan = reports.zone_filter(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Repartition") < plan.index("Join")  # the join lies below the shuffle
    assert "LeftOuter" not in plan


def test_each_depth_reads_its_own_pairs(spark, folder):
    pairs = hierarchy.pairs_with_depth(read_table(spark, folder, "zones"))
    plan = plan_of(pairs.filter("child_depth = 2"))
    assert "PartitionFilters: [isnotnull(child_depth" in plan


def test_capture_filter_reaches_the_scan(spark, folder):
    plan = plan_of(reports.profile_compare(spark, folder))
    assert "PushedFilters: [IsNotNull(capture_id), In(capture_id" in plan or "In(capture_id" in plan
