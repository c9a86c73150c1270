"""Nesting questions give the same rows however finely captures are cut, and shuffle the zones once."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import make_texts, make_zones
from zonekit.operators import audits, breakdown, call_trees, frames, hierarchy, profile, sizing

TEXTS = [(1, "a"), (2, "b"), (3, "a"), (4, "c")]


def nested_rows(seed: int) -> list[tuple]:
    """Zones that nest on two threads, with some that overhang, touch, stay open or end before they start."""
    draw, rows = random.Random(seed), []

    def add(thread, depth, start, end):
        rows.append((len(rows) + 1, thread, depth, draw.choice([1, 2, 3, 4, 9, None]), start, draw.choice([end] * 12 + [end + 3, None, start - 1])))
        at = start
        while depth < 4 and at < end:
            until = min(end, at + draw.randrange(1 + (end - start) // 2 + 1))
            add(thread, depth + 1, at, until)
            at = until + draw.choice([-1, 0, 0, 2]) if until > at + 1 else until + 1
    for thread in (1, 2):
        for frame in range(3):
            add(thread, 0, 40 * frame, 40 * frame + 35)
    return rows


QUESTIONS = {
    "overlapping_children": lambda z, t, n: audits.overlapping_children(z, slice_rows=n),
    "recursion_report": lambda z, t, n: hierarchy.recursion_report(z, t, n),
    "flame_graph_folded": lambda z, t, n: hierarchy.flame_graph_folded(z, t, n),
    "root_breakdown": lambda z, t, n: hierarchy.root_breakdown(z, t, n),
    "call_edges": lambda z, t, n: breakdown.call_edges(z, t, n),
    "zone_ancestors": lambda z, t, n: hierarchy.zone_ancestors(z, n),
    "zone_profile": lambda z, t, n: profile.sums_per_name(profile.zone_rows(z, t, slice_rows=n), ["name"]),
    "zone_profile_by_depth": lambda z, t, n: profile.sums_per_name(profile.zone_rows(z, t, by_depth=True, slice_rows=n), ["name", "depth"]),
    "thread_profile": lambda z, t, n: profile.sums_per_name(profile.zone_rows(z, t, slice_rows=n), ["thread_id", "name"]).drop("num_inst"),
    "orphan_zones": lambda z, t, n: audits.orphan_zones(z, n),
}


@pytest.mark.parametrize("question", QUESTIONS)
def test_cuts_change_no_row_and_zones_are_shuffled_once(spark, question):
    rows = nested_rows(5)
    zones, texts = make_zones(spark, rows + rows[:9]), make_texts(spark, TEXTS + TEXTS[:1])
    ask = QUESTIONS[question]
    whole, cut = (Counter(map(tuple, ask(zones, texts, n).collect())) for n in (10 ** 9, 4))
    assert whole and whole == cut
    plan = ask(zones, texts, 4)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FlatMap") == 1 and "SortMergeJoin" not in plan


def test_cuts_change_no_call_tree(spark):
    """Trees of zones that are open at a cut are put together from several slices."""
    rows = nested_rows(5)
    again = [(1000 + i, thread, depth, name, start + 500, end and end + 500) for i, thread, depth, name, start, end in rows]
    zones, texts = make_zones(spark, rows + again + rows[:9]), make_texts(spark, TEXTS + TEXTS[:1])
    whole, cut = (Counter(map(tuple, call_trees.repeated_call_trees(zones, texts, n).collect())) for n in (10 ** 9, 4))
    assert whole == cut and max(n_levels for _, _, _, n_levels, *_ in whole) == 5


def test_cuts_change_no_slow_frame_and_nesting_is_found_once(spark):
    rows = nested_rows(5) + [(900, 1, 0, 1, 400, 900), (901, 1, 1, 2, 450, 700), (902, 1, 1, 4, 700, 800), (903, 1, 0, 3, 1000, 1010)]
    zones, texts = make_zones(spark, rows + rows[:9]), make_texts(spark, TEXTS + TEXTS[:1])
    whole, cut = (frames.slow_frame_causes(zones, texts, n) for n in (10 ** 9, 4))
    found = Counter(map(tuple, whole.collect()))
    assert found and found == Counter(map(tuple, cut.collect()))
    plan = cut._jdf.queryExecution().sparkPlan().toString()
    assert "FlatMap" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("ask", [lambda z, t: profile.zone_rows(z, t, slice_rows=4), lambda z, t: hierarchy.flame_graph_folded(z, t, 4)])
def test_more_zones_make_more_tasks_for_slices_and_stacks(spark, monkeypatch, ask):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    zones = make_zones(spark, [(i, 1, 0, i, 2 * i, 2 * i + 1) for i in range(300)])
    found = ask(zones, make_texts(spark, [(i, f"name {i}") for i in range(300)]))
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 300 and max(per_task) < 60
