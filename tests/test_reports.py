"""Frames, trends, serial time and recurring call trees against plain versions on made-up captures."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from conftest import make_texts, zone_rows
from zonekit.operators import activity, breakdown, call_trees, hierarchy, nesting, profile, serial, trends
from zonekit.tables import SESSION_INFO, ZONE_TEXTS, ZONES

NAMES = [(1, "frame"), (2, "draw"), (3, "load"), (4, "draw"), (5, "")]


@pytest.fixture(scope="module")
def captures():
    """``{capture: zone rows}`` with nesting, gaps, overlaps, empty and open zones, and names without a text."""
    draw = random.Random(12)
    found = {}
    for capture in ("a", "b", "ü"):
        rows, zone_id = [], 0
        for thread in (1, 2, -3):
            for _ in range(14):
                start = draw.randrange(300)
                spans = [(0, start, start + draw.randrange(40))]
                while spans:
                    depth, begin, end = spans.pop()
                    zone_id += 1
                    rows.append((zone_id, thread, depth, draw.choice([1, 2, 3, 4, 5, 9, None]), begin, None if draw.random() < 0.03 else end))
                    if depth < 3 and end > begin:
                        for _ in range(draw.randrange(3)):
                            at = draw.randrange(begin, end)
                            spans.append((depth + 1, at, min(end + draw.randrange(2), at + draw.randrange(15))))
        found[capture] = rows
    return found


@pytest.fixture(scope="module")
def store(spark, captures):
    zones = [row for capture, rows in captures.items() for row in zone_rows(rows + rows[:5], capture)]
    texts = [(capture, i, t) for capture in captures for i, t in NAMES]
    return spark.createDataFrame(zones, ZONES), spark.createDataFrame(texts, ZONE_TEXTS)


def test_serial_time_matches_counting_every_cycle(captures, store):
    names = dict(NAMES)
    expected = Counter()
    for capture, rows in captures.items():
        timed = [r for r in rows if r[5] is not None and r[5] > r[4]]
        for cycle in range(400):
            running = [r for r in timed if r[4] <= cycle < r[5]]
            busy = {r[1] for r in running if r[2] == 0}
            if len(busy) == 1:
                inner = min((r for r in running if r[1] in busy), key=lambda r: (-r[2], -r[4], r[0]))
                expected[capture, names.get(inner[3])] += 1
    for rows in (50, 10 ** 6):
        got = serial.serial_bottlenecks(*store, bucket_rows=rows).collect()
        assert {(r.capture_id, r.name): r.serial_tsc for r in got} == expected and len(got) == len(expected)
    alone = {r.capture_id: r.tsc for r in activity.capture_parallelism(store[0]).filter("n_busy = 1").collect()}
    assert alone == {c: sum(n for (capture, _), n in expected.items() if capture == c) for c in alone}


def test_repeated_trees_match_comparing_whole_trees(captures, store):
    names = dict(NAMES)
    trees = defaultdict(list)
    for capture, rows in captures.items():
        def tree(zone):
            below = [r for r in rows if r[1] == zone[1] and r[2] == zone[2] + 1 and None not in (r[5], zone[5])
                     and zone[4] <= r[4] <= zone[5] and r[5] <= zone[5]]
            return repr(names.get(zone[3])), tuple(sorted(tree(r) for r in below))
        for row in rows:
            trees[tree(row)].append((capture, row[0], None if row[5] is None else row[5] - row[4]))

    def levels(t):
        return 1 + max(map(levels, t[1]), default=0)
    expected = set()
    for t, found in trees.items():
        if len(found) > 1:
            known = [d for *_, d in found if d is not None]
            expected.add((*min(found)[:2], None if t[0] == "None" else eval(t[0]), levels(t), len(found), len({c for c, *_ in found}),
                          sum(known) if known else None))
    assert {tuple(r) for r in call_trees.repeated_call_trees(*store).collect()} == expected


def test_change_points_match_trying_every_cut(spark):
    draw = random.Random(3)
    zones, texts, sessions, shares = [], [], [], defaultdict(dict)
    for i in range(24):
        capture, platform = f"c{draw.randrange(10 ** 6):06}{i}", ["pc", None, "", "one"][0 if i < 14 else 1 if i < 20 else 2 if i < 23 else 3]
        spans = [draw.choice([0, 0, 5, 9]), draw.choice([7, 7, 20]) if i % 14 > 6 else 7, 3]
        rows = [(0, 1, 0, 9, 0, 100)] + [(n + 1, 1, 0, n + 1, 0, d) for n, d in enumerate(spans) if d]
        zones += zone_rows(rows, capture)
        texts += [(capture, 1, "sometimes"), (capture, 2, "slower"), (capture, 3, "same")]
        started = datetime.datetime(2026, 10, 1) + datetime.timedelta(days=draw.randrange(20))
        sessions += [(capture, 5, 1, datetime.datetime(2020, 1, 1), "other", "late"), (capture, 2, 1, started, platform, f"b{i}")]
        shares[platform][started, capture, f"b{i}"] = dict(zip(("sometimes", "slower", "same"), (d * 1000 for d in spans)))
    zones += zone_rows([(1, 1, 0, 1, 5, 5)], "empty") + zone_rows([(1, 1, 0, 1, 5, 50)], "no session")
    texts += [("no session", 1, "sometimes")]

    def error(values):
        return sum((v - Fraction(sum(values), len(values))) ** 2 for v in values)
    expected = {}
    for platform, found in shares.items():
        order = sorted(found)
        for name in ("sometimes", "slower", "same"):
            x = [found[c][name] for c in order]
            if error(x):
                cut = min(range(1, len(x)), key=lambda k: (error(x[:k]) + error(x[k:]), k))
                expected[platform, name] = (order[cut][1], order[cut][2], cut, len(x) - cut, sum(x[:cut]) / cut, sum(x[cut:]) / (len(x) - cut),
                                            float(1 - (error(x[:cut]) + error(x[cut:])) / error(x)))
    got = trends.profile_change_points(spark.createDataFrame(zones, ZONES), spark.createDataFrame(texts, ZONE_TEXTS),
                                       spark.createDataFrame(sessions, SESSION_INFO)).collect()
    assert {(r.platform, r.name) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        assert tuple(r)[2:6] == expected[r.platform, r.name][:4]
        assert tuple(r)[6:] == pytest.approx(expected[r.platform, r.name][4:])


def test_profile_survives_any_bounds(spark):
    top, low = 2 ** 63 - 1, -2 ** 63
    plain = [(1, 1, 0, 1, 0, 1000), (2, 1, 1, 2, 10, 60), (3, 1, 1, 2, 100, 160)]
    odd = [(1, 1, 0, 1, 0, top), (2, 1, 1, 2, 10, 2 ** 60), (3, 1, 1, 2, low, top), (4, 1, 2 ** 30, 2, low, 5), (5, 2, 0, 1, -50, top), (6, 2, 1, 2, -9, top)]
    texts = make_texts(spark, NAMES, "a").union(make_texts(spark, NAMES, "b"))
    alone = profile.zone_profile(spark.createDataFrame(zone_rows(plain, "a"), ZONES), texts).collect()
    both = spark.createDataFrame(zone_rows(plain, "a") + zone_rows(odd, "b"), ZONES)
    assert sorted(profile.zone_profile(both, texts).filter("capture_id = 'a'").collect()) == sorted(alone)
    pairs = {(r.parent_zone_id, r.child_zone_id) for r in nesting.containment_pairs(both).filter("capture_id = 'b'").collect()}
    assert pairs == {(1, 2), (5, 6)}
    for report in (breakdown.call_edges, hierarchy.root_breakdown, hierarchy.flame_graph_folded, profile.zone_totals):
        assert report(both, texts).filter("capture_id = 'a'").count() > 0
