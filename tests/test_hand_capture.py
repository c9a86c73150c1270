"""Hand-worked results on a ten-zone capture covering every containment rule."""

from __future__ import annotations

from conftest import make_zones
from zonekit.operators import breakdown, clock, nesting, profile, timeline


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_containment_pairs_follow_inclusive_rules(hand):
    zones, *_ = hand
    pairs = nesting.containment_pairs(zones)
    assert rows(pairs, "parent_zone_id", "child_zone_id") == [
        (1, 2), (1, 3), (1, 7), (2, 5), (3, 4), (6, 7)]


def test_zone_children_keeps_childless_zones(hand):
    zones, *_ = hand
    got = rows(nesting.zone_children(zones), "parent_zone_id", "child_zone_id")
    childless = [z for z in range(1, 11) if z not in (1, 2, 3, 6)]
    assert got == sorted([(1, 2), (1, 3), (1, 7), (2, 5), (3, 4), (6, 7)]
                         + [(z, None) for z in childless], key=lambda t: (t[0], t[1] or 0))


def test_a_reversed_zone_alone_on_its_level_is_a_child(spark):
    zones = make_zones(spark, [(1, 1, 0, 1, 0, 1000), (2, 1, 1, 2, 500, 400)])
    assert rows(nesting.containment_pairs(zones), "parent_zone_id", "child_zone_id", "child_dur") == [(1, 2, -100)]


def test_zone_totals(hand):
    zones, texts, *_ = hand
    got = rows(profile.zone_totals(zones, texts), "rank", "fullname", "time")
    assert got == [(1, "frame", 3600), (2, "render", 800), (3, "update", 700), (4, "io", 50)]


def test_capture_elapsed(hand):
    zones, *_ = hand
    assert rows(profile.capture_elapsed(zones), "elapsed_tsc") == [(3000,)]


def test_zone_profile(hand):
    zones, texts, *_ = hand
    got = rows(profile.zone_profile(zones, texts), "rank", "excl", "incl", "num_inst", "name",
               "thread", "num_parts", "min_depth", "max_depth")
    assert got == [
        (1, 86666, 120000, 2, "frame", 1, 5, 0, 0),
        (2, 20000, 26666, 2, "render", 1, 2, 1, 2),
        (3, 20000, 23333, 2, "update", 1, 2, 1, 1),
        (4, 1666, 1666, 2, "io", 1, 2, 1, 2),
    ]


def test_zone_profile_by_depth(hand):
    zones, texts, *_ = hand
    got = rows(breakdown.zone_profile_by_depth(zones, texts), "excl", "incl", "num_inst", "name",
               "thread", "num_parts", "min_depth", "max_depth")
    assert got == sorted([
        (86666, 120000, 2, "frame", 1, 5, 0, 0),
        (20000, 23333, 2, "update", 1, 2, 1, 1),
        (13333, 20000, 1, "render", 1, 1, 1, 1),
        (6666, 6666, 1, "render", 1, 1, 2, 2),
        (1666, 1666, 1, "io", 2, 1, 2, 2),
        (0, 0, 1, "io", 1, 1, 1, 1),
    ])


def test_clock_rate_linear(hand):
    _, _, ticks, session = hand
    got = clock.clock_rate(ticks, session).collect()
    assert [(r["n_ticks"], r["rate"]) for r in got] == [(5, 1000.0)]


def test_zone_timeline(hand):
    zones, texts, ticks, session = hand
    tl = {r["zone_id"]: r for r in timeline.zone_timeline(zones, texts, ticks, session).collect()}
    assert len(tl) == 10
    assert tl[5]["name"] is None
    assert tl[6]["start_s"] == 1.0 and tl[6]["duration_ms"] == 2000.0
    assert tl[9]["start_s"] == 0.5 and tl[9]["duration_ms"] == 300.0


def test_inclusive_totals_and_attach(hand):
    zones, *_ = hand
    totals = profile.zone_inclusive_totals(zones)
    assert rows(totals, "fullname_id", "total_tsc", "n_zones") == [
        (1, 3600, 3), (2, 700, 2), (3, 800, 2), (4, 50, 2), (99, 100, 1)]
    by_depth = profile.zone_inclusive_totals_by_depth(zones)
    joined = profile.attach_zone_totals(zones, by_depth, by_depth=True)
    got = {r["zone_id"]: r["total_tsc"] for r in joined.collect()}
    assert got[3] == 600 and got[4] == 200 and got[10] == 50 and len(got) == 10


def test_named_zones_and_rank_zones(hand):
    from zonekit.operators import zones as zone_ops

    zones, texts, *_ = hand
    named = zone_ops.named_zones(zones, texts)
    assert named.count() == 9 and named.filter("name IS NULL").count() == 0
    totals = profile.zone_totals(zones, texts).drop("rank").withColumnRenamed("fullname", "name")
    ranked = profile.rank_zones(totals, "time")
    assert rows(ranked, "rank", "name") == [(1, "frame"), (2, "render"), (3, "update"), (4, "io")]
