"""Properties: the bin width never changes the pairs; captures never affect each other."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import make_texts, make_zones
from zonekit.operators import nesting, profile

ZONE = st.tuples(st.integers(1, 2), st.integers(0, 3), st.integers(1, 4),
                 st.integers(0, 60), st.one_of(st.none(), st.integers(0, 30)))


def brute_pairs(rows):
    out = set()
    for p in rows:
        for c in rows:
            _, pt, pd_, _, ps, pe = p
            _, ct, cd, _, cs, ce = c
            if (pe is None or ce is None or pt != ct or cd != pd_ + 1):
                continue
            if ps <= cs <= pe and ce <= pe:
                out.add((p[0], c[0]))
    return out


def build(draw_rows):
    rows = []
    for i, (thread, depth, name, start, length) in enumerate(draw_rows):
        end = None if length is None else start + length - 5
        rows.append((i + 1, thread, depth, name, start, end))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ZONE, min_size=1, max_size=25), st.sampled_from([1, 2, 6, 40]))
def test_pairs_do_not_depend_on_duration_classes(spark, drawn, bits):
    rows = build(drawn)
    zones = make_zones(spark, rows + rows[:3])
    got = nesting.containment_pairs(zones, bits=bits)
    pairs = [(r["parent_zone_id"], r["child_zone_id"]) for r in got.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == brute_pairs(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ZONE, min_size=1, max_size=20), st.lists(ZONE, min_size=1, max_size=20))
def test_captures_are_independent(spark, a, b):
    texts = [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    za, zb = make_zones(spark, build(a), "A"), make_zones(spark, build(b), "B")
    ta, tb = make_texts(spark, texts, "A"), make_texts(spark, texts, "B")
    both = profile.zone_profile(za.unionByName(zb), ta.unionByName(tb))
    alone = profile.zone_profile(za, ta).unionByName(profile.zone_profile(zb, tb))
    assert Counter(map(tuple, both.collect())) == Counter(map(tuple, alone.collect()))


def test_self_time_sums_to_root_time_when_well_nested(spark):
    rows = [(1, 1, 0, 1, 0, 100), (2, 1, 1, 2, 0, 40), (3, 1, 1, 3, 50, 100),
            (4, 1, 2, 4, 60, 70), (5, 1, 2, 4, 70, 90), (6, 2, 0, 1, 10, 20)]
    st_ = nesting.zone_self_time(make_zones(spark, rows))
    total_self = sum(r["self_tsc"] for r in st_.collect())
    assert total_self == 100 + 10
