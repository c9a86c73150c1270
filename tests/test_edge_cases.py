"""Edge cases of the profile, the clock and cell typing, worked by hand."""

from __future__ import annotations

import math

import pytest

from conftest import make_session, make_texts, make_ticks, make_zones
from zonekit.operators import clock, profile
from zonekit.sources import csv as csv_ops
from zonekit.tables import CSV_LINES


def profile_of(spark, zones, texts):
    return {r["name"]: r for r in profile.zone_profile(make_zones(spark, zones),
                                                       make_texts(spark, texts)).collect()}


def test_negative_self_time_truncates_toward_zero(spark):
    zones = [(1, 1, 0, 1, 0, 100), (2, 1, 1, 2, 0, 80), (3, 1, 1, 2, 20, 100), (4, 2, 0, 3, 0, 700)]
    got = profile_of(spark, zones, [(1, "p"), (2, "c"), (3, "z")])
    assert got["p"]["excl"] == -8571


def test_one_text_under_two_ids_merges(spark):
    got = profile_of(spark, [(1, 1, 0, 1, 0, 10), (2, 1, 0, 2, 20, 50)], [(1, "a"), (2, "a")])
    assert got["a"]["incl"] == 80000


def test_zero_span_gives_null_shares(spark):
    got = profile_of(spark, [(1, 1, 0, 1, 5, 5)], [(1, "a")])
    assert got["a"]["excl"] is None and got["a"]["incl"] is None


def test_large_span_is_exact(spark):
    got = profile_of(spark, [(1, 1, 0, 1, 0, 100000000000000)], [(1, "a")])
    assert got["a"]["incl"] == 100000


def test_open_zone_counts_but_adds_no_time(spark):
    got = profile_of(spark, [(1, 1, 0, 1, 0, 10), (2, 1, 0, 1, 20, None)], [(1, "a")])
    assert (got["a"]["incl"], got["a"]["num_inst"], got["a"]["num_parts"]) == (100000, 2, 2)


def test_no_zones_keeps_schema(spark):
    zones = make_zones(spark, [(1, 1, 0, 1, 0, 10)]).limit(0)
    out = profile.zone_profile(zones, make_texts(spark, [(1, "a")]))
    assert out.count() == 0
    assert out.columns == profile.PROFILE_COLUMNS


def test_repeated_rows_count_once(spark):
    rows = [(1, 1, 0, 1, 0, 100), (1, 1, 0, 1, 0, 100), (2, 1, 1, 2, 10, 20), (2, 1, 1, 2, 10, 20)]
    got = profile_of(spark, rows, [(1, "p"), (2, "c"), (2, "c")])
    assert got["p"]["excl"] == 90000 and got["p"]["num_parts"] == 1


@pytest.mark.parametrize("ticks,expected", [
    ([(1, 0), (2, 10), (3, 30), (4, 70), (5, 150)], 4000.0),
    ([(1, 0), (2, 10), (3, 30), (4, 70)], 4000.0),
    ([(1, 0), (2, 10), (3, 30)], 2000.0),
    ([(1, 0), (2, 10)], None),
    ([(1, 0), (2, 10), (2, 20)], None),
])
def test_uneven_and_bad_clocks(spark, ticks, expected):
    rate = clock.clock_rate(make_ticks(spark, ticks), make_session(spark, 100)).first()["rate"]
    assert rate == expected


def test_capture_without_session_row_has_null_rate(spark):
    ticks = make_ticks(spark, [(1, 10), (2, 20), (3, 30)])
    session = make_session(spark, 100, capture="other")
    got = {r["capture_id"]: r for r in clock.clock_rate(ticks, session).collect()}
    assert got["c1"]["rate"] is None and got["other"]["n_ticks"] == 0


def test_first_session_row_wins(spark):
    s = make_session(spark, 100, row_id=2).unionByName(make_session(spark, 1000, row_id=1))
    r = clock.session_first_row(s).first()
    assert (r["ticks_per_second"], r["n_rows"]) == (1000, 2)


INTEGERS = ["7", " 7 ", "+7", "007", "99999999999999999999"]
FLOATS = ["1.0", "1e3", ".5", "5.", "inf", "-Infinity", "nan"]
TEXTS = ["", "abc", "1d", "1f", "0x10", "0x1p3", "1_000"]


def typed(spark, cells):
    lines = ["head"] + [c if c == "" else c for c in cells]
    df = spark.createDataFrame(
        [("f", i + 1, '""' if c == "" else c) for i, c in enumerate(lines)], CSV_LINES)
    return {r["line_no"]: r for r in csv_ops.natural_type(df).collect()}


def test_cell_kinds(spark):
    cells = INTEGERS + FLOATS + TEXTS
    got = typed(spark, cells)
    kinds = [got[i + 2]["kind"] for i in range(len(cells))]
    assert kinds == ["integer"] * 5 + ["float"] * 7 + ["text"] * 7
    assert got[6]["int_value"] == 99999999999999999999
    assert math.isnan(got[2 + 5 + 6]["float_value"])


def test_natural_order(spark):
    # Expected ascending order of the natural sort.
    order = ["-1", "2.5", " 7 ", "9", "10", "1e3", "9007199254740992", "9007199254740993",
             "inf", "", "0x1p3", "1d", "Zed", "abc"]
    shuffled = order[::-1]
    lines = [("f", 1, "col")] + [("f", i + 2, '""' if c == "" else c) for i, c in enumerate(shuffled)]
    df = spark.createDataFrame(lines, CSV_LINES)
    got = sorted(csv_ops.csv_natural_sort(df).collect(), key=lambda r: r["sort_rank"])
    assert [r["sort_cell"] for r in got] == order


def test_csv_rows_split_and_unquote(spark):
    lines = [("f", 1, "a,b\r\r"), ("f", 2, "\r"), ("f", 3, '1,"x, ""y"""'), ("f", 4, '2,""'),
             ("f", 5, "3"), ("f", 6, "4,5,6")]
    got = {r["line_no"]: (r["row_no"], list(r["cells"]))
           for r in csv_ops.csv_rows(spark.createDataFrame(lines, CSV_LINES)).collect()}
    assert got == {1: (1, ["a", "b"]), 3: (2, ["1", 'x, "y"']), 4: (3, ["2", ""]),
                   5: (4, ["3"]), 6: (5, ["4", "5", "6"])}


def test_import_csv_tables_types_columns(spark, tmp_path):
    lines = [("r.csv", 1, "n,x,label"), ("r.csv", 2, "1,2.5,a"), ("r.csv", 3, "2,inf,b"),
             ("r.csv", 4, "3,1"), ("s.csv", 1, "only"), ("s.csv", 2, "x")]
    written = csv_ops.import_csv_tables(spark.createDataFrame(lines, CSV_LINES), str(tmp_path))
    r = spark.read.parquet(written["r.csv"])
    assert [(f.name, f.dataType.simpleString()) for f in r.schema.fields] == [
        ("line_no", "bigint"), ("n", "decimal(38,0)"), ("x", "double"), ("label", "string")]
    rows = {row["line_no"]: row for row in r.collect()}
    assert rows[3]["x"] == float("inf") and rows[4]["label"] is None
    assert spark.read.parquet(written["s.csv"]).columns == ["line_no", "only"]
