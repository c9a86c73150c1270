"""Reports stay right when a store grows, and when its data is uneven or extreme."""

from __future__ import annotations

import datetime
import shutil

from pyspark.sql import functions as F

from conftest import LINEAR_TICKS, make_session, make_texts, make_ticks, make_zones
from zonekit.operators import audits, clock, nesting
from zonekit.plans import corpus, reports, store
from zonekit.sources import csv as csv_ops
from zonekit.tables import CAPTURE_CATALOG, CAPTURE_FILE_TABLES, CAPTURE_MANIFEST, CSV_LINES, FILE_HEADS

TEXTS = [(1, "frame"), (2, "work")]


def write_store(spark, folder, capture, mode):
    tables = {"zones": make_zones(spark, [(1, 1, 0, 1, 0, 100), (2, 1, 1, 2, 10, 60)], capture),
              "zone_texts": make_texts(spark, TEXTS, capture), "ticks": make_ticks(spark, LINEAR_TICKS, capture),
              "session_info": make_session(spark, 100, capture)}
    for name, table in tables.items():
        table.write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_reports_see_captures_that_arrive_later(spark, tmp_path):
    def seen():
        return [sorted(map(str, report(spark, str(tmp_path)).drop("capture_id").collect()))
                for report in (reports.zone_totals, reports.zone_profile, reports.clock_rate, reports.zone_self_time)]

    write_store(spark, tmp_path, "a", "overwrite")
    before = seen()
    write_store(spark, tmp_path, "b", "append")
    assert seen() == [sorted(rows * 2) for rows in before]


def test_capture_ids_stay_texts(spark, tmp_path):
    setting = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        for capture in ("007", "7"):
            merged = corpus.merge_zones(spark, make_zones(spark, [(1, 1, 0, 1, 0, 5)], capture), str(tmp_path / "zones"))
        assert sorted(r.capture_id for r in merged.collect()) == ["007", "7"]
        assert dict(merged.dtypes)["capture_id"] == "string"
    finally:
        spark.conf.set(setting, before)


def test_long_zones_do_not_widen_the_bins_of_short_ones(spark):
    n = 3000
    short = [(i, 1, 0, 1, 100 * i, 100 * i + 50) for i in range(n)]
    inner = [(n + i, 1, 1, 2, 100 * i + 5, 100 * i + 10) for i in range(n)]
    zones = make_zones(spark, [*short, *inner, (10 ** 6, 2, 0, 1, 0, 2 ** 50), (10 ** 6 + 1, 1, 0, 1, 10 ** 9, 2 ** 55)])
    pairs = nesting.containment_pairs(zones)
    assert pairs.count() == n and pairs.filter(F.col("child_zone_id") != F.col("parent_zone_id") + n).isEmpty()
    classes = nesting.parent_classes(zones)
    assert classes.filter("klass = 0").first().shares == 1


def test_children_of_one_root_are_shared_out(spark):
    zones = make_zones(spark, [(0, 1, 0, 1, 0, 10 ** 6), *((i, 1, 1, 2, i, i + 1) for i in range(1, 5000))])
    assert nesting.parent_classes(zones).first().shares == 79
    assert nesting.containment_pairs(zones).select("child_zone_id").distinct().count() == 4999


def test_clock_rate_is_exact_for_large_counters(spark):
    ticks = make_ticks(spark, [(i, 2 ** 60 + 1010 * i) for i in range(5)])
    assert clock.clock_rate(ticks, make_session(spark, 100)).first().rate == 101000


def cells(spark, line):
    return csv_ops.csv_rows(spark.createDataFrame([("f", 1, line)], CSV_LINES)).first().cells


def test_text_beside_quotes_is_kept(spark):
    assert cells(spark, '"a"b,c') == ['"a"b', "c"]
    assert cells(spark, 'x "1,2" y,z') == ['x "1,2" y', "z"]
    assert cells(spark, '"1,""2""",,"') == ['1,"2"', "", '"']


def test_long_integers_sort_exactly_and_downwards(spark):
    values = ["1" + "0" * 37, "1" + "0" * 36 + "1", "-" + "9" * 38, "12\u2028", "9007199254740993", "9007199254740992.0"]
    lines = [("f", 1, "n,v"), *(("f", i + 2, f"{i},{v}") for i, v in enumerate(values))]
    found = csv_ops.csv_natural_sort(spark.createDataFrame(lines, CSV_LINES), column=2, ascending=False).collect()
    assert [r.sort_cell for r in sorted(found, key=lambda r: r.sort_rank)] == [values[i] for i in (3, 1, 0, 4, 5, 2)]
    kinds = csv_ops.natural_type(spark.createDataFrame(lines, CSV_LINES)).filter("col_no = 2").collect()
    assert {r.text: r.kind for r in kinds}["12\u2028"] == "text"


def test_profile_run_sees_captures_copied_in(spark, tmp_path):
    """Files that arrive by copying, not through this session, are found by its next run."""
    def arrive(capture):
        landing = tmp_path / f"landing-{capture}"
        write_store(spark, landing, capture, "overwrite")
        path = f"/in/{capture}"
        when = datetime.datetime(2026, 10, 1)
        spark.createDataFrame([(path, capture, when)], CAPTURE_MANIFEST).write.parquet(f"{landing}/capture_manifest.parquet")
        spark.createDataFrame([(path, 100, b"SQLite format 3\0", when)], FILE_HEADS).write.parquet(f"{landing}/file_heads.parquet")
        spark.createDataFrame([(capture, "table", t, t, 1, "") for t in CAPTURE_FILE_TABLES.values()],
                              CAPTURE_CATALOG).write.parquet(f"{landing}/capture_catalog.parquet")
        for table in landing.iterdir():
            (tmp_path / "store" / table.name).mkdir(parents=True, exist_ok=True)
            for part in table.glob("part-*"):
                shutil.copy(part, tmp_path / "store" / table.name)

    seen = []
    for capture in ("a", "b"):
        arrive(capture)
        rows = corpus.run_corpus_profile(spark, str(tmp_path / "store"), str(tmp_path / "run"))
        seen.append(sorted({r.capture_id for r in rows.collect()}))
    assert seen == [["a"], ["a", "b"]]


def test_table_dump_heads_captures_without_rows(spark, tmp_path):
    write_store(spark, tmp_path, "a", "overwrite")
    spark.createDataFrame([(c, "table", "TmTicks", "TmTicks", 1, "") for c in ("a", "bare")],
                          CAPTURE_CATALOG).write.parquet(f"{tmp_path}/capture_catalog.parquet")
    lines = store.capture_table_dump(spark, str(tmp_path)).collect()
    assert {r.capture_id for r in lines if r.line == "tick,tsc"} == {"a", "bare"}


def test_overlaps_among_uneven_children(spark):
    kids = [(i, 1, 1, 2, 100 * i, 100 * i + 50) for i in range(1, 400)] + [(500, 1, 1, 2, 100, 350), (501, 1, 1, 2, 100, 150)]
    zones = make_zones(spark, [(0, 1, 0, 1, 0, 10 ** 5), (9000, 2, 0, 1, 0, 2 ** 60), (9001, 2, 1, 1, 0, 2 ** 59), *kids])
    got = {tuple(r)[1:] for r in audits.overlapping_children(zones).collect()}
    assert got == {(0, 1, 500, 50), (0, 2, 500, 50), (0, 3, 500, 50), (0, 1, 501, 50), (0, 500, 501, 50)}
