"""Capture files, store validation and CSV export."""

from __future__ import annotations

import glob
import os
import sqlite3

import pytest

from zonekit.sources import csv, export, sqlite, store
from zonekit.tables import CAPTURE_MANIFEST, FILE_HEADS


@pytest.fixture()
def test_db(tmp_path):
    path = tmp_path / "test.db"
    with sqlite3.connect(path) as conn:
        conn.execute("CREATE TABLE tab1 (col1 INTEGER, col2 TEXT)")
        conn.execute("CREATE TABLE tab2 (col1 INTEGER, col2 TEXT, col3 TEXT)")
        conn.execute("CREATE INDEX tab1_col1 ON tab1 (col1)")
        conn.execute("CREATE VIEW v AS SELECT * FROM tab1")
        conn.executemany("INSERT INTO tab1 VALUES (?, ?)", [(1, "one"), (2, "two"), (3, "three")])
        conn.executemany("INSERT INTO tab2 VALUES (?, ?, ?)",
                         [(1, "one", "ONE"), (2, "two", "TWO"), (3, "three", "THREE")])
    return str(path)


def test_scan_reads_every_row_and_column(spark, test_db):
    df = sqlite.scan_capture_table(spark, [test_db], "tab1", rows_per_partition=2)
    assert df.rdd.getNumPartitions() == 2
    assert sorted((r["col1"], r["col2"]) for r in df.collect()) == [(1, "one"), (2, "two"), (3, "three")]
    assert df.columns == ["capture_id", "rowid", "col1", "col2"]


def test_scan_finds_table_ignoring_case_and_rejects_unknown(spark, test_db):
    df = sqlite.scan_capture_table(spark, [test_db], "TAB2")
    assert df.count() == 3
    with pytest.raises(Exception):
        sqlite.scan_capture_table(spark, [test_db], "nope").collect()


def test_scan_cuts_by_rows_and_reads_untyped_columns_as_text(spark, tmp_path):
    path = str(tmp_path / "sparse.db")
    with sqlite3.connect(path) as conn:
        conn.execute("CREATE TABLE t (a, b INTEGER)")
        conn.execute("INSERT INTO t (rowid, a, b) VALUES (1, 5, 1), (9007199254740993, 'x', NULL)")
    df = sqlite.scan_capture_table(spark, [path], "t")
    assert df.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, df.collect())) == [("sparse", 1, "5", 1), ("sparse", 9007199254740993, "x", None)]
    assert sqlite.scan_capture_table(spark, [path], "t", rows_per_partition=1).count() == 2


def test_dump_as_csv_lines(spark, test_db):
    df = sqlite.scan_capture_table(spark, [test_db], "tab2")
    lines = export.table_dump_lines(df, ["col1", "col2", "col3"])
    assert sorted(r["line"] for r in lines.collect()) == sorted(
        ["col1,col2,col3", "1,one,ONE", "2,two,TWO", "3,three,THREE"])


def test_file_status_and_tables(spark, test_db, tmp_path):
    bad = tmp_path / "not-a-db-file"
    bad.write_text("made-up text standing in for a damaged capture\n")
    paths = spark.createDataFrame([(test_db,), (str(bad),), (str(tmp_path / "missing.db"),)],
                                  "path string")
    status = {r["path"]: r["status"] for r in sqlite.file_status(paths).collect()}
    assert status == {test_db: "ok", str(bad): "not_a_database",
                      str(tmp_path / "missing.db"): "missing"}
    tables = sqlite.file_tables(paths)
    names = sorted(r["name"] for r in tables.filter("type = 'table'").collect())
    assert names == ["tab1", "tab2"]


def test_validation_from_store_listing(spark):
    import datetime

    t = datetime.datetime(2026, 10, 1)
    magic = b"SQLite format 3\x00" + b"\x01" * 20
    heads = spark.createDataFrame([
        ("/s/a.capdb", 100, magic, t), ("/s/b.capdb", 0, b"", t),
        ("/s/c.capdb", 10, b"PK\x03\x04", t), ("/s/d.capdb", 9, b"SQLite fo", t),
        ("/s/e.capdb", 5, b"x", t)], FILE_HEADS)
    manifest = spark.createDataFrame([
        ("/s/a.capdb", "a2", t), ("/s/a.capdb", "a1", t), ("/s/b.capdb", "b", t),
        ("/s/c.capdb", "c", t), ("/s/d.capdb", "d", t), ("/s/A.capdb", "x", t),
        ("/s/a.capdb ", "y", t)], CAPTURE_MANIFEST)
    got = {r["path"]: (r["capture_id"], r["status"])
           for r in store.capture_validate(manifest, heads).collect()}
    assert got == {"/s/a.capdb": ("a1", "ok"), "/s/b.capdb": ("b", "ok"),
                   "/s/c.capdb": ("c", "not_a_database"), "/s/d.capdb": ("d", "not_a_database"),
                   "/s/A.capdb": ("x", "missing"), "/s/a.capdb ": ("y", "missing")}
    assert [r["path"] for r in store.unrequested_files(heads, manifest).collect()] == ["/s/e.capdb"]


def test_report_files_round_trip(spark, tmp_path):
    lines = spark.createDataFrame(
        [("c1", 1, "time,fullname"), ("c1", 2, '5,"a,b"'), ("c2", 1, "time,fullname")],
        "capture_id string, line_no bigint, line string")
    out = str(tmp_path / "reports")
    export.write_lines_per_capture(lines, out)
    files = sorted(glob.glob(os.path.join(out, "capture_id=*", "part-*")))
    contents = {os.path.basename(os.path.dirname(f)): open(f, "rb").read() for f in files
                if os.path.getsize(f)}
    assert contents["capture_id=c1"] == b'time,fullname\r\n5,"a,b"\r\n'
    assert contents["capture_id=c2"] == b"time,fullname\r\n"


def test_csv_cell_quoting(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("plain",), ('q"uote',), ("com,ma",), ("line\nbreak",), (None,)],
                               "v string")
    got = [r[0] for r in df.select(export.csv_cell(F.col("v"))).collect()]
    assert got == ["plain", '"q""uote"', '"com,ma"', '"line\nbreak"', ""]


def test_resolve_text_names_decoded_columns_on_an_empty_table(spark):
    from zonekit.operators import zones as zone_ops
    from zonekit.tables import ZONE_TEXTS

    table = spark.createDataFrame([], "capture_id string, col1 bigint, col2 bigint, "
                                      "textCol1 bigint, textCol2 bigint")
    texts = spark.createDataFrame([], ZONE_TEXTS)
    out = zone_ops.resolve_text(table, texts, ["textCol1", "textCol2"]).drop("textCol1", "textCol2")
    assert out.columns == ["capture_id", "col1", "col2", "textCol1_text", "textCol2_text"]
    assert out.count() == 0


def test_sample_csv_with_doubled_carriage_returns(spark, tmp_path):
    from zonekit.sources import csv as csv_ops
    from zonekit.tables import CSV_LINES

    # The sample report's lines end in CR CR LF; split on LF they keep two CRs.
    raw = b"col1,col2,col3\r\r\n1,one,ONE\r\r\n2,two,TWO\r\r\n3,three,THREE\r\r\n"
    lines = [("simple.csv", i + 1, ln) for i, ln in enumerate(raw.decode().split("\n")[:-1])]
    rows = csv_ops.csv_rows(spark.createDataFrame(lines, CSV_LINES)).orderBy("row_no").collect()
    assert [list(r["cells"]) for r in rows] == [["col1", "col2", "col3"], ["1", "one", "ONE"],
                                               ["2", "two", "TWO"], ["3", "three", "THREE"]]
    profile = {r["col_no"]: (r["header"], r["kind"])
               for r in csv_ops.csv_column_profile(spark.createDataFrame(lines, CSV_LINES)).collect()}
    assert profile == {1: ("col1", "integer"), 2: ("col2", "text"), 3: ("col3", "text")}


def test_timeline_written_per_capture_with_labels(spark, tmp_path):
    tl = spark.createDataFrame(
        [("c1", 1, "frame", 7, 0.5, 2.0, 0), ("c1", 2, "a,b", 7, 0.6, None, 1),
         ("c2", 3, None, 8, 1.0, 3.0, 0)],
        "capture_id string, zone_id bigint, name string, thread_id bigint, start_s double, "
        "duration_ms double, depth int")
    out = str(tmp_path / "timeline")
    export.write_timeline(tl, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["name", "thread id", "start time", "duration (ms)", "depth", "capture_id"]
    got = sorted((r["capture_id"], r["name"], r["duration (ms)"]) for r in back.collect())
    assert got == [("c1", "a,b", None), ("c1", "frame", "2.0"), ("c2", None, "3.0")]
    raw = b"".join(open(f, "rb").read() for f in glob.glob(os.path.join(out, "capture_id=c1", "part-*")))
    assert raw.startswith(b"name,thread id,start time,duration (ms),depth\r\n")


def test_table_dump_checks_the_catalog(spark, data_root):
    from zonekit.plans import store as store_queries

    folder = os.path.join(data_root, "sf0.001")
    lines = store_queries.capture_table_dump(spark, folder, table="TMZONES")
    heads = lines.filter("line LIKE 'start_tsc,%'").count()
    assert heads == lines.select("capture_id").distinct().count() > 0
    with pytest.raises(ValueError):
        store_queries.capture_table_dump(spark, folder, table="tmnothing")


def test_exported_reports_and_dumps_are_one_file_per_capture(spark, data_root, tmp_path):
    from zonekit.operators import profile
    from zonekit.tables import read_table

    folder = os.path.join(data_root, "sf0.001")
    totals = profile.zone_totals(read_table(spark, folder, "zones"), read_table(spark, folder, "zone_texts"))
    out = str(tmp_path / "totals")
    lines = export.export_report(spark, export.totals_lines(totals), out)
    captures = {r[0] for r in lines.select("capture_id").distinct().collect()}
    for cap in captures:
        files = [f for f in glob.glob(os.path.join(out, "files", f"capture_id={cap}", "part-*"))
                 if os.path.getsize(f)]
        assert len(files) == 1
        data = open(files[0], "rb").read()
        assert data.startswith(b"time,fullname\r\n") and data.endswith(b"\r\n")
        assert data.count(b"\r\n") == lines.filter(f"capture_id = '{cap}'").count()
    ticks = read_table(spark, folder, "ticks")
    dump = export.table_dump_lines(ticks, ["tick", "tsc"])
    export.write_dump_per_capture(dump, "tick,tsc", str(tmp_path / "dump"))
    for f in glob.glob(os.path.join(str(tmp_path / "dump"), "capture_id=*", "part-*")):
        if os.path.getsize(f):
            assert open(f, "rb").read().startswith(b"tick,tsc\r\n")


def test_report_lines_find_the_profile_once(spark, hand):
    from zonekit.operators import profile

    lines = export.profile_lines(profile.zone_profile(hand[0], hand[1]))
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5]
    assert lines._jdf.queryExecution().sparkPlan().toString().count("FlatMap") == 1


def test_csv_reports_become_typed_tables(spark, tmp_path):
    lines = spark.createDataFrame([("/r/a", 1, "n,text,N"), ("/r/a", 2, "1,x,0.5"), ("/r/a", 3, "2"), ("/r/b", 1, "only")],
                                  "path string, line_no long, line string")
    written = csv.import_csv_tables(lines, str(tmp_path))
    table = spark.read.parquet(written["/r/a"])
    assert table.dtypes == [("line_no", "bigint"), ("n", "decimal(38,0)"), ("text", "string"), ("col3", "double")]
    assert sorted(map(tuple, table.collect())) == [(2, 1, "x", 0.5), (3, 2, None, None)]
    assert spark.read.parquet(written["/r/b"]).count() == 0


def test_reports_with_equal_columns_stay_apart(spark, tmp_path):
    lines = [(f"/r/{p}", i, line) for p in "abc" for i, line in enumerate(["n,s", f"1,{p}", f"2,{p}{p}"][:1 if p == "c" else 3], 1)]
    written = csv.import_csv_tables(spark.createDataFrame(lines, "path string, line_no long, line string"), str(tmp_path))
    tables = {path: spark.read.parquet(folder) for path, folder in written.items()}
    assert len(set(written.values())) == 3 and all(t.columns == ["line_no", "n", "s"] for t in tables.values())
    assert [[r.s for r in tables[f"/r/{p}"].orderBy("line_no").collect()] for p in "abc"] == [["a", "aa"], ["b", "bb"], []]


def test_sort_index_orders_large_numbers_exactly_both_ways(spark):
    cells = ["-1180591620717411303425", "-1180591620717411303424.0", "9007199254740993", "9007199254740992.0", "nan",
             "1e300", "7.0", " 7 ", "text", "1180591620717411303423", "1180591620717411303424.0"]
    rising = [0, 1, 6, 7, 3, 2, 9, 10, 5, 4, 8]
    falling = [8, 4, 5, 10, 9, 2, 3, 6, 7, 1, 0]
    lines = spark.createDataFrame([("/r", 1, "h")] + [("/r", i + 2, c) for i, c in enumerate(cells)],
                                  "path string, line_no long, line string")
    got = csv.csv_sort_index(lines).collect()
    assert [r.line_no - 2 for r in sorted(got, key=lambda r: r.asc_rank)] == rising
    assert [r.line_no - 2 for r in sorted(got, key=lambda r: r.desc_rank)] == falling
