"""Capture files held as bytes: loading, setting rows aside, reruns, and CSV dumps."""

from __future__ import annotations

import glob
import os
import sqlite3

import pytest

from zonekit.plans import captures
from zonekit.sources import inbox

FILES = "path string, content binary"


def database(*statements: str) -> bytes:
    connection = sqlite3.connect(":memory:")
    for statement in statements:
        connection.execute(statement)
    connection.commit()
    return connection.serialize()


@pytest.fixture(scope="module")
def capture() -> bytes:
    """A made-up capture: other letter case, columns out of order, one missing, some rows unusable."""
    return database(
        "CREATE TABLE TmZones (depth, START_TSC, end_tsc, line, flags, thread_id, process_id, lock_ptr, fullname_id, extra)",
        "INSERT INTO TmZones (rowid, depth, start_tsc, thread_id, process_id) VALUES (7, 0, 100, 1, 1), (900000000, 1, 150, 1, 1)",
        "INSERT INTO TmZones (depth, start_tsc, thread_id, process_id) VALUES (0, 'soon', 1, 1), (0, 1.5, 1, 1), (0, 5, NULL, 1)",
        "CREATE TABLE tmexpandedtext (id, content)", "INSERT INTO tmexpandedtext VALUES (1, 'a,b'), (1, 'a,b')",
        "CREATE TABLE tmticks (tick, tsc)", "CREATE TABLE tmsessioninfo (ticks_per_second)",
        "INSERT INTO tmsessioninfo VALUES (1000)")


def test_import_loads_usable_rows_once(spark, tmp_path, capture):
    files = spark.createDataFrame([("/in/a", capture), ("/in/cut", capture[:-1]), ("/in/text", b"not a capture"),
                                   ("/in/none", b""), ("/in/some", database("CREATE TABLE tmzones (depth)"))], FILES)
    out = str(tmp_path / "loaded")
    for _ in range(2):
        listed = {r.path: tuple(r)[1:] for r in inbox.import_files(spark, files, out).collect()}
        assert listed == {"/in/a": ("ok", 2, 2, 0, 1, 3), "/in/cut": ("unreadable", 0, 0, 0, 0, 0),
                          "/in/text": ("unreadable", 0, 0, 0, 0, 0), "/in/none": ("incomplete", 0, 0, 0, 0, 0),
                          "/in/some": ("incomplete", 0, 0, 0, 0, 0)}
        zones = inbox.imported(spark, out, "zones").select("path", "row_id", "start_tsc", "path_id").collect()
        assert sorted(map(tuple, zones)) == [("/in/a", 7, 100, None), ("/in/a", 900000000, 150, None)]
    assert inbox.imported(spark, out, "rejected").count() == 3
    assert {r.content for r in inbox.imported(spark, out, "texts").collect()} == {"a,b"}


def test_dump_writes_each_table_with_its_header(spark, tmp_path):
    content = database("CREATE TABLE t (a, \"b,c\")", "CREATE TABLE empty (x)",
                       "INSERT INTO t VALUES (41.0, 'say \"hi\"'), (0.00001, NULL), (1.5e16, ' x ')")
    files = spark.createDataFrame([("/in/a b", content), ("/in/text", b"not a capture")], FILES)
    lines = inbox.dump_files(spark, files, str(tmp_path / "dump"))
    assert {(r.table_name, r.row_id, r.line) for r in lines.collect()} == {
        ("t", None, 'a,"b,c"'), ("t", 1, '41.0,"say ""hi"""'), ("t", 2, "1e-05,"), ("t", 3, "1.5e+16, x "),
        ("empty", None, "x")}
    written = [open(f, newline="").read() for f in glob.glob(f"{tmp_path}/dump/files/*/*/*.txt")]
    assert sorted(written) == ['a,"b,c"\r\n41.0,"say ""hi"""\r\n1e-05,\r\n1.5e+16, x \r\n', "x\r\n"]


def test_folder_of_files_gives_their_profiles(spark, tmp_path):
    """Hand-worked: made-up files with awkward names, one without use, one damaged inside."""
    rows = [(0, 1000, 0, 1, 1), (100, 400, 1, 1, 2), (500, 600, 1, 1, 3), (0, 500, 0, 2, 1)]
    zones = [f"INSERT INTO tmzones (start_tsc, end_tsc, depth, thread_id, process_id, fullname_id) VALUES ({a}, {b}, {d}, {t}, 1, {n})"
             for a, b, d, t, n in rows]
    good = database("CREATE TABLE tmzones (start_tsc, end_tsc, depth, thread_id, process_id, fullname_id)", *zones,
                    "INSERT INTO tmzones (start_tsc, end_tsc, depth, thread_id, process_id, fullname_id) VALUES ('x', 9, 0, 1, 1, 1)",
                    "CREATE TABLE tmexpandedtext (id, content)",
                    "INSERT INTO tmexpandedtext VALUES (1, 5), (1, 'frame'), (1, 'later'), (2, 'draw'), ('3', 'text id')",
                    "CREATE TABLE tmticks (tick, tsc)", "CREATE TABLE tmsessioninfo (ticks_per_second)",
                    "CREATE TABLE tmlogmessages (TSC, message)",
                    "INSERT INTO tmlogmessages VALUES (150, 'two\nlines '), (150, 'two\nlines '), (9999, 7), ('soon', 'no time')")
    filler = [f"INSERT INTO tmzones (start_tsc, end_tsc, depth, thread_id, process_id) VALUES ({i}, {i}, 0, 1, 1)" for i in range(3000)]
    damaged = bytearray(database("CREATE TABLE tmzones (start_tsc, end_tsc, depth, thread_id, process_id, fullname_id)", *filler,
                                 "CREATE TABLE tmexpandedtext (id, content)", "CREATE TABLE tmticks (tick, tsc)",
                                 "CREATE TABLE tmsessioninfo (ticks_per_second)"))
    middle = len(damaged) // 2 // 4096 * 4096
    damaged[middle:middle + 4096] = b"\xff" * 4096
    names = ["run#1.db", "a?b%25 c.db", "plain"]
    folder = tmp_path / "in"
    (folder / "below").mkdir(parents=True)
    for name in names:
        (folder / name).write_bytes(good)
    (folder / "below" / "damaged.db").write_bytes(damaged)
    (folder / "notes.txt").write_bytes(b"no capture")
    before = sorted(p.name for p in folder.rglob("*"))

    out = str(tmp_path / "out")
    for _ in range(2):
        got = captures.profile_capture_folder(spark, str(folder), out)
        assert got.columns[:3] == ["path", "rank", "excl"]
        found = {(inbox.local_path(r.path), *tuple(r)[1:]) for r in got.collect()}
        # frame: (1000 - 300 - 100) + 500 of a span of 1000 cycles; the name with a text id is unknown
        assert found == {(str(folder / n), *row) for n in names for row in (
            (1, 110000, 150000, 1, "frame", 1, 3, 0, 0), (2, 30000, 30000, 1, "draw", 1, 1, 1, 1))}
    assert sorted(p.name for p in folder.rglob("*")) == before
    listed = {os.path.basename(r.path): (r.status, r.n_zones, r.n_rejected) for r in inbox.imported(spark, f"{out}/loaded", "files").collect()}
    assert listed == {**dict.fromkeys(names, ("ok", 4, 1)), "damaged.db": ("unreadable", 0, 0), "notes.txt": ("unreadable", 0, 0)}
    assert len(glob.glob(f"{out}/stores/version=1/reports/*/*.txt")) == 3

    held = spark.createDataFrame([("/in/good", good), ("/in/damaged", bytes(damaged))], FILES)
    from_bytes = inbox.import_files(spark, held, str(tmp_path / "bytes"))
    assert {r.path: (r.status, r.n_zones) for r in from_bytes.collect()} == {"/in/good": ("ok", 4), "/in/damaged": ("unreadable", 0)}
    assert inbox.imported(spark, str(tmp_path / "bytes"), "zones").count() == 4
    assert {r.path for r in inbox.dump_lines(held).filter("table_name = 'tmzones'").collect()} == {"/in/good"}

    held.write.parquet(str(tmp_path / "capture_files.parquet"))
    context = captures.log_message_context(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in context} == {
        *(("/in/good", i, 150, "two\nlines ", t, s) for i in (1, 2) for t, s in ((1, "frame;draw"), (2, "frame"))),
        ("/in/good", 3, 9999, None, None, None), ("/in/good", 4, None, "no time", None, None)}
    assert len(context) == 6


def test_files_are_listed_without_sorting_their_rows(spark):
    landed = spark.createDataFrame([], inbox.LANDED_COLUMNS)
    assert "SortAggregate" not in inbox._listed(landed)._jdf.queryExecution().sparkPlan().toString()
