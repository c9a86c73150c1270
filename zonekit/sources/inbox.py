"""Whole capture files: loading them into tables and dumping them as CSV.

``files`` has one row per file, with its ``path``.  With a column ``content``,
all its bytes, SQLite opens those in memory inside a task, and executors need no
shared mount.  Without it tasks open the files where they lie, whatever their
size, and share out the rows of each.  Rows leave in batches of bounded size.
Files that SQLite cannot read, or not to the end, never fail a job.
"""

from __future__ import annotations

import os
import sqlite3
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.operators.sizing import broadcast_if_small
from zonekit.session import checkpoint_root, path_exists, ship_package
from zonekit.sources.sqlite import connect, row_ranges
from zonekit.tables import SCHEMAS

MAGIC = b"SQLite format 3\x00"
BATCH_ROWS = 20_000
TASK_ROWS = 500_000  # rows of one file that a task reads
MOST_TASKS = 10_000

ZONE_CELLS = ["start_tsc", "end_tsc", "depth", "line", "flags", "thread_id", "process_id",
              "lock_ptr", "fullname_id", "filename_id", "path_id"]
REQUIRED_CELLS = ["start_tsc", "depth", "thread_id", "process_id"]

# Each analysis table: the file's table, its whole-number cells, its text cells.
LOADED = {
    "zones": ("tmzones", ZONE_CELLS, []),
    "texts": ("tmexpandedtext", ["id"], ["content"]),
    "ticks": ("tmticks", ["tick", "tsc"], []),
    "sessions": ("tmsessioninfo", ["ticks_per_second"], []),
}
# Loaded where a usable file has the table with all these cells.
OPTIONAL = {"messages": ("tmlogmessages", ["tsc"], ["message"])}
TABLES = LOADED | OPTIONAL
NUMBERS = list(dict.fromkeys(c for _, numbers, _ in TABLES.values() for c in numbers))
LANDED = pa.schema([("path", pa.string()), ("kind", pa.string()), ("row_id", pa.int64()),
                    *((c, pa.int64()) for c in NUMBERS), ("content", pa.string()), ("message", pa.string()), ("rejected", pa.string())])
LANDED_COLUMNS = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in LANDED)


def _is_whole(head: bytes, size: int) -> bool:
    """Whether a file with these first 100 bytes is a database with all the pages it should have."""
    page = int.from_bytes(head[16:18], "big")
    pages = (65536 if page == 1 else page) * int.from_bytes(head[28:32], "big")
    return head[:16] == MAGIC and size >= max(pages, 100)


def _with_catalog(connection: sqlite3.Connection) -> sqlite3.Connection | None:
    connection.text_factory = lambda raw: raw.decode("utf-8", "replace")
    try:
        tables(connection)
    except sqlite3.DatabaseError:
        return None
    return connection


def open_content(content: bytes | None) -> sqlite3.Connection | None:
    """The database in ``content``; None if it is none or was cut short.  No bytes are an empty database."""
    connection = sqlite3.connect(":memory:")
    if content and not _is_whole(content[:100], len(content)):
        return None
    if content:
        # Bytes 18 and 19 ask for a write-ahead log, which a database in memory cannot have.
        connection.deserialize(content[:18] + b"\x01\x01" + content[20:])
    return _with_catalog(connection)


def local_path(path: str) -> str:
    """The mounted path of a file that Spark lists as ``file:/...``."""
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path


def open_file(path: str) -> sqlite3.Connection | None:
    """The database in a file, for reading only; None as for :func:`open_content`, or without such a file."""
    try:
        with open(local_path(path), "rb") as file:
            head = file.read(100)
    except OSError:
        return None
    if not head:
        return sqlite3.connect(":memory:")
    return _with_catalog(connect(local_path(path))) if _is_whole(head, os.path.getsize(local_path(path))) else None


def tables(connection: sqlite3.Connection) -> list[str]:
    return [name for (name,) in connection.execute("SELECT name FROM sqlite_master WHERE type = 'table'")]


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def read_rows(connection: sqlite3.Connection, table: str, start: int | None = None,
              end: int | None = None) -> tuple[list[str], Iterator[tuple]]:
    """A table's column names, and its rows led by their row id, from ``start`` to before ``end`` if given."""
    source = _quoted(table)
    names = [c[0] for c in connection.execute(f"SELECT * FROM {source} LIMIT 0").description]
    taken = {n.lower() for n in names}
    row_id = next((n for n in ("rowid", "_rowid_", "oid") if n not in taken), None)
    bounds = [f"{row_id} {sign} {value}" for sign, value in ((">=", start), ("<", end)) if value is not None]
    where = f" WHERE {' AND '.join(bounds)}" if bounds else ""
    try:
        return names, connection.execute(f"SELECT {row_id}, * FROM {source}{where}")
    except sqlite3.OperationalError:  # tables without row ids are numbered
        return names, ((i, *row) for i, row in enumerate(connection.execute(f"SELECT * FROM {source}"), 1))


def _whole(value: object) -> int | None:
    return value if isinstance(value, int) else None


def _reason(cells: dict[str, object]) -> str | None:
    """Why a zone row cannot be loaded, or None."""
    for name in ZONE_CELLS:
        if cells.get(name) is not None and not isinstance(cells[name], int):
            return f"{name} is not an integer: {cells[name]!r}"
    return next((f"{name} is missing" for name in REQUIRED_CELLS if cells.get(name) is None), None)


def _table_rows(connection: sqlite3.Connection, kind: str, start: int | None = None, end: int | None = None) -> Iterator[dict]:
    table, numbers, texts = TABLES[kind]
    stored = next(name for name in tables(connection) if name.lower() == table)
    names, rows = read_rows(connection, stored, start, end)
    lower = [n.lower() for n in names]
    if kind in OPTIONAL and not {*numbers, *texts} <= set(lower):
        return
    for row_id, *values in rows:
        cells = dict(zip(lower, values))
        reason = _reason(cells) if kind == "zones" else None
        yield {"kind": kind if reason is None else "rejected", "row_id": row_id, "rejected": reason,
               **{c: _whole(cells.get(c)) for c in numbers},
               **{c: cells[c] if isinstance(cells.get(c), str) else None for c in texts}}


def _status(connection: sqlite3.Connection | None) -> str:
    if connection is None:
        return "unreadable"
    stored = {name.lower() for name in tables(connection)}
    return "ok" if all(table in stored for table, _, _ in LOADED.values()) else "incomplete"


def _held_tables(connection: sqlite3.Connection) -> list[str]:
    """Which of ``TABLES`` a usable file has."""
    stored = {name.lower() for name in tables(connection)}
    return [kind for kind, (table, _, _) in TABLES.items() if table in stored]


def _or_unreadable(rows: Iterator[dict]) -> Iterator[dict]:
    """The rows, and where SQLite meets a damaged page, a status that takes back the whole file."""
    try:
        yield from rows
    except sqlite3.DatabaseError:
        yield {"kind": "file", "content": "unreadable"}


def _content_rows(content: bytes | None) -> Iterator[dict]:
    """A file's rows, led by one of kind ``file`` whose ``content`` is its status."""
    connection = open_content(content)
    status = _status(connection)
    yield {"kind": "file", "content": status}
    for kind in _held_tables(connection) if status == "ok" else ():
        yield from _or_unreadable(_table_rows(connection, kind))


def _file_pieces(path: str) -> Iterator[dict]:
    """What tasks have to read of a file: its status, then ranges of rows of each table."""
    connection = open_file(path)
    status = _status(connection)
    yield {"kind": "file", "content": status}
    for kind in _held_tables(connection) if status == "ok" else ():
        yield from _or_unreadable({"kind": kind, "first": start, "end": end}
                                  for _, start, end in row_ranges(local_path(path), TABLES[kind][0], TASK_ROWS))
    if connection:
        connection.close()


def _piece_rows(path: str, kind: str, content: str | None, first: int | None, end: int | None) -> Iterator[dict]:
    if kind == "file":
        yield {"kind": kind, "content": content}
        return
    with closing(open_file(path)) as connection:
        yield from _or_unreadable(_table_rows(connection, kind, first, end))


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _each_row(files: DataFrame, given: list[str], rows: Callable[..., Iterator[dict]], schema: pa.Schema) -> DataFrame:
    """Apply ``rows(*given columns)`` to every row of ``files``, adding the row's path to each result."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, *values in zip(batch.column("path"), *(batch.column(c) for c in given)):
                name = path.as_py()
                yield from _batched(({"path": name, **row} for row in rows(*(v.as_py() for v in values))), schema)

    columns = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)
    return files.select(*dict.fromkeys(["path", *given])).mapInArrow(read, columns)


def _landed_rows(files: DataFrame) -> DataFrame:
    """The rows of all files; files without ``content`` are shared out by ranges of rows."""
    if "content" in files.columns:
        return _each_row(files, ["content"], _content_rows, LANDED)
    checkpoint_root(files.sparkSession)
    pieces = pa.schema([("path", pa.string()), ("kind", pa.string()), ("content", pa.string()),
                        ("first", pa.int64()), ("end", pa.int64())])
    planned = _each_row(files, ["path"], _file_pieces, pieces).checkpoint()
    tasks = min(max(planned.count(), 1), MOST_TASKS)
    return _each_row(planned.repartition(tasks), ["path", "kind", "content", "first", "end"], _piece_rows, LANDED)


def _listed(landed: DataFrame) -> DataFrame:
    """Every landed file with its status and its number of rows per table."""
    # "unreadable" takes back "ok".  Counts are summed as rows come; the greatest text would need all rows sorted.
    said = {s: F.count_if((F.col("kind") == "file") & (F.col("content") == s)) > 0 for s in ("unreadable", "ok")}
    status = F.when(said["unreadable"], "unreadable").when(said["ok"], "ok").otherwise("incomplete")
    kinds = [*LOADED, "rejected"]
    counted = landed.groupBy("path").agg(status.alias("status"), *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds))
    return counted.select("path", "status", *(F.when(F.col("status") == "ok", F.col(f"n_{k}")).otherwise(F.lit(0)).alias(f"n_{k}")
                                              for k in kinds))


def import_files(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Load files into the tables ``zones``, ``texts``, ``ticks``, ``sessions``, ``messages`` and ``rejected`` under ``out``.

    Rows carry their file's ``path`` and ``row_id``.  Zone rows with a cell that
    is no integer, or without a start, depth, thread or process, go to
    ``rejected`` with the reason; dictionary texts not stored as text are NULL.
    ``files`` lists every file with its status: ``ok``, ``incomplete`` (a table is
    missing) or ``unreadable``, also where damage shows only half-way.  Nothing of
    the last two is loaded.

    A run writes one folder ``load=<id>``; its file list is written last and is
    what makes the load count, so a run that stops half-way leaves nothing
    behind that :func:`imported` would read, and files listed once are not
    loaded again.  Returns the list of all files loaded so far.
    """
    if path_exists(spark, f"{out}/files"):
        files = files.join(imported(spark, out, "files").select("path"), "path", "left_anti")
    load = f"load={uuid.uuid4().hex}"
    _landed_rows(files).write.partitionBy("kind").parquet(f"{out}/landed/{load}")
    _listed(spark.read.schema(LANDED_COLUMNS).parquet(f"{out}/landed/{load}")).write.parquet(f"{out}/files/{load}")
    return imported(spark, out, "files")


def imported(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the tables that :func:`import_files` keeps under ``out``, complete loads only."""
    listed = spark.read.parquet(f"{out}/files")
    if table == "files":
        return listed.drop("load")
    numbers, texts = (ZONE_CELLS, ["rejected"]) if table == "rejected" else TABLES[table][1:]
    loads = listed.select("load").distinct()
    damaged = broadcast_if_small(listed.filter("status = 'unreadable'").select("load", "path"))
    rows = spark.read.schema(f"{LANDED_COLUMNS}, load string").parquet(f"{out}/landed").filter(F.col("kind") == table)
    return rows.join(F.broadcast(loads), "load", "left_semi").join(damaged, ["load", "path"], "left_anti").select("path", "row_id", *numbers, *texts)


def _csv_cell(value: object) -> str:
    if value is None:
        return ""
    text = value.hex() if isinstance(value, bytes) else str(value)
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\r\n') else text


def _dump_rows(content: bytes | None) -> Iterator[dict]:
    connection = open_content(content)
    for table in tables(connection) if connection else []:
        try:
            names, rows = read_rows(connection, table)
            deque(rows, maxlen=0)  # damage shows only when all rows have been read
        except sqlite3.DatabaseError:
            continue
        yield {"table_name": table, "line": ",".join(map(_csv_cell, names))}
        for row_id, *cells in read_rows(connection, table)[1]:
            yield {"table_name": table, "row_id": row_id, "line": ",".join(map(_csv_cell, cells))}


def dump_lines(files: DataFrame) -> DataFrame:
    """``path, table_name, row_id, line``: every table of every file as CSV lines.

    The line without a row id holds the column names.  Unreadable files give no
    rows, nor do tables that SQLite cannot read to their end.  Reals have the fewest digits that read back as the same number.
    """
    schema = pa.schema([("path", pa.string()), ("table_name", pa.string()), ("row_id", pa.int64()), ("line", pa.string())])
    return _each_row(files, ["content"], _dump_rows, schema)


def dump_files(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Write each table of each file as CSV in a folder of its own; returns the lines.

    Headers come first and lines end in CR LF.  A table's lines are written by
    one task, as they were read by one: they are never more than a file holds.
    """
    dump_lines(files).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    (lines.repartition("path", "table_name").sortWithinPartitions("path", "table_name", F.col("row_id").asc_nulls_first())
     .select("path", "table_name", "line").write.partitionBy("path", "table_name").option("lineSep", "\r\n")
     .text(f"{out}/files"))
    return lines


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` of every file in a folder and the folders below it; contents are not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")


def capture_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The files loaded under ``out`` as the tables all reports read, a file's path being its ``capture_id``.

    Row ids name the zones.  A dictionary id means the first text stored under
    it.  A depth beyond INT becomes NULL.  Files hold no start time, platform
    or build, so those are NULL.
    """
    def by_capture(table: str) -> DataFrame:
        return imported(spark, out, table).withColumnRenamed("path", "capture_id")

    texts = (by_capture("texts").filter("id is not null and content is not null").groupBy("capture_id", "id")
             .agg(F.min_by("content", "row_id").alias("content")))
    found = {"zones": by_capture("zones").withColumnRenamed("row_id", "zone_id"), "zone_texts": texts,
             "ticks": by_capture("ticks").filter("tick is not null and tsc is not null"),
             "session_info": by_capture("sessions")}
    return {name: table.select(*((F.col(f.name) if f.name in table.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
                                for f in SCHEMAS[name]))
            for name, table in found.items()}
