"""Reading SQLite capture files in parallel.

No JDBC driver is needed: tasks open each file with the standard ``sqlite3``
module.  Work is split by file and range of rows, so a large capture is read by
many tasks.  Files are opened read-only; a table name is checked against the
file's catalog and quoted, never pasted into SQL.  Executors must see the
files on a shared mount.

``file_status`` and ``file_tables`` run per partition of a DataFrame of paths
(``mapInPandas``), so auditing a corpus never opens files on the driver and one
unreadable file only yields a status row.
"""

from __future__ import annotations

import os
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from itertools import islice
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonekit.session import checkpoint_root, ship_package

ROWS_PER_PARTITION = 200_000
BATCH_ROWS = 20_000
MOST_TASKS = 10_000

# SQLite declared types map to Spark types by SQLite's affinity rules.
AFFINITY_TYPES = [
    ("INT", T.LongType()),
    ("CHAR", T.StringType()), ("CLOB", T.StringType()), ("TEXT", T.StringType()),
    ("BLOB", T.BinaryType()),
    ("REAL", T.DoubleType()), ("FLOA", T.DoubleType()), ("DOUB", T.DoubleType()),
]


def connect(path: str) -> sqlite3.Connection:
    """A file opened for reading only, whatever characters its path has; nothing is created beside it."""
    return sqlite3.connect(f"file:{quote(path)}?mode=ro&immutable=1", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def capture_id_of(path: str) -> str:
    """A capture's id is its file name without the extension."""
    return os.path.splitext(os.path.basename(path))[0]


def spark_type(declared: str | None) -> T.DataType:
    d = (declared or "").upper()
    for token, dtype in AFFINITY_TYPES:
        if token in d:
            return dtype
    return T.StringType()


def catalog_table(conn: sqlite3.Connection, table: str) -> str | None:
    """The stored name of ``table`` (ASCII case ignored), or None if absent."""
    rows = conn.execute("SELECT name FROM sqlite_master WHERE type = 'table'").fetchall()
    for (name,) in rows:
        if name.lower() == table.lower():
            return name
    return None


def table_schema(path: str, table: str, as_strings: bool = False) -> T.StructType:
    """``capture_id``, ``rowid`` and the table's columns, typed by declared affinity."""
    with connect(path) as conn:
        stored = catalog_table(conn, table)
        if stored is None:
            raise ValueError(f"{path}: no table {table!r} in the catalog")
        info = conn.execute(f"PRAGMA table_info({_quote(stored)})").fetchall()
    fields = [T.StructField("capture_id", T.StringType()), T.StructField("rowid", T.LongType())]
    for _, name, declared, *_ in info:
        fields.append(T.StructField(name, T.StringType() if as_strings else spark_type(declared)))
    return T.StructType(fields)


def row_ranges(path: str, table: str, rows: int) -> Iterator[tuple[str, int | None, int | None]]:
    """``(path, first row id, first row id of the next range)``, cut every ``rows`` rows."""
    with closing(connect(path)) as conn:
        stored = catalog_table(conn, table)
        if stored is None:
            raise ValueError(f"{path}: no table {table!r} in the catalog")
        numbered = f"SELECT rowid AS id, row_number() OVER (ORDER BY rowid) - 1 AS n FROM {_quote(stored)}"
        try:
            starts = [i for (i,) in conn.execute(f"SELECT id FROM ({numbered}) WHERE n % ? = 0", (rows,))]
        except sqlite3.OperationalError:  # a table without row ids is read in one piece
            starts = [None]
    yield from ((path, start, end) for start, end in zip(starts, [*starts[1:], None]))


def _read_range(path: str, table: str, start: int | None, end: int | None, schema: T.StructType) -> Iterator[list]:
    with closing(connect(path)) as conn:
        stored = _quote(catalog_table(conn, table))
        have = {c[0].lower(): c[0] for c in conn.execute(f"SELECT * FROM {stored} LIMIT 0").description}
        wanted = schema.fields[2:]
        cells = [_quote(have[f.name.lower()]) if f.name.lower() in have else "NULL" for f in wanted]
        row_id, where, bounds = "NULL", "", []
        if start is not None:
            row_id, where, bounds = "rowid", "WHERE rowid >= ?", [start]
        if end is not None:
            where, bounds = where + " AND rowid < ?", [start, end]
        convert = [_converter(f.dataType) for f in wanted]
        for first, *values in conn.execute(f"SELECT {', '.join([row_id, *cells])} FROM {stored} {where}", bounds):
            yield [capture_id_of(path), first, *(c(v) for c, v in zip(convert, values))]


def _converter(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return lambda v: None if v is None else (v.hex() if isinstance(v, bytes) else str(v))
    if isinstance(dtype, T.LongType):
        def to_long(v):
            if v is None or isinstance(v, int):
                return v
            raise TypeError(f"cell {v!r} is not an integer; read the table as strings")
        return to_long
    if isinstance(dtype, T.DoubleType):
        return lambda v: None if v is None else float(v)
    return lambda v: v


def scan_capture_table(spark: SparkSession, paths: list[str] | DataFrame, table: str,
                       schema: T.StructType | None = None, as_strings: bool = False,
                       rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Read one named table out of many capture files, a task per file and row range.

    ``paths`` is a list or a table with a column ``path``.  ``schema`` leads with
    ``capture_id`` and ``rowid``; without one, the first file's is taken.
    Columns are found by name in any letter case, and are NULL where a file
    lacks them.  Tasks open the files both to plan the ranges and to read them.
    """
    ship_package(spark)
    checkpoint_root(spark)
    files = paths if isinstance(paths, DataFrame) else spark.createDataFrame([(p,) for p in paths], "path string")
    if schema is None:
        first = files.first()
        if first is None:
            raise ValueError("no files to take the columns from; pass a schema")
        schema = table_schema(first["path"], table, as_strings)
    names = schema.fieldNames()

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [(p, *(None if i is None else str(i) for i in ends))
                     for path in b["path"] for p, *ends in row_ranges(path, table, rows_per_partition)]
            yield pd.DataFrame(found, columns=["path", "first_id", "end_id"], dtype=object)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, *ends in b.itertuples(index=False, name=None):
                rows = _read_range(path, table, *(None if i is None else int(i) for i in ends), schema)
                while held := list(islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame(held, columns=names, dtype=object)

    # Row ids travel as text: pandas would round large ones next to a missing value.
    ranges = files.select("path").mapInPandas(plan, "path string, first_id string, end_id string").checkpoint()
    tasks = min(max(ranges.count(), 1), MOST_TASKS)
    return ranges.repartition(tasks).mapInPandas(read, schema)


STATUS_SCHEMA = "path string, capture_id string, status string"
TABLES_SCHEMA = "path string, capture_id string, type string, name string, tbl_name string"


def _status(path: str) -> str:
    if not os.path.isfile(path):
        return "missing"
    try:
        with connect(path) as conn:
            conn.execute("SELECT * FROM sqlite_master WHERE type = 'table'").fetchall()
    except sqlite3.DatabaseError:
        return "not_a_database"
    return "ok"


def file_status(paths: DataFrame) -> DataFrame:
    """``ok`` / ``missing`` / ``not_a_database`` for each path in column ``path``."""
    ship_package(paths.sparkSession)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"path": b["path"],
                                "capture_id": [capture_id_of(p) for p in b["path"]],
                                "status": [_status(p) for p in b["path"]]})
    return paths.select("path").mapInPandas(check, STATUS_SCHEMA)


def file_tables(paths: DataFrame) -> DataFrame:
    """Catalog entries of every readable file; unreadable files give no rows."""
    ship_package(paths.sparkSession)

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for p in b["path"]:
                if _status(p) != "ok":
                    continue
                with connect(p) as conn:
                    for typ, name, tbl in conn.execute(
                            "SELECT type, name, tbl_name FROM sqlite_master"):
                        rows.append((p, capture_id_of(p), typ, name, tbl))
            yield pd.DataFrame(rows, columns=["path", "capture_id", "type", "name", "tbl_name"])
    return paths.select("path").mapInPandas(listing, TABLES_SCHEMA)
