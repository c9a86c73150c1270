"""The capture store: requested files, files present, and each file's catalog.

Validation never opens a file on the driver: it works from the store's
listing (``file_heads``: path, size and the first bytes of each file) and the
request list (``capture_manifest``), so one bad file gives a status row
instead of failing the batch.  Paths compare byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.tables import CAPTURE_FILE_TABLES

# A SQLite database file begins with these 16 bytes: "SQLite format 3" and a NUL.
SQLITE_MAGIC_HEX = "53514C69746520666F726D6174203300"

REQUIRED_TABLES = {
    "has_zones": "tmzones",
    "has_texts": "tmexpandedtext",
    "has_ticks": "tmticks",
    "has_session": "tmsessioninfo",
}


def ascii_lower(col: Column) -> Column:
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def file_status(size: Column, head: Column) -> Column:
    """``missing`` without a file, ``not_a_database`` for a non-empty non-SQLite file, else ``ok``."""
    is_sqlite = F.upper(F.hex(F.substring(head, 1, 16))) == F.lit(SQLITE_MAGIC_HEX)
    return (F.when(size.isNull(), "missing")
            .when((size > 0) & ~F.coalesce(is_sqlite, F.lit(False)), "not_a_database")
            .otherwise("ok"))


def capture_validate(manifest: DataFrame, file_heads: DataFrame) -> DataFrame:
    """One status per distinct requested path, with the smallest capture id listed for it."""
    requests = manifest.groupBy("path").agg(F.min("capture_id").alias("capture_id"))
    files = file_heads.select("path", "size_bytes", "head")
    return (requests.join(files, "path", "left")
            .select("path", "capture_id", file_status(F.col("size_bytes"), F.col("head")).alias("status")))


def unrequested_files(file_heads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files in the store that no request names (exact path match)."""
    return (file_heads.join(manifest.select("path").distinct(), "path", "left_anti")
            .select("path", "size_bytes", "modified_at"))


def capture_tables(catalog: DataFrame) -> DataFrame:
    """Catalog entries of type exactly ``table``, as stored."""
    return catalog.filter(F.col("type") == "table").select("capture_id", "name")


def capture_schema_check(catalog: DataFrame) -> DataFrame:
    """Per capture: which of the four report tables it holds (ASCII case ignored)."""
    is_table = F.col("type") == "table"
    lname = ascii_lower(F.col("name"))
    flags = [F.bool_or(is_table & (lname == F.lit(t))).alias(k) for k, t in REQUIRED_TABLES.items()]
    out = catalog.groupBy("capture_id").agg(*flags)
    usable = F.lit(True)
    for k in REQUIRED_TABLES:
        usable = usable & F.col(k)
    return out.withColumn("usable", usable)


def catalog_has_table(catalog: DataFrame, table: str) -> DataFrame:
    """Capture ids whose catalog lists ``table`` as a table, ignoring ASCII case."""
    return (catalog.filter((F.col("type") == "table") & (ascii_lower(F.col("name")) == table.lower()))
            .select("capture_id").distinct())


def usable_captures(manifest: DataFrame, file_heads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Captures with an ``ok`` requested file and all four report tables."""
    ok = (manifest.join(file_heads.select("path", "size_bytes", "head"), "path", "left")
          .filter(file_status(F.col("size_bytes"), F.col("head")) == "ok")
          .select("capture_id").distinct())
    complete = capture_schema_check(catalog).filter(F.col("usable")).select("capture_id")
    return ok.join(complete, "capture_id")


def store_table_for(file_table: str) -> str:
    """The store table holding a capture file's table (``tmticks`` -> ``ticks``)."""
    for store, inside in CAPTURE_FILE_TABLES.items():
        if inside == file_table.lower():
            return store
    raise ValueError(f"no store table holds capture table {file_table!r}")
