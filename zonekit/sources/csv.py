"""CSV reports: reading exported lines, typing cells, profiling columns, sorting.

Reports arrive as one row per physical line (``csv_lines``: path, line_no,
line).  A line loses its trailing CR characters; lines then empty are
skipped; the first remaining line of a file is its header.  Cells are split at
commas outside double quotes; a quoted cell loses its quotes and ``""`` inside
becomes ``"``.

Cells are typed so that columns sort numerically: integer if the cell is an
optionally signed run of at most 38 digits (spaces around allowed), else float
if it is a decimal or exponent number, ``inf``, ``infinity`` or ``nan`` in any
case, else text.  Everything is built-in column expressions, so typing runs in
generated code on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.operators.ordered import with_row_number, with_sorted_rank
from zonekit.operators.sizing import broadcast_if_small

# Cell kinds as regular expressions (Java syntax).
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
FLOAT_PATTERN = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*\z"
NAN_PATTERN = r"(?i)^\s*[+-]?nan\s*\z"
MAX_DIGITS = 38

# One cell per match: a comma, then any mix of quoted runs (which may hold commas)
# and unquoted ones; a quote that is never closed is an ordinary character.  Lines are matched with a comma prepended, so every
# match consumes its separator and no cell is lost after an empty first cell.
CELL_PATTERN = r',((?:"[^"]*"|[^,"]|"(?![^"]*"))*+)'


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r+$", "")


def unquote(cell: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes of a quoted cell."""
    quoted = cell.rlike(r'(?s)\A"(?:[^"]|"")*+"\z')
    inner = F.regexp_replace(F.substring(cell, F.lit(2), F.length(cell) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(cell)


def split_cells(line: Column) -> Column:
    """The line's cells as ``array<string>`` (no cell is NULL)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, unquote)


def csv_rows(lines: DataFrame) -> DataFrame:
    """``path, line_no, row_no, cells``: kept lines numbered from 1 per file.

    Row numbers are computed with bucketed windows, so one very large report
    is not numbered in a single task.
    """
    kept = (lines.select("path", "line_no", strip_cr(F.col("line")).alias("text"))
            .filter(F.col("text") != ""))
    numbered = with_row_number(kept, ["path"], ["line_no"], name="row_no")
    return numbered.select("path", "line_no", F.col("row_no").cast("long").alias("row_no"),
                           split_cells(F.col("text")).alias("cells"))


def cell_kind(cell: Column) -> Column:
    digits = F.length(F.regexp_replace(cell, "[^0-9]", ""))
    return (F.when(cell.rlike(INTEGER_PATTERN) & (digits <= MAX_DIGITS), "integer")
            .when(cell.rlike(FLOAT_PATTERN), "float")
            .otherwise("text"))


def _trimmed(cell: Column) -> Column:
    return F.regexp_replace(cell, r"^\s+|\s+\z", "")


def typed_cell(cell: Column) -> Column:
    """``struct(kind, int_value decimal(38,0), float_value double, text)`` for one cell."""
    kind = cell_kind(cell)
    int_value = F.when(kind == "integer", _trimmed(cell).try_cast("decimal(38,0)"))
    float_value = (F.when(kind == "integer", _trimmed(cell).try_cast("double"))
                   .when((kind == "float") & cell.rlike(NAN_PATTERN), F.lit(float("nan")))
                   .when(kind == "float", _trimmed(cell).try_cast("double")))
    return F.struct(kind.alias("kind"), int_value.alias("int_value"),
                    float_value.alias("float_value"), cell.alias("text"))


def data_cells(rows: DataFrame) -> DataFrame:
    """One row per data cell (header excluded): ``path, line_no, col_no, cell``."""
    return (rows.filter(F.col("row_no") > 1)
            .select("path", "line_no", F.posexplode("cells").alias("pos", "cell"))
            .select("path", "line_no", (F.col("pos") + 1).cast("int").alias("col_no"), "cell"))


def natural_type(lines: DataFrame) -> DataFrame:
    """Every data cell typed as integer, float or text."""
    cells = data_cells(csv_rows(lines)).withColumn("t", typed_cell(F.col("cell")))
    return cells.select("path", "line_no", "col_no", "t.kind", "t.int_value", "t.float_value", "t.text")


def csv_column_profile(lines: DataFrame) -> DataFrame:
    """Per file and column: header, counts of cell kinds and short rows, column kind."""
    rows = csv_rows(lines)
    widths = rows.groupBy("path").agg(
        F.max(F.size("cells")).alias("n_cols"),
        F.count(F.when(F.col("row_no") > 1, 1)).alias("n_data"))
    grid = widths.select("path", "n_data",
                         F.explode(F.sequence(F.lit(1), F.col("n_cols"))).alias("col_no"))
    grid = grid.withColumn("col_no", F.col("col_no").cast("int"))
    header = (rows.filter(F.col("row_no") == 1)
              .select("path", F.posexplode("cells").alias("pos", "header"))
              .select("path", (F.col("pos") + 1).cast("int").alias("col_no"), "header"))
    kinds = (data_cells(rows).withColumn("kind", cell_kind(F.col("cell")))
             .groupBy("path", "col_no").agg(
                 F.count(F.when(F.col("kind") == "integer", 1)).alias("n_integer"),
                 F.count(F.when(F.col("kind") == "float", 1)).alias("n_float"),
                 F.count(F.when(F.col("kind") == "text", 1)).alias("n_text")))
    out = grid.join(header, ["path", "col_no"], "left").join(kinds, ["path", "col_no"], "left")
    n_int = F.coalesce(F.col("n_integer"), F.lit(0))
    n_flt = F.coalesce(F.col("n_float"), F.lit(0))
    n_txt = F.coalesce(F.col("n_text"), F.lit(0))
    kind = (F.when((n_txt == 0) & (n_flt == 0) & (n_int > 0), "integer")
            .when((n_txt == 0) & (n_flt > 0), "float")
            .otherwise("text"))
    return out.select("path", "col_no", "header",
                      n_int.cast("long").alias("n_integer"), n_flt.cast("long").alias("n_float"),
                      n_txt.cast("long").alias("n_text"),
                      (F.col("n_data") - n_int - n_flt - n_txt).cast("long").alias("n_missing"),
                      kind.alias("kind"))


def _exact_whole(value: Column) -> Column:
    """A double's whole part as ``decimal(38,0)``, every digit exact; NULL from 10^38 on.

    Spark's own cast goes through the shortest decimal text, which rounds large
    doubles.  Splitting at powers of two loses nothing.
    """
    size = F.abs(value)
    high = F.floor(size / 2.0 ** 74)
    rest = size - high * F.lit(2.0 ** 74)
    middle = F.floor(rest / 2.0 ** 37)
    low = F.floor(rest - middle * F.lit(2.0 ** 37))
    whole = (high.cast("decimal(20,0)") * F.lit(Decimal(2 ** 74))
             + (middle.cast("decimal(20,0)") * F.lit(Decimal(2 ** 37)) + low)).cast("decimal(38,0)")
    return F.when(size < 1e38, F.when(value < 0, -whole).otherwise(whole))


def natural_sort_key(cell: Column) -> Column:
    """Sort key: numbers by exact value (NaN after all numbers), then text by code points."""
    t = typed_cell(cell)
    is_text = t["kind"] == "text"
    # Numbers too large for their doubles to differ are told apart by their whole part.
    whole = F.when(t["kind"] == "integer", t["int_value"]).otherwise(_exact_whole(t["float_value"]))
    return F.struct(
        is_text.cast("int").alias("cls"),
        F.when(~is_text, t["float_value"]).alias("num"),
        whole.alias("exact"),
        F.when(is_text, cell).alias("txt"))


def csv_natural_sort(lines: DataFrame, column: int = 1, ascending: bool = True) -> DataFrame:
    """Rank each file's data rows by one column in natural order; ties by line number.

    The rank comes from one cluster-wide range-partitioned sort, so a large
    report is sorted by many tasks rather than one.
    """
    rows = csv_rows(lines).filter(F.col("row_no") > 1)
    cell = F.coalesce(F.try_element_at(F.col("cells"), F.lit(column)), F.lit(""))
    keyed = rows.select("path", "line_no", cell.alias("sort_cell")).withColumn(
        "_key", natural_sort_key(F.col("sort_cell")))
    key = F.col("_key").asc() if ascending else F.col("_key").desc()
    ranked = with_sorted_rank(keyed, ["path"], [key, F.col("line_no")], name="sort_rank")
    return ranked.select("path", "line_no", F.col("sort_rank").cast("long"), "sort_cell")


def csv_sort_index(lines: DataFrame) -> DataFrame:
    """Each report's row order by each of its headings, ascending and descending.

    A cell missing from a short line is empty text; cells beyond the header are
    ignored.  Equal cells keep their line order both ways.
    """
    rows = csv_rows(lines)
    widths = rows.filter("row_no = 1").select("path", F.size("cells").alias("n_cols"))
    cells = (rows.filter("row_no > 1").join(broadcast_if_small(widths), "path")
             .select("path", "line_no", "cells", F.explode(F.sequence(F.lit(1), "n_cols")).alias("col_no")))
    cell = F.coalesce(F.try_element_at("cells", F.col("col_no")), F.lit(""))
    keyed = cells.select("path", "col_no", "line_no", natural_sort_key(cell).alias("_key"))
    order = ["path", "col_no"]
    rising = with_sorted_rank(keyed, order, [F.col("_key").asc(), F.col("line_no")], name="asc_rank")
    both = with_sorted_rank(rising, order, [F.col("_key").desc(), F.col("line_no")], name="desc_rank")
    return both.select("path", "line_no", "col_no", F.col("asc_rank").cast("long"), F.col("desc_rank").cast("long"))


def csv_cells_typed(lines: DataFrame) -> DataFrame:
    """Data cells cast by their column's inferred kind, for importing reports as tables."""
    profile = csv_column_profile(lines).select("path", "col_no", "header",
                                               F.col("kind").alias("column_kind"))
    cells = data_cells(csv_rows(lines)).withColumn("t", typed_cell(F.col("cell")))
    typed = cells.join(profile, ["path", "col_no"])
    return typed.select(
        "path", "line_no", "col_no", "header", "column_kind",
        F.when(F.col("column_kind") == "integer", F.col("t.int_value")).alias("int_value"),
        F.when(F.col("column_kind") == "float", F.col("t.float_value")).alias("float_value"),
        F.when(F.col("column_kind") == "text", F.col("cell")).alias("text_value"))


SPARK_TYPES = {"integer": "decimal(38,0)", "float": "double", "text": "string"}
REPORT_FOLDER = "report_sha256"  # column that names a report's folder


def _column_names(headers: list[str | None]) -> list[str]:
    names, seen = [], {"line_no", REPORT_FOLDER}
    for col_no, header in enumerate(headers, 1):
        names.append(header if header and header.lower() not in seen else f"col{col_no}")
        seen.add(names[-1].lower())
    return names


def import_csv_tables(lines: DataFrame, out: str) -> dict[str, str]:
    """Write each report as its own typed Parquet table under ``out/tables``.

    Column names come from the header (``col<N>`` where the header is short,
    repeats a name or says ``line_no``) and types from the column profile.
    Reports with the same columns are written by one job, each into a folder of
    its own; those of them without a data row share one empty table.  Returns
    ``{path: table folder}``.
    """
    spark, out = lines.sparkSession, out.rstrip("/")
    columns = F.array_sort(F.collect_list(F.struct("col_no", "header", "kind")))
    reports = (csv_column_profile(lines).groupBy("path").agg(columns.alias("columns"))
               .withColumn("shape", F.sha2(F.to_json("columns"), 256)).withColumn(REPORT_FOLDER, F.sha2("path", 256)))
    reports.write.parquet(f"{out}/reports")
    reports = spark.read.parquet(f"{out}/reports")
    cells = csv_cells_typed(lines).join(broadcast_if_small(reports.select("path", "shape", REPORT_FOLDER)), "path")
    cells.write.partitionBy("shape").parquet(f"{out}/cells")
    cells = spark.read.schema(cells.schema).parquet(f"{out}/cells")
    filled = {r.path for r in cells.select("path").distinct().collect()}

    value = F.coalesce(F.col("int_value").cast("string"), F.col("float_value").cast("string"), "text_value")
    for r in reports.groupBy("shape").agg(F.first("columns").alias("columns")).collect():
        numbers = [c.col_no for c in r.columns]
        typed = [F.col(str(c.col_no)).cast(SPARK_TYPES[c.kind]).alias(name)
                 for c, name in zip(r.columns, _column_names([c.header for c in r.columns]))]
        wide = (cells.filter(F.col("shape") == r["shape"]).groupBy(REPORT_FOLDER, "line_no")
                .pivot("col_no", numbers).agg(F.first(value)).select(REPORT_FOLDER, "line_no", *typed))
        wide.write.partitionBy(REPORT_FOLDER).parquet(f"{out}/tables/{r['shape']}")
        wide.drop(REPORT_FOLDER).limit(0).write.parquet(f"{out}/tables/{r['shape']}-empty")
    return {r.path: f"{out}/tables/{r['shape']}" + (f"/{REPORT_FOLDER}={r[REPORT_FOLDER]}" if r.path in filled else "-empty")
            for r in reports.select("path", "shape", REPORT_FOLDER).collect()}
