"""CSV report export: minimal quoting, CR LF line ends, one file per capture.

Reports are produced as ``(capture_id, line_no, line)`` rows and written one
file per capture: a header line, then one line per report row, CR LF line
ends, a cell quoted only when it holds a comma, quote, CR or LF (inner quotes
doubled), integers in plain decimal and NULL as an empty cell.  Each capture's
lines are few (one per name), so a capture is written by one task, in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.operators.timeline import TIMELINE_LABELS

CRLF = "\r\n"


def csv_cell(value: Column) -> Column:
    """One cell as CSV text: empty for NULL, quoted when needed."""
    text = value.cast("string")
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def csv_line(columns: Sequence[Column]) -> Column:
    return F.concat_ws(",", *[csv_cell(c) for c in columns])


def report_lines(report: DataFrame, columns: Sequence[str], rank: str = "rank",
                 header: Sequence[str] | None = None) -> DataFrame:
    """Header line 1, then one line per report row in ``rank`` order.

    Ranks count from 1 in each capture; the row ranked first brings the header
    along, so the report is computed once.
    """
    labels = list(header) if header is not None else list(columns)
    head = F.struct(F.lit(1).cast("long").alias("line_no"), F.lit(",".join(labels)).alias("line"))
    row = F.struct((F.col(rank) + 1).cast("long").alias("line_no"), csv_line([F.col(c) for c in columns]).alias("line"))
    return report.select("capture_id", F.inline(F.when(F.col(rank) == 1, F.array(head, row)).otherwise(F.array(row))))


def write_lines_per_capture(lines: DataFrame, out: str) -> None:
    """Write ``(capture_id, line_no, line)`` as one text file per capture folder.

    Files land in ``<out>/capture_id=<id>/``; lines are in ``line_no`` order and
    end in CR LF.  Writing a capture again replaces its file and leaves others alone.
    """
    (lines.repartition("capture_id")
     .sortWithinPartitions("capture_id", "line_no")
     .select("capture_id", "line")
     .write.mode("overwrite").partitionBy("capture_id")
     .option("partitionOverwriteMode", "dynamic")
     .option("lineSep", CRLF)
     .text(out))


def totals_lines(totals: DataFrame) -> DataFrame:
    """Per-name totals report lines: ``time,fullname``."""
    return report_lines(totals, ["time", "fullname"])


def profile_lines(profile: DataFrame) -> DataFrame:
    """Self-time profile report lines."""
    cols = ["excl", "incl", "num_inst", "name", "thread", "num_parts", "min_depth", "max_depth"]
    return report_lines(profile, cols)


def timeline_lines(timeline: DataFrame) -> DataFrame:
    """Timeline report lines with the original column labels; zone rows are unordered."""
    head = timeline.select("capture_id").distinct().select(
        "capture_id", F.lit(",".join(TIMELINE_LABELS)).alias("line"))
    cols = ["name", "thread_id", "start_s", "duration_ms", "depth"]
    body = timeline.select("capture_id", csv_line([F.col(c) for c in cols]).alias("line"))
    return head.unionByName(body)


def write_timeline(timeline: DataFrame, out: str, mode: str = "overwrite") -> None:
    """Write timelines as CSV, a folder per capture of part files each with a header.

    Zones are not funnelled through one task per capture: each task writes its
    own part file, which Spark heads with the column labels.
    """
    cols = ["name", "thread_id", "start_s", "duration_ms", "depth"]
    renamed = timeline.select("capture_id", *[F.col(c).alias(l) for c, l in zip(cols, TIMELINE_LABELS)])
    (renamed.write.mode(mode).partitionBy("capture_id")
     .option("header", True).option("lineSep", CRLF).option("escape", '"')
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(out))


def table_dump_lines(table: DataFrame, columns: Sequence[str], captures: DataFrame | None = None) -> DataFrame:
    """A capture table as CSV text: the header, then every row (repeats kept).

    Each of ``captures`` gets a header, with rows or without; by default those that have rows.
    """
    head = (table if captures is None else captures).select("capture_id").distinct().select(
        "capture_id", F.lit(",".join(columns)).alias("line"))
    body = table.select("capture_id", csv_line([F.col(c) for c in columns]).alias("line"))
    return head.unionByName(body)


def write_dump_per_capture(lines: DataFrame, header: str, out: str, mode: str = "overwrite") -> None:
    """Write dump lines as one file per capture folder, the header line first, CR LF ends.

    A capture's rows go to one task here, since its file must start with the
    header; use it for tables the size of a dictionary or clock, not zones.
    """
    ordered = lines.withColumn("_body", (F.col("line") != F.lit(header)).cast("int"))
    (ordered.repartition("capture_id")
     .sortWithinPartitions("capture_id", "_body")
     .select("capture_id", "line")
     .write.mode(mode).partitionBy("capture_id")
     .option("lineSep", CRLF)
     .text(out))


def export_report(spark, lines: DataFrame, out: str) -> DataFrame:
    """Snapshot report lines once, write one CSV file per capture, return the snapshot.

    ``out/lines`` holds the Parquet snapshot and ``out/files`` the CSV files,
    so the report is computed once for both.
    """
    lines.write.mode("overwrite").parquet(f"{out}/lines")
    snapshot = spark.read.parquet(f"{out}/lines")
    write_lines_per_capture(snapshot, f"{out}/files")
    return snapshot
