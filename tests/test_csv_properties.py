"""The CSV line splitter agrees with Python's csv module on minimally quoted rows."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zonekit.sources import csv as csv_ops
from zonekit.tables import CSV_LINES

CELL = st.text(alphabet=st.sampled_from(list('ab ,"1.-xé')), max_size=6)
ROW = st.lists(CELL, min_size=1, max_size=5)


def write_row(cells):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(cells)
    return buf.getvalue()


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=12))
def test_split_matches_python_csv(spark, rows):
    lines = [write_row(r) for r in rows]
    kept = [(i + 1, ln) for i, ln in enumerate(lines) if ln != ""]
    df = spark.createDataFrame([("f", n, ln + "\r") for n, ln in kept], CSV_LINES)
    got = {r["line_no"]: list(r["cells"]) for r in csv_ops.csv_rows(df).collect()}
    expected = {n: next(csv.reader([ln])) for n, ln in kept}
    assert got == expected
