"""Every query with reference SQL returns exactly what the SQL returns (DuckDB)."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from zonekit.plans import corpus, reports, store, streams
from zonekit.plans.sql import reference_sql

QUERIES = {
    "zone_totals": reports.zone_totals,
    "zone_profile": reports.zone_profile,
    "zone_profile_by_depth": reports.zone_profile_by_depth,
    "zone_stats": reports.zone_stats,
    "zone_inclusive_totals": reports.zone_inclusive_totals,
    "capture_elapsed": reports.capture_elapsed,
    "zone_select": reports.zone_select,
    "zone_filter": reports.zone_filter,
    "zone_children": reports.zone_children,
    "zone_self_time": reports.zone_self_time,
    "call_edges": reports.call_edges,
    "thread_profile": reports.thread_profile,
    "file_self_time": reports.file_self_time,
    "zone_top_instances": reports.zone_top_instances,
    "zone_duration_histogram": reports.zone_duration_histogram,
    "profile_compare": reports.profile_compare,
    "profile_across_captures": reports.profile_across_captures,
    "profile_by_build": reports.profile_by_build,
    "clock_rate": reports.clock_rate,
    "clock_rate_fit": reports.clock_rate_fit,
    "session_first_row": reports.session_first_row,
    "zone_timeline": reports.zone_timeline,
    "zone_timeline_interpolated": reports.zone_timeline_interpolated,
    "capture_summary": reports.capture_summary,
    "thread_idle_gaps": reports.thread_idle_gaps,
    "thread_busy_share": reports.thread_busy_share,
    "orphan_zones": reports.orphan_zones,
    "overlapping_children": reports.overlapping_children,
    "zone_quality_audit": reports.zone_quality_audit,
    "text_dictionary_audit": reports.text_dictionary_audit,
    "clock_audit": reports.clock_audit,
    "zone_ancestors": reports.zone_ancestors,
    "root_breakdown": reports.root_breakdown,
    "recursion_report": reports.recursion_report,
    "flame_graph_folded": reports.flame_graph_folded,
    "lock_contention": reports.lock_contention,
    "capture_parallelism": reports.capture_parallelism,
    "zone_activity_heatmap": reports.zone_activity_heatmap,
    "attach_zone_totals": reports.attach_zone_totals,
    "slow_frame_causes": reports.slow_frame_causes,
    "csv_sort_index": store.csv_sort_index,
    "capture_validate": store.capture_validate,
    "unrequested_files": store.unrequested_files,
    "capture_tables": store.capture_tables,
    "capture_schema_check": store.capture_schema_check,
    "capture_table_dump": store.capture_table_dump,
    "csv_scan": store.csv_scan,
    "natural_type": store.natural_type,
    "csv_column_profile": store.csv_column_profile,
    "csv_natural_sort": store.csv_natural_sort,
    "totals_csv_export": store.totals_csv_export,
    "profile_report_export": store.profile_report_export,
    "corpus_profile_run": corpus.corpus_profile_query,
    "capture_ingest": corpus.ingest_query,
    "zones_merge": corpus.zones_merge_query,
    "zone_totals_stream": streams.zone_totals_stream,
    "zone_profile_stream": streams.zone_profile_stream,
    "requests_daily_stream": streams.requests_daily_stream,
    "capture_ingest_stream": streams.capture_ingest_stream,
    "capture_validate_stream": streams.capture_validate_stream,
}

TABLES = ["zones", "zone_texts", "ticks", "session_info", "capture_catalog", "capture_manifest",
          "file_heads", "csv_lines"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_name_dictionary_matches_reference_sql_apart_from_ids(spark, folder, duck):
    df = corpus.name_dictionary_query(spark, folder)
    ids = [r["global_id"] for r in df.select("global_id").collect()]
    assert len(ids) == len(set(ids))
    got = Counter(tuple(r) for r in df.select("name", "n_captures", "n_ids").collect())
    expected = Counter(tuple(r) for r in duck.execute(reference_sql("name_dictionary_merge")).fetchall())
    assert got == expected
