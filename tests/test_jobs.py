"""Writing jobs: ingest, merges, the corpus run, and restartable streams."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import make_texts, make_zones
from zonekit.operators import profile, sizing
from zonekit.plans import corpus
from zonekit.streaming import jobs
from zonekit.tables import ZONES, append_new, read_appended, read_captures, read_latest, read_table, write_version


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_ingest_checks_schema(spark, folder, tmp_path):
    zones = read_table(spark, folder, "zones").withColumn("depth", F.col("depth").cast("long"))
    with pytest.raises(ValueError):
        corpus.capture_ingest(spark, {"zones": zones}, str(tmp_path / "out"))


def test_ingest_rerun_replaces_partitions(spark, folder, tmp_path):
    inputs = {t: read_table(spark, folder, t) for t in corpus.INGEST_KEYS}
    out = str(tmp_path / "ingest")
    first = bag(corpus.capture_ingest(spark, inputs, out))
    second = bag(corpus.capture_ingest(spark, inputs, out))
    assert first == second
    written = spark.read.parquet(f"{out}/zones")
    assert written.count() == read_table(spark, folder, "zones").select("capture_id", "zone_id").distinct().count()


def test_zone_merge_is_idempotent(spark, folder, tmp_path):
    zones = read_table(spark, folder, "zones")
    first_capture = zones.agg(F.min("capture_id")).first()[0]
    target = str(tmp_path / "zones")
    corpus.merge_zones(spark, zones.filter(F.col("capture_id") == first_capture), target)
    full = bag(corpus.merge_zones(spark, zones, target))
    again = bag(corpus.merge_zones(spark, zones.filter(F.col("capture_id") == first_capture), target))
    assert full == again
    cols = [c for c in zones.columns]
    assert full == bag(zones.dropDuplicates(["capture_id", "zone_id"]), cols)


def test_dictionary_keeps_ids_when_captures_are_added(spark, folder, tmp_path):
    zones, texts = read_table(spark, folder, "zones"), read_table(spark, folder, "zone_texts")
    first_capture = zones.agg(F.min("capture_id")).first()[0]
    target = str(tmp_path / "dictionary")
    one = corpus.merge_name_dictionary(spark, zones.filter(F.col("capture_id") == first_capture),
                                       texts, target)
    before = {r["name"]: r["global_id"] for r in one.collect()}
    every = corpus.merge_name_dictionary(spark, zones, texts, target)
    after = {r["name"]: r["global_id"] for r in every.collect()}
    assert all(after[n] == i for n, i in before.items())
    assert len(set(after.values())) == len(after)
    assert len(after) >= len(before)


def test_a_version_that_was_not_finished_is_ignored(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_latest(spark, path) is None
    write_version(spark.range(3), path)
    write_version(spark.range(5), path)
    os.remove(f"{path}/version=2/_SUCCESS")  # as if the job had stopped while writing
    assert read_latest(spark, path).count() == 3
    write_version(read_latest(spark, path).union(spark.range(1)), path)
    assert read_latest(spark, path).count() == 4


def test_a_merge_that_was_not_finished_loses_no_zone(spark, tmp_path):
    path = str(tmp_path / "zones")

    def kept(table):
        return sorted((r.capture_id, r.zone_id, r.end_tsc) for r in table.collect())

    assert kept(read_captures(spark, path, ZONES)) == []
    corpus.merge_zones(spark, make_zones(spark, [(1, 1, 0, 1, 0, 5), (2, 1, 0, 1, 6, 9)], "a"), path)
    corpus.merge_zones(spark, make_zones(spark, [(1, 1, 0, 1, 0, 5)], "b"), path)
    update = make_zones(spark, [(2, 1, 0, 1, 6, 8), (3, 1, 0, 1, 9, 9)], "a")
    merged = [("a", 1, 5), ("a", 2, 8), ("a", 3, 9), ("b", 1, 5)]
    assert kept(corpus.merge_zones(spark, update, path)) == merged
    os.remove(f"{path}/version=3/_SUCCESS")  # as if the job had stopped while writing
    assert kept(read_captures(spark, path, ZONES)) == [("a", 1, 5), ("a", 2, 9), ("b", 1, 5)]
    assert kept(corpus.merge_zones(spark, update, path)) == merged
    assert kept(corpus.merge_zones(spark, update.limit(0), path)) == merged


def test_corpus_run_skips_reported_captures(spark, folder, tmp_path):
    out = str(tmp_path / "run")
    first = bag(corpus.run_corpus_profile(spark, folder, out))
    stamp = {p: os.path.getmtime(p) for p in _files(f"{out}/profile")}
    second = bag(corpus.run_corpus_profile(spark, folder, out))
    assert first == second
    assert {p: os.path.getmtime(p) for p in _files(f"{out}/profile")} == stamp
    assert spark.read.parquet(f"{out}/status").count() > 0


def _files(root):
    return [os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]


def _stage(spark, folder, tmp_path, table, parts):
    """Split a table into several files in a landing folder, repeating one file."""
    src = str(tmp_path / f"{table}-split")
    read_table(spark, folder, table).repartition(parts).write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    land = tmp_path / "landing" / f"{table}.parquet"
    land.mkdir(parents=True)
    return src, files, land


def test_zone_totals_stream_restarts_without_double_counting(spark, folder, tmp_path):
    src, files, land = _stage(spark, folder, tmp_path, "zones", 4)
    texts = read_table(spark, folder, "zone_texts")
    out = str(tmp_path / "stream")
    for f in files[:2]:
        shutil.copy(os.path.join(src, f), land / f)
    stream = jobs.stream_table(spark, str(land.parent), "zones", max_files=1)
    jobs.zone_totals_stream(spark, stream, texts, out)
    for f in files[2:]:
        shutil.copy(os.path.join(src, f), land / f)
    shutil.copy(os.path.join(src, files[0]), land / ("again-" + files[0]))
    stream = jobs.stream_table(spark, str(land.parent), "zones", max_files=1)
    got = jobs.zone_totals_stream(spark, stream, texts, out)
    expected = profile.zone_totals(read_table(spark, folder, "zones"), texts).drop("rank")
    assert bag(got) == bag(expected, got.columns)


def test_profile_stream_matches_batch_after_restart(spark, folder, tmp_path):
    src, files, land = _stage(spark, folder, tmp_path, "zones", 3)
    texts = read_table(spark, folder, "zone_texts")
    out = str(tmp_path / "profile-stream")
    shutil.copy(os.path.join(src, files[0]), land / files[0])
    jobs.zone_profile_stream(spark, jobs.stream_table(spark, str(land.parent), "zones"), texts, out)
    for f in files[1:]:
        shutil.copy(os.path.join(src, f), land / f)
    got = jobs.zone_profile_stream(spark, jobs.stream_table(spark, str(land.parent), "zones"),
                                   texts, out)
    expected = profile.zone_profile(read_table(spark, folder, "zones"), texts)
    assert bag(got) == bag(expected, got.columns)


def test_more_streamed_zones_are_written_by_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    make_zones(spark, [(i, 1, 0, 1, 2 * i, 2 * i + 1) for i in range(100)]).write.parquet(str(tmp_path / "zones.parquet"))
    out = tmp_path / "stream"
    got = jobs.zone_profile_stream(spark, jobs.stream_table(spark, str(tmp_path), "zones"), make_texts(spark, [(1, "a")]), str(out))
    assert [r.num_inst for r in got.collect()] == [100]
    assert len(list(out.glob("zones/batch=0/capture_id=c1/*.parquet"))) > 5


def test_ingest_stream_writes_late_repeats_once(spark, folder, tmp_path):
    src, files, land = _stage(spark, folder, tmp_path, "ticks", 2)
    out = str(tmp_path / "ingest-stream")
    shutil.copy(os.path.join(src, files[0]), land / files[0])
    jobs.capture_ingest_stream(spark, {"ticks": jobs.stream_table(spark, str(land.parent), "ticks")}, out)
    shutil.copy(os.path.join(src, files[1]), land / files[1])
    shutil.copy(os.path.join(src, files[0]), land / ("again-" + files[0]))
    got = jobs.capture_ingest_stream(spark, {"ticks": jobs.stream_table(spark, str(land.parent), "ticks")}, out)
    expected = read_table(spark, folder, "ticks").distinct().groupBy("capture_id").count()
    assert {r["capture_id"]: r["rows_written"] for r in got.collect()} == \
        {r["capture_id"]: r["count"] for r in expected.collect()}


def test_streams_hold_no_seen_rows_in_state(spark, folder, tmp_path):
    out = str(tmp_path / "streams")
    jobs.zone_totals_stream(spark, jobs.stream_table(spark, folder, "zones"), read_table(spark, folder, "zone_texts"), f"{out}/totals")
    jobs.capture_ingest_stream(spark, {"zones": jobs.stream_table(spark, folder, "zones")}, f"{out}/ingest")
    assert not [d for d, _, _ in os.walk(out) if os.path.basename(d) == "state"]


def test_appending_again_adds_only_what_is_missing(spark, tmp_path):
    path, keys = str(tmp_path / "zones"), corpus.INGEST_KEYS["zones"]

    def kept():
        return sorted((r.capture_id or "", r.zone_id or 0, r.end_tsc) for r in read_appended(spark, path, ZONES).collect())

    first = make_zones(spark, [(1, 1, 0, 1, 0, 5), (None, 1, 0, 1, 6, 9)], "a")
    append_new(first.union(first), path, keys)
    append_new(first.union(make_zones(spark, [(1, 1, 0, 1, 0, 7)], None)), path, keys)
    every = [("", 1, 7), ("a", 0, 9), ("a", 1, 5)]
    assert kept() == every
    os.remove(f"{path}/version=2/_SUCCESS")  # as if the job had stopped while writing
    assert kept() == every[1:]
    for _ in range(2):
        append_new(first.union(make_zones(spark, [(1, 1, 0, 1, 0, 7)], None)), path, keys)
        assert kept() == every


def test_stream_state_is_kept_on_disk(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, "")
    spark.conf.unset(key)
    jobs._use_rocksdb(spark)
    assert spark.conf.get(key).endswith("RocksDBStateStoreProvider")
    if before:
        spark.conf.set(key, before)
