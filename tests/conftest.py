"""Shared fixtures: one local Spark session and small hand-built capture tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from zonekit.session import local_session
from zonekit.tables import SESSION_INFO, TICKS, ZONE_TEXTS, ZONES


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    s = local_session(cores=4, shuffle_partitions=8, app="zonekit-tests")
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def zone_rows(rows, capture="c1"):
    """Build zone tuples from ``(zone_id, thread, depth, name_id, start, end)``."""
    return [(capture, zid, thread, 1, depth, start, end, 0, 0, 0, name, 100, 200)
            for zid, thread, depth, name, start, end in rows]


def make_zones(spark, rows, capture="c1"):
    return spark.createDataFrame(zone_rows(rows, capture), ZONES)


def make_texts(spark, rows, capture="c1"):
    return spark.createDataFrame([(capture, i, t) for i, t in rows], ZONE_TEXTS)


def make_ticks(spark, rows, capture="c1"):
    return spark.createDataFrame([(capture, a, b) for a, b in rows], TICKS)


def make_session(spark, tps, capture="c1", row_id=1):
    import datetime

    return spark.createDataFrame(
        [(capture, row_id, tps, datetime.datetime(2026, 10, 1), "pc", "b1")], SESSION_INFO)


# The hand-worked capture: shared bounds, recursion, an unknown name, a
# zero-length zone between two parents, an overhang and a skipped depth.
HAND_ZONES = [
    (1, 1, 0, 1, 0, 1000),
    (2, 1, 1, 2, 0, 400),
    (3, 1, 1, 3, 400, 1000),
    (4, 1, 2, 3, 500, 700),
    (5, 1, 2, 99, 100, 200),
    (6, 1, 0, 1, 1000, 3000),
    (7, 1, 1, 4, 1000, 1000),
    (8, 2, 0, 1, 0, 600),
    (9, 2, 1, 2, 500, 800),
    (10, 2, 2, 4, 100, 150),
]
HAND_TEXTS = [(1, "frame"), (2, "update"), (3, "render"), (4, "io")]
LINEAR_TICKS = [(1, 10), (2, 20), (3, 30), (4, 40), (5, 50)]


@pytest.fixture()
def hand(spark):
    return (make_zones(spark, HAND_ZONES), make_texts(spark, HAND_TEXTS),
            make_ticks(spark, LINEAR_TICKS), make_session(spark, 100))
