"""Streaming queries over a store folder, run until the available input is consumed.

Each function starts its stream with an ``availableNow`` trigger into a fresh
folder under the shared checkpoint folder, waits for it, and returns the
table the stream maintains.  Rerunning a job on the same output folder
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonekit.session import work_path
from zonekit.streaming import jobs
from zonekit.tables import read_table


def zone_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per capture and name from a stream of zones."""
    return jobs.zone_totals_stream(spark, jobs.stream_table(spark, folder, "zones"),
                                   read_table(spark, folder, "zone_texts"),
                                   work_path(spark, "zone-totals-stream"))


def zone_profile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The self-time profile kept current from a stream of zones."""
    return jobs.zone_profile_stream(spark, jobs.stream_table(spark, folder, "zones"),
                                    read_table(spark, folder, "zone_texts"),
                                    work_path(spark, "zone-profile-stream"))


def requests_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Capture requests per day from a stream of the request list."""
    return jobs.requests_daily_stream(spark, jobs.stream_table(spark, folder, "capture_manifest"),
                                      work_path(spark, "requests-daily-stream"))


def capture_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous ingest of the four capture tables."""
    streams = {t: jobs.stream_table(spark, folder, t)
               for t in ("zones", "zone_texts", "ticks", "session_info")}
    return jobs.capture_ingest_stream(spark, streams, work_path(spark, "capture-ingest-stream"))


def capture_validate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous validation of requested capture files."""
    return jobs.capture_validate_stream(spark, jobs.stream_table(spark, folder, "capture_manifest"),
                                        read_table(spark, folder, "file_heads"),
                                        work_path(spark, "capture-validate-stream"))
