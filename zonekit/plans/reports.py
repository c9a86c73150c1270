"""Report queries over a capture store folder.

Each function takes a session and the folder holding the store's Parquet
tables and returns a lazy DataFrame; nothing is collected to the driver except
scalar parameters (such as the two capture ids a comparison uses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonekit.operators import activity, audits, breakdown, call_trees, clock, frames, hierarchy, intervals, nesting
from zonekit.operators import profile, serial, timeline, trends, zones as zone_ops
from zonekit.tables import read_table

ZONE_FILTER_PREFIX = "Render::"


def _zt(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "zones"), read_table(spark, folder, "zone_texts")


def zone_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total raw cycles per zone name in each capture, largest first."""
    return profile.zone_totals(*_zt(spark, folder))


def zone_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Self and total time per name in parts per 100000 of the capture span."""
    return profile.zone_profile(*_zt(spark, folder))


def zone_profile_by_depth(spark: SparkSession, folder: str) -> DataFrame:
    """The self-time profile split by nesting depth."""
    return breakdown.zone_profile_by_depth(*_zt(spark, folder))


def zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct instances, joined rows, a thread and the depth range per name."""
    return profile.zone_stats(*_zt(spark, folder))


def zone_inclusive_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles per name id before any child subtraction."""
    return profile.zone_inclusive_totals(read_table(spark, folder, "zones"))


def capture_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Span of each capture in cycles."""
    return profile.capture_elapsed(read_table(spark, folder, "zones"))


def zone_select(spark: SparkSession, folder: str) -> DataFrame:
    """Zones with their dictionary ids decoded."""
    return zone_ops.zone_select(*_zt(spark, folder))


def zone_filter(spark: SparkSession, folder: str, prefix: str = ZONE_FILTER_PREFIX) -> DataFrame:
    """Zones whose decoded name starts with ``prefix`` (case-sensitive)."""
    return zone_ops.zone_filter(*_zt(spark, folder), zone_ops.name_starts_with(prefix))


def attach_zone_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone beside the total cycles of its name id, overall and at its own depth."""
    return profile.zones_with_totals(read_table(spark, folder, "zones"))


def zone_children(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone paired with its direct children, childless zones kept."""
    return nesting.zone_children(read_table(spark, folder, "zones"))


def zone_self_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone: duration, child count, child time and self time."""
    return nesting.zone_self_time(read_table(spark, folder, "zones")).select(
        "capture_id", "zone_id", "duration_tsc", "n_children", "child_tsc", "self_tsc")


def call_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregated call graph between names."""
    return breakdown.call_edges(*_zt(spark, folder))


def thread_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Total and self cycles per thread and name."""
    return breakdown.thread_profile(*_zt(spark, folder))


def file_self_time(spark: SparkSession, folder: str) -> DataFrame:
    """Self cycles per source file."""
    return breakdown.file_self_time(*_zt(spark, folder))


def zone_top_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Ten longest instances of each name per capture."""
    return breakdown.zone_top_instances(*_zt(spark, folder))


def zone_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Durations per name in power-of-two buckets."""
    return breakdown.zone_duration_histogram(*_zt(spark, folder))


def profile_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the first and last capture (by id) compared per name."""
    zones, texts = _zt(spark, folder)
    base, test = breakdown.first_and_last_capture(zones)
    return breakdown.profile_compare(zones, texts, base, test)


def profile_across_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's profile share summarised over the corpus."""
    return breakdown.profile_across_captures(*_zt(spark, folder))


def profile_by_build(spark: SparkSession, folder: str) -> DataFrame:
    """Mean profile share per platform, build and name."""
    zones, texts = _zt(spark, folder)
    return breakdown.profile_by_build(zones, texts, read_table(spark, folder, "session_info"))


def clock_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated cycles per second per capture."""
    return clock.clock_rate(read_table(spark, folder, "ticks"),
                            read_table(spark, folder, "session_info"))


def clock_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares cycles per second per capture."""
    return clock.clock_rate_fit(read_table(spark, folder, "ticks"),
                                read_table(spark, folder, "session_info"))


def session_first_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each capture's session header."""
    return clock.session_first_row(read_table(spark, folder, "session_info"))


def zone_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Zone start in seconds and duration in milliseconds."""
    return timeline.zone_timeline(*_zt(spark, folder), read_table(spark, folder, "ticks"),
                                  read_table(spark, folder, "session_info"))


def zone_timeline_interpolated(spark: SparkSession, folder: str) -> DataFrame:
    """Zone bounds in seconds through the surrounding clock samples."""
    return timeline.zone_timeline_interpolated(read_table(spark, folder, "zones"),
                                               read_table(spark, folder, "ticks"),
                                               read_table(spark, folder, "session_info"))


def capture_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One overview row per capture."""
    return timeline.capture_summary(*_zt(spark, folder), read_table(spark, folder, "ticks"),
                                    read_table(spark, folder, "session_info"))


def thread_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle stretches between each thread's top-level zones."""
    return intervals.thread_idle_gaps(read_table(spark, folder, "zones"))


def thread_busy_share(spark: SparkSession, folder: str) -> DataFrame:
    """Covered time of each thread's top-level zones as a share of the span."""
    return intervals.thread_busy_share(read_table(spark, folder, "zones"))


def orphan_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Nested zones without a parent, and why."""
    return audits.orphan_zones(read_table(spark, folder, "zones"))


def overlapping_children(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping sibling pairs under one parent."""
    return audits.overlapping_children(read_table(spark, folder, "zones"))


def zone_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of zone defects per capture."""
    return audits.zone_quality_audit(*_zt(spark, folder))


def text_dictionary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of each capture's string dictionary."""
    zones, texts = _zt(spark, folder)
    return audits.text_dictionary_audit(texts, zones)


def clock_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of each capture's clock samples."""
    return audits.clock_audit(read_table(spark, folder, "ticks"),
                              read_table(spark, folder, "session_info"))


def zone_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Every ancestor of every zone with its distance."""
    return hierarchy.zone_ancestors(read_table(spark, folder, "zones"))


def root_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Self cycles per name beneath each top-level zone."""
    return hierarchy.root_breakdown(*_zt(spark, folder))


def recursion_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each name runs inside itself."""
    return hierarchy.recursion_report(*_zt(spark, folder))


def flame_graph_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Folded call stacks with self cycles, for flame graphs."""
    return hierarchy.flame_graph_folded(*_zt(spark, folder))


def lock_contention(spark: SparkSession, folder: str) -> DataFrame:
    """Which locks threads fought over, and for how long."""
    return activity.lock_contention(read_table(spark, folder, "zones"))


def capture_parallelism(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each capture ran with so many threads busy at once."""
    return activity.capture_parallelism(read_table(spark, folder, "zones"))


def zone_activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """When in its capture each name was active, in hundredths of the capture."""
    return activity.zone_activity_heatmap(*_zt(spark, folder))


def slow_frame_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Frames that took longer than usual, and the name most to blame for each."""
    return frames.slow_frame_causes(*_zt(spark, folder))


def profile_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Since which capture a name has taken a different share of time, per platform."""
    return trends.profile_change_points(*_zt(spark, folder), read_table(spark, folder, "session_info"))


def serial_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Names that ran while every other thread of their capture was idle."""
    return serial.serial_bottlenecks(*_zt(spark, folder))


def repeated_call_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Whole call trees that recur, within or across captures, with the time they cost."""
    return call_trees.repeated_call_trees(*_zt(spark, folder))
