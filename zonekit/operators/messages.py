"""What ran when a log message was written.

A message needs the zones whose span holds its time.  As for nested zones, spans
are put in classes by duration with time bins that suit each class, so a message
looks up one bin per class that its capture has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.operators.nesting import LONGEST, duration_class, time_bin
from zonekit.operators.sizing import broadcast_if_small
from zonekit.operators.zones import distinct_zones, named


def message_context(messages: DataFrame, zones: DataFrame, texts: DataFrame) -> DataFrame:
    """``capture_id, message_id, tsc, message, thread_id, stack``: a row per message and thread with a zone running.

    ``messages`` has the first four columns.  Bounds are inclusive and open zones
    run on.  ``stack`` joins the names of the thread's running zones by ``;``,
    outermost first, with ``?`` for those without a text.  A message without
    running zones, or without a time, has one row with NULLs.
    """
    z = distinct_zones(zones, ["thread_id", "depth", "start_tsc", "end_tsc", "fullname_id"])
    spans = (z.withColumn("end_tsc", F.coalesce("end_tsc", F.lit(LONGEST))).filter("end_tsc >= start_tsc")
             .withColumn("klass", duration_class()))
    classes = broadcast_if_small(spans.select("capture_id", "klass").distinct())
    held = named(spans.withColumn("bin", F.explode(F.sequence(time_bin("start_tsc"), time_bin("end_tsc")))), texts, how="left")
    asked = messages.select("capture_id", "message_id", "tsc").join(classes, "capture_id").withColumn("bin", time_bin("tsc"))
    running = asked.join(held, ["capture_id", "klass", "bin"]).filter("start_tsc <= tsc and tsc <= end_tsc")
    frames = F.array_sort(F.collect_list(F.struct("depth", "start_tsc", "zone_id", F.coalesce("name", F.lit("?")).alias("label"))))
    stacks = running.groupBy("capture_id", "message_id", "thread_id").agg(F.array_join(frames["label"], ";").alias("stack"))
    return messages.join(stacks, ["capture_id", "message_id"], "left").select(
        "capture_id", "message_id", "tsc", "message", "thread_id", "stack")
