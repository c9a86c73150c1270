"""Zone identity and name decoding.

Capture tables may repeat rows (late copies of the same row).  A zone is named
by ``(capture_id, zone_id)`` and a dictionary entry by ``(capture_id, id)``;
copies are identical, so keeping any one is exact.

Names are ids into the capture's own string dictionary.  ``resolve_text`` is a
left equi-join per id column (unknown ids decode to NULL); ``named`` is the
inner join the reports use, which drops zones whose name is unknown.  The
dictionary grows with the number of captures, so its size is measured at run
time: it is broadcast while small, and otherwise the join shuffles, with
adaptive skew splitting for the hot name ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions import duration
from zonekit.operators.sizing import broadcast_if_bytes_small, shuffle_tasks

ZONE_KEY = ["capture_id", "zone_id"]


def distinct_zones(zones: DataFrame, columns: Sequence[str] | None = None, at_most: DataFrame | None = None) -> DataFrame:
    """One row per ``(capture_id, zone_id)``, optionally keeping only ``columns``.

    Copies of a zone are identical rows, so a full-row ``distinct`` after
    hash-partitioning on the key removes them.  Grouping on every kept column
    means later column pruning cannot change this subtree, so when several
    branches of a plan read the same zones Spark reuses one shuffle, and the
    result is partitioned by ``(capture_id, zone_id)`` for joins on the zone.

    A task holds all its zones while it looks for copies, so their number is
    bounded by making more tasks for more zones.  ``at_most`` is a table with no
    fewer rows, to be counted instead where counting ``zones`` would be work.
    """
    tasks = shuffle_tasks(zones if at_most is None else at_most)
    keep = list(dict.fromkeys(ZONE_KEY + list(columns if columns is not None else zones.columns)))
    return zones.select(*keep).repartition(tasks, *ZONE_KEY).distinct()


def distinct_texts(texts: DataFrame) -> DataFrame:
    """One dictionary row per ``(capture_id, id)``."""
    return texts.select("capture_id", "id", "content").dropDuplicates(["capture_id", "id"])


def dictionary(texts: DataFrame) -> DataFrame:
    """The de-duplicated dictionary, broadcast when its measured size allows."""
    return broadcast_if_bytes_small(distinct_texts(texts), ["capture_id", "content"])


def with_duration(zones: DataFrame, name: str = "dur") -> DataFrame:
    return zones.withColumn(name, duration())


def resolve_text(df: DataFrame, texts: DataFrame, id_columns: Sequence[str],
                 suffix: str = "_text") -> DataFrame:
    """Decode each id column into ``<column><suffix>`` with one left join per column."""
    entries = dictionary(texts)
    out = df
    for col in id_columns:
        d = entries.select(
            F.col("capture_id").alias("_cap"),
            F.col("id").alias("_id"),
            F.col("content").alias(f"{col}{suffix}"),
        )
        out = (out.join(d, (out["capture_id"] == d["_cap"]) & (out[col] == d["_id"]), "left")
               .drop("_cap", "_id"))
    return out


def named(df: DataFrame, texts: DataFrame, id_column: str = "fullname_id",
          name: str = "name", how: str = "inner") -> DataFrame:
    """Attach the decoded name; ``how='inner'`` drops zones whose id has no text."""
    d = dictionary(texts).select(
        F.col("capture_id").alias("_cap"),
        F.col("id").alias("_id"),
        F.col("content").alias(name),
    )
    cond = (df["capture_id"] == d["_cap"]) & (df[id_column] == d["_id"])
    return df.join(d, cond, how).drop("_cap", "_id")


def named_zones(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct zones with their name text; zones whose name id is unknown are dropped."""
    return named(distinct_zones(zones), texts)


def zone_select(zones: DataFrame, texts: DataFrame) -> DataFrame:
    """Plain zone columns with the three dictionary ids decoded to text."""
    plain = ["capture_id", "zone_id", "start_tsc", "end_tsc", "depth", "line", "flags",
             "thread_id", "process_id", "lock_ptr"]
    ids = ["fullname_id", "filename_id", "path_id"]
    z = distinct_zones(zones, plain + ids)
    return resolve_text(z, texts, ids).select(*plain, *[f"{c}_text" for c in ids])


def zone_filter(zones: DataFrame, texts: DataFrame, predicate: Column | str) -> DataFrame:
    """Zones whose decoded ``name`` satisfies ``predicate``, tested after decoding.

    Repeated rows are removed last, so only zones that match are shuffled for it.
    """
    cols = ["capture_id", "zone_id", "thread_id", "depth", "start_tsc", "end_tsc", "fullname_id"]
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    matching = named(zones.select(*cols), texts, how="left").filter(cond)
    return distinct_zones(matching, ["capture_id", "zone_id", "name", "thread_id", "depth",
                                     "start_tsc", "end_tsc"], at_most=zones)


def name_starts_with(prefix: str, column: str = "name") -> Column:
    """Case-sensitive, untrimmed prefix test; NULL names never match."""
    return F.coalesce(F.col(column).startswith(F.lit(prefix)), F.lit(False))
