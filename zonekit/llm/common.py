"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.session import ship_package, work_path


BATCH_ROWS = 500


def python_ready(spark: SparkSession) -> None:
    """Prepare a session for Python tasks over whole texts.

    Ships the package, and lowers the session's Arrow batch size to
    ``BATCH_ROWS`` where it is larger: at the default of 10,000 rows a batch
    of long texts takes hundreds of megabytes in every Python worker.
    """
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts the lineage, so later passes neither repeat the work nor depend on
    executors that may be lost.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def hash_remainder(column: str | Column, modulus: int) -> Column:
    """CRC-32 of a value's text, modulo ``modulus``: a stable train / held-out split."""
    col = F.col(column) if isinstance(column, str) else column
    return F.crc32(col.cast("string").cast("binary")) % modulus


def tokenizer_file(spark: SparkSession, path: str) -> str:
    """Ship a vocabulary file to the executors; returns its name for ``SparkFiles.get``.

    A bare file name is looked up in the folder named by ``TOKENIZER_DIR``.
    """
    if os.path.dirname(path) == "":
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)
