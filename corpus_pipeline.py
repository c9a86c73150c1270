"""From raw documents to training sequences, in five stages.

Documents without a language go, then exact and near duplicates, then passages
repeated between documents; what remains is tokenised and packed.  Each stage
is a function of ``(spark, docs, folder)``; its result is written and reread
as the next stage's documents, so a stage can be rerun on its own and lost
executors cost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import exact_dedup, language_id, packing, passages, simhash_dedup
from zonekit.llm.common import staged, table

TOKENIZER = "byte_bpe_50k.json"


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without a letter."""
    return language_id.with_known_language(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of SimHash neighbours."""
    return simhash_dedup.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each passage of 50 words or more in one document; ``n_chars`` follows the text."""
    cut = passages.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 1024."""
    return packing.pack_documents(docs, TOKENIZER, with_ids=True)


STAGES = [
    ("language_id", keep_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
