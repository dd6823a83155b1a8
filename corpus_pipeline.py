"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` runs in order: toxic documents go, one document of each group of
near-duplicates stays, personal data is taken out, sources are mixed to target
weights, and the rest is packed into sequences of 2048 tokens. Each stage
takes ``(spark, docs, data_dir)``; its result is written as Parquet and read
back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm.common import read_table, stored
from quire.llm.mixing import mix
from quire.llm.ngram_join import keep_one_of_each
from quire.llm.packing import pack_documents
from quire.llm.privacy import sanitize
from quire.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sanitize(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns where each piece goes."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
