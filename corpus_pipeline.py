"""Prepare a document corpus for training a language model.

Each stage takes what its predecessor kept, stored as Parquet: quality rules
reject unreadable text, near-duplicates are reduced to one document, documents
with benchmark passages go, the rest is mixed to target weights and finally
written as token ids in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.llm.decontamination import drop_contaminated
from settlekit.llm.mixing import domain_labels, mix
from settlekit.llm.quality_rules import keep_good_documents
from settlekit.llm.simhash import keep_one_per_group
from settlekit.llm.tables import read_table, stored
from settlekit.llm.training_order import materialise


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix(docs, domain_labels(read_table(spark, folder, "labels")))


def training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return materialise(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing to target weights", mixing),
    ("token ids in training order", training_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; return the index of the written sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
