"""Turns raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from winback.llm.benchmark_leaks import drop_leaks
from winback.llm.host_rules import reject_poor_documents
from winback.llm.mixing import mixed_documents
from winback.llm.near_copies import drop_near_copies
from winback.llm.staging import stored
from winback.llm.surrogates import with_surrogates


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return reject_poor_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with surrogates for personal data, under the key in PSEUDONYM_KEY or a new one."""
    return with_surrogates(docs, os.environ.get("PSEUDONYM_KEY") or uuid.uuid4().hex)


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks, with their shard."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
