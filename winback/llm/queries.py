"""The corpus operators applied to whole tables with production parameters.

Each function takes a session and the folder of the input tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm import benchmark_leaks, host_rules, main_text, mixing, near_copies, phrases, quality, surrogates, token_counts, toxicity, warc
from winback.llm.staging import stored
from winback.plans.store import shared_folder

# Toxic from this score on.
TOXIC_SCORE = 0.3
# Good from this score on.
GOOD_SCORE = 0.7
# Documents whose labels no model learns from: those with this remainder.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def host_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether the rules and its host keep it."""
    rows = stored(host_rules.measured(_table(spark, root, "documents"), ["doc_id", "source"]), "document-measures")
    columns = [F.col(f"rules.{c}") for c in host_rules.MEASURES]
    return host_rules.judged(rows).select("doc_id", *columns, "verdict.base_failed", "verdict.kept", "verdict.host_rate")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives, as they read back."""
    return warc.archive(_table(spark, root, "pages"), f"{shared_folder(spark)}/winback-llm/archives-{uuid.uuid4().hex}")


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Words and tokens of every document; the vocabulary defaults to one in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_table(spark, root, "documents"), model_file)


def pseudonymous_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All documents with personal data and secrets replaced.

    The key defaults to PSEUDONYM_KEY; without one, surrogates agree within the run only.
    """
    return surrogates.with_surrogates(_table(spark, root, "documents"), key or os.environ.get("PSEUDONYM_KEY") or uuid.uuid4().hex)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    rows = stored(mixing.sized(_table(spark, root, "documents")).select("doc_id", "source", "size", "draw"), "document-sizes")
    taken = (F.size("shards") * F.col("size")).cast("long").alias("taken")
    return mixing.mix(rows).select("doc_id", "size", "source_size", "target", taken)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    texts, labels = toxicity.training_sample(docs.where(f"not ({HELD_OUT})"), _table(spark, root, "labels"))
    scores = toxicity.scored(docs, toxicity.train(texts, labels))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extracted(_table(spark, root, "pages"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    return benchmark_leaks.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from good and unlabelled ones among three quarters of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    trusted, unlabelled = quality.training_sample(docs.where(f"not ({HELD_OUT})"), _table(spark, root, "labels"))
    scores = quality.scored(docs, quality.train(trusted, unlabelled))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_table(spark, root, "documents"))
