"""Cleans a table of documents for training a language model, stage by stage.

    run(spark, "/data/corpus")

reads ``documents``, ``labels`` and ``benchmark`` from the folder. Every stage
writes what it keeps as Parquet under ``spark.checkpoint.dir``, and the next one
reads it, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.decontamination import without_leaks
from beatline.llm.near_duplicates import near_duplicates
from beatline.llm.pieces import encode_documents
from beatline.llm.quality import KEEP_FROM, fit_quality, score_column
from beatline.llm.secrets import redact_secrets
from beatline.session import shared_path
from beatline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled neighbours vote down."""
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(score_column(model) >= KEEP_FROM)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", redact_secrets("text"))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's SentencePiece ids as ``token_ids``."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_untested),
    ("secret scan", mask_credentials),
    ("SentencePiece", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = shared_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
