"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the `documents`
schema, and the last returns a manifest mapping each document segment to its sequence position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.decontamination import drop_contaminated
from chartloom.llm.language import filter_by_language_score
from chartloom.llm.line_dedup import drop_repeated_chunks
from chartloom.llm.near_dedup import drop_near_duplicates
from chartloom.llm.queries import (
    train_corpus_language_classifier,
    build_packing_manifest,
    read_table,
)
from chartloom.storage.workspace import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no confident language prediction, including null or letterless text."""
    return filter_by_language_score(docs, train_corpus_language_classifier(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of lines, drop documents left empty, and recompute `n_chars`."""
    return drop_repeated_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, treating null text as empty, and pack them into 1,024-token sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
