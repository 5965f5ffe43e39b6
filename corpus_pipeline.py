"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. See each stage's operator for how it handles
edge-case rows and empty tables. This module is part of ``failsift.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from failsift.llm.exact_dedup import drop_exact_duplicates
from failsift.llm.language_id import drop_unknown_languages
from failsift.llm.near_dedup import drop_near_duplicates
from failsift.llm.quality import drop_low_quality
from failsift.llm.queries import (
    fit_corpus_language_model,
    pack_for_training,
    read_documents,
)
from failsift.llm.storage import stage_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not resemble any labelled language."""
    return drop_unknown_languages(docs, fit_corpus_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or classified as low quality."""
    return drop_low_quality(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its ids and position."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``.

    Each result is written as Parquet to the shared folder, and read again by the next stage.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_table(stage_fn(spark, docs, sf_dir))
    return docs
