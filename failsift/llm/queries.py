"""Predefined queries that apply each corpus operator to a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower

from failsift.llm.exact_dedup import mark_exact_duplicates
from failsift.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from failsift.llm.line_dedup import remove_duplicate_lines
from failsift.llm.lm_scoring import score_documents
from failsift.llm.near_dedup import SimilarityConfig, mark_near_duplicates
from failsift.llm.packing import pack_documents, sequence_pieces
from failsift.llm.quality import score_quality
from failsift.llm.sentence_pieces import encode_documents
from failsift.llm.storage import tokenizer_path
from failsift.llm.token_counts import count_tokens
from failsift.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from failsift.operators.partitions import repartition_small_input

SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return repartition_small_input(spark.read.parquet(f"{data_dir}/documents.parquet"))


def sentence_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    return encode_documents(
        read_documents(spark, data_dir), tokenizer_path(SENTENCE_PIECE_MODEL)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical copy and the number of exact copies of each document's text."""
    marked = mark_exact_duplicates(read_documents(spark, data_dir))
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main signals, its probability of being good, and whether it is kept."""
    signals = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(read_documents(spark, data_dir))
    return scored.select("doc_id", *signals, "base_failed", "kept", "quality")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus to measure accuracy."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_corpus_language_model(docs))
    held_out = _is_language_holdout().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return remove_duplicate_lines(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, with a fifth held out."""
    return score_documents(read_documents(spark, data_dir), is_training=_fold(5) != 1)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return mark_near_duplicates(read_documents(spark, data_dir), config)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on the rule-labelled URLs."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(pages, fit_url_model(apply_rules(pages, URL_RULES)), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within 4,096-token training sequences."""
    return pack_for_training(read_documents(spark, data_dir)).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return count_tokens(
        read_documents(spark, data_dir), tokenizer_path(SENTENCE_PIECE_MODEL)
    )


QUERIES = (
    sentence_piece_encoding,
    exact_duplicates,
    quality_verdicts,
    language_predictions,
    deduplicated_lines,
    language_model_scores,
    near_duplicates,
    url_verdicts,
    packed_pieces,
    token_counts,
)


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the corpus labels, excluding the held-out quarter."""
    return fit_language_model(docs.filter(~_is_language_holdout()))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the pieces with their token ids."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    return sequence_pieces(pack_documents(docs, tokenizer_file, END_OF_DOCUMENT_ID))


def _is_language_holdout() -> Column:
    return coalesce(_fold(4) == 2, lit(True))


def _fold(n_folds: int) -> Column:
    """Assign folds by CRC32 of the id, which any tool can reproduce.

    Null ids get no fold and are held out.
    """
    return crc32(col("doc_id").cast("string")) % n_folds
