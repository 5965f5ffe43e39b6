"""Queries that group error signatures by text similarity."""

from pyspark.sql import DataFrame, SparkSession

from failsift.analytics import wording
from failsift.learning import clusters, mask_rules, templates
from failsift.sources.tables import read_log


def signature_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors fragmented into many signatures by unmasked volatile tokens."""
    return wording.signature_fragments(read_log(spark, data_dir))


def reordered_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signatures within a suite that contain the same words in a different order."""
    return wording.reordered_signatures(read_log(spark, data_dir))


def near_duplicate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of errors with near-duplicate text."""
    return wording.near_duplicate_errors(read_log(spark, data_dir))


def error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group signatures into families, the connected components of the near-duplicate graph."""
    return wording.error_families(read_log(spark, data_dir))


def error_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all signatures into 20 clusters based on their tokens."""
    return clusters.error_clusters(read_log(spark, data_dir))


def error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn templates that merge signatures differing only in names or values."""
    return templates.error_templates(read_log(spark, data_dir))


def mask_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new masking patterns, with the number of signatures each would merge."""
    return mask_rules.mask_rule_suggestions(read_log(spark, data_dir))
