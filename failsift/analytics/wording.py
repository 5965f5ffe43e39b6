"""Detect and cluster distinct signatures that describe the same error."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from failsift.functions.text import stem, tokens, word_set
from failsift.operators.counts import ERROR, count_events, most_frequent, sum_columns
from failsift.operators.events import error_events
from failsift.operators.joins import salted_join
from failsift.operators.similarity import similarity_self_join, group_by_similarity
from failsift.sources.workspace import materialize

NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)


def signature_totals(executions: DataFrame) -> DataFrame:
    """Count ``events`` per signature across all suites."""
    return count_events(error_events(executions), ["signature"])


def signature_fragments(executions: DataFrame) -> DataFrame:
    """Find errors split across multiple signatures by unmasked tokens such as ``500ms``."""
    signature_events = when(col("signature").isNotNull(), col("events"))
    return (
        count_events(error_events(executions), ERROR)
        .withColumn("stem", stem("signature"))
        .groupingSets([["stem", "signature"], ["stem", "test_suite"]], "stem", *ERROR)
        .agg(*sum_columns("events"))
        .groupBy("stem")
        .agg(
            count("signature").alias("signatures"),
            F.sum(signature_events).alias("events"),
            count("test_suite").alias("suites"),
            most_frequent("signature", "events").alias("top_signature"),
            F.max(signature_events).alias("top_events"),
        )
        .filter(col("signatures") > 1)
    )


def reordered_signatures(executions: DataFrame) -> DataFrame:
    """Find signatures within a suite that differ only in token order."""
    group_keys = ("test_suite", "bag")
    token_bag = array_join(sort_array(tokens("signature")), " ")
    counts = materialize(
        count_events(error_events(executions), ERROR).withColumn("bag", token_bag)
    )
    groups = (
        counts.groupBy(*group_keys)
        .agg(
            count("*").alias("members"),
            most_frequent("signature", "events").alias("lead_signature"),
            F.sum("events").alias("group_events"),
        )
        .filter(col("members") > 1)
    )
    members = salted_join(counts, groups, group_keys, identity=ERROR)
    return members.select(*ERROR, "lead_signature", "events", "group_events")


def near_duplicate_errors(
    executions: DataFrame, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return all signature pairs whose word-set similarity is at least ``threshold``.

    Signatures are deduplicated by word set, keeping the lexicographically smallest.
    """
    word_sets = (
        signature_totals(executions)
        .groupBy(word_set("signature").alias("words"))
        .agg(F.min("signature").alias("signature"))
    )
    return similarity_self_join(word_sets, threshold).select(
        least("left.signature", "right.signature").alias("signature_a"),
        greatest("left.signature", "right.signature").alias("signature_b"),
        "similarity",
    )


def error_families(
    executions: DataFrame, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Cluster signatures into families: the connected components of the near-duplicate graph.

    Each family is labelled with its minimum signature. Signatures without words are singletons.
    """
    word_set_key = array_join(word_set("signature"), " ")
    signatures = materialize(
        signature_totals(executions).withColumn("wording", word_set_key)
    )
    word_sets = signatures.select("wording").filter(col("wording") != "").distinct()
    components = group_by_similarity(
        word_sets.withColumn("words", tokens("wording")), threshold
    )
    components = materialize(components.drop("words"))
    members = materialize(
        salted_join(signatures, components, ["wording"], "left", identity=["signature"])
    )
    families = members.groupBy("group_id").agg(
        F.min("signature").alias("family"),
        count("*").alias("family_size"),
        F.sum("events").alias("family_events"),
    )
    return salted_join(
        members, families, ["group_id"], "left", identity=["signature"]
    ).select(
        "signature",
        coalesce("family", "signature").alias("family"),
        coalesce("family_size", lit(1)).alias("family_size"),
        coalesce("family_events", "events").alias("family_events"),
    )
