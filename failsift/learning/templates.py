"""Log template mining, to merge signatures that differ in tokens no fixed mask covers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from failsift.analytics.wording import signature_totals
from failsift.functions.text import tokens
from failsift.operators.joins import salted_join
from failsift.sources.workspace import materialize

WILDCARD = "<*>"


def error_templates(executions: DataFrame) -> DataFrame:
    """Assign each signature a ``template`` in which at most half of the tokens are wildcards.

    Constant tokens recur at the same position across many signatures, while names and values do
    not, so the more frequent half of a signature's tokens forms its template key (``skeleton``).
    Signatures with the same key share a template, with wildcards only where their tokens differ.
    """
    signatures = materialize(
        signature_totals(executions).withColumn("id", monotonically_increasing_id())
    )
    keyed_signatures = materialize(signatures.join(_template_keys(signatures), "id"))
    token = when(count("*") == 1, F.min("token")).otherwise(WILDCARD)
    ordered_tokens = sort_array(collect_list(struct("place", "token")))["token"]
    templates = (
        _token_positions(keyed_signatures, "skeleton")
        .distinct()
        .groupBy("skeleton", "place")
        .agg(token.alias("token"))
        .groupBy("skeleton")
        .agg(array_join(ordered_tokens, " ").alias("template"))
    )
    templated = salted_join(keyed_signatures, templates, ["skeleton"], identity=["id"])
    return templated.select("signature", "events", "template")


def _token_positions(signatures: DataFrame, key: str) -> DataFrame:
    """Explode to one row per token, with its position (``place``) and signature ``length``."""
    return signatures.withColumn("length", size(tokens("signature"))).select(
        key, "length", posexplode(tokens("signature")).alias("place", "token")
    )


def _template_keys(signatures: DataFrame) -> DataFrame:
    """Hash each signature's length and the more frequent half of its tokens into a template key."""
    token_keys = ["length", "place", "token"]
    positions = _token_positions(signatures, "id")
    rarity = materialize(
        positions.groupBy(*token_keys).agg((-count("*")).alias("rarity"))
    )
    by_frequency = sort_array(
        collect_list(struct("rarity", struct("place", "token", "length").alias("slot")))
    )
    top_half = sort_array(
        F.slice(by_frequency["slot"], 1, ceil(col("length") / 2).cast("int"))
    )
    return (
        salted_join(positions, rarity, token_keys, identity=["id"])
        .groupBy("id", "length")
        .agg(unhex(sha2(to_json(top_half), 256)).alias("skeleton"))
        .drop("length")
    )
