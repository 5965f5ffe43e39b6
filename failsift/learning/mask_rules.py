"""Mask suggestions for volatile tokens that the built-in masks miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha2,
    transform,
    when,
)

from failsift.analytics.wording import signature_totals
from failsift.functions.text import DIGIT_RUN
from failsift.operators.counts import sum_columns

_PLACEHOLDER = "<masked>"


def mask_rule_suggestions(executions: DataFrame) -> DataFrame:
    """Suggest regex patterns that would merge signatures, applying each to measure its effect.

    Of the ``signatures`` with a token that yields the pattern, ``signatures_left`` would remain
    and ``signatures_merged`` would be eliminated. A ``pattern`` can be used directly in a ``Mask``.
    """
    tokens = regexp_extract_all("signature", lit(DIGIT_RUN), 0)
    masked = regexp_replace("signature", col("pattern"), lit(_PLACEHOLDER))
    example = regexp_substr("signature", "pattern")
    return (
        signature_totals(executions)
        .withColumn("pattern", explode(array_distinct(transform(tokens, _pattern_for))))
        .groupBy("pattern", sha2(masked, 256))
        .agg(
            count("*").alias("signatures"),
            *sum_columns("events"),
            F.min(example).alias("example"),
        )
        .groupBy("pattern")
        .agg(
            F.min("example").alias("example_token"),
            *sum_columns("events", "signatures"),
            count("*").alias("signatures_left"),
            (F.sum("signatures") - count("*")).alias("signatures_merged"),
        )
        .filter(col("signatures_merged") > 0)
    )


def _pattern_for(token: Column) -> Column:
    """Infer the format of ``token`` and return the narrowest regex for values of that format."""
    length = F.length(token)
    pattern = (
        when(token.rlike("^0x[0-9a-f]+$"), "0x[0-9a-f]+")
        .when(
            token.rlike("^[0-9a-f]{4,}$"),
            format_string("(?=[a-f]*[0-9])[0-9a-f]{%d}", length),
        )
        .when(
            token.rlike("^[a-z]*[0-9]+[a-z]*$"),
            regexp_replace(token, "[0-9]+", "[0-9]+"),
        )
        .otherwise(format_string("(?=[a-z]*[0-9])[a-z0-9]{%d}", length))
    )
    return concat(lit("(?<![a-z0-9])"), pattern, lit("(?![a-z0-9])"))
