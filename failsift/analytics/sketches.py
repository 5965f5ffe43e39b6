"""Approximate aggregations using bounded-size sketches, for when exact counts are too expensive.

Each task builds a sketch per group, and only sketches are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from failsift.analytics.trends import SUITE_WEEK, with_run_dates
from failsift.functions.status import is_verdict
from failsift.operators.counts import count_events
from failsift.operators.events import error_events

# A frequent-items sketch of this size overcounts by at most this share, regardless of input order.
_TRACKED_SIGNATURES = 768
_OVERCOUNT_TOLERANCE = 0.0035
# 2**14 HyperLogLog registers give a standard error of 0.8%, and small counts are nearly exact.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def approx_top_errors(executions: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Estimate each suite's most frequent errors without counting every long-tail signature.

    Returns every error with at least ``min_share`` of its suite's events, and none that is a
    percentage point or more below that threshold.
    """
    if min_share < 0.01:
        raise ValueError("the sketch is too small for shares below 1%")
    cutoff = min_share - 0.005
    max_items = lit(math.ceil(1 / (cutoff - _OVERCOUNT_TOLERANCE)))
    top_k = call_function(
        "approx_top_k", col("signature"), max_items, lit(_TRACKED_SIGNATURES)
    )
    estimates = inline("top").alias("signature", "estimated_events")
    return (
        error_events(executions)
        .groupBy("test_suite")
        .agg(top_k.alias("top"), count("*").alias("suite_events"))
        .select("test_suite", estimates, "suite_events")
        .filter(col("estimated_events") >= col("suite_events") * cutoff)
    )


def weekly_sketches(executions: DataFrame) -> DataFrame:
    """Return event counts and mergeable HLL sketches of signatures and tests per suite and week."""

    def build_sketch(name: str) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        hashed_value = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_agg(hashed_value, _REGISTER_BITS)

    sketches = (
        build_sketch("signature").alias("signatures"),
        build_sketch("test_name").alias("tests"),
    )
    return count_events(error_events(with_run_dates(executions)), SUITE_WEEK, *sketches)


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct errors and affected tests, weekly and to date, from ``weekly_sketches``."""
    sketch_columns = ("signatures", "tests")
    cumulative_window = Window.partitionBy("test_suite").orderBy("week_start")
    return sketches.select(
        *SUITE_WEEK,
        "events",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_columns),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_columns
        ),
    )


def approx_duration_quantiles(executions: DataFrame) -> DataFrame:
    """Estimate duration percentiles for each suite's passed, failed and unstable executions."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "duration_ms", [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    return (
        executions.filter(is_verdict() & col("test_suite").isNotNull())
        .filter(col("duration_ms") >= 0)
        .groupBy("test_suite", "execution_result")
        .agg(
            count("*").alias("executions"),
            *(
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
            F.max("duration_ms").alias("max_ms"),
        )
    )
