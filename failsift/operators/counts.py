"""Aggregate and rank errors.

All counts use map-side partial aggregation, so a hot suite or signature shuffles only one row
per task. Ranking keeps only each task's top rows before the shuffle, so a suite's long tail of
signatures is never sent to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from failsift.functions.signatures import Mask
from failsift.operators.events import distinct_signatures, error_events

DEFAULT_TOP_N = 5

SUITE_KEYS = ("test_suite",)
ERROR = ("test_suite", "signature")
TEST_KEYS = ("test_suite", "test_name")
COUNT_COLUMNS = ("events", "failed_tests", "unstable_tests")


def count_by_status() -> list[Column]:
    """Return the ``failed_tests`` and ``unstable_tests`` aggregates over events."""
    return [
        F.sum("is_failed").alias("failed_tests"),
        F.sum("is_unstable").alias("unstable_tests"),
    ]


def first_example() -> Column:
    """Return an aggregate that selects the first message by ``message_pos``, then ``row_id``."""
    return F.min(struct("message_pos", "row_id", "message_raw"))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the non-null value with the highest ``count_col``.

    Ties go to the lowest value.
    """
    candidate = when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    return F.min(candidate)[value_col]


def count_events(
    events: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and compute the ``events`` count along with any ``extra_aggs``."""
    return events.groupBy(*keys).agg(count("*").alias("events"), *extra_aggs)


def signature_counts(events: DataFrame) -> DataFrame:
    """Return ``events``, counts by status and an ``example_message`` per suite and signature."""
    example = first_example()["message_raw"].alias("example_message")
    return count_events(events, ERROR, *count_by_status(), example)


def top_errors(
    counts: DataFrame,
    n: int = DEFAULT_TOP_N,
    keys: Sequence[str] = SUITE_KEYS,
    by: str = "events",
) -> DataFrame:
    """Return the ``n`` signatures with the highest ``by`` per group, with a 1-based ``error_rank``.

    Ties go to the lower signature, so ranks do not depend on how the data is partitioned.
    """
    window = Window.partitionBy(*keys).orderBy(desc(by), asc_nulls_first("signature"))
    ranked_df = counts.withColumn("error_rank", row_number().over(window))
    return ranked_df.filter(col("error_rank") <= n)


def aggregate_error_counts(
    executions: DataFrame,
    keys: Sequence[str] = SUITE_KEYS,
    extra_masks: Sequence[Mask] = (),
) -> DataFrame:
    """Compute all report aggregates in one scan and one shuffle.

    Returns a row with ``COUNT_COLUMNS`` and an ``example`` per group and signature, plus one
    *total row* per group with a null signature. In the total row, ``events`` counts all the
    group's events, while the status columns count its executions, including those with no message.
    """
    is_event = col("signature").isNotNull()
    return (
        error_events(executions, extra_masks, with_executions=True)
        .groupBy(*keys, "signature")
        .agg(
            F.sum(when(is_event, 1).otherwise(size(distinct_signatures()))).alias(
                "events"
            ),
            *count_by_status(),
            first_example().alias("example"),
        )
    )


def rank_top_errors(
    counts: DataFrame, n: int = DEFAULT_TOP_N, keys: Sequence[str] = SUITE_KEYS
) -> DataFrame:
    """Filter aggregated counts to each group's total row (``error_rank`` 0) and top ``n`` errors.

    No error has more events than the total, so a single ranking selects both without a join.
    """
    ranked_df = top_errors(counts, max(n, 0) + 1, keys)
    return ranked_df.withColumn("error_rank", col("error_rank") - 1)


def top_errors_with_totals(
    counts: DataFrame, n: int = DEFAULT_TOP_N, keys: Sequence[str] = SUITE_KEYS
) -> DataFrame:
    """Return each group's top ``n`` errors with their ``event_share``.

    ``other_events`` counts the group's events outside the top ``n``.
    """
    window = Window.partitionBy(*keys)
    is_error = col("error_rank") > 0
    total_events = F.max("events").over(window)
    top_events = F.sum(when(is_error, col("events"))).over(window)
    return (
        rank_top_errors(counts, n, keys)
        .withColumns(
            {
                "event_share": try_divide("events", total_events),
                "other_events": total_events - top_events,
            }
        )
        .filter(is_error)
    )
