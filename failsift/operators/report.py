"""Build the wide report: one row per suite with its top N errors and totals for the remainder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, lit, when

from failsift.functions.signatures import Mask
from failsift.operators.counts import (
    COUNT_COLUMNS,
    DEFAULT_TOP_N,
    SUITE_KEYS,
    rank_top_errors,
    aggregate_error_counts,
)

# Report column names and their display headers.
SUITE_HEADER = "Test Suite Name"
BLOCK_HEADERS = {
    "message": "Error Message",
    "events": "Occurrences",
    "failed_tests": "Failed Count",
    "unstable_tests": "Unstable Count",
}
OTHER_HEADERS = {
    "other_events": "Other Error Occurrences",
    "other_failed_tests": "Other Failed Tests",
    "other_unstable_tests": "Other Unstable Tests",
}


def report_headers(n: int) -> dict[str, str]:
    """Map the columns of a top-``n`` report to their display headers, in output order."""
    rank_headers = {
        f"top{rank}_{suffix}": f"Top {rank} {header}"
        for rank in range(1, n + 1)
        for suffix, header in BLOCK_HEADERS.items()
    }
    return {"test_suite": SUITE_HEADER, **rank_headers, **OTHER_HEADERS}


def report_schema(n: int) -> str:
    """Return the DDL schema of a top-``n`` report. Empty reports have the same schema."""
    return ", ".join(
        f"{name} {'bigint' if name.endswith(COUNT_COLUMNS) else 'string'}"
        for name in report_headers(n)
    )


def infer_top_n(report: DataFrame) -> int:
    """Infer N from the column names of a top-N report."""
    return sum(
        name.startswith("top") and name.endswith("_message") for name in report.columns
    )


def failure_report(
    executions: DataFrame,
    n: int = DEFAULT_TOP_N,
    keys: Sequence[str] = SUITE_KEYS,
    extra_masks: Sequence[Mask] = (),
) -> DataFrame:
    """Return the ``n`` most frequent errors and the remaining totals for each suite with errors.

    The plan scans the input once and shuffles twice: first the partial counts, then each task's
    top errors. If ``n`` is zero or less, only the keys and ``other_`` columns are returned.
    """
    return pivot_report(
        rank_top_errors(aggregate_error_counts(executions, keys, extra_masks), n, keys),
        n,
        keys,
    )


def pivot_report(
    ranked: DataFrame,
    n: int,
    keys: Sequence[str] = SUITE_KEYS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Pivot the output of ``rank_top_errors`` into report rows, appending any ``extra`` aggregates.

    Unused ranks are padded. Groups with no failure messages are omitted.
    """
    rank_cols = [
        column for rank in range(1, n + 1) for column in _rank_aggregates(rank)
    ]
    return (
        ranked.filter(col("events") > 0)
        .groupBy(*keys)
        .agg(*rank_cols, *other_error_aggregates(), *extra)
    )


def other_error_aggregates() -> list[Column]:
    """Return the three ``other_`` aggregates over ``rank_top_errors``: totals minus top errors.

    The status totals count executions, but the subtracted values count events. An execution with
    no message is never subtracted, and one with two top errors is subtracted twice, so results
    are clamped at zero. The two status columns need not add up to ``other_events``.
    """
    sign = when(col("error_rank") == 0, 1).otherwise(-1)
    return [
        greatest(F.sum(sign * col(name)), lit(0)).alias(f"other_{name}")
        for name in COUNT_COLUMNS
    ]


def report_order(report: DataFrame) -> list[Column]:
    """Return the sort expressions: top error count descending, if present, then suite name."""
    by_top_error = [desc("top1_events")] if infer_top_n(report) else []
    return [*by_top_error, asc("test_suite")]


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report into display order."""
    return report.orderBy(*report_order(report))


def display_headers(report: DataFrame) -> DataFrame:
    """Select the standard report columns and rename them to their display headers."""
    headers = report_headers(infer_top_n(report))
    return report.select(*headers).toDF(*headers.values())


def _rank_aggregates(rank: int) -> list[Column]:
    at_rank = col("error_rank") == rank

    def value_at_rank(column: str, default: str | int) -> Column:
        return coalesce(F.max(when(at_rank, col(column))), lit(default))

    return [
        value_at_rank("example.message_raw", "").alias(f"top{rank}_message"),
        *(value_at_rank(name, 0).alias(f"top{rank}_{name}") for name in COUNT_COLUMNS),
    ]
