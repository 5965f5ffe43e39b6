"""Execution status predicates. Matching is exact: ``failed`` and ``FAILED `` are not failures."""

from pyspark.sql import Column
from pyspark.sql.functions import col

PASSED = "PASSED"
FAILED = "FAILED"
UNSTABLE = "UNSTABLE"
FAILING = (FAILED, UNSTABLE)


def has_status(*statuses: str) -> Column:
    """Check whether ``execution_result`` is in ``statuses``; a null status yields null."""
    return col("execution_result").isin(*statuses)


def is_failing() -> Column:
    """Check whether the execution failed or was unstable."""
    return has_status(*FAILING)


def is_verdict() -> Column:
    """Check whether the execution passed, failed or was unstable (not e.g. skipped or aborted)."""
    return has_status(PASSED, *FAILING)
