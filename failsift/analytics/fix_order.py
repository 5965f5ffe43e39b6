"""Prioritize error fixes to cover the most tests, using greedy maximum coverage."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    explode,
    getbit,
    lit,
    sequence,
)

from failsift.operators.counts import TEST_KEYS
from failsift.operators.events import error_events
from failsift.operators.joins import lookup_join
from failsift.sources.workspace import materialize

# The bitmask uses one bit per shortlisted signature and must fit in a bigint.
MAX_SHORTLIST = 62


@dataclass(frozen=True)
class _Choice:
    signature: str
    new_tests: int


def greedy_fix_order(
    executions: DataFrame, max_fixes: int = 10, shortlist: int = 40
) -> DataFrame:
    """Greedily select up to ``max_fixes`` errors, each covering the most tests not yet covered.

    Errors are selected from the top ``shortlist`` signatures by coverage until an excluded signature
    could match the best marginal gain. The shortlist is then rebuilt from the uncovered tests. This
    matches the standard greedy algorithm but usually needs one shuffle instead of one per selection.
    """
    if not 1 <= shortlist <= MAX_SHORTLIST:
        raise ValueError(f"shortlist must lie between 1 and {MAX_SHORTLIST}")
    events = error_events(executions.filter(col("test_name").isNotNull()))
    coverage = materialize(events.select("signature", *TEST_KEYS).distinct())
    choices = list(itertools.islice(_greedy_choices(coverage, shortlist), max_fixes))

    marginal_gains = [choice.new_tests for choice in choices]
    fix_order = coverage.sparkSession.createDataFrame(
        pa.table(
            {
                "fix_order": pa.array(range(1, len(choices) + 1), pa.int32()),
                "signature": pa.array(
                    [choice.signature for choice in choices], pa.string()
                ),
                "new_tests": pa.array(marginal_gains, pa.int64()),
                "reached": pa.array(itertools.accumulate(marginal_gains), pa.int64()),
            }
        )
    )
    test_counts = coverage.groupBy("signature").agg(count("*").alias("all_tests"))
    coverage_ratio = col("reached") / coverage.agg(count_distinct(*TEST_KEYS)).scalar()
    return test_counts.join(fix_order, "signature").select(
        "fix_order",
        "signature",
        "new_tests",
        "all_tests",
        coverage_ratio.alias("reached_share"),
    )


def _greedy_choices(uncovered: DataFrame, shortlist: int) -> Iterator[_Choice]:
    """Lazily yield the greedy choices in selection order."""
    while True:
        ranked_signatures = (
            uncovered.groupBy("signature").count().orderBy(desc("count"), "signature")
        )
        candidates = [_Choice(*row) for row in ranked_signatures.take(shortlist + 1)]
        if not candidates:
            return
        max_excluded_gain = (
            candidates[shortlist].new_tests if len(candidates) > shortlist else 0
        )
        selected_signatures = []
        for choice in _shortlisted_choices(
            uncovered, candidates[:shortlist], max_excluded_gain
        ):
            selected_signatures.append(choice.signature)
            yield choice
        covered = uncovered.filter(col("signature").isin(selected_signatures))
        uncovered = materialize(lookup_join(uncovered, covered, TEST_KEYS, "left_anti"))


def _shortlisted_choices(
    uncovered: DataFrame, shortlist: list[_Choice], max_excluded_gain: int
) -> Iterator[_Choice]:
    """Yield the top candidate, then further choices while their gain exceeds ``max_excluded_gain``."""
    yield shortlist[0]
    signatures = [candidate.signature for candidate in shortlist]
    bit_index = array_position(lit(signatures), col("signature")).cast("int") - 1
    signature_bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    # Count tests per combination of shortlisted signatures.
    combination_counts = materialize(
        uncovered.filter(col("signature").isin(signatures))
        .groupBy(*TEST_KEYS)
        .agg(bit_or(signature_bit).alias("bits"))
        .groupBy("bits")
        .count()
    )
    exploded_counts = combination_counts.withColumn(
        "place", explode(sequence(lit(0), lit(len(signatures) - 1)))
    ).filter(getbit("bits", "place") == 1)

    selected_bitmask = 1
    while True:
        uncovered_counts = exploded_counts.filter(
            col("bits").bitwiseAND(selected_bitmask) == 0
        )
        gains = uncovered_counts.groupBy("place").sum("count").collect()
        candidates = [
            _Choice(signatures[bit_index], gain)
            for bit_index, gain in gains
            if gain > max_excluded_gain
        ]
        if not candidates:
            return
        best_choice = min(
            candidates, key=lambda choice: (-choice.new_tests, choice.signature)
        )
        selected_bitmask |= 1 << signatures.index(best_choice.signature)
        yield best_choice
