"""Per-test history analytics: flakiness, time to repair, retries and failures by agent.

A *test* is identified by its suite and test name. Its *verdicts* are its passed, failed and
unstable executions, ordered by finish time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from failsift.functions.status import PASSED, has_status, is_failing, is_verdict
from failsift.functions.times import seconds_between
from failsift.operators.counts import (
    DEFAULT_TOP_N,
    ERROR,
    SUITE_KEYS,
    TEST_KEYS,
    sum_columns,
    top_errors,
)
from failsift.operators.events import error_events
from failsift.operators.joins import lookup_join, salted_join
from failsift.operators.running import last_non_null, total, with_running_aggregates
from failsift.sources.workspace import materialize

VERDICT_ORDER = ("finished_at", "row_id")
TEST_IN_BUILD_KEYS = ("build_id", *TEST_KEYS)


def verdicts(executions: DataFrame) -> DataFrame:
    """Filter executions to verdicts and add a boolean ``is_failing`` column."""
    valid_verdicts = executions.filter(is_verdict()).dropna(
        subset=[*TEST_KEYS, "finished_at"]
    )
    return valid_verdicts.withColumn("is_failing", is_failing())


def flaky_tests(executions: DataFrame) -> DataFrame:
    """Return tests that flip between passing and failing, with their flip counts and rates.

    ``mixed_builds`` counts builds with both outcomes, the strongest indicator of flakiness.
    """
    failing = col("is_failing")
    history = with_running_aggregates(
        verdicts(executions).select(*TEST_IN_BUILD_KEYS, *VERDICT_ORDER, "is_failing"),
        TEST_KEYS,
        VERDICT_ORDER,
        was_failing=last_non_null(failing),
    )
    is_mixed_build = col("build_id").isNotNull() & col("failing").between(
        1, col("verdicts") - 1
    )
    return (
        history.groupBy(*TEST_IN_BUILD_KEYS)
        .agg(
            F.count("*").alias("verdicts"),
            count_if(failing).alias("failing"),
            count_if(failing != col("was_failing")).alias("flips"),
        )
        .groupBy(*TEST_KEYS)
        .agg(
            *sum_columns("verdicts", "failing", "flips"),
            try_divide(F.sum("flips"), F.sum("verdicts") - 1).alias("flip_rate"),
            count_if(is_mixed_build).alias("mixed_builds"),
        )
        .filter(col("flips") > 0)
    )


def breakages(executions: DataFrame) -> DataFrame:
    """Return one row per failure streak of each test; ``repaired_at`` is its next passing time."""
    failing = col("is_failing")
    finished_at = col("finished_at")
    history = with_running_aggregates(
        verdicts(executions).select(*TEST_KEYS, *VERDICT_ORDER, "is_failing"),
        TEST_KEYS,
        VERDICT_ORDER,
        earlier_passes=total((~failing).cast("int")),
    )
    return (
        history.groupBy(*TEST_KEYS, "earlier_passes")
        .agg(
            F.min(when(failing, finished_at)).alias("broken_at"),
            F.max(when(~failing, finished_at)).alias("repaired_at"),
        )
        .filter(col("broken_at").isNotNull())
        .drop("earlier_passes")
    )


def time_to_repair(executions: DataFrame) -> DataFrame:
    """Summarize, per suite, the time from the start of a failure streak to the next pass.

    The exact median is computed from cumulative counts over the sorted repair times, because
    Spark's built-in ``median`` would hold all of a suite's values in one task's memory.
    """
    seconds, count = col("seconds"), col("count")
    repair_time = seconds_between(col("broken_at"), col("repaired_at"))
    histogram = materialize(
        breakages(executions)
        .groupBy("test_suite", repair_time.alias("seconds"))
        .count()
    )
    repaired_count = F.sum(when(seconds.isNotNull(), count).otherwise(0))
    summary = histogram.groupBy("test_suite").agg(
        F.sum(count).alias("breakages"),
        repaired_count.alias("repaired"),
        try_divide(F.sum(seconds * count).cast("double"), repaired_count).alias(
            "mean_seconds"
        ),
        F.max(seconds).cast("double").alias("max_seconds"),
    )
    cumulative = with_running_aggregates(
        histogram.dropna(), SUITE_KEYS, ["seconds"], faster=total(count)
    )
    preceding_count = col("faster")
    medians = (
        salted_join(cumulative, summary, SUITE_KEYS, identity=["seconds"])
        .filter(
            col("repaired").between(2 * preceding_count, 2 * (preceding_count + count))
        )
        .groupBy("test_suite")
        .agg(avg(seconds).cast("double").alias("median_seconds"))
    )
    open_count = (col("breakages") - col("repaired")).alias("still_open")
    return summary.join(medians, "test_suite", "left").select(
        "test_suite",
        "breakages",
        open_count,
        "mean_seconds",
        "median_seconds",
        "max_seconds",
    )


def agent_excess_failures(executions: DataFrame) -> DataFrame:
    """Compare each agent's failure count with the count expected for the tests it ran."""
    test_agent_counts = (
        executions.filter(is_verdict())
        .dropna(subset=[*TEST_KEYS, "agent"])
        .groupBy(*TEST_KEYS, "agent")
        .agg(F.count("*").alias("executions"), count_if(is_failing()).alias("failing"))
    )
    baseline_rates = test_agent_counts.groupBy(*TEST_KEYS).agg(
        (F.sum("failing") / F.sum("executions")).alias("share")
    )
    expected_failures = F.sum(col("executions") * col("share")).alias(
        "expected_failing"
    )
    return (
        lookup_join(test_agent_counts, baseline_rates, TEST_KEYS)
        .groupBy("agent")
        .agg(*sum_columns("executions", "failing"), expected_failures)
        .withColumn("excess_ratio", try_divide("failing", "expected_failing"))
    )


def retry_outcomes(executions: DataFrame) -> DataFrame:
    """Return retry counts and the recovery rate for each error signature.

    Attempts logged more than once are deduplicated, keeping the lowest ``row_id``.
    """
    attempt_keys = [*TEST_IN_BUILD_KEYS, "attempt"]
    attempts = executions.dropna(subset=attempt_keys)
    # Explode each row into two: one for its own attempt, one as the retry of the previous attempt.
    is_retry = col("is_retry")
    passed = coalesce(has_status(PASSED), lit(False))
    outcomes = (
        attempts.withColumn("is_retry", explode(lit([False, True])))
        .groupBy(*TEST_IN_BUILD_KEYS, col("attempt") - is_retry.cast("bigint"))
        .agg(
            F.min(when(~is_retry, col("row_id"))).alias("row_id"),
            min_by(passed, when(is_retry, col("row_id"))).alias("retry_passed"),
        )
        .select("row_id", "retry_passed")
    )
    return (
        error_events(attempts)
        .join(outcomes, "row_id")
        .groupBy("signature")
        .agg(
            F.count("*").alias("attempts"),
            F.count("retry_passed").alias("retried"),
            count_if("retry_passed").alias("recovered"),
        )
        .withColumn("recovery_rate", try_divide("recovered", "retried"))
    )


def final_failures(executions: DataFrame) -> DataFrame:
    """Return the ``row_id`` of each test's final attempt in a build, if that attempt failed.

    Null attempts sort first, and ties go to the highest ``row_id``. Messages are not shuffled.
    """
    last_attempt = F.max(
        struct("attempt", "row_id", is_failing().alias("is_failing"))
    ).alias("last")
    grouped = executions.dropna(subset=list(TEST_IN_BUILD_KEYS)).groupBy(
        *TEST_IN_BUILD_KEYS
    )
    return grouped.agg(last_attempt).filter("last.is_failing").select("last.row_id")


def final_attempt_top_errors(
    executions: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each suite's top ``n`` errors, ranked using only a test's final attempt per build."""
    final_attempts = final_failures(executions).withColumn("is_last", lit(True))
    is_final = col("is_last") | col("build_id").isNull() | col("test_name").isNull()
    counts = (
        error_events(executions)
        .join(final_attempts, "row_id", "left")
        .groupBy(*ERROR)
        .agg(count_if(is_final).alias("final_events"), F.count("*").alias("all_events"))
        .filter(col("final_events") > 0)
    )
    return top_errors(counts, n, by="final_events").select(
        "test_suite", "error_rank", "signature", "final_events", "all_events"
    )
