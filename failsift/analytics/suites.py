"""Suite-level failure metrics and ownership rollups."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_prepend,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from failsift.functions.status import FAILED, PASSED, UNSTABLE, has_status
from failsift.operators.counts import (
    COUNT_COLUMNS,
    DEFAULT_TOP_N,
    ERROR,
    SUITE_KEYS,
    TEST_KEYS,
    count_events,
    rank_top_errors,
    most_frequent,
    sum_columns,
    aggregate_error_counts,
    top_errors,
    top_errors_with_totals,
)
from failsift.operators.events import (
    distinct_signatures,
    error_events,
    is_reportable,
    messages_array,
    with_signatures,
)
from failsift.operators.joins import salted_join
from failsift.operators.report import other_error_aggregates
from failsift.operators.running import last_non_null, total, with_running_aggregates
from failsift.sources.workspace import materialize


def suite_status_totals(executions: DataFrame) -> DataFrame:
    """Count failed and unstable executions per suite, including those without a message."""
    return (
        executions.filter(is_reportable())
        .groupBy("test_suite")
        .agg(
            count_if(has_status(FAILED)).alias("failed_tests_total"),
            count_if(has_status(UNSTABLE)).alias("unstable_tests_total"),
        )
    )


def top_errors_per_suite(executions: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the report in long format, with signatures and each error's share of suite events."""
    example = col("example.message_raw").alias("example_message")
    return top_errors_with_totals(aggregate_error_counts(executions), n).select(
        "test_suite", "error_rank", "signature", *COUNT_COLUMNS, example, "event_share"
    )


def other_errors_reconciliation(
    executions: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Classify each suite's failing rows to reconcile them with the report's "other" columns.

    Rows without a message increase the "other" test counts and rows with two top errors decrease
    them, which is why those counts differ from ``other_events``.
    """
    # Pre-aggregate rows with the same errors, since later steps only need their counts.
    error_set_counts = materialize(
        with_signatures(executions.filter(is_reportable()))
        .groupBy("test_suite", distinct_signatures().alias("errors"))
        .agg(
            count("*").alias("rows"), count_if(has_status(FAILED)).alias("failed_tests")
        )
    )
    row_count = col("rows")
    error_count = F.size("errors")
    signature_or_total = explode(array_prepend("errors", lit(None).cast("string")))
    counts = (
        error_set_counts.withColumn("signature", signature_or_total)
        .groupBy(*ERROR)
        .agg(
            F.sum(
                row_count * when(col("signature").isNull(), error_count).otherwise(1)
            ).alias("events"),
            F.sum("failed_tests").alias("failed_tests"),
            F.sum(row_count - col("failed_tests")).alias("unstable_tests"),
        )
    )
    report_summary = (
        rank_top_errors(counts, n)
        .filter(col("events") > 0)
        .groupBy("test_suite")
        .agg(collect_list("signature").alias("top"), *other_error_aggregates())
    )
    top_error_count = F.size(array_intersect("errors", "top"))
    categories = {
        "no_message_rows": error_count == 0,
        "tail_only_rows": (error_count > 0) & (top_error_count == 0),
        "one_top_rows": top_error_count == 1,
        "two_top_rows": top_error_count >= 2,
    }
    other_tests = col("other_failed_tests") + col("other_unstable_tests")
    return (
        salted_join(
            error_set_counts, report_summary, SUITE_KEYS, "left", identity=["errors"]
        )
        .groupBy("test_suite")
        .agg(
            F.sum(row_count).alias("failing_rows"),
            *(
                F.sum(when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in categories.items()
            ),
            F.max("other_events").alias("other_events"),
            F.max(other_tests).alias("reported_other_tests"),
        )
    )


def suite_stability(executions: DataFrame) -> DataFrame:
    """Compute each suite's pass rate and error concentration.

    ``concentration`` is the sum of squared signature shares (Herfindahl index): 1 for a single
    error, near 0 for many.
    """
    statuses = {"passed": PASSED, "failed": FAILED, "unstable": UNSTABLE}
    failing_count = col("failed") + col("unstable")
    outcomes = (
        executions.filter(col("test_suite").isNotNull())
        .groupBy(*TEST_KEYS)
        .agg(
            count("*").alias("executions"),
            *(
                count_if(has_status(status)).alias(name)
                for name, status in statuses.items()
            ),
        )
        .groupBy("test_suite")
        .agg(
            *sum_columns("executions", *statuses),
            try_divide(F.sum("passed"), F.sum(col("passed") + failing_count)).alias(
                "pass_rate"
            ),
            count("test_name").alias("tests"),
            count(when(failing_count > 0, col("test_name"))).alias("failing_tests"),
        )
    )
    error_stats = (
        count_events(error_events(executions), ERROR)
        .groupBy("test_suite")
        .agg(
            count("*").alias("signatures"),
            (F.max("events") / F.sum("events")).alias("top_share"),
            (F.sum(col("events") ** 2) / F.sum("events") ** 2).alias("concentration"),
        )
    )
    return outcomes.join(error_stats, "test_suite", "left").fillna(0, ["signatures"])


def error_pareto(executions: DataFrame, share: Fraction = Fraction(4, 5)) -> DataFrame:
    """Return the smallest set of errors that accounts for ``share`` of each suite's events."""
    # The total row sorts first in its suite, so its value can be forward-filled to the error rows.
    counts = materialize(aggregate_error_counts(executions).select(*ERROR, "events"))
    is_error = col("signature").isNotNull()
    events = col("events")
    ranked = with_running_aggregates(
        counts.withColumn("rarity", -events),
        SUITE_KEYS,
        ["rarity", "signature"],
        error_rank=total(lit(1)),
        explained=total(when(is_error, events)),
        suite_events=last_non_null(when(~is_error, events)),
    )
    preceding_events = col("explained")
    suite_events = col("suite_events")
    is_below_target = (
        preceding_events * share.denominator < suite_events * share.numerator
    )
    return ranked.filter(is_error & is_below_target).select(
        "test_suite",
        col("error_rank").cast("int"),
        "signature",
        "events",
        (preceding_events + events).alias("cumulative_events"),
        ((preceding_events + events) / suite_events).alias("cumulative_share"),
    )


def owner_rollup(executions: DataFrame, owners: DataFrame) -> DataFrame:
    """Roll up failures by team, by division and overall, with each group's most frequent error.

    Suites without a known team or division count as ``unowned``.
    """
    owner_keys = ["division", "team"]
    failures = with_signatures(executions.filter(is_reportable()))
    with_owners = salted_join(failures, owners, SUITE_KEYS, "left").fillna(
        "unowned", owner_keys
    )
    counts = aggregate_error_counts(with_owners, [*owner_keys, *SUITE_KEYS])
    grouping_sets = [
        ["division", "team", "signature"],
        ["division", "signature"],
        ["signature"],
    ]
    is_total = col("signature").isNull()
    owner_level = (
        when(col("division").isNull(), "all")
        .when(col("team").isNull(), "division")
        .otherwise("team")
    )
    return (
        counts.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum(col("failed_tests") + col("unstable_tests")).alias("rows"),
            count("*").alias("suites"),
            F.sum("events").alias("events"),
        )
        .groupBy(owner_level.alias("owner_level"), "division", "team")
        .agg(
            F.max(when(is_total, col("rows"))).alias("failing_rows"),
            F.max(when(is_total, col("suites"))).alias("suites"),
            F.max(when(is_total, col("events"))).alias("events"),
            count("signature").alias("signatures"),
            most_frequent("signature", "events").alias("top_signature"),
        )
    )


def triage_sample(
    executions: DataFrame, size: int = 3, n: int = DEFAULT_TOP_N, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` events for each of a suite's top ``n`` errors.

    Selecting the lowest hashes of ``row_id`` makes the sample uniform and independent of row
    order. Each task keeps only its lowest hashes, so the events of a hot key are never all
    shuffled to one task. Raw messages are joined only for the sampled events.
    """
    events = materialize(
        error_events(executions).select(*ERROR, "row_id", "message_pos")
    )
    top_counts = materialize(
        top_errors(count_events(events, ERROR), n).drop("error_rank")
    )
    sample_hash = xxhash64(lit(seed), "signature", "row_id")
    sample_rank = row_number().over(
        Window.partitionBy(*ERROR).orderBy(sample_hash, "row_id")
    )
    sampled = salted_join(events, top_counts, ERROR).withColumn("draw", sample_rank)
    sampled = materialize(sampled.filter(col("draw") <= size))
    raw_messages = executions.filter(is_reportable()).select(
        "row_id", messages_array(executions).alias("raw")
    )
    message = get("raw", col("message_pos") - 1).alias("message_raw")
    return sampled.join(raw_messages, "row_id").select(
        *ERROR, "row_id", message, "events"
    )
