"""Match errors to issues in the issue tracker.

An issue *matches* an event if its sample message has the event's signature and the issue is
either scoped to the event's suite or has no suite restriction.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from failsift.functions.signatures import signature
from failsift.functions.text import is_filled, word_set
from failsift.operators.counts import (
    DEFAULT_TOP_N,
    ERROR,
    count_events,
    sum_columns,
    top_errors,
)
from failsift.operators.events import error_events
from failsift.operators.joins import lookup_join, salted_join
from failsift.operators.similarity import similarity_join
from failsift.sources.workspace import materialize


def known_issue_impact(executions: DataFrame, issues: DataFrame) -> DataFrame:
    """Count each issue's matching events before it was opened, while open, and after it was closed."""
    event_time = col("finished_at")
    phase = (
        when(event_time < col("opened_at"), "events_before")
        .when(event_time >= col("closed_at"), "events_after")
        .otherwise("events_open")
    )
    phases = ("events_before", "events_open", "events_after")
    events = error_events(executions.filter(event_time.isNotNull()))
    impact = (
        salted_join(
            events, _issue_signatures(issues), ["signature"], condition=_in_scope()
        )
        .groupBy("issue_id", "test_suite")
        .agg(
            *(count_if(phase == name).alias(name) for name in phases),
            F.max(event_time).alias("last")
        )
        .groupBy("issue_id")
        .agg(
            *sum_columns(*phases),
            count("*").alias("suites"),
            F.max("last").alias("last_seen")
        )
    )
    return (
        issues.select("issue_id")
        .join(impact, "issue_id", "left")
        .fillna(0, [*phases, "suites"])
    )


def untracked_top_errors(
    executions: DataFrame, issues: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each suite's top ``n`` errors, ranked by events with no matching issue open at event time."""
    periods = materialize(_open_periods(_issue_signatures(issues)))
    event_time = col("finished_at")
    is_global = col("issue_suite").isNull()
    global_periods = periods.filter(is_global).drop("issue_suite")
    suite_periods = periods.filter(~is_global).withColumnRenamed(
        "issue_suite", "test_suite"
    )

    events = error_events(executions).withColumn("is_covered", lit(False))
    for scope_periods, join_keys in (
        (global_periods, ["signature"]),
        (suite_periods, ERROR),
    ):
        is_covered = col("is_covered") | col("opened_at").isNotNull()
        joined = salted_join(events, scope_periods, join_keys, "left", _is_open())
        events = joined.select(
            "row_id", *ERROR, event_time, is_covered.alias("is_covered")
        )
    counts = events.groupBy(*ERROR).agg(
        count_if(~col("is_covered")).alias("untracked_events"),
        count_if("is_covered").alias("covered_events"),
    )
    untracked_errors = counts.filter(col("untracked_events") > 0)
    return top_errors(untracked_errors, n, by="untracked_events").select(
        "test_suite", "error_rank", "signature", "untracked_events", "covered_events"
    )


def covering_issues(events: DataFrame, issues: DataFrame) -> DataFrame:
    """Join each event to the ``issue_id`` of every matching issue that was open when it finished."""
    return salted_join(
        events,
        _issue_signatures(issues),
        ["signature"],
        condition=_in_scope() & _is_open(),
    )


def known_issue_suggestions(
    executions: DataFrame, issues: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """For errors with no exact match, suggest the issue whose sample has the highest word similarity."""
    # Among issues with the same signature and scope, only the lowest id can be suggested.
    distinct_issues = materialize(
        _issue_signatures(issues)
        .groupBy("signature", "issue_suite")
        .agg(F.min("issue_id").alias("issue_id"))
    )
    counts = count_events(error_events(executions), ERROR)
    unmatched_errors = materialize(
        lookup_join(counts, distinct_issues, ["signature"], "left_anti", _in_scope())
    )
    words = word_set("signature").alias("words")
    candidates = similarity_join(
        unmatched_errors.select("signature").distinct().select("signature", words),
        distinct_issues.select("issue_id", "issue_suite", words),
        threshold,
    ).select("left.signature", "right.*", "similarity")
    best_match = F.min(struct(-col("similarity"), "issue_id"))
    return (
        lookup_join(unmatched_errors, candidates, ["signature"], condition=_in_scope())
        .groupBy(*ERROR)
        .agg(
            best_match["issue_id"].alias("issue_id"),
            F.max("similarity").alias("similarity"),
            F.max("events").alias("events"),
        )
    )


def _issue_signatures(issues: DataFrame) -> DataFrame:
    sample_message = col("sample_message")
    return issues.filter(is_filled(sample_message)).select(
        "issue_id",
        col("test_suite").alias("issue_suite"),
        signature(sample_message).alias("signature"),
        "opened_at",
        "closed_at",
    )


def _in_scope() -> Column:
    return col("issue_suite").isNull() | (col("issue_suite") == col("test_suite"))


def _is_open() -> Column:
    event_time = col("finished_at")
    return (event_time >= col("opened_at")) & ~(
        event_time >= col("closed_at")
    ).eqNullSafe(True)


def _open_periods(issues: DataFrame) -> DataFrame:
    """Merge overlapping open periods per signature and scope, so an event matches at most one."""
    partition_keys = ("signature", "issue_suite")
    opened_at = col("opened_at")
    closed_at = col("closed_at")
    window_spec = Window.partitionBy(*partition_keys).orderBy(opened_at, "issue_id")
    prior_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    overlaps_prior = bool_or(closed_at.isNull()).over(prior_rows) | (
        F.max(closed_at).over(prior_rows) >= opened_at
    )
    return (
        issues.filter(closed_at.isNull() | (closed_at > opened_at))
        .withColumn("starts_period", ~overlaps_prior.eqNullSafe(True))
        .withColumn("period", count_if("starts_period").over(window_spec))
        .groupBy(*partition_keys, "period")
        .agg(
            F.min(opened_at).alias("opened_at"),
            when(bool_and(closed_at.isNotNull()), F.max(closed_at)).alias("closed_at"),
        )
        .drop("period")
    )
