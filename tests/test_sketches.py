"""Tests that check sketch-based estimates against exact counts."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from failsift.analytics import sketches
from failsift.plans import estimates
from tests.support.frames import (
    at,
    execution,
    make_log_df,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)


def assert_dominant_errors(result, counts):
    totals = Counter()
    for (suite, _), event_count in counts.items():
        totals[suite] += event_count
    reported = {
        (suite, signature): rest
        for suite, signature, *rest in collect_sorted_rows(result)
    }
    assert reported.keys() >= {
        error for error in counts if 20 * counts[error] >= totals[error[0]]
    }
    for error, (estimate, suite_events) in reported.items():
        assert suite_events == totals[error[0]] <= 25 * counts[error]
        assert 100 * abs(estimate - counts[error]) <= suite_events


@pytest.mark.parametrize("arrange", [list.sort, list.reverse, random.Random(0).shuffle])
def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark, arrange):
    messages = (
        ["just in"] * 1000 + ["just out"] * 799 + [f"tail x{i}" for i in range(18_201)]
    )
    arrange(messages)
    result = sketches.approx_top_errors(make_log_df(spark, map(execution, messages)))
    assert_dominant_errors(result, Counter(("api", message) for message in messages))


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    events_by_suite = defaultdict(list)
    for event in run_sql(data_dir, "dated_events"):
        events_by_suite[event["test_suite"]].append(event)
    rows = collect_sorted_rows(estimates.approx_distinct_errors(spark, data_dir))
    assert sum(row[2] for row in rows) == sum(map(len, events_by_suite.values()))
    for suite, week, event_count, *estimated in rows:
        events_to_date = [
            event for event in events_by_suite[suite] if event["week_start"] <= week
        ]
        week_events = [event for event in events_to_date if event["week_start"] == week]
        exact = [
            len({event[column] for event in period} - {None})
            for period in (week_events, events_to_date)
            for column in ("signature", "test_name")
        ]
        assert event_count == len(week_events)
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_cumulative_distinct_counts_deduplicate_across_weeks(spark):
    rows = [
        execution(f"tail x{number}", finished_at=at(weeks=week))
        for week in (0, 1)
        for number in range(week * 5000, week * 5000 + 20_000)
    ]
    result = sketches.distinct_estimates(
        sketches.weekly_sketches(make_log_df(spark, rows))
    )
    cumulative_counts = [
        count for (count,) in collect_sorted_rows(result, "signatures_to_date")
    ]
    assert cumulative_counts == pytest.approx([20_000, 25_000], rel=0.05)


def test_approx_duration_quantiles_are_within_tolerance(spark, data_dir):
    durations = defaultdict(list)
    for row in read_table_rows(data_dir, "test_executions"):
        group = (row["test_suite"], row["execution_result"])
        duration = row["duration_ms"]
        if None not in (*group, duration) and group[1] in (
            "PASSED",
            "FAILED",
            "UNSTABLE",
        ):
            if duration >= 0:
                bisect.insort(durations[group], duration)
    rows = collect_sorted_rows(estimates.approx_duration_quantiles(spark, data_dir))
    assert len(rows) == len(durations)
    for suite, status, executions, *quantiles, max_duration in rows:
        values = durations[suite, status]
        assert (executions, max_duration) == (len(values), values[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect.bisect_left(values, value) / executions <= probability + 0.005
            assert (
                bisect.bisect_right(values, value) / executions >= probability - 0.005
            )
