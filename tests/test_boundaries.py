"""Hand-computed boundary cases on both sides of each analysis threshold."""

import pytest

from failsift.analytics import audits, builds, errors, issues, trends, triage, verdicts
from failsift.sources.tables import SCHEMAS
from tests.support.frames import (
    assert_same_rows,
    at,
    execution,
    make_df,
    make_log_df,
    collect_sorted_rows,
)
from tests.support.odd_tables import TICK


def execution_on_day(days, message=None, **columns):
    return execution(message, finished_at=at(days=days), **columns)


def day(days):
    return at(days=days).date()


def create_builds_df(spark, *rows):
    """Create a builds DataFrame from (build_id, parent_build_id, ci_job, branch, platform) rows."""
    return make_df(spark, rows, SCHEMAS["builds"])


def create_issues_df(spark, *rows):
    """Create an issues DataFrame from (issue_id, test_suite, sample_message, opened_at, closed_at) rows."""
    return make_df(spark, rows, SCHEMAS["known_issues"])


def test_new_errors_use_seven_calendar_day_window(spark):
    rows = [
        execution_on_day(3, "old"),
        execution_on_day(4, "old", test_suite="ui"),
        execution_on_day(4, "new"),
        execution_on_day(9, "new"),
        execution_on_day(10),
    ]
    result_df = trends.new_errors(make_log_df(spark, rows))
    assert collect_sorted_rows(
        result_df, "test_suite", "signature", "events", "new_everywhere"
    ) == [
        ("api", "new", 2, True),
        ("ui", "old", 1, False),
    ]


def test_returned_errors_require_fifteen_day_gap_with_suite_activity(spark):
    rows = [
        execution_on_day(0, "soon"),
        execution_on_day(14, "soon"),
        execution_on_day(0, "late"),
        execution_on_day(15, "late"),
        execution_on_day(5),
    ]
    rows += [
        execution_on_day(0, "idle", test_suite="ui"),
        execution_on_day(30, "idle", test_suite="ui"),
    ]
    result_df = trends.returned_errors(make_log_df(spark, rows))
    assert collect_sorted_rows(result_df) == [("api", "late", day(15), day(0), 2, 1)]


def test_spike_requires_five_events_and_three_times_the_mean(spark):
    counts = {(0, "at"): 28, (14, "at"): 6, (0, "under"): 29, (14, "under"): 6}
    counts |= {(14, "four"): 4, (0, "five"): 99, (15, "five"): 5, (13, "early"): 9}
    rows = [
        execution_on_day(*key) for key, count in counts.items() for _ in range(count)
    ]
    assert collect_sorted_rows(trends.error_spikes(make_log_df(spark, rows))) == [
        ("at", day(14), 6, 1, 28, 3.0),
        ("five", day(15), 5, 1, 0, None),
    ]


def test_day_over_day_changes_compare_with_previous_active_day(spark):
    rows = [
        execution_on_day(0, "a"),
        execution_on_day(0, "b"),
        execution_on_day(3, "a"),
        execution_on_day(3, "a"),
        execution_on_day(3, "b"),
        execution_on_day(4),
    ]
    assert collect_sorted_rows(
        trends.day_over_day_changes(make_log_df(spark, rows)).drop("test_suite")
    ) == [
        (day(3), "a", day(0), 2, 1, "up"),
        (day(3), "b", day(0), 1, 1, "same"),
        (day(4), "a", day(3), 0, 2, "gone"),
        (day(4), "b", day(3), 0, 1, "gone"),
    ]


def test_weekly_rates_use_calendar_week_lookback(spark):
    rows = [
        execution_on_day(0, "a"),
        execution_on_day(6),
        execution_on_day(7, "a"),
        execution_on_day(28),
    ]
    result_df = trends.weekly_suite_trend(make_log_df(spark, rows))
    assert_same_rows(
        result_df.select(
            "week_start", "failure_rate", "previous_rate", "four_week_rate"
        ),
        [
            (day(0), 0.5, None, 0.5),
            (day(7), 1.0, 0.5, 2 / 3),
            (day(28), 0.0, None, 0.5),
        ],
    )


def test_trend_slopes_skip_inactive_weeks_and_zero_fill_error_free_weeks(spark):
    # The rates are 0, 1, 1, 1 in weeks 0, 1, 2, 5; the mean week index is 2.
    rows = [
        execution_on_day(0),
        execution_on_day(7, "a"),
        execution_on_day(14, "a"),
        execution_on_day(35, "a"),
    ]
    rows += [
        execution_on_day(0, "twice", test_suite="ui"),
        execution_on_day(7, "twice", test_suite="ui"),
    ]
    assert_same_rows(
        trends.error_trend_slopes(make_log_df(spark, rows)),
        [("api", "a", 4, 3, 3, 1 / 7)],
    )


def test_error_diff_and_culprit_search_ignore_parent_without_suite_run(spark):
    builds_df = create_builds_df(spark, (1, None), (2, 1), (3, 2), (4, 3), (4, 3))
    messages_by_build = {1: ["a"], 3: ["a", "b"], 4: ["a", "c"]}
    rows = [
        execution(message, build_id=build_id)
        for build_id, messages in messages_by_build.items()
        for message in messages
    ]
    log_df = make_log_df(spark, [*rows, execution(build_id=2, test_suite="ui")])
    expected_diffs = [(2, 1, 0, 0, 0, 0), (3, 2, 0, 0, 0, 0), (4, 3, 1, 1, 1, 1)]
    assert (
        collect_sorted_rows(builds.build_error_diff(log_df, builds_df))
        == expected_diffs
    )
    culprits_df = builds.culprit_builds(log_df, builds_df).filter("signature = 'a'")
    origins = collect_sorted_rows(
        culprits_df, "build_id", "origin_build_id", "distance"
    )
    assert origins == [(1, 1, 0), (3, 3, 0), (4, 3, 1)]


def test_branch_only_errors_compare_only_with_main_branch_of_same_job(spark):
    branches = [("web", "main"), ("web", "Main"), ("app", "topic"), ("app", None)]
    builds_df = create_builds_df(
        spark,
        *((build_id, None, *job_branch) for build_id, job_branch in enumerate(branches))
    )
    rows = [
        *(execution("a", build_id=build_id) for build_id in range(5)),
        execution("b", build_id=1),
    ]
    result_df = builds.branch_only_errors(make_log_df(spark, rows), builds_df)
    assert collect_sorted_rows(result_df, "branch", "signature") == [
        ("Main", "b"),
        ("topic", "a"),
    ]


@pytest.mark.parametrize(
    ("others", "expected"), [(3, [("a", "arm", 3, 3, 3, 2.0)]), (2, [])]
)
def test_platform_lift_threshold_of_two_is_inclusive(spark, others, expected):
    builds_df = create_builds_df(
        spark, (1, None, "web", "main", "arm"), (2, None, "web", "main", "x64")
    )
    rows = (
        [execution("a")] * 3
        + [execution(build_id=2)] * others
        + [execution(build_id=9)]
    )
    assert (
        collect_sorted_rows(
            builds.platform_specific_errors(make_log_df(spark, rows), builds_df)
        )
        == expected
    )


def test_issue_interval_includes_opened_at_and_excludes_closed_at(spark):
    issues_df = create_issues_df(
        spark, (1, None, "Crash 1", at(), at(days=1)), (2, "ui", "Crash 2", at(), None)
    )
    timestamps = [at() - TICK, at(), at(days=1) - TICK, at(days=1), None]
    log_df = make_log_df(
        spark, [execution("Crash 7", finished_at=timestamp) for timestamp in timestamps]
    )
    expected_impact = [(1, 1, 2, 1, 1, at(days=1)), (2, 0, 0, 0, 0, None)]
    assert (
        collect_sorted_rows(issues.known_issue_impact(log_df, issues_df))
        == expected_impact
    )
    assert collect_sorted_rows(issues.untracked_top_errors(log_df, issues_df)) == [
        ("api", 1, "crash <num>", 3, 2)
    ]


def test_issue_suggestion_requires_seventy_percent_word_overlap(spark):
    sample_message = "a b c d e f g h i j"
    issues_df = create_issues_df(
        spark,
        *(
            (*id_and_suite, sample_message, at())
            for id_and_suite in [(5, None), (3, None), (1, "ui")]
        )
    )
    log_df = make_log_df(
        spark, map(execution, [sample_message, "a b c d e f g", "a b c d e f"])
    )
    assert collect_sorted_rows(issues.known_issue_suggestions(log_df, issues_df)) == [
        ("api", sample_message[:13], 3, 0.7, 1)
    ]


def test_verdict_timestamp_ties_are_broken_by_row_order(spark):
    rows = [
        execution(),
        execution("a"),
        execution(execution_result="SKIPPED"),
        execution(),
    ]
    rows += [
        execution_on_day(1, "a", build_id=None),
        execution_on_day(2, build_id=None),
        execution_on_day(3, build_id=2),
    ]
    assert collect_sorted_rows(verdicts.flaky_tests(make_log_df(spark, rows))) == [
        ("api", "login", 6, 2, 4, 0.8, 1)
    ]


def test_median_time_to_repair_with_even_repair_count(spark):
    rows = [execution("a", test_name="never repaired")]
    for seconds in (1, 2, 5, 100):
        repair = execution(test_name=str(seconds), finished_at=at(seconds=seconds))
        rows += [execution("a", test_name=str(seconds)), repair]
    assert collect_sorted_rows(verdicts.time_to_repair(make_log_df(spark, rows))) == [
        ("api", 5, 1, 27, 3.5, 100)
    ]


def test_null_attempt_sorts_first_and_has_no_retry(spark):
    rows = [
        execution("a", attempt=1),
        execution(attempt=2),
        execution("resent", attempt=2),
    ]
    rows += [
        execution("b", attempt=4),
        execution("c", attempt=6),
        execution("null", attempt=None),
    ]
    log_df = make_log_df(spark, rows)
    expected_outcomes = [
        ("a", 1, 1, 1, 1.0),
        ("b", 1, 0, 0, None),
        ("c", 1, 0, 0, None),
    ]
    assert collect_sorted_rows(verdicts.retry_outcomes(log_df)) == expected_outcomes
    assert collect_sorted_rows(verdicts.final_attempt_top_errors(log_df)) == [
        ("api", 1, "c", 1, 1)
    ]


def test_agent_expected_failures_are_based_on_the_tests_it_ran(spark):
    rows = [
        execution("a", agent="bad"),
        *[execution(agent="good")] * 3,
        execution("a", agent=None),
    ]
    rows.append(execution(agent="lucky", test_name="never fails"))
    assert collect_sorted_rows(
        verdicts.agent_excess_failures(make_log_df(spark, rows))
    ) == [
        ("bad", 1, 1, 0.25, 4.0),
        ("good", 3, 0, 0.75, 0.0),
        ("lucky", 1, 0, 0.0, None),
    ]


def test_cooccurrence_omits_rare_pairs_but_includes_them_in_totals(spark):
    pairs = ["ab"] * 3 + ["ac"] * 2 + ["cb", "ba", "ba", "aa"]
    log_df = make_log_df(
        spark, [execution(first, failure_message_2=second) for first, second in pairs]
    )
    assert_same_rows(
        errors.error_cooccurrence(log_df), [("a", "b", 3, 1, 3 / 5, (3 / 5) / (4 / 8))]
    )


def test_top_errors_ignore_negative_durations_and_prefer_first_message_column(spark):
    rows = [
        execution("Leak", failure_message_2="Crash 1", duration_ms=5, test_name=None)
    ]
    rows += [execution("Crash 2", duration_ms=-1, build_id=None), execution("Crash 3")]
    assert collect_sorted_rows(
        errors.cross_suite_top_errors(make_log_df(spark, rows))
    ) == [
        (1, "crash <num>", 3, 3, 0, 1, 1, 1, 5, "Crash 2"),
        (2, "leak", 1, 1, 0, 1, 0, 1, 5, "Leak"),
    ]


def test_failing_addresses_count_every_occurrence(spark):
    rows = [
        execution("to 192.0.2.1 from 192.0.2.1", test_suite=None),
        execution("at 192.0.2.1"),
    ]
    result_df = errors.failing_addresses(
        make_log_df(spark, [*rows, execution("v192.0.2.1")])
    )
    assert collect_sorted_rows(result_df) == [
        ("192.0.2.1", 3, 2, 1, "to <ip> from <ip>")
    ]


def test_status_audit_flags_malformed_failure_status_as_near_miss(spark):
    expected_treatments = {
        None: "ignored",
        "": "ignored",
        "FAILED": "counted",
        "\xa0failed": "near_miss",
    }
    log_df = make_log_df(
        spark, [execution(execution_result=status) for status in expected_treatments]
    )
    actual = collect_sorted_rows(
        audits.status_value_audit(log_df), "execution_result", "treatment"
    )
    assert dict(actual) == expected_treatments


def test_duplicate_audit_distinguishes_null_from_empty_string(spark):
    duplicates = [
        execution("a", failure_message_2="b", received_at=at(days=days))
        for days in range(3)
    ]
    rows = [
        *duplicates,
        execution("a"),
        execution("a", failure_message_2=""),
        execution(),
        execution(),
    ]
    assert collect_sorted_rows(
        audits.duplicate_execution_audit(make_log_df(spark, rows))
    ) == [
        (0, 1, "api", 3, at(), at(days=2), 4),
        (5, 1, "api", 2, at(), at(), 0),
    ]


def test_flaky_label_requires_strictly_earlier_evidence_within_fourteen_days(spark):
    timestamps_by_build = {
        2: at(days=1),
        3: at(days=1) + TICK,
        4: at(days=14),
        5: at(days=14) + TICK,
        6: None,
    }
    out_of_window_rows = [
        execution_on_day(-30, "a", build_id=0),
        execution_on_day(30, build_id=0),
    ]
    rows = [
        execution_on_day(0),
        execution_on_day(1, "a", attempt=2),
        execution_on_day(2, "a", attempt=3),
        *out_of_window_rows,
    ]
    rows += [
        execution("a", build_id=build_id, finished_at=timestamp)
        for build_id, timestamp in timestamps_by_build.items()
    ]
    result_df = triage.build_failure_triage(
        make_log_df(spark, rows), create_builds_df(spark), create_issues_df(spark)
    )
    labels = [
        label for _, label in collect_sorted_rows(result_df, "build_id", "triage")
    ]
    assert labels == ["new", "new", "flaky", "flaky", "new", "new"]


def test_tracked_label_takes_precedence_and_inherited_requires_shared_error(spark):
    messages = ["known", "known", "a", "a", "b", None, None]
    rows = [
        execution(message, build_id=i, execution_result="FAILED")
        for i, message in enumerate(messages)
    ]
    builds_df = create_builds_df(
        spark, *((build_id, build_id - 1) for build_id in range(1, 7))
    )
    issues_df = create_issues_df(
        spark, (9, None, "known", at()), (8, "api", "Known", at())
    )
    result_df = triage.build_failure_triage(
        make_log_df(spark, rows), builds_df, issues_df
    )
    labels = ["tracked", "tracked", "new", "inherited", "new", "new", "inherited"]
    expected = [
        (build_id, label, 8 if build_id < 2 else None)
        for build_id, label in enumerate(labels)
    ]
    assert collect_sorted_rows(result_df, "build_id", "triage", "issue_id") == expected
