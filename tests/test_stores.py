"""Tests for reruns, restarts and late-arriving data in batch jobs that persist tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col, dayofmonth, lit

from failsift.functions.times import week_start
from failsift.jobs.corrections import CorrectedLog, StoredReport
from failsift.jobs.daily import publish_daily_top_errors
from failsift.jobs.leader_history import LeaderHistory, weekly_leaders
from failsift.jobs.signature_store import SignatureStore
from failsift.plans import stores
from failsift.sources.tables import SCHEMAS, read_log, read_table
from tests.support.frames import (
    assert_same_rows,
    at,
    execution,
    make_df,
    make_log_df,
    collect_sorted_rows,
    sql_rows,
)
from tests.support.odd_tables import write_tables


def assert_matches_sql(result_df, data_dir, query_name):
    assert_same_rows(result_df, sql_rows(data_dir, query_name))


def test_daily_rerun_overwrites_only_affected_days(spark, tmp_path):
    def publish(messages, day=None):
        rows = [
            execution(message, finished_at=at(days=offset))
            for offset, message in messages.items()
        ]
        published_df = publish_daily_top_errors(
            make_log_df(spark, rows), str(tmp_path), day
        )
        return {
            run_day.day: signature
            for run_day, signature in collect_sorted_rows(
                published_df, "run_day", "signature"
            )
        }

    assert publish({0: "a", 1: "b", 2: "c"}) == {3: "a", 4: "b", 5: "c"}
    assert publish({0: "x"}) == {3: "x", 4: "b", 5: "c"}
    assert publish({0: "ignored", 1: "y"}, date(2025, 3, 4)) == {3: "x", 4: "y", 5: "c"}
    assert publish({2: None}, date(2025, 3, 5)) == {3: "x", 4: "y"}
    assert publish({0: None, 3: "z"}) == {4: "y", 6: "z"}
    assert publish({1: None}) == {6: "z"}


def test_signature_store_resumes_and_ignores_replays(spark, odd_dir, tmp_path):
    log_df = read_log(spark, odd_dir)
    early_weeks_df = log_df.filter(week_start("received_at") < lit(date(2025, 3, 17)))
    initial_batch_ids = SignatureStore(spark, str(tmp_path)).catch_up(
        early_weeks_df, ends_complete=True
    )

    store = SignatureStore(spark, str(tmp_path))
    store.merge(
        "2025-03-24", log_df.filter(week_start("received_at") == lit(date(2025, 3, 24)))
    )
    assert store.catch_up(log_df)[:2] == ["2025-03-17", "2025-03-31"]
    assert store.catch_up(log_df) == []
    store.merge(initial_batch_ids[-1], early_weeks_df)
    assert_matches_sql(store.read(), odd_dir, "incremental_signature_store")


@pytest.mark.parametrize("name", ["incremental_signature_store", "top_error_history"])
def test_store_resumed_midweek_matches_full_recompute(spark, tmp_path, name):
    batches = [
        [execution("Crash", finished_at=at(days=day)) for day in (-14, -7, 0)],
        [execution("Leak", finished_at=at(days=2))] * 3,
        [execution("Leak", finished_at=at(days=-6), received_at=at(days=8))] * 2,
        [],
    ]
    rows = []
    for step, batch in enumerate(batches):
        rows += batch
        (tables_dir := tmp_path / f"tables-{step}").mkdir()
        log_rows = [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
        data_dir = write_tables(tables_dir, {"test_executions": log_rows})
        assert_matches_sql(
            getattr(stores, name)(spark, data_dir, f"{tmp_path}/out"), data_dir, name
        )


def test_incomplete_week_is_preserved_when_input_has_only_later_weeks(spark, tmp_path):
    store = SignatureStore(spark, str(tmp_path))
    assert store.catch_up(make_log_df(spark, [execution("Crash")])) == []
    next_week_df = make_log_df(spark, [execution("Crash", finished_at=at(days=7))])
    assert store.catch_up(next_week_df) == ["2025-03-03"]
    assert collect_sorted_rows(store.read(), "events", "first_seen", "last_seen") == [
        (2, at(), at(days=7))
    ]


def test_corrections_upsert_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    corrections_df = read_table(spark, odd_dir, "result_corrections")
    corrected_log = CorrectedLog(spark, str(tmp_path))
    corrected_log.load(read_log(spark, odd_dir))
    for day in (5, 3, 4):
        corrected_log.merge(
            f"day-{day}", corrections_df.filter(dayofmonth("corrected_at") == day)
        )
    corrected_log.load(read_log(spark, odd_dir))
    corrected_log.merge("again", corrections_df)
    assert corrected_log.table.read_batch("again").isEmpty()
    assert_matches_sql(corrected_log.read(), odd_dir, "corrections_upsert")


def test_refresh_writes_only_suites_affected_by_corrections(spark, tmp_path):
    log_df = make_log_df(
        spark, [execution("Crash", test_suite=suite) for suite in ("left", "untouched")]
    )
    corrections = [
        (step, 0, at(days=step), False, suite, "FAILED", "Crash", None)
        for step, suite in enumerate(["visited", "reached"])
    ]
    report = StoredReport(spark, str(tmp_path), n=1)
    report.load(log_df)
    for batch_id, num_corrections, suite in (
        ("a", 1, "visited"),
        ("b", 2, "reached"),
        ("c", 2, "reached"),
    ):
        report.refresh(
            batch_id,
            log_df,
            make_df(
                spark, corrections[:num_corrections], SCHEMAS["result_corrections"]
            ),
        )
        stored_rows = collect_sorted_rows(
            report.read(), "test_suite", "top1_events", "refreshed"
        )
        assert stored_rows == sorted([(suite, 1, True), ("untouched", 1, False)])
        assert collect_sorted_rows(report.table.read_batch(batch_id), "test_suite") == [
            (suite,)
        ]


def test_history_from_overlapping_batches_matches_full_recompute(
    spark, odd_dir, tmp_path
):
    leaders_df = weekly_leaders(read_log(spark, odd_dir))
    history = LeaderHistory(spark, str(tmp_path))
    for step, days in enumerate([0, 14, 14, 7, 35, 60]):
        history.merge(
            f"step-{step}", leaders_df.filter(col("week_start") <= at(days=days).date())
        )
    assert_matches_sql(history.read(), odd_dir, "top_error_history")
