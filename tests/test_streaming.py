"""Tests for streaming job output between micro-batches and for crash recovery."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit, lpad, sequence, timestamp_seconds

from failsift.plans.catalog import all_queries
from failsift.plans.streams import stream_export_ingest
from failsift.sources.csv_files import stream_csv_exports
from failsift.sources.files import HadoopFiles
from failsift.sources.tables import SCHEMAS, read_table
from failsift.streaming.backfill import Replay
from failsift.streaming.broken_tests import BrokenTests
from failsift.streaming.builds import BuildFeedback
from failsift.streaming.bursts import ErrorBursts
from failsift.streaming.first_seen import DistinctTotals, ExportIngest, NewErrorAlerts
from failsift.streaming.report import LiveReport
from failsift.streaming.windows import FailureRateAlerts, HourlyErrors
from tests.support.costs import collect_task_metrics
from tests.support.frames import (
    assert_same_rows,
    at,
    execution,
    make_df,
    make_log_df,
    collect_sorted_rows,
    sql_rows,
)

LOG = ("test_executions", "received_at")
JOBS = {
    "stream_failure_report": (LiveReport, LOG),
    "stream_hourly_errors": (HourlyErrors, LOG),
    "stream_new_error_alerts": (NewErrorAlerts, LOG),
    "stream_distinct_totals": (DistinctTotals, LOG),
    "stream_error_bursts": (ErrorBursts, LOG),
    "stream_failure_rate_alerts": (FailureRateAlerts, LOG),
    "stream_broken_tests": (BrokenTests, LOG),
    "stream_build_feedback": (BuildFeedback, ("builds", "started_at"), LOG),
    "stream_export_ingest": (ExportIngest, ("export_files", "uploaded_at")),
}


class ManualStream:
    """A Parquet-backed streaming source that tests append rows to."""

    def __init__(self, spark, source_dir, table="test_executions"):
        source_dir.mkdir()
        self.spark = spark
        self.folder = str(source_dir)
        self.schema = SCHEMAS[table]
        self.stream = spark.readStream.schema(self.schema).parquet(self.folder)
        self.row_ids = itertools.count()

    def add(self, *rows):
        rows_with_ids = [{"row_id": next(self.row_ids)} | row for row in rows]
        make_df(self.spark, rows_with_ids, self.schema).coalesce(1).write.parquet(
            self.folder, "append"
        )
        return self.stream


@pytest.fixture
def feed(spark, tmp_path):
    return ManualStream(spark, tmp_path / "results")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize("name", JOBS)
def test_crash_after_each_write_causes_no_data_loss_or_duplicates(
    spark, odd_dir, folder, monkeypatch, name
):
    job_cls, *sources = JOBS[name]
    if job_cls is ExportIngest:
        expected = collect_sorted_rows(stream_export_ingest(spark, odd_dir))
    else:
        expected = sql_rows(odd_dir, name)
    replays = [
        Replay(read_table(spark, odd_dir, table), time_col, 3)
        for table, time_col in sources
    ]
    original_create = HadoopFiles.create
    crash_paths = []

    def create_and_crash(fs, path):
        original_create(fs, path)
        if batch_id == 1:
            crash_paths.append(path)
            raise OSError("made-up power cut")

    def try_run_job():
        try:
            job_cls(spark, folder).catch_up(*(replay.stream for replay in replays))
        except StreamingQueryException as error:
            assert "made-up power cut" in str(error)
            return False
        return True

    workspace = Path(spark.conf.get("spark.checkpoint.dir"), "failsift")
    initial_paths = set(workspace.iterdir())
    monkeypatch.setattr(HadoopFiles, "create", create_and_crash)
    for batch_id in range(3):
        for replay in replays:
            replay.deliver(batch_id)
        assert any(try_run_job() for _ in range(6))
    assert crash_paths
    assert set(workspace.iterdir()) == initial_paths
    assert_same_rows(job_cls(spark, folder).read(), expected)


def test_replay_task_memory_does_not_grow_with_row_count(spark):
    def measure_task_memory(num_rows):
        arrival_col = (
            timestamp_seconds(col("id") % 3).cast("timestamp_ntz").alias("arrival")
        )
        text_col = lpad(col("id").cast("string"), 1000, "x").alias("text")
        df = spark.range(num_rows, numPartitions=1).select(arrival_col, text_col)
        return collect_task_metrics(spark, lambda: Replay(df, "arrival")).task_memory

    assert measure_task_memory(200_000) <= measure_task_memory(100)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "name",
    [
        "stream_build_feedback",
        "stream_new_error_alerts",
        "stream_broken_tests",
    ],
)
def test_backfill_tasks_do_not_buffer_entire_input_file(spark, tmp_path, name):
    num_rows, padding_bytes = 100_000, 4000
    # One failure among skipped executions, whose dummy agent name only pads the row size.
    skipped_df = make_log_df(
        spark, [execution(execution_result="SKIPPED", agent="x" * padding_bytes)]
    )
    padding_df = skipped_df.withColumn(
        "row_id", explode(sequence(lit(1), lit(num_rows)))
    )
    log_df = make_log_df(spark, [execution("Disk full")]).unionByName(padding_df)
    log_df.coalesce(1).write.parquet(f"{tmp_path}/test_executions.parquet")
    builds_df = make_df(
        spark, [(1, None, "job", "main", "x64", at())], SCHEMAS["builds"]
    )
    builds_df.write.parquet(f"{tmp_path}/builds.parquet")

    rows = []
    metrics = collect_task_metrics(
        spark,
        lambda: rows.extend(
            collect_sorted_rows(all_queries()[name](spark, str(tmp_path)))
        ),
    )
    assert len(rows) == 1
    assert metrics.task_memory < num_rows * padding_bytes


def test_error_entering_top_n_reports_cumulative_count(spark, feed, folder):
    job = LiveReport(spark, folder, n=1)
    report_cols = ("top1_message", "top1_events", "other_events", "other_failed_tests")
    job.catch_up(feed.add(*map(execution, ["Crash", "Crash", "Leak 1"])))
    assert collect_sorted_rows(job.read(), *report_cols) == [("Crash", 2, 1, 1)]
    job.catch_up(feed.add(execution("Leak 2"), execution("Leak 3", row_id=-1)))
    assert collect_sorted_rows(job.read(), *report_cols) == [("Leak 3", 3, 2, 2)]
    job.catch_up(feed.add(execution(execution_result="FAILED")))
    assert collect_sorted_rows(job.read(), *report_cols) == [("Leak 3", 3, 2, 3)]


def test_future_event_time_does_not_mark_other_rows_late(spark, feed, folder):
    job = HourlyErrors(spark, folder)
    future_row = execution("Crash", finished_at=at(days=99), received_at=at())
    job.catch_up(feed.add(execution("Crash"), future_row))
    job.catch_up(feed.add(execution(received_at=at(hours=24))))
    boundary_row = execution("Crash", received_at=at(hours=24))
    late_row = execution("Crash", received_at=at(hours=24, microseconds=1), row_id=-1)
    job.catch_up(
        feed.add(
            boundary_row, late_row, execution("Crash", finished_at=None, row_id=-2)
        )
    )
    assert collect_sorted_rows(job.read(), "hour_start", "events") == [
        (at(), 2),
        (at(days=99), 1),
    ]
    assert collect_sorted_rows(job.set_aside.read(), "row_id") == [(-2,), (-1,)]


@pytest.mark.parametrize("is_live", [False, True])
def test_logs_rows_dropped_by_watermark(spark, feed, folder, caplog, is_live):
    job = HourlyErrors(spark, folder)
    for day in (5, 6):
        job.catch_up(feed.add(execution("Crash", finished_at=at(days=day))))
    assert "watermark" not in caplog.text
    out_of_order_stream = feed.add(execution("Crash"))
    if is_live:
        for query in job.start(out_of_order_stream, availableNow=True):
            query.awaitTermination()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    else:
        job.catch_up(out_of_order_stream)
    assert "left out 1 or more rows" in caplog.text


def test_finalized_hourly_windows_are_evicted_from_state(spark, feed, folder):
    job = HourlyErrors(spark, folder)
    stream = feed.add(
        *(execution("Crash", finished_at=at(days=day)) for day in range(10))
    )
    count_query, quarantine_query = job.start(stream, availableNow=True)
    count_query.awaitTermination()
    quarantine_query.awaitTermination()
    assert count_query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert job.read().count() == 10


def test_alert_is_retracted_when_failure_rate_drops(spark, feed, folder):
    job = FailureRateAlerts(spark, folder, min_executions=2)
    job.catch_up(feed.add(execution("Crash"), execution()))
    assert collect_sorted_rows(job.read(), "window_start") == [
        (at(hours=h),) for h in (-18, -12, -6, 0)
    ]
    job.catch_up(feed.add(execution(finished_at=at(hours=6))))
    assert collect_sorted_rows(job.read(), "window_start") == [(at(hours=-18),)]


def test_late_event_merges_two_bursts(spark, feed, folder):
    def add_crash_events(*minutes):
        rows = (
            execution("Crash", finished_at=at(minutes=minute)) for minute in minutes
        )
        return feed.add(*(row | {"received_at": at(hours=5)} for row in rows))

    job = ErrorBursts(spark, folder, min_events=2, min_suites=1)
    job.catch_up(add_crash_events(0, 25, 50, 110, 120, 151))
    assert collect_sorted_rows(job.read(), "burst_start", "events") == [
        (at(), 3),
        (at(minutes=110), 2),
    ]
    job.catch_up(add_crash_events(80))
    assert collect_sorted_rows(job.read()) == [("crash", at(), at(minutes=120), 6, 1)]


def test_late_pass_shortens_failure_streak_and_newer_pass_ends_it(spark, feed, folder):
    job = BrokenTests(spark, folder)
    job.catch_up(
        feed.add(*(execution(f"Crash {h}", finished_at=at(hours=h)) for h in (1, 3, 5)))
    )
    assert collect_sorted_rows(job.read()) == [
        ("api", "login", 3, at(hours=1), 2, "crash <num>")
    ]
    job.catch_up(feed.add(execution(finished_at=at(hours=2), received_at=at(days=30))))
    assert collect_sorted_rows(job.read()) == [
        ("api", "login", 2, at(hours=3), 2, "crash <num>")
    ]
    job.catch_up(feed.add(execution(finished_at=at(days=31))))
    assert collect_sorted_rows(job.read()) == []


def test_failures_are_buffered_until_matching_build_arrives(
    spark, feed, folder, tmp_path
):
    build_feed = ManualStream(spark, tmp_path / "builds", "builds")
    build_row = {"build_id": 1, "ci_job": "web", "started_at": at()}
    job = BuildFeedback(spark, folder)
    job.catch_up(
        build_feed.stream, feed.add(execution("Crash", finished_at=at(minutes=30)))
    )
    assert collect_sorted_rows(job.read()) == []
    job.catch_up(build_feed.add(build_row), feed.stream)
    assert collect_sorted_rows(job.read()) == [(1, "web", 1, 1, 0, at(minutes=30))]
    assert job.waiting.read().isEmpty()
    job.catch_up(
        build_feed.add(build_row), feed.add(execution("Crash", test_suite=None))
    )
    assert collect_sorted_rows(job.read()) == [(1, "web", 2, 1, 1, at())]


def test_csv_stream_deduplicates_files_and_quarantines_invalid_ones(
    spark, folder, tmp_path
):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    csv_text = "TEST_SUITE,EXECUTION RESULT,FAILURE MESSAGE 1\napi,FAILED,Crash 1\n"
    job = ExportIngest(spark, folder)
    for files in (
        {"a.csv": csv_text, "bad.csv": "x,y"},
        {"again.csv": csv_text, "b.csv": csv_text * 2},
    ):
        for file_name, content in files.items():
            (landing_dir / file_name).write_text(content)
        job.catch_up(stream_csv_exports(spark, str(landing_dir)))
    assert collect_sorted_rows(job.read()) == [("api", "crash <num>", 3, 3, 0, 2)]
    assert collect_sorted_rows(job.quarantine.read(), "file_name") == [("bad.csv",)]


def test_oversized_file_is_quarantined_without_stopping_stream(
    spark, folder, tmp_path, configure
):
    configure({"spark.sql.sources.binaryFile.maxLength": "100"})
    (landing_dir := tmp_path / "drop").mkdir()
    csv_text = "TEST_SUITE,EXECUTION RESULT,FAILURE MESSAGE 1\napi,FAILED,Crash\n"
    (landing_dir / "small.csv").write_text(csv_text)
    (landing_dir / "large.csv").write_text(csv_text * 2)
    job = ExportIngest(spark, folder)
    job.catch_up(stream_csv_exports(spark, str(landing_dir)))
    assert collect_sorted_rows(job.read(), "events") == [(1,)]
    assert collect_sorted_rows(job.quarantine.read(), "file_name", "outcome") == [
        ("large.csv", "too_large")
    ]
