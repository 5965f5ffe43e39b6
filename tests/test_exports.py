"""Compare the export jobs with a character-by-character reference parser on the same files."""

import csv
from collections import Counter, defaultdict
from urllib.parse import unquote

import pytest

from failsift.jobs.error_catalog import ErrorCatalog
from failsift.jobs.exports import publish_file_reports
from failsift.operators.exports import (
    SETTING_COLUMNS,
    split_exports,
    scan_exports,
    validate_exports,
)
from failsift.plans import exports as plans
from failsift.plans.stores import cross_source_error_catalog
from failsift.plans.streams import stream_export_ingest
from failsift.sources.tables import SCHEMAS, read_exports
from tests.support import plain
from tests.support.frames import (
    assert_same_rows,
    execution,
    make_df,
    make_log_df,
    collect_sorted_rows,
    read_table_rows,
)


@pytest.fixture
def exports(data_dir):
    uploads = read_table_rows(data_dir, "export_files")
    return {upload["file_name"]: plain.read_export(upload) for upload in uploads}


def read_reports(output_dir):
    reports = {}
    for partition_dir in (output_dir / "reports").glob("file_name=*"):
        (part_file,) = partition_dir.glob("part-*")
        with part_file.open(newline="", encoding="utf-8") as file:
            reports[unquote(partition_dir.name.removeprefix("file_name="))] = list(
                csv.reader(file)
            )
    return reports


def rejected(exports):
    return [
        (name, export.outcome)
        for name, export in exports.items()
        if not export.accepted
    ]


def test_validation(spark, data_dir, exports):
    expected = [
        (name, export.outcome, export.accepted, *export.lists)
        for name, export in exports.items()
    ]
    assert_same_rows(plans.export_validation(spark, data_dir), expected)


def test_scan(spark, data_dir, exports):
    expected = [
        (name, *record) for name, export in exports.items() for record in export.kept
    ]
    assert_same_rows(plans.export_scan(spark, data_dir), expected)


def test_bad_records(spark, data_dir, exports, tmp_path):
    expected = [
        (name, *record)
        for name, export in exports.items()
        for record in export.malformed
    ]
    assert_same_rows(plans.export_bad_records(spark, data_dir, str(tmp_path)), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("run")
    assert_same_rows(
        quarantine_df, [record for record in expected if "dropped" in record]
    )


def test_run_log(spark, data_dir, exports):
    expected = []
    for name, export in exports.items():
        failures = [
            record for record in export.kept if record[2] in ("FAILED", "UNSTABLE")
        ]
        messages = [
            message
            for record in failures
            for message in record[3]
            if plain.signature(message)
        ]
        counts = [len(items) for items in (export.kept, failures, messages)]
        counts.append(len(list(plain.report(export.kept))))
        reason = ("no_rows", "no_failures", "no_messages", "no_suites", None)[
            [*counts, 0].index(0)
        ]
        if export.accepted:
            expected.append((name, *counts, reason))
    assert_same_rows(plans.export_run_log(spark, data_dir), expected)


def test_file_reports(spark, data_dir, exports, tmp_path):
    reports = {
        name: list(plain.report(export.kept))
        for name, export in exports.items()
        if export.accepted
    }
    expected = [(name, *row) for name, rows in reports.items() for row in rows]
    assert_same_rows(
        plans.export_file_reports(spark, data_dir, str(tmp_path)), expected
    )

    written_reports = read_reports(tmp_path)
    assert written_reports.keys() == reports.keys()
    for name, (header, *records) in written_reports.items():
        sorted_rows = sorted(reports[name], key=lambda row: (-row[2], row[0]))
        assert header[0] == "Test Suite Name"
        assert records == [[str(value) for value in row] for row in sorted_rows]
    assert spark.read.parquet(f"{tmp_path}/run_log").count() == len(exports)


def test_rerun_overwrites_only_reports_for_its_input_files(spark, tmp_path):
    def publish(**contents):
        header = "TEST_SUITE,EXECUTION RESULT,FAILURE MESSAGE 1\n"
        uploads = [
            {"file_name": name, "content": header + text}
            for name, text in contents.items()
        ]
        publish_file_reports(
            make_df(spark, uploads, SCHEMAS["export_files"]), str(tmp_path), n=0
        )

    publish(first="api,FAILED,Crash", second="ui,FAILED,Leak")
    publish(first="api,PASSED,")
    written_reports = {
        name: records[1:] for name, records in read_reports(tmp_path).items()
    }
    assert written_reports == {"first": [], "second": [["ui", "1", "1", "0"]]}

    publish(first='api,FAILED,"cut off', never_accepted='"')
    written_reports = read_reports(tmp_path)
    assert (
        written_reports.keys() == {"first", "second"}
        and len(written_reports["second"]) == 2
    )
    assert written_reports["first"] == [
        ["The report is withdrawn. The file is now rejected as unreadable"]
    ]


def test_folder_report(spark, data_dir, exports, tmp_path):
    records = [
        ((name, row[0]), *row[1:])
        for name, export in exports.items()
        for row in export.kept
    ]
    report_df = plans.export_folder_report(spark, data_dir, str(tmp_path))
    assert_same_rows(report_df, plain.report(records))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "file_name", "outcome"
    )
    assert_same_rows(rejected_df, rejected(exports))


def test_error_catalog_counts_all_sources_and_overwrites_previous_load(
    spark, data_dir, exports, tmp_path
):
    def read_executions(
        table, order_column, suite_column, status_column, *message_columns
    ):
        for row in read_table_rows(data_dir, table):
            messages = [
                None if row[column] is None else str(row[column])
                for column in message_columns
            ]
            yield row[order_column], row[suite_column], row[status_column], messages

    log_args = (
        "row_id",
        "test_suite",
        "execution_result",
        "failure_message_1",
        "failure_message_2",
    )
    rig_args = "result_id test_group verdict step_error setup_error teardown_error exit_code".split()
    rows_by_source = {
        "log": read_executions("test_executions", *log_args),
        "exports": [
            ((name, row[0]), *row[1:])
            for name, export in exports.items()
            for row in export.kept
        ],
        "rigs": read_executions("rig_results", *rig_args),
    }
    events_by_signature = defaultdict(list)
    for rank, (source, rows) in enumerate(rows_by_source.items()):
        for suite, signature, status, example in plain.events(rows):
            events_by_signature[signature].append(
                (rank, example, source, status, suite)
            )

    def build_catalog_row(signature, events):
        _, examples, sources, statuses, suites = zip(*sorted(events))
        counts = *map(sources.count, rows_by_source), *map(
            statuses.count, ("FAILED", "UNSTABLE")
        )
        return signature, *counts, len(set(suites)), sources[0], examples[0][2]

    catalog = ErrorCatalog(spark, f"{tmp_path}/error_catalog")
    stale_df = make_log_df(spark, [execution("Gone after the next load")])
    catalog.load(stale_df, make_df(spark, [], SCHEMAS["export_files"]), stale_df)
    result_df = cross_source_error_catalog(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df, [build_catalog_row(*item) for item in events_by_signature.items()]
    )
    assert catalog.events.read().count() == sum(map(len, events_by_signature.values()))
    rejected_df = spark.read.parquet(f"{catalog.folder}/rejected").select(
        "file_name", "outcome"
    )
    assert_same_rows(rejected_df, rejected(exports))


def test_streaming_ingest_deduplicates_uploads(spark, data_dir, exports, tmp_path):
    distinct_uploads = {
        tuple(upload[column] for column in ("content", *SETTING_COLUMNS)): upload[
            "file_name"
        ]
        for upload in read_table_rows(data_dir, "export_files")
    }
    status_counts = defaultdict(Counter)
    uploads_by_error = defaultdict(set)
    for name in distinct_uploads.values():
        for suite, signature, status, _ in plain.events(exports[name].kept):
            status_counts[suite, signature][status] += 1
            uploads_by_error[suite, signature].add(name)
    expected = [
        (
            *error_key,
            counts.total(),
            counts["FAILED"],
            counts["UNSTABLE"],
            len(uploads_by_error[error_key]),
        )
        for error_key, counts in status_counts.items()
    ]
    assert_same_rows(stream_export_ingest(spark, data_dir, str(tmp_path)), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/*/quarantine/*").select(
        "file_name", "outcome"
    )
    assert_same_rows(quarantine_df, rejected(exports))


def test_splitting_exports_preserves_scan_and_validation_results(spark, odd_dir):
    exports_df = read_exports(spark, odd_dir)
    splits_df = split_exports(exports_df, whole_bytes=0, piece_records=7)
    assert splits_df.count() > 3 * exports_df.count()
    assert collect_sorted_rows(scan_exports(splits_df)) == collect_sorted_rows(
        scan_exports(exports_df)
    )
    assert collect_sorted_rows(validate_exports(splits_df)) == collect_sorted_rows(
        validate_exports(exports_df)
    )
