import csv
import logging
from pathlib import Path

import pytest

from failsift import InputError, Layout, Mask, run_report
from failsift.cli import main
from failsift.jobs.reports import publish_report
from failsift.sources.report_files import read_reports
from tests.support.frames import execution, make_log_df, collect_sorted_rows

HEADER = "TEST_SUITE,EXECUTION RESULT,FAILURE MESSAGE 1,FAILURE MESSAGE 2\n"
# Synthetic data that deliberately includes an extra field, a missing field and a blank line.
RESULTS = HEADER + (
    "api,FAILED,too,many,\n"
    '007,FAILED," a ""q"", \\\n b 2 ",N/A\n'
    "\n"
    '007,UNSTABLE," A ""q"", \\ b 1"\n'
    "NA,FAILED,no suite,\n"
    "api,FAILED,404,\n"
    "api,PASSED,,\n"
)
TOP_ONE_HEADER = (
    '"Test Suite Name","Top 1 Error Message","Top 1 Occurrences","Top 1 Failed Count",'
    '"Top 1 Unstable Count","Other Error Occurrences","Other Failed Tests","Other Unstable Tests"\n'
)


def write(path, text):
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def list_visible_files(directory):
    return sorted(
        path.name for path in directory.iterdir() if not path.name.endswith(".crc")
    )


def test_csv_report_end_to_end(spark, tmp_path, caplog):
    output_dir = tmp_path / "new" / "folder"
    with caplog.at_level(logging.INFO, "failsift"):
        run = run_report(
            spark, write(tmp_path / "in.csv", RESULTS), str(output_dir), n=1
        )
    assert Path(run.path).read_text() == TOP_ONE_HEADER + (
        '"007"," a ""q"", \\\n b 2 ","2","1","1","0","0","0"\n"api","404","1","1","0","0","0","0"\n'
    )
    (log_file,) = (output_dir / "logs").glob("*.log")
    assert "5 rows read, 4 failing, 4 messages" in log_file.read_text()
    assert "5 rows read, 4 failing, 4 messages" in caplog.text


def test_rerun_overwrites_only_the_report(spark, tmp_path):
    write(tmp_path / "notes.csv", "keep me")
    publish_report(make_log_df(spark, [execution("Crash")]), str(tmp_path), n=1)
    publish_report(make_log_df(spark, [execution()]), str(tmp_path), n=1)
    assert (tmp_path / "failure_report.csv").read_text() == TOP_ONE_HEADER
    assert (tmp_path / "notes.csv").read_text() == "keep me"
    assert list_visible_files(tmp_path) == ["failure_report.csv", "logs", "notes.csv"]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "no input"),
        ("", "empty"),
        (HEADER + 'api,FAILED,"cut off', "unreadable"),
        ("TEST_SUITE,FAILURE MESSAGE 1\n", "missing_required, lacks EXECUTION RESULT"),
        ("TEST_SUITE,EXECUTION RESULT\n", "no_message_columns"),
    ],
)
def test_invalid_input_fails_before_writing_output(spark, tmp_path, content, complaint):
    if content is not None:
        write(tmp_path / "in.csv", content)
    with pytest.raises(InputError, match=complaint):
        run_report(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_message_column_only_logs_warning(spark, tmp_path, caplog):
    layout = Layout(messages=["NOTES", "FAILURE MESSAGE 1"])
    run = run_report(
        spark, write(tmp_path / "in.csv", RESULTS), str(tmp_path / "out"), layout
    )
    assert run.report.count() == 2
    assert "in.csv (warned, lacks NOTES)" in caplog.text


@pytest.mark.parametrize("command", ["report", "exports"])
def test_records_all_hidden_files_and_files_with_warnings(
    spark, tmp_path, caplog, command
):
    (tmp_path / "in" / "_old").mkdir(parents=True)
    warned_files = [f"{number:02}.csv" for number in range(30)]
    for name in [
        *warned_files,
        "_b.csv",
        ".c.csv",
        "_old/_d.csv",
        "_old/e.csv",
        "_SUCCESS",
    ]:
        write(
            tmp_path / "in" / name,
            "TEST_SUITE,EXECUTION RESULT,FAILURE MESSAGE 1\na,FAILED,x",
        )
    assert main([command, f"{tmp_path}/in", f"{tmp_path}/out"]) == 0

    def read_outcomes(table):
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/{table}"), "file_name", "outcome"
        )

    assert read_outcomes("warned") == [(name, "warned") for name in warned_files]
    assert read_outcomes("rejected") == [
        (name, "hidden") for name in (".c.csv", "_b.csv", "_old")
    ]
    assert (
        f"33 files, listed in {tmp_path}/out/rejected and {tmp_path}/out/warned"
        in caplog.text
    )


def test_input_is_scanned_once_for_report_and_counts(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    log_df = make_log_df(
        spark, [execution("Crash"), execution("Leak", test_suite=None), execution()]
    )
    run = publish_report(log_df.mapInArrow(count_rows, log_df.schema), str(tmp_path))
    assert (run.rows_read, run.failing_rows, run.messages, rows_scanned.value) == (
        3,
        2,
        2,
        3,
    )
    assert publish_report(log_df.filter("row_id > 0"), str(tmp_path)).rows_read == 2


def test_part_files_are_globally_sorted(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        execution("Crash", test_suite=f"s{i:02}")
        for i in range(20)
        for _ in range(i % 3 + 1)
    ]
    run = publish_report(
        make_log_df(spark, rows), str(tmp_path), n=1, single_file=False
    )
    parts = sorted(Path(run.path).glob("part-*.csv"))
    records = [
        row for part in parts for row in csv.reader(part.read_text().splitlines()[1:])
    ]
    assert len(parts) > 1 and len(records) == 20
    assert records == sorted(records, key=lambda row: (-int(row[2]), row[0]))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    # Synthetic values that CSV tools tend to trim, escape or parse as null.
    texts = [
        "007",
        "NA",
        "null",
        ' "a" ',
        "a\r\nb\rc\n",
        "\\",
        '\\"',
        "#x",
        "a\0b",
        "\ufeffx",
        "😀",
    ]
    rows = [execution(text, test_suite=text) for text in texts] + [
        execution("x", test_suite="")
    ]
    for n in (0, 1, 12):
        publish_report(make_log_df(spark, rows), str(tmp_path), n, name=f"top{n}")
    assert collect_sorted_rows(read_reports(spark, f"{tmp_path}/*.csv")) == sorted(
        (name, row["test_suite"], 1, row["failure_message_1"], 1, 1, 0)
        for name in ("top1", "top12")
        for row in rows
    )


def test_extra_masks_merge_more_errors(spark, tmp_path):
    log_df = make_log_df(spark, [execution("Slow: 5ms"), execution("Slow: 70ms")])
    run = publish_report(
        log_df, str(tmp_path), extra_masks=[Mask("duration", r"\d+ms", "<ms>")]
    )
    assert collect_sorted_rows(run.report, "top1_message", "top1_events") == [
        ("Slow: 5ms", 2)
    ]


def test_cli_report_command(spark, tmp_path, capsys):
    input_path = write(tmp_path / "in.csv", "group,verdict,why\nui,FAILED,Crash\n")
    column_args = ["--suite", "group", "--status", "verdict", "--messages", "why"]
    assert (
        main(["report", input_path, str(tmp_path / "out"), *column_args, "--top", "1"])
        == 0
    )
    report_csv = (tmp_path / "out" / "failure_report.csv").read_text()
    assert report_csv == TOP_ONE_HEADER + '"ui","Crash","1","1","0","0","0","0"\n'

    assert main(["report", input_path, str(tmp_path / "out")]) == 2
    assert "lacks TEST_SUITE" in capsys.readouterr().err


def test_cli_list_and_query_commands(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "flaky_tests" in capsys.readouterr().out
    assert (
        main(["query", "totals_only_report", small_dir, "--output", str(tmp_path)]) == 0
    )
    assert list_visible_files(tmp_path) == ["logs", "results", "totals_only_report.csv"]
