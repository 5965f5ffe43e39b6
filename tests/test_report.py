import logging

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from failsift import (
    InputError,
    Layout,
    bind_layout,
    display_headers,
    failure_report,
    sort_report,
)
from failsift.operators.exports import run_counts
from failsift.operators.report import report_schema
from failsift.plans.reports import display_report
from tests.support import plain
from tests.support.frames import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    sql_rows,
)

SCHEMA = """
    row_id bigint, test_suite string, execution_result string, failure_message_1 string,
    failure_message_2 string"""
ROWS = [
    (0, "api", "FAILED", "Disk full", "Timeout after 10 s"),
    (1, "api", "FAILED", "Timeout after 20 s", "TIMEOUT after 30 s"),
    (2, "api", "UNSTABLE", "timeout after 40 s", None),
    (3, "api", "UNSTABLE", "Bad gateway", ""),
    (4, "api", "FAILED", " \t", None),
    (5, "api", "PASSED", "Timeout after 50 s", None),
    (6, "api", "failed", "Timeout after 60 s", None),
    (7, "ui", "FAILED", " Crash 1 ", "Leak 2"),
    (8, "ui", "FAILED", " Crash 1 ", "Leak 2"),
    (9, "silent", "FAILED", None, None),
    (10, None, "FAILED", "Orphan", None),
    (11, "db", "UNSTABLE", None, "Lock 9 held"),
]
EMPTY_ERROR_SLOT = ("", 0, 0, 0)
TIMEOUT = ("Timeout after 20 s", 3, 2, 1)
GATEWAY = ("Bad gateway", 1, 0, 1)
CRASH = (" Crash 1 ", 2, 2, 0)
LEAK = ("Leak 2", 2, 2, 0)
LOCK = ("Lock 9 held", 1, 0, 1)
TOTALS = [("api", 5, 3, 2), ("db", 1, 0, 1), ("ui", 4, 2, 0)]
REPORTS = {
    -1: TOTALS,
    0: TOTALS,
    1: [("api", *TIMEOUT, 2, 1, 1), ("ui", *CRASH, 2, 0, 0), ("db", *LOCK, 0, 0, 0)],
    2: [
        ("api", *TIMEOUT, *GATEWAY, 1, 1, 0),
        ("ui", *CRASH, *LEAK, 0, 0, 0),
        ("db", *LOCK, *EMPTY_ERROR_SLOT, 0, 0, 0),
    ],
    5: [
        (
            "api",
            *TIMEOUT,
            *GATEWAY,
            "Disk full",
            1,
            1,
            0,
            *EMPTY_ERROR_SLOT * 2,
            0,
            0,
            0,
        ),
        ("ui", *CRASH, *LEAK, *EMPTY_ERROR_SLOT * 3, 0, 0, 0),
        ("db", *LOCK, *EMPTY_ERROR_SLOT * 4, 0, 0, 0),
    ],
}
RANDOM_ROW = st.tuples(
    st.sampled_from(["a", "A", "", None]),
    st.sampled_from(["FAILED", "UNSTABLE", "PASSED", None]),
    st.lists(
        st.sampled_from([None, " ", "x 1", "X 2", "y", "z", "\uffee", "😀"]), max_size=4
    ),
)


@pytest.mark.parametrize("n", REPORTS)
def test_report_matches_hand_computed_results(spark, n):
    report = sort_report(failure_report(make_df(spark, ROWS, SCHEMA), n))
    assert [tuple(row) for row in report.collect()] == REPORTS[n]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(RANDOM_ROW, min_size=20), st.integers(0, 4), st.integers(1, 5))
def test_report_matches_reference_for_any_rows_top_n_and_partitioning(
    spark, rows, n, partitions
):
    rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    schema = "row_id bigint, test_suite string, execution_result string, messages array<string>"
    executions = make_df(spark, rows, schema).repartition(partitions)
    assert_same_rows(failure_report(executions, n), plain.report(rows, n))


@pytest.mark.parametrize(
    "rows", [[], ROWS[5:7], ROWS[9:11]], ids=["none", "passing", "silent"]
)
def test_empty_report_preserves_schema(spark, rows):
    report = failure_report(make_df(spark, rows, SCHEMA), 2)
    assert report.collect() == []
    assert ", ".join(" ".join(column) for column in report.dtypes) == report_schema(2)


def test_display_headers(spark):
    assert display_headers(failure_report(make_df(spark, ROWS, SCHEMA), 1)).columns == [
        "Test Suite Name",
        *(
            "Top 1 Error Message",
            "Top 1 Occurrences",
            "Top 1 Failed Count",
            "Top 1 Unstable Count",
        ),
        *("Other Error Occurrences", "Other Failed Tests", "Other Unstable Tests"),
    ]


def test_display_report_is_sorted_by_top_error_count_then_suite(spark, odd_dir):
    expected = sorted(
        sql_rows(odd_dir, "failure_report"), key=lambda row: (-row[2], row[0])
    )
    assert [tuple(row) for row in display_report(spark, odd_dir).collect()] == expected


def test_run_counts_include_rows_with_null_suite(spark):
    assert collect_sorted_rows(run_counts(make_df(spark, ROWS, SCHEMA))) == [
        (12, 10, 12)
    ]


def test_layout_handles_special_column_names_and_casts_types(spark, caplog):
    columns = ["Plan.Group", "signature", "Signature", "`exit` code", "row_id"]
    df = make_df(
        spark, [(7, "FAILED", "x", -9, 3)], "a int, b string, c string, d int, e int"
    )
    layout = Layout(
        "Plan.Group", "signature", " `exit` code , ,absent,Signature", order="row_id"
    )
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_rows(bind_layout(df.toDF(*columns), layout)) == [
            (3, "7", "FAILED", "-9", "x")
        ]
    assert "absent" in caplog.text


def test_rows_rank_by_position_without_order_column(spark):
    layout = Layout(
        "test_suite", "execution_result", "failure_message_1,failure_message_2," * 2
    )
    executions = bind_layout(make_df(spark, ROWS, SCHEMA).drop("row_id"), layout)
    assert_same_rows(failure_report(executions, 2), REPORTS[2])


@pytest.mark.parametrize(
    ("layout", "complaint"),
    [
        (
            Layout("TEST_SUITE", "execution_result", "failure_message_1"),
            "lacks.*TEST_SUITE",
        ),
        (Layout("test_suite", "status", "failure_message_1"), "lacks.*status"),
        (
            Layout("test_suite", "execution_result", "a, b"),
            "none of the message columns",
        ),
        (
            Layout("test_suite", "execution_result", " , "),
            "none of the message columns",
        ),
    ],
)
def test_missing_columns_raise_descriptive_error(spark, layout, complaint):
    with pytest.raises(InputError, match=complaint):
        bind_layout(make_df(spark, ROWS, SCHEMA), layout)
