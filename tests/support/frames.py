"""Helpers for building small DataFrames and comparing results."""

import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from failsift.plans import sql
from failsift.sources.tables import SCHEMAS

MONDAY = datetime(2025, 3, 3)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset):
    """Return the timestamp at the given offset from ``MONDAY``."""
    return MONDAY + timedelta(**offset)


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = [field.strip().rsplit(" ", 1) for field in schema.split(",")]
    names = [name for name, _ in fields]
    rows = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def execution(message=None, **columns):
    """Build an execution log row with defaults: FAILED if it has a message, otherwise PASSED."""
    row = {
        "build_id": 1,
        "test_suite": "api",
        "test_name": "login",
        "attempt": 1,
        "agent": "agent-1",
        "execution_result": "FAILED" if message else "PASSED",
        "failure_message_1": message,
        "finished_at": MONDAY,
    } | columns
    return {"received_at": row["finished_at"] or MONDAY} | row


def make_log_df(spark, executions):
    rows = [{"row_id": row_id} | row for row_id, row in enumerate(executions)]
    return make_df(spark, rows, SCHEMAS["test_executions"])


def collect_sorted_rows(df, *columns):
    """Collect the rows of ``df`` as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(map(tuple, selected_df.collect()))


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, name):
    """Run the named SQL statement in DuckDB and return its rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(sql.render_sql(name))
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def sql_rows(data_dir, name, *columns):
    """Run the named SQL statement in DuckDB and return its rows as tuples."""
    return [
        tuple(row[column] for column in columns or row)
        for row in run_sql(data_dir, name)
    ]


def assert_same_rows(df, expected):
    """Assert that ``df`` has the expected rows, ignoring order and floating-point rounding."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        normalized = (
            e if _is_close(a, e) else a
            for a, e in zip(actual_row, expected_row, strict=True)
        )
        assert tuple(normalized) == expected_row
    assert len(actual) == len(expected)


def physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(a, b):
    both_floats = isinstance(a, float) and isinstance(b, float)
    return both_floats and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)


def _sort_rows(rows):
    def sort_key(value):
        return value is not None, repr(value) if isinstance(value, list) else value

    return sorted(
        rows,
        key=lambda row: [sort_key(None if isinstance(v, float) else v) for v in row],
    )
