"""Input tables, each stored as a ``<name>.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "test_executions": """
        row_id bigint, build_id bigint, test_suite string, test_name string, attempt int,
        agent string, execution_result string, failure_message_1 string, failure_message_2 string,
        duration_ms bigint, finished_at timestamp_ntz, received_at timestamp_ntz""",
    "export_files": """
        file_name string, uploaded_at timestamp_ntz, suite_column string, status_column string,
        message_columns string, content string""",
    "rig_results": """
        result_id bigint, rig_name string, test_group string, verdict string, setup_error string,
        step_error string, teardown_error string, exit_code int""",
    "builds": """
        build_id bigint, parent_build_id bigint, ci_job string, branch string, platform string,
        started_at timestamp_ntz""",
    "result_corrections": """
        correction_id bigint, row_id bigint, corrected_at timestamp_ntz, withdrawn boolean,
        test_suite string, execution_result string, failure_message_1 string,
        failure_message_2 string""",
    "triage_labels": "label_id bigint, row_id bigint, cause string, labelled_at timestamp_ntz",
    "known_issues": """
        issue_id bigint, test_suite string, sample_message string, opened_at timestamp_ntz,
        closed_at timestamp_ntz""",
    "suite_owners": "test_suite string, team string, division string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the central log, which has one row per reported test execution."""
    return read_table(spark, data_dir, "test_executions")


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV exports, one row per file."""
    return read_table(spark, data_dir, "export_files")
