"""Queries over the uploaded CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from failsift.jobs import exports
from failsift.operators.exports import RUN_COUNT_COLUMNS, validate_exports
from failsift.sources.csv_files import read_csv_exports
from failsift.sources.drop_folder import unpack_exports, upload_name
from failsift.sources.tables import read_exports
from failsift.sources.workspace import new_folder


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export and return its status and any rejection reason."""
    return validate_exports(read_exports(spark, data_dir))


def export_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all accepted exports into one executions table, parsing each with its own header."""
    return exports.store_records(read_exports(spark, data_dir), _folder(spark, output))


def export_run_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each accepted export's run counts, with the reason if its report is empty."""
    run_log = exports.store_run_log(
        read_exports(spark, data_dir), _folder(spark, output)
    )
    return run_log.filter("accepted").select(
        "file_name", *RUN_COUNT_COLUMNS, "report_rows", "empty_reason"
    )


def export_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed records that the parser drops or pads, so uploaders can fix them."""
    return exports.quarantine_bad_records(
        read_exports(spark, data_dir), _folder(spark, output)
    )


def export_file_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a top-five report for each accepted export."""
    return exports.publish_file_reports(
        read_exports(spark, data_dir), _folder(spark, output)
    )


def export_folder_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the drop folder from the uploads, and publish one report across all its files."""
    uploads = read_exports(spark, data_dir)
    drop_folder = new_folder(spark, "drop-folder")
    unpack_exports(uploads, drop_folder)
    exports_df = read_csv_exports(
        spark, drop_folder, settings=uploads, rename=upload_name
    )
    return exports.publish_folder_report(exports_df, _folder(spark, output)).report


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or new_folder(spark, "exports")
