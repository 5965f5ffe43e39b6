"""Queries that incrementally update and return a stored table. Reuse ``output`` to resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from failsift.jobs.corrections import CorrectedLog, StoredReport
from failsift.jobs.error_catalog import ErrorCatalog
from failsift.jobs.leader_history import LeaderHistory, weekly_leaders
from failsift.jobs.signature_store import SignatureStore
from failsift.operators.layout import bind_layout
from failsift.plans.reports import RIG_LAYOUT
from failsift.sources.tables import read_exports, read_log, read_table
from failsift.sources.workspace import materialize, new_folder, new_run_id


def incremental_signature_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new records, batched by arrival week, into the stored error counts per suite."""
    store = SignatureStore(spark, _table_path(spark, output, "signature_store"))
    store.catch_up(read_log(spark, data_dir))
    return store.read()


def corrections_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the log, and merge result corrections (updates, inserts and deletes) into it."""
    log = CorrectedLog(spark, _table_path(spark, output, "corrected_log"))
    log.load(read_log(spark, data_dir))
    log.merge(new_run_id(), read_table(spark, data_dir, "result_corrections"))
    return log.read()


def corrected_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the report, and refresh only the suites affected by corrections."""
    executions = read_log(spark, data_dir)
    report = StoredReport(spark, _table_path(spark, output, "stored_report"))
    report.load(executions)
    report.refresh(
        new_run_id(), executions, read_table(spark, data_dir, "result_corrections")
    )
    return report.read()


def top_error_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the history of each suite's top error, then merge in the latest week."""
    history = LeaderHistory(spark, _table_path(spark, output, "top_error_history"))
    top_errors = materialize(weekly_leaders(read_log(spark, data_dir)))
    (latest_week,) = top_errors.agg(F.max("week_start")).first()
    is_latest_week = col("week_start") == lit(latest_week)
    history.merge(new_run_id(), top_errors.filter(~is_latest_week))
    history.merge(new_run_id(), top_errors.filter(is_latest_week))
    return history.read()


def cross_source_error_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store events from the log, exports and rig results, and catalog where each error occurs."""
    catalog = ErrorCatalog(spark, _table_path(spark, output, "error_catalog"))
    rig_results = bind_layout(read_table(spark, data_dir, "rig_results"), RIG_LAYOUT)
    catalog.load(read_log(spark, data_dir), read_exports(spark, data_dir), rig_results)
    return catalog.read()


def _table_path(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{output or new_folder(spark, 'stores')}/{name}"
