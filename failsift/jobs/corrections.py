"""Apply corrections (updates, inserts and deletes) to the stored execution log and report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, floor, lit, row_number, struct

from failsift.operators.counts import DEFAULT_TOP_N, SUITE_KEYS
from failsift.operators.events import is_reportable
from failsift.operators.joins import salted_join
from failsift.operators.report import failure_report, report_schema
from failsift.sources.stored_table import StoredTable
from failsift.sources.workspace import materialize

LOG_COLUMNS = (
    "row_id",
    "test_suite",
    "execution_result",
    "failure_message_1",
    "failure_message_2",
)

_FIRST_BATCH = "initial"
_ROWS_PER_PART = 1_000_000


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per execution, breaking ties by highest ``correction_id``."""
    window = Window.partitionBy("row_id").orderBy(
        desc("corrected_at"), desc("correction_id")
    )
    ranked = corrections.withColumn("age", row_number().over(window))
    return ranked.filter(col("age") == 1).drop("age")


class CorrectedLog:
    """The execution log stored at ``path``, with corrections merged in.

    Withdrawn rows are soft-deleted, and every corrected row retains its correction timestamp, so
    a late-arriving older correction cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = """
            row_id bigint, test_suite string, execution_result string, failure_message_1 string,
            failure_message_2 string, correction_id bigint, corrected_at timestamp_ntz,
            withdrawn boolean"""
        partition_expr = floor(col("row_id") / _ROWS_PER_PART)
        self.table = StoredTable(spark, path, schema, ["row_id"], part=partition_expr)

    def load(self, executions: DataFrame) -> None:
        """Run the initial load of the uncorrected log. No-op if already loaded."""
        defaults = {"correction_id": None, "corrected_at": None, "withdrawn": False}
        rows = executions.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
        self.table.apply(_FIRST_BATCH, rows)

    def merge(self, batch_id: str, corrections: DataFrame) -> None:
        """Upsert corrections that are newer than the stored version, without rewriting the log."""
        version = struct("corrected_at", "correction_id")
        latest = latest_corrections(corrections)
        stored_versions = self.table.read_matching(corrections).select(
            "row_id", version.alias("stored")
        )
        is_newer = col("stored.correction_id").isNull() | (version > col("stored"))
        self.table.apply(
            batch_id, latest.join(stored_versions, "row_id", "left").filter(is_newer)
        )

    def read(self) -> DataFrame:
        """Return non-withdrawn executions, each with its last applied ``correction_id``, if any."""
        return (
            self.table.read()
            .filter(~col("withdrawn"))
            .select(*LOG_COLUMNS, "correction_id")
        )


class StoredReport:
    """A top-N report stored at ``path`` that supports incremental refresh by suite."""

    def __init__(self, spark: SparkSession, path: str, n: int = DEFAULT_TOP_N):
        self.n = n
        self.table = StoredTable(
            spark, path, f"{report_schema(n)}, refreshed boolean", SUITE_KEYS
        )

    def load(self, executions: DataFrame) -> None:
        """Store the initial report, built from the uncorrected log. No-op if already loaded."""
        report = failure_report(executions, self.n)
        self.table.apply(_FIRST_BATCH, report.withColumn("refreshed", lit(False)))

    def refresh(
        self, batch_id: str, executions: DataFrame, corrections: DataFrame
    ) -> None:
        """Recompute only the suites that corrected rows belong to before or after correction.

        ``executions`` is the uncorrected log and ``corrections`` is the full correction history.
        Previously refreshed suites are also recomputed, in case a row has since moved out of one.
        """
        latest = materialize(latest_corrections(corrections))
        upserts = latest.filter(~col("withdrawn")).select(*LOG_COLUMNS)
        log = executions.select(*LOG_COLUMNS)
        affected_suites = materialize(
            log.join(latest, "row_id", "left_semi")
            .select("test_suite")
            .union(upserts.select("test_suite"))
            .union(self.read().filter("refreshed").select("test_suite"))
            .dropna()
            .distinct()
        )
        suite_rows = salted_join(
            log.filter(is_reportable()), affected_suites, SUITE_KEYS, "left_semi"
        )
        corrected = suite_rows.join(latest, "row_id", "left_anti").unionByName(upserts)
        report_rows = affected_suites.join(
            failure_report(corrected, self.n), "test_suite", "left"
        )
        has_no_events = col("other_events").isNull()
        self.table.apply(
            batch_id, report_rows.withColumn("refreshed", lit(True)), has_no_events
        )

    def read(self) -> DataFrame:
        """Return the report; ``refreshed`` is true for rows written by a refresh."""
        return self.table.read()
