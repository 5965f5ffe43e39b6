"""Streaming jobs that process the first occurrence of each key and drop all later duplicates.

They deduplicate against the table they already append to, which avoids an unbounded state store.
Duplicates within a batch are reduced map-side, so a heavily duplicated row does not cause the
task skew it would with a streaming ``dropDuplicates``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    row_number,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from failsift.analytics.audits import DELIVERY_COLUMNS, sha256_fingerprint
from failsift.functions.status import FAILED, UNSTABLE, has_status
from failsift.functions.times import epoch_seconds
from failsift.operators.counts import (
    COUNT_COLUMNS,
    ERROR,
    SUITE_KEYS,
    count_events,
    count_by_status,
    sum_columns,
)
from failsift.operators.events import error_events
from failsift.operators.exports import SETTING_COLUMNS, scan_exports, validate_exports
from failsift.sources.stored_table import StoredTable, hash_part
from failsift.sources.tables import SCHEMAS
from failsift.sources.workspace import scratch_tables
from failsift.streaming.job import StreamJob, foreach_batch, write_to_table

ARRIVAL_ORDER = ("received_at", "row_id")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")


def filter_unseen(
    df: DataFrame, seen: StoredTable, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order_by`` for each ``fingerprint`` not already in ``seen``."""
    deduplicated = first_per_key(df, ["fingerprint"], order_by)
    return deduplicated.join(seen.read_near(df), "fingerprint", "left_anti")


class NewErrorAlerts(StreamJob):
    """Emit exactly one alert per suite and signature, for the first event received."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = """
            test_suite string, signature string, row_id bigint, build_id bigint,
            received_at timestamp_ntz, execution_result string, message_raw string"""
        self.alerts = self.table("alerts", schema, part=hash_part(*ERROR))

    def sinks(self, results: DataFrame) -> Mapping[str, DataStreamWriter]:
        events = error_events(results).select(*self.alerts.columns)
        return {"alerts": foreach_batch(events, self._raise_alerts)}

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _raise_alerts(self, events: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as materialize:
            first_events = materialize(first_per_key(events, ERROR, ARRIVAL_ORDER))
            existing = self.alerts.read_near(first_events)
            self.alerts.apply(
                batch_id, first_events.join(existing, list(ERROR), "left_anti")
            )


class DistinctTotals(StreamJob):
    """Deduplicate redelivered results into ``cleaned`` and maintain per-suite totals by status."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        totals_schema = """
            test_suite string, executions bigint, failed_tests_total bigint,
            unstable_tests_total bigint"""
        cleaned_schema = f"{SCHEMAS['test_executions']}, fingerprint binary"
        # Duplicates have the same finish time, so a batch only needs to scan the hours it contains.
        hour_bucket = zeroifnull(floor(epoch_seconds(col("finished_at")) / 3600))
        self.cleaned = self.table("cleaned", cleaned_schema, part=hour_bucket)
        self.totals = self.table("totals", totals_schema, SUITE_KEYS)

    def sinks(self, results: DataFrame) -> Mapping[str, DataStreamWriter]:
        row_hash = sha256_fingerprint(*results.drop(*DELIVERY_COLUMNS).columns)
        return {
            "totals": foreach_batch(
                results.withColumn("fingerprint", row_hash), self._update
            )
        }

    def read(self) -> DataFrame:
        return self.totals.read()

    def _update(self, results: DataFrame, batch_id: int) -> None:
        self.cleaned.apply(
            batch_id, filter_unseen(results, self.cleaned, ARRIVAL_ORDER)
        )
        deltas = (
            self.cleaned.read_batch(batch_id)
            .filter(col("test_suite").isNotNull())
            .groupBy("test_suite")
            .agg(
                count("*").alias("executions"),
                count_if(has_status(FAILED)).alias("failed_tests_total"),
                count_if(has_status(UNSTABLE)).alias("unstable_tests_total"),
            )
        )
        self.totals.combine(
            batch_id, deltas, *sum_columns(*deltas.drop("test_suite").columns)
        )


class ExportIngest(StreamJob):
    """Count errors per suite over a stream of CSV exports, ingesting each distinct upload once.

    Files with the same content and settings are duplicates, regardless of name. Rejected files
    are written to ``quarantine`` with their rejection reasons.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        reasons_schema = (
            "outcome string, missing_required string, missing_messages string"
        )
        counts_schema = """
            test_suite string, signature string, events bigint, failed_tests bigint,
            unstable_tests bigint, uploads bigint"""
        uploads_schema = f"{SCHEMAS['export_files']}, fingerprint binary"
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['export_files']}, {reasons_schema}"
        )
        self.uploads = self.table(
            "uploads", uploads_schema, part=hash_part("fingerprint")
        )
        self.counts = self.table("counts", counts_schema, ERROR)

    def sinks(self, exports: DataFrame) -> Mapping[str, DataStreamWriter]:
        validated = validate_exports(
            exports, "uploaded_at", *SETTING_COLUMNS, "content"
        )
        hashed = exports.withColumn(
            "fingerprint", sha256_fingerprint("content", *SETTING_COLUMNS)
        )
        return {
            "quarantine": write_to_table(
                validated.filter(~col("accepted")), self.quarantine
            ),
            "counts": foreach_batch(hashed, self._update),
        }

    def read(self) -> DataFrame:
        return self.counts.read()

    def _update(self, exports: DataFrame, batch_id: int) -> None:
        self.uploads.apply(
            batch_id, filter_unseen(exports, self.uploads, ("uploaded_at", "file_name"))
        )
        events = error_events(scan_exports(self.uploads.read_batch(batch_id)))
        upload_count = count_distinct("file_name").alias("uploads")
        with scratch_tables(self.spark) as materialize:
            deltas = materialize(
                count_events(events, ERROR, *count_by_status(), upload_count)
            )
            self.counts.combine(
                batch_id, deltas, *sum_columns(*COUNT_COLUMNS, "uploads")
            )
