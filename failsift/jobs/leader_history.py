"""SCD Type 2 history of each suite's top error, with ``valid_from`` and ``valid_to`` dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead

from failsift.analytics.trends import SUITE_WEEK, weekly_errors
from failsift.operators.counts import SUITE_KEYS, sum_columns, top_errors
from failsift.sources.stored_table import StoredTable
from failsift.sources.workspace import scratch_tables

_SCHEMA = """
    test_suite string, valid_from date, valid_to date, signature string, weeks bigint,
    events bigint"""
_WEEK_SCHEMA = "test_suite string, week_start date, signature string, events bigint"


def weekly_leaders(executions: DataFrame) -> DataFrame:
    """Return the most frequent error per suite and week."""
    return top_errors(weekly_errors(executions), 1, SUITE_WEEK).drop("error_rank")


class LeaderHistory:
    """Top-error history stored at ``path``. A suite's current period has a null ``valid_to``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _SCHEMA, ["test_suite", "valid_from"])
        self.weeks = StoredTable(spark, f"{path}/weeks", _WEEK_SCHEMA, SUITE_WEEK)

    def merge(self, batch_id: str, leaders: DataFrame) -> None:
        """Merge ``weekly_leaders`` rows, each computed from all data to date for its suite and week.

        A week may be resubmitted if it was incomplete or received late-arriving data. Only suites
        with changed weeks are rebuilt, and only changed periods are written. Weeks without events
        do not close a period.
        """
        with scratch_tables(self.table.spark) as materialize_temp:
            incoming = materialize_temp(leaders.select(*self.weeks.columns))
            existing = self.weeks.read_matching(incoming, SUITE_KEYS)
            changed = materialize_temp(
                incoming.join(existing, self.weeks.columns, "left_anti")
            )
            affected_suite_weeks = existing.join(changed, "test_suite", "left_semi")
            merged_weeks = affected_suite_weeks.join(
                changed, self.weeks.keys, "left_anti"
            ).unionByName(changed)
            old_periods = self.table.read_matching(changed, SUITE_KEYS)
            new_periods = materialize_temp(_build_validity_periods(merged_weeks))
            # Write the weeks table last, so retrying an interrupted merge detects the same changes.
            self.table.replace(
                batch_id,
                old_periods.subtract(new_periods),
                new_periods.subtract(old_periods),
            )
            self.weeks.apply(batch_id, changed)

    def read(self) -> DataFrame:
        """Return all periods, with the number of weeks with events and the top error's event count."""
        return self.table.read()


def _build_validity_periods(leaders: DataFrame) -> DataFrame:
    suite_window = Window.partitionBy("test_suite").orderBy("valid_from")
    is_new_leader = ~lag("signature").over(suite_window).eqNullSafe(col("signature"))
    valid_to = lead("valid_from").over(suite_window).alias("valid_to")
    return (
        leaders.withColumnRenamed("week_start", "valid_from")
        .withColumn("is_new_leader", is_new_leader)
        .withColumn("period", count_if("is_new_leader").over(suite_window))
        .groupBy("test_suite", "period", "signature")
        .agg(
            F.min("valid_from").alias("valid_from"),
            count("*").alias("weeks"),
            *sum_columns("events"),
        )
        .select("test_suite", "valid_from", valid_to, "signature", "weeks", "events")
    )
