"""Publish daily top errors as a table partitioned by day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from failsift.analytics.trends import daily_top_errors
from failsift.operators.counts import DEFAULT_TOP_N
from failsift.operators.partitions import shuffle_partitions
from failsift.sources.files import HadoopFiles
from failsift.sources.workspace import materialize


def publish_daily_top_errors(
    executions: DataFrame, output: str, day: date | None = None, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Write ``<output>/daily_top_errors`` and return the full table.

    Only the partitions for the days in ``executions``, or just for ``day`` if given, are
    overwritten. Any of those partitions that no longer has errors is cleared.
    """
    spark = executions.sparkSession
    table_path = f"{output}/daily_top_errors"
    if day is None:
        daily_errors = daily_top_errors(executions, n)
        if partition_paths := HadoopFiles(spark).glob(f"{table_path}/run_day=*"):
            daily_errors = materialize(daily_errors)
            for stale_day in _days_without_errors(
                executions, daily_errors, partition_paths
            ):
                _overwrite_day_partition(daily_errors.limit(0), table_path, stale_day)
        repartitioned = daily_errors.repartitionByRange(
            shuffle_partitions(daily_errors), "run_day", "test_suite"
        )
        writer = repartitioned.write.partitionBy("run_day").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(table_path, mode="overwrite")
    else:
        start, end = (
            lit(d).cast("timestamp_ntz") for d in (day, day + timedelta(days=1))
        )
        finished_at = col("finished_at")
        daily_errors = daily_top_errors(
            executions.filter((finished_at >= start) & (finished_at < end)), n
        )
        _overwrite_day_partition(daily_errors, table_path, str(day))
    return (
        spark.read.schema(daily_errors.schema)
        .parquet(table_path)
        .select(*daily_errors.columns)
    )


def _overwrite_day_partition(df: DataFrame, table_path: str, day: str) -> None:
    """Write directly to the partition path, since dynamic overwrite skips empty partitions."""
    df.drop("run_day").write.parquet(f"{table_path}/run_day={day}", mode="overwrite")


def _days_without_errors(
    executions: DataFrame, daily_errors: DataFrame, partition_paths: list[str]
) -> list[str]:
    run_days = executions.select(to_date("finished_at").alias("run_day"))
    error_free_days = run_days.subtract(daily_errors.select("run_day")).select(
        col("run_day").cast("string")
    )
    published_days = {path.rpartition("=")[2] for path in partition_paths}
    return [day for (day,) in error_free_days.collect() if day in published_days]
