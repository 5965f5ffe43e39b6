"""Change point detection for each suite's daily failure rate."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    col,
    collect_list,
    count_if,
    element_at,
    explode_outer,
    get,
    greatest,
    lag,
    lit,
    log,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from failsift.analytics.trends import SUITE_DAY, with_run_dates
from failsift.functions.status import is_failing, is_verdict
from failsift.operators.partitions import shuffle_partitions


def failure_rate_shifts(
    executions: DataFrame, min_days: int = 7, penalty: float = 3
) -> DataFrame:
    """Segment each suite's run days into constant-rate periods of at least ``min_days``.

    The change points minimise the binomial deviance plus a per-period cost of ``penalty`` times
    the log of the suite's verdict count. The solution is exact (optimal partitioning; Jackson et
    al., 2005). A suite with too few days for two periods gets a single period. The search runs on
    daily counts, so its cost depends on the number of days rather than the size of the suite.
    """
    cumulative_window = Window.partitionBy("test_suite").orderBy("run_day")
    suites = (
        with_run_dates(executions.filter(is_verdict()))
        .groupBy(*SUITE_DAY)
        .agg(F.count("*").alias("executions"), count_if(is_failing()).alias("failing"))
        # These partitions are small but CPU-intensive, so prevent AQE from coalescing them.
        .repartition(shuffle_partitions(executions), "test_suite")
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("executions", "failing")
            }
        )
        .groupBy("test_suite")
        .agg(collect_list(struct("run_day", "executions", "failing")).alias("days"))
        .withColumn("days", sort_array("days"))
    )

    def period_cost(start: Column, end: Column) -> Column:
        verdicts = _count_between("executions", start, end)
        failing = _count_between("failing", start, end)
        log_likelihood = _log_likelihood(failing, verdicts) + _log_likelihood(
            verdicts - failing, verdicts
        )
        return penalty * log(element_at("days", -1)["executions"]) - 2 * log_likelihood

    start = get("best", "end")["start"]
    end = col("end")
    period_window = Window.partitionBy("test_suite").orderBy("first_day")
    return (
        suites.withColumn("best", _best_periods(period_cost, min_days))
        .withColumn("end", explode_outer(_period_ends()))
        .select(
            "test_suite",
            get("days", start)["run_day"].alias("first_day"),
            get("days", end - 1)["run_day"].alias("last_day"),
            _count_between("executions", start, end).alias("executions"),
            _count_between("failing", start, end).alias("failing"),
        )
        .withColumn("failure_rate", col("failing") / col("executions"))
        .withColumn("previous_rate", lag("failure_rate").over(period_window))
    )


def _best_periods(cost_fn: Callable[[Column, Column], Column], min_days: int) -> Column:
    """Return the minimum ``cost`` and the last period's ``start`` for each prefix of ``days``."""

    def append_optimum(acc: Column, end: Column) -> Column:
        def score_candidate(start: Column) -> Column:
            total_cost = get(acc, start)["cost"] + cost_fn(start, end)
            return struct(total_cost.alias("cost"), start.alias("start"))

        candidate_starts = sequence(lit(0), greatest(end - min_days, lit(0)))
        valid_starts = F.filter(
            candidate_starts, lambda start: (start == 0) | (start >= min_days)
        )
        return array_append(acc, array_min(transform(valid_starts, score_candidate)))

    base_case = array(struct(lit(0.0).alias("cost"), lit(0).alias("start")))
    return aggregate(sequence(lit(1), size("days")), base_case, append_optimum)


def _period_ends() -> Column:
    """Backtrack through ``best`` from the last day to find each period's exclusive end index."""

    def backtrack(ends: Column, day: Column) -> Column:
        is_boundary = get("best", element_at(ends, -1))["start"] == day
        return when(is_boundary, array_append(ends, day)).otherwise(ends)

    return aggregate(sequence(size("days"), lit(1)), array(size("days")), backtrack)


def _count_between(field_name: str, start: Column, end: Column) -> Column:
    """Return a count over the day range ``[start, end)`` using the cumulative sums."""
    return get("days", end - 1)[field_name] - zeroifnull(
        get("days", start - 1)[field_name]
    )


def _log_likelihood(count: Column, total: Column) -> Column:
    return when(count > 0, count * log(count / total)).otherwise(0.0)
