"""Daily and weekly error trends.

Rows are dated by event time (``finished_at``), even if they arrive late, and excluded if it is null.
Windows run over daily or weekly aggregates, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    lag,
    lead,
    lit,
    row_number,
    stack,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from failsift.functions.status import is_failing
from failsift.functions.times import week_start
from failsift.operators.counts import (
    COUNT_COLUMNS,
    DEFAULT_TOP_N,
    ERROR,
    count_events,
    aggregate_error_counts,
    top_errors_with_totals,
)
from failsift.operators.events import error_events
from failsift.operators.joins import lookup_join
from failsift.sources.workspace import materialize

SUITE_DAY = ("test_suite", "run_day")
SUITE_WEEK = ("test_suite", "week_start")

_FLAT_SLOPE = 1e-12


def with_run_dates(executions: DataFrame) -> DataFrame:
    """Add ``run_day`` and ``week_start``, dropping executions with no suite or finish time."""
    return executions.filter(
        col("test_suite").isNotNull() & col("finished_at").isNotNull()
    ).withColumns(
        {"run_day": to_date("finished_at"), "week_start": week_start("finished_at")}
    )


def daily_top_errors(executions: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each suite's top ``n`` errors per day, with a count of that day's other events."""
    daily_top = top_errors_with_totals(
        aggregate_error_counts(with_run_dates(executions), SUITE_DAY), n, SUITE_DAY
    )
    return daily_top.select(
        "run_day",
        "test_suite",
        "error_rank",
        "signature",
        *COUNT_COLUMNS,
        "other_events",
    )


def new_errors(executions: DataFrame, days: int = 7) -> DataFrame:
    """Return errors first seen in a suite in the log's last ``days`` days, with their first build.

    ``new_everywhere`` distinguishes globally new errors from those already known in another suite.
    """
    first_event = F.min(
        struct("finished_at", "row_id", "build_id", "message_raw")
    ).alias("first")
    errors = materialize(
        count_events(error_events(with_run_dates(executions)), ERROR, first_event)
    )
    last_day = executions.agg(to_date(F.max("finished_at"))).scalar()
    is_recent = datediff(last_day, to_date("first.finished_at")) < days
    known_signatures = (
        errors.filter(~is_recent)
        .select("signature", lit(True).alias("known"))
        .distinct()
    )
    return lookup_join(
        errors.filter(is_recent), known_signatures, ["signature"], "left"
    ).select(
        *ERROR,
        col("first.finished_at").alias("first_seen"),
        col("first.build_id").alias("first_build_id"),
        col("first.message_raw").alias("first_message"),
        "events",
        col("known").isNull().alias("new_everywhere"),
    )


def day_over_day_changes(executions: DataFrame) -> DataFrame:
    """Classify errors as new, gone, up, down or same relative to the suite's previous run day."""
    day_window = Window.partitionBy("test_suite").orderBy("run_day")
    calendar = _run_days(executions).withColumns(
        {
            "day_before": lag("run_day").over(day_window),
            "day_after": lead("run_day").over(day_window),
        }
    )
    # Emit each daily count twice: as that day's value and as the next run day's baseline.
    current = col("events")
    previous = col("previous_events")
    day = col("run_day")
    current_row = (day, col("day_before"), current, lit(0).cast("bigint"))
    baseline_row = (col("day_after"), day, lit(0).cast("bigint"), current)
    stacked = stack(lit(2), *current_row, *baseline_row)
    change_kind = (
        when(previous == 0, "new")
        .when(current == 0, "gone")
        .when(current > previous, "up")
        .when(current < previous, "down")
        .otherwise("same")
    )
    return (
        lookup_join(_daily_errors(executions), calendar, SUITE_DAY)
        .select(
            *ERROR,
            stacked.alias("run_day", "previous_day", "events", "previous_events"),
        )
        .dropna(subset=["run_day", "previous_day"])
        .groupBy(*SUITE_DAY, "signature", "previous_day")
        .agg(F.sum(current).alias("events"), F.sum(previous).alias("previous_events"))
        .withColumn("change_kind", change_kind)
    )


def returned_errors(executions: DataFrame, quiet_days: int = 14) -> DataFrame:
    """Find errors that recurred after a gap of more than ``quiet_days`` in which the suite ran."""
    day_number = row_number().over(Window.partitionBy("test_suite").orderBy("run_day"))
    calendar = _run_days(executions).withColumn("day_number", day_number.cast("bigint"))
    error_window = Window.partitionBy(*ERROR).orderBy("run_day")
    return (
        lookup_join(_daily_errors(executions), calendar, SUITE_DAY)
        .select(
            *ERROR,
            col("run_day").alias("return_day"),
            lag("run_day").over(error_window).alias("last_seen_day"),
            (col("day_number") - lag("day_number").over(error_window) - 1).alias(
                "quiet_run_days"
            ),
            "events",
        )
        .filter(datediff("return_day", "last_seen_day") > quiet_days)
        .filter(col("quiet_run_days") > 0)
    )


def error_spikes(
    executions: DataFrame, baseline_days: int = 14, factor: int = 3, min_events: int = 5
) -> DataFrame:
    """Find days when an error reaches ``factor`` times its trailing ``baseline_days`` daily mean.

    The log's first days have no full baseline and are never flagged.
    """
    first_day = executions.agg(to_date(F.min("finished_at"))).scalar()
    day_window = Window.partitionBy("signature").orderBy(unix_date("run_day"))
    baseline = coalesce(
        F.sum("events").over(day_window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    scaled_events = col("events") * baseline_days
    return (
        _daily_errors(executions)
        .groupBy("signature", "run_day")
        .agg(F.sum("events").alias("events"), count("*").alias("suites"))
        .withColumn("baseline_events", baseline)
        .filter(
            (col("events") >= min_events)
            & (scaled_events >= col("baseline_events") * factor)
        )
        .filter(datediff("run_day", first_day) >= baseline_days)
        .withColumn("spike_ratio", try_divide(scaled_events, "baseline_events"))
    )


def weekly_suite_trend(executions: DataFrame) -> DataFrame:
    """Compute each suite's weekly failure rate and distinct error count.

    Also includes the previous week's rate and a rolling four-week rate.
    """
    execution_counts = (
        with_run_dates(executions)
        .groupBy(*SUITE_WEEK)
        .agg(count("*").alias("executions"), count_if(is_failing()).alias("failing"))
    )
    signature_counts = (
        weekly_errors(executions)
        .groupBy(*SUITE_WEEK)
        .agg(count("*").alias("signatures"))
    )
    week_window = Window.partitionBy("test_suite").orderBy(_week_number())

    def rolling_rate(start_offset: int, end_offset: int) -> Column:
        frame = week_window.rangeBetween(start_offset, end_offset)
        return F.sum("failing").over(frame) / F.sum("executions").over(frame)

    return (
        execution_counts.join(signature_counts, list(SUITE_WEEK), "left")
        .fillna(0, ["signatures"])
        .withColumns(
            {
                "failure_rate": col("failing") / col("executions"),
                "previous_rate": rolling_rate(-1, -1),
                "four_week_rate": rolling_rate(-3, 0),
            }
        )
    )


def error_trend_slopes(executions: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Compute the least-squares slope of each error's weekly rate (events per suite execution).

    Weeks in which the suite ran without the error have a rate of 0, and weeks in which it did not
    run are excluded. The slope is a weighted sum of rates whose weights depend only on the suite's
    calendar, so there is no need to zero-fill weeks without the error.
    """
    suite_window = Window.partitionBy("test_suite")
    calendar = (
        with_run_dates(executions)
        .groupBy(*SUITE_WEEK)
        .agg(count("*").alias("executions"))
        .withColumn("weeks", count("*").over(suite_window))
        # Deviation from the mean week, scaled by the number of weeks to keep it an integer.
        .withColumn(
            "offset",
            col("weeks") * _week_number() - F.sum(_week_number()).over(suite_window),
        )
        .withColumn(
            "spread", F.sum(col("offset") ** 2).over(suite_window) / col("weeks")
        )
    )
    rate = col("events") / col("executions")
    slope = try_divide(F.sum(col("offset") * rate), F.max("spread"))
    return (
        lookup_join(weekly_errors(executions), calendar, SUITE_WEEK)
        .groupBy(*ERROR)
        .agg(
            F.max("weeks").alias("weeks"),
            count("*").alias("weeks_seen"),
            F.sum("events").alias("events"),
            when(F.abs(slope) > _FLAT_SLOPE, slope).otherwise(0.0).alias("slope"),
        )
        .filter(col("weeks_seen") >= min_weeks)
    )


def weekly_errors(executions: DataFrame) -> DataFrame:
    """Count events per suite, week and signature."""
    return count_events(
        error_events(with_run_dates(executions)), [*SUITE_WEEK, "signature"]
    )


def _daily_errors(executions: DataFrame) -> DataFrame:
    return count_events(
        error_events(with_run_dates(executions)), [*SUITE_DAY, "signature"]
    )


def _run_days(executions: DataFrame) -> DataFrame:
    return with_run_dates(executions).select(*SUITE_DAY).distinct()


def _week_number() -> Column:
    return floor(unix_date("week_start") / 7)
