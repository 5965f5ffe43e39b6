"""Separate a build's new failures from tracked, inherited and flaky ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    explode,
    inline,
    lit,
    make_dt_interval,
    size,
    struct,
    when,
)

from failsift.analytics.builds import BUILD_KEYS
from failsift.analytics.issues import covering_issues
from failsift.analytics.verdicts import (
    TEST_IN_BUILD_KEYS,
    VERDICT_ORDER,
    final_failures,
    verdicts,
)
from failsift.functions.status import is_failing
from failsift.operators.counts import TEST_KEYS
from failsift.operators.events import distinct_signatures, with_signatures
from failsift.operators.joins import lookup_join
from failsift.operators.running import last_non_null, total, with_running_aggregates
from failsift.sources.workspace import materialize


def build_failure_triage(
    executions: DataFrame, builds: DataFrame, issues: DataFrame, flaky_days: int = 14
) -> DataFrame:
    """Label each test whose last attempt in a build failed with the first matching ``triage``.

    - ``tracked``: an issue open at the time covers an error. The lowest ``issue_id`` is reported.
    - ``inherited``: it also failed in the parent build, with a shared error or no errors in either.
    - ``flaky``: it both passed and failed in another build within the preceding ``flaky_days``.
    - ``new``: none of the above, so the build itself is the likely cause.
    """
    final_attempts = executions.filter(is_failing()).join(
        final_failures(executions), "row_id", "left_semi"
    )
    failures = materialize(
        with_signatures(final_attempts).select(
            *TEST_IN_BUILD_KEYS,
            "row_id",
            "finished_at",
            distinct_signatures().alias("errors")
        )
    )
    events = failures.withColumn("signature", explode("errors"))
    issues_by_failure = covering_issues(events, issues).groupBy("row_id")
    tracked_failures = issues_by_failure.agg(F.min("issue_id").alias("issue_id"))
    triage = (
        when(col("issue_id").isNotNull(), "tracked")
        .when(col("is_inherited"), "inherited")
        .when(col("is_flaky"), "flaky")
        .otherwise("new")
    )
    return (
        failures.join(tracked_failures, "row_id", "left")
        .join(_flag_inherited_failures(failures, builds), "row_id", "left")
        .join(_flag_flaky_failures(failures, executions, flaky_days), "row_id", "left")
        .select(*TEST_IN_BUILD_KEYS, "row_id", triage.alias("triage"), "issue_id")
    )


def _flag_inherited_failures(failures: DataFrame, builds: DataFrame) -> DataFrame:
    child_failures = lookup_join(
        failures, builds.select("build_id", "parent_build_id").distinct(), BUILD_KEYS
    )
    join_keys = ["parent_build_id", *TEST_KEYS]
    parent_failures = failures.select(*TEST_IN_BUILD_KEYS, "errors").toDF(
        *join_keys, "parent_errors"
    )
    has_no_errors = size("errors") + size("parent_errors") == 0
    is_inherited = arrays_overlap("errors", "parent_errors") | has_no_errors
    return lookup_join(child_failures, parent_failures, join_keys).select(
        "row_id", is_inherited.alias("is_inherited")
    )


def _flag_flaky_failures(
    failures: DataFrame, executions: DataFrame, lookback_days: int
) -> DataFrame:
    """Flag failures of tests that were recently flaky in another build, without a self-join.

    A verdict and the latest opposite verdict in its build define a flaky interval, which starts
    when both have finished and ends when the older one leaves the lookback window. A running sum
    over the interval endpoints (sweep line) counts the intervals active when a failure finishes,
    both across all builds and within its own build.
    """
    is_failure = col("is_failing")
    finished_at = col("finished_at")
    history = with_running_aggregates(
        verdicts(executions)
        .select(*TEST_IN_BUILD_KEYS, *VERDICT_ORDER, "is_failing")
        .dropna(),
        TEST_IN_BUILD_KEYS,
        VERDICT_ORDER,
        last_pass=last_non_null(when(~is_failure, finished_at)),
        last_failure=last_non_null(when(is_failure, finished_at)),
    )
    last_opposite_at = when(is_failure, col("last_pass")).otherwise(col("last_failure"))

    def make_event(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("at"), lit(delta).alias("change"))

    def explode_events(df: DataFrame, *events: Column) -> DataFrame:
        return df.select(*TEST_IN_BUILD_KEYS, "row_id", inline(array(*events)))

    expires_at = last_opposite_at + make_dt_interval(lit(lookback_days))
    interval_events = explode_events(
        history.filter(expires_at > finished_at),
        make_event(finished_at, 1),
        make_event(expires_at, -1),
    )
    failure_events = explode_events(
        failures.filter(finished_at.isNotNull()), make_event(finished_at, 0)
    )
    timeline = materialize(
        interval_events.unionByName(failure_events).withColumn(
            "weight", F.abs("change")
        )
    )

    # Sort failures before endpoints with the same timestamp, as these only affect later failures.
    sort_keys = ["at", "weight", "row_id", "change"]
    active_count = total(col("change"))
    timeline = materialize(
        with_running_aggregates(timeline, TEST_KEYS, sort_keys, anywhere=active_count)
    )
    timeline = with_running_aggregates(
        timeline, TEST_IN_BUILD_KEYS, sort_keys, in_own_build=active_count
    )
    is_flaky = col("anywhere") > col("in_own_build")
    return timeline.filter(col("change") == 0).select(
        "row_id", is_flaky.alias("is_flaky")
    )
