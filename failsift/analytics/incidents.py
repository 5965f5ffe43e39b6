"""Group failures into incidents, each with one likely root cause.

Events with the same ``wording`` (the stem of their signature) are attributed to the first matching
cause:

``outage``
    The stem is far more frequent than usual for an hour or more, across several CI jobs.
``machine``
    The stem is overrepresented on one agent relative to its workload, across many builds.
``code_change``
    The stem persists from parent to child build in the same test. The suspect is the origin build.
``intermittent``
    None of the above: background noise from flaky errors.

Attribution uses short hash keys to avoid shuffling the full message text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    substring,
    when,
)

from failsift.analytics.audits import sha256_fingerprint
from failsift.analytics.builds import BUILD_KEYS, trace_origins
from failsift.functions.text import stem
from failsift.functions.times import hour_start
from failsift.operators.counts import (
    ERROR,
    TEST_KEYS,
    count_events,
    first_example,
    sum_columns,
)
from failsift.operators.events import error_events
from failsift.operators.joins import lookup_join, salted_join, sparse_left_join
from failsift.sources.workspace import materialize

INCIDENT_KEYS = ("cause_kind", "suspect", "wording")

_OCCURRENCE_KEYS = (*ERROR, "test_name", "build_id", "agent", "hour")
_KEY_BYTES = 16


@dataclass(frozen=True)
class AttributionThresholds:
    """Minimum thresholds for attributing errors to an outage hour or a faulty agent.

    Both require ``events`` events and ``excess`` times the count expected from the workload. The
    events must span ``ci_jobs`` CI jobs for an outage, or ``builds`` builds for an agent.
    """

    excess: float = 4.0
    events: int = 8
    ci_jobs: int = 2
    builds: int = 10


def incident_events(
    executions: DataFrame,
    builds: DataFrame,
    thresholds: AttributionThresholds = AttributionThresholds(),
) -> DataFrame:
    """Label each event with the ``cause_kind``, ``suspect`` and ``wording`` that identify its incident."""
    executions = _with_hour(executions)
    events = error_events(executions).select(
        "row_id", *_OCCURRENCE_KEYS, lit(1).alias("events")
    )
    return _attribute_causes(events, executions, builds, thresholds).select(
        "row_id", *ERROR, *INCIDENT_KEYS
    )


def root_cause_incidents(
    executions: DataFrame,
    builds: DataFrame,
    thresholds: AttributionThresholds = AttributionThresholds(),
) -> DataFrame:
    """Return one row per incident with its impact and an example. Each event belongs to exactly one."""
    executions = _with_hour(executions)
    occurrences = count_events(
        error_events(executions),
        _OCCURRENCE_KEYS,
        F.min("row_id").alias("row_id"),
        F.min("finished_at").alias("first_seen"),
        F.max("finished_at").alias("last_seen"),
        first_example().alias("example"),
    )
    return (
        _attribute_causes(occurrences, executions, builds, thresholds)
        .groupBy(*INCIDENT_KEYS)
        .agg(
            *sum_columns("events"),
            count_distinct("test_suite").alias("suites"),
            count_distinct("build_id").alias("builds"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example")["message_raw"].alias("example_message"),
        )
    )


def _with_hour(executions: DataFrame) -> DataFrame:
    return executions.withColumn("hour", hour_start(col("finished_at")))


def _hash_key(*columns: Column | str) -> Column:
    return substring(sha256_fingerprint(*columns), 1, _KEY_BYTES)


def _attribute_causes(
    occurrences: DataFrame,
    executions: DataFrame,
    builds: DataFrame,
    thresholds: AttributionThresholds,
) -> DataFrame:
    """Add the ``INCIDENT_KEYS`` columns to rows that each carry an ``events`` count.

    Each row has the ``row_id`` of one of its events, used as a salt to spread hot keys across tasks.
    """

    def join_causes(events: DataFrame, causes: DataFrame, *join_keys: str) -> DataFrame:
        return salted_join(events, causes, join_keys, "left")

    signature_stem = stem("signature").alias("wording")
    attributed = materialize(
        occurrences.withColumn("wording_key", _hash_key(signature_stem))
    )
    attributed = join_causes(
        attributed,
        _detect_outages(attributed, executions, builds, thresholds),
        "wording_key",
        "hour",
    )
    faulty_agents = _detect_faulty_agents(
        attributed.filter(col("outage").isNull()), executions, thresholds
    )
    attributed = join_causes(attributed, faulty_agents, "wording_key", "agent")
    attributed = attributed.withColumn(
        "test_error", _hash_key("wording_key", *TEST_KEYS)
    )
    unattributed = attributed.filter(col("outage").isNull() & col("machine").isNull())
    # Regressions have one row per test and build, so they quickly become too large to broadcast.
    attributed = sparse_left_join(
        attributed,
        _detect_code_regressions(unattributed, builds),
        ["test_error", "build_id"],
    )

    cause_columns = ("outage", "machine", "code_change")
    cause_kind = coalesce(
        *(when(col(c).isNotNull(), c) for c in cause_columns), lit("intermittent")
    )
    return attributed.withColumns(
        dict(zip(INCIDENT_KEYS, (cause_kind, coalesce(*cause_columns), signature_stem)))
    )


def _overrepresented_errors(
    events: DataFrame,
    executions: DataFrame,
    dimension: str,
    thresholds: AttributionThresholds,
) -> DataFrame:
    """Find signature stems that are overrepresented for a ``dimension`` value relative to its workload.

    Returns one row per stem, dimension value and build in which the stem occurred.
    """
    group_keys = ["wording_key", dimension]
    event_counts = events.groupBy(*group_keys).agg(*sum_columns("events"))
    totals = events.groupBy("wording_key").agg(F.sum("events").alias("total"))
    totals = totals.filter(col("total") >= thresholds.events)
    workload = executions.groupBy(dimension).agg(count("*").alias("workload"))
    expected = col("total") * (col("workload") / executions.agg(count("*")).scalar())
    frequent_errors = lookup_join(
        event_counts.filter(col("events") >= thresholds.events), totals, ["wording_key"]
    )
    anomalies = materialize(
        lookup_join(frequent_errors, workload, [dimension])
        .filter(col("events") >= expected * thresholds.excess)
        .select(*group_keys)
    )
    return (
        salted_join(events, anomalies, group_keys, "left_semi")
        .select(*group_keys, "build_id")
        .distinct()
    )


def _detect_outages(
    events: DataFrame,
    executions: DataFrame,
    builds: DataFrame,
    thresholds: AttributionThresholds,
) -> DataFrame:
    hour = col("hour")
    ci_jobs = builds.select("build_id", "ci_job").distinct()
    window_spec = Window.partitionBy("wording_key").orderBy(hour)
    is_consecutive = (lag(hour).over(window_spec) + expr("interval 1 hour")).eqNullSafe(
        hour
    )
    outage_start = F.max("start").over(window_spec).cast("string")
    return materialize(
        lookup_join(
            _overrepresented_errors(events, executions, "hour", thresholds),
            ci_jobs,
            BUILD_KEYS,
            "left",
        )
        .groupBy("wording_key", "hour")
        .agg(count_distinct("ci_job").alias("witnesses"))
        .filter(col("witnesses") >= thresholds.ci_jobs)
        .withColumn("start", when(~is_consecutive, hour))
        .select("wording_key", "hour", outage_start.alias("outage"))
    )


def _detect_faulty_agents(
    events: DataFrame, executions: DataFrame, thresholds: AttributionThresholds
) -> DataFrame:
    return materialize(
        _overrepresented_errors(events, executions, "agent", thresholds)
        .groupBy("wording_key", "agent")
        .agg(count("build_id").alias("witnesses"))
        .filter(col("witnesses") >= thresholds.builds)
        .select("wording_key", "agent", col("agent").alias("machine"))
    )


def _detect_code_regressions(events: DataFrame, builds: DataFrame) -> DataFrame:
    valid_events = events.dropna(subset=["build_id", *TEST_KEYS])
    build_errors = materialize(valid_events.select("build_id", "test_error").distinct())
    inherited_errors = trace_origins(build_errors, builds, ["test_error"])
    regressions = inherited_errors.select(
        "test_error",
        explode(array("build_id", "origin_build_id")).alias("build_id"),
        concat(lit("build "), col("origin_build_id")).alias("code_change"),
    )
    return materialize(regressions.distinct())
