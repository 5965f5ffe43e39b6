"""Error analysis by build, branch and platform.

Events are aggregated per build before being joined to the ``builds`` table, and duplicate build
records are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from failsift.operators.counts import ERROR, count_events, sum_columns
from failsift.operators.events import error_events
from failsift.operators.graph import resolve_chain_roots
from failsift.operators.joins import lookup_join
from failsift.sources.workspace import materialize

BUILD_KEYS = ("build_id",)
SUITE_RUN_KEYS = ("build_id", "test_suite")


def build_error_diff(executions: DataFrame, builds: DataFrame) -> DataFrame:
    """Count the errors each build introduced, resolved and inherited relative to its parent.

    Only suites that ran in both builds are compared. Resolved errors are computed by subtraction,
    which avoids fanning out a parent's errors to each of its children.
    """
    child_builds = _distinct_builds(builds, "parent_build_id")
    suite_runs = executions.select(*SUITE_RUN_KEYS).dropna()
    # Each suite run has one row per error, plus a null-signature sentinel row recording that it ran.
    run_errors = materialize(
        error_events(executions)
        .select(*SUITE_RUN_KEYS, "signature")
        .unionByName(suite_runs, allowMissingColumns=True)
        .distinct()
    )
    counts = run_errors.groupBy(*SUITE_RUN_KEYS).agg(count("signature").alias("errors"))
    parent_counts = counts.toDF("parent_build_id", "test_suite", "parent_errors")
    comparison = (
        lookup_join(
            lookup_join(counts, child_builds, BUILD_KEYS),
            parent_counts,
            ["parent_build_id", "test_suite"],
        )
        .groupBy("build_id")
        .agg(
            count("*").alias("compared_suites"), *sum_columns("errors", "parent_errors")
        )
    )
    persisting_count = count("*").alias("persisting")
    inherited_counts = (
        _inherited_errors(run_errors, child_builds, ERROR)
        .groupBy("build_id")
        .agg(persisting_count)
    )
    return (
        child_builds.join(comparison, "build_id", "left")
        .join(inherited_counts, "build_id", "left")
        .fillna(0)
        .select(
            *child_builds.columns,
            "compared_suites",
            (col("errors") - col("persisting")).alias("introduced"),
            (col("parent_errors") - col("persisting")).alias("resolved"),
            "persisting",
        )
    )


def culprit_builds(executions: DataFrame, builds: DataFrame) -> DataFrame:
    """Trace each error in each build through the build's ancestors to the one that introduced it."""
    errors = materialize(_build_errors(executions).drop("events"))
    return errors.join(
        trace_origins(errors, builds, ERROR), errors.columns, "left"
    ).select(
        *errors.columns,
        coalesce("origin_build_id", "build_id").alias("origin_build_id"),
        coalesce("distance", lit(0)).alias("distance"),
    )


def trace_origins(
    errors: DataFrame, builds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``origin_build_id`` and ``distance`` of each error inherited from a parent build.

    ``errors`` must have one row per build and ``keys``. Traversal stops at a parent that does not
    have the error or is not older than its child.
    """
    child_builds = _distinct_builds(builds, "parent_build_id").filter(
        "parent_build_id < build_id"
    )
    edges = _inherited_errors(errors, child_builds, keys).withColumnsRenamed(
        {"build_id": "node", "parent_build_id": "target"}
    )
    origins = resolve_chain_roots(edges, keys)
    return origins.withColumnsRenamed({"node": "build_id", "target": "origin_build_id"})


def branch_only_errors(
    executions: DataFrame, builds: DataFrame, main_branch: str = "main"
) -> DataFrame:
    """Return errors seen on a topic branch but never on ``main_branch`` of the same CI job."""
    branch_errors = materialize(
        lookup_join(
            _build_errors(executions),
            _distinct_builds(builds, "ci_job", "branch"),
            BUILD_KEYS,
        )
        .groupBy("ci_job", "branch", *ERROR)
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("builds"),
            F.min("build_id").alias("first_build_id"),
        )
    )
    is_main = col("branch") == main_branch
    topic_errors = branch_errors.filter(~is_main)
    main_errors = branch_errors.filter(is_main)
    return lookup_join(topic_errors, main_errors, ["ci_job", *ERROR], "left_anti")


def platform_specific_errors(
    executions: DataFrame, builds: DataFrame, min_lift: int = 2, min_events: int = 3
) -> DataFrame:
    """Return errors whose per-execution rate on a platform is at least ``min_lift`` times the overall rate."""
    platforms = _distinct_builds(builds, "platform")
    build_totals = (
        executions.filter(col("test_suite").isNotNull()).groupBy("build_id").count()
    )
    platform_totals = materialize(
        lookup_join(build_totals, platforms, BUILD_KEYS)
        .groupBy("platform")
        .agg(F.sum("count").alias("platform_executions"))
    )
    events = count_events(error_events(executions), ["build_id", "signature"])
    event_counts = materialize(
        lookup_join(events, platforms, BUILD_KEYS)
        .groupBy("signature", "platform")
        .agg(*sum_columns("events"))
    )
    signature_totals = event_counts.groupBy("signature").agg(
        F.sum("events").alias("all_events")
    )
    frequent_errors = lookup_join(
        event_counts.filter(col("events") >= min_events),
        signature_totals,
        ["signature"],
    )

    # The product of two row counts can overflow a bigint.
    total_executions = platform_totals.agg(F.sum("platform_executions")).scalar()
    observed = col("events").cast("decimal(18,0)") * total_executions
    expected = col("all_events").cast("decimal(18,0)") * col("platform_executions")
    return (
        lookup_join(frequent_errors, platform_totals, ["platform"])
        .filter(observed >= expected * min_lift)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
    )


def _distinct_builds(builds: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated builds with no nulls in ``columns``."""
    return builds.select("build_id", *columns).dropna().distinct()


def _build_errors(executions: DataFrame) -> DataFrame:
    events = error_events(executions.filter(col("build_id").isNotNull()))
    return count_events(events, ["build_id", *ERROR])


def _inherited_errors(
    errors: DataFrame, child_builds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each build's errors that also occur in its parent build."""
    parent_errors = errors.withColumnRenamed("build_id", "parent_build_id")
    child_errors = lookup_join(errors, child_builds, BUILD_KEYS)
    return lookup_join(
        child_errors, parent_errors, ["parent_build_id", *keys], "left_semi"
    )
