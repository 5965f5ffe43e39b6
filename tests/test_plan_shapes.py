"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from failsift import failure_report, with_signatures
from failsift.functions.signatures import IP_ADDRESS
from failsift.operators.partitions import repartition_small_input
from failsift.plans import (
    audits,
    builds,
    errors,
    exports,
    suites,
    trends,
    verdicts,
    wording,
)
from failsift.plans.catalog import all_queries
from failsift.sources.tables import read_log
from failsift.sources.workspace import materialize
from tests.support.frames import physical_plan, collect_sorted_rows

MODULES = {
    m.__name__
    for m in (audits, builds, errors, exports, suites, trends, verdicts, wording)
}
BATCH_QUERIES = [
    name for name, query in all_queries().items() if query.__module__ in MODULES
]
IP_MASKING = f"{IP_ADDRESS}, <ip>"
ISSUE_MASKING_QUERIES = {
    "build_failure_triage",
    "known_issue_impact",
    "known_issue_suggestions",
    "untracked_top_errors",
}


def test_report_plan_has_one_pruned_scan_and_two_shuffles(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(failure_report(read_log(spark, small_dir)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )
    assert "In(execution_result, [FAILED,UNSTABLE])" in plan
    assert "agent" not in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_queries_mask_once_without_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(all_queries()[name](spark, small_dir)))
    plan_text = "\n".join(plans)
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan_text
    )
    assert plan_text.count(IP_MASKING) <= 1 + (name in ISSUE_MASKING_QUERIES)


def test_materialized_signatures_are_not_recomputed(spark, odd_dir):
    log_df = read_log(spark, odd_dir)
    report = failure_report(materialize(with_signatures(log_df)))
    assert IP_MASKING in physical_plan(failure_report(log_df))
    assert IP_MASKING not in physical_plan(report)
    assert collect_sorted_rows(report) == collect_sorted_rows(failure_report(log_df))


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in physical_plan(repartition_small_input(spark.range(100_000)))
    assert "Exchange" not in physical_plan(repartition_small_input(spark.range(10**12)))
