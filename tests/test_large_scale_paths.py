"""Check that query results stay exact on the code paths used only for large or skewed data."""

import pytest

from failsift.operators import joins, running
from failsift.plans.catalog import all_queries
from tests.support.frames import assert_same_rows, collect_sorted_rows

QUERIES_WITH_SQL = [
    *("error_pareto", "flaky_tests", "time_to_repair", "other_errors_reconciliation"),
    *(
        "owner_rollup",
        "known_issue_impact",
        "untracked_top_errors",
        "reordered_signatures",
    ),
    *("frequent_error_sets", "corrected_report_refresh", "build_failure_triage"),
    *("stream_broken_tests", "stream_build_feedback"),
]
QUERIES_WITHOUT_SQL = [
    *(
        "triage_sample",
        "error_families",
        "error_templates",
        "next_failure_risk",
        "similar_suites",
    )
]


@pytest.fixture
def pretend_large(monkeypatch, configure):
    """Return a function that disables broadcast joins and slices, salts and tiles even small groups."""

    def force_large_scale_paths():
        monkeypatch.setattr(running, "SMALL_GROUP_ROWS", 0)
        monkeypatch.setattr(joins, "SALT_ROWS", 16)
        monkeypatch.setattr(joins, "TILE_ROWS", 3)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    return force_large_scale_paths


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_large_scale_path_matches_default_path(spark, odd_dir, pretend_large, name):
    expected = collect_sorted_rows(all_queries()[name](spark, odd_dir))
    pretend_large()
    assert_same_rows(all_queries()[name](spark, odd_dir), expected)
