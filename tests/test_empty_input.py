"""Check that every query runs on empty input tables."""

import pytest

from failsift.plans.catalog import all_queries
from tests.support.odd_tables import write_tables

FIXED_ROW_COUNTS = {"report_csv_records": 1, "run_counts": 1, "mask_step_effects": 12}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", all_queries())
def test_empty_input_returns_expected_row_count(spark, empty_dir, name):
    assert len(all_queries()[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
