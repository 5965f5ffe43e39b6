from functools import partial

import pytest
from pyspark.sql.functions import lit, nullif, zeroifnull

from failsift.llm.exact_dedup import drop_exact_duplicates
from failsift.llm.near_dedup import drop_near_duplicates
from failsift.llm.screening import screen
from tests.llm.support import EDGE_CASE_ROWS, bag, make_documents_df


def make_numbers_df(spark):
    """Return a DataFrame of IDs from 0 to 19,999, with 0 replaced by null."""
    return spark.range(20_000).select(nullif("id", lit(0)).alias("id"))


def test_screen_has_no_false_negatives_and_few_false_positives(spark):
    df = make_numbers_df(spark)
    keys_df = df.filter(zeroifnull("id") % 10 == 0)
    candidates, unmatched = map(bag, screen(df, keys_df, "id"))
    assert bag(candidates + unmatched) == bag(df)
    assert set(bag(keys_df)) <= set(candidates)
    assert len(unmatched) > 0.95 * 18_000


def test_empty_key_set_produces_no_candidates(spark):
    df = make_numbers_df(spark)
    assert [split_df.count() for split_df in screen(df, df.limit(0), "id")] == [
        0,
        20_000,
    ]


def test_key_set_exceeding_max_keys_is_not_broadcast(spark):
    df = make_numbers_df(spark)
    candidates_df, unmatched_df = screen(df, df.limit(11), "id", max_keys=10)
    assert candidates_df is df
    assert unmatched_df.isEmpty()


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_dedup_result_is_unchanged_when_max_keys_is_exceeded(spark, monkeypatch, drop):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    expected = bag(drop(docs_df))
    monkeypatch.setattr(f"{drop.__module__}.screen", partial(screen, max_keys=0))
    assert bag(drop(docs_df)) == expected
    assert len(expected) < len(EDGE_CASE_ROWS)
