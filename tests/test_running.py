import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from failsift.operators import running
from failsift.operators.running import with_running_aggregates
from tests.support.frames import assert_same_rows, make_df, physical_plan


@pytest.mark.parametrize("small_group_rows", [10, 10**6], ids=["sliced", "one window"])
def test_running_aggregates_carry_across_slices(spark, monkeypatch, small_group_rows):
    monkeypatch.setattr(running, "SMALL_GROUP_ROWS", small_group_rows)
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None] * 3 + ["", "rare"]
    rows = [
        (
            rng.choice(keys),
            index,
            rng.choice([None, 1, 5]),
            index if index % 700 < 3 else None,
        )
        for index in range(2000)
    ]
    totals = defaultdict(int)
    marks = {}
    digits = defaultdict(str)
    expected = []
    for key, index, amount, mark in rows:
        expected.append(
            (key, index, amount, mark, totals[key], marks.get(key), digits[key][-100:])
        )
        digits[key] += str(index % 10)
        totals[key] += amount or 0
        marks[key] = marks.get(key) if mark is None else mark

    rng.shuffle(rows)
    result = with_running_aggregates(
        make_df(spark, rows, "key string, place int, amount int, mark int"),
        ["key"],
        ["place"],
        total=running.total(col("amount")),
        last_mark=running.last_non_null(col("mark")),
        digits=running.concat_last_n((col("place") % 10).cast("string"), 100),
    )
    assert_same_rows(result, expected)
    assert ("_slice" in physical_plan(result)) == (small_group_rows == 10)
