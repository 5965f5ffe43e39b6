import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from failsift.operators import joins
from failsift.operators.joins import lookup_join, salted_join, tiled_join
from tests.support.frames import make_df, physical_plan, collect_sorted_rows


def largest_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = make_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, own string"
    )
    lookup_df = make_df(
        spark, [(1, "x"), (3, "y"), (None, "z")], "key bigint, other string"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_splits_skewed_partition_unlike_standard_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 10 > 0, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 50_000, numPartitions=8).select(join_key, "id")
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
        result_df.collect()
        return "skew=true" in physical_plan(result_df)

    assert uses_skew_join(lookup_join(skewed_df, counts_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(counts_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_spreads_hot_keys_without_adaptive_execution(
    spark, configure, monkeypatch, how
):
    monkeypatch.setattr(joins, "SALT_ROWS", 100)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    row_id = col("id")
    join_key = (
        when(row_id % 10 < 3, -1)
        .when(row_id % 10 < 6, -2)
        .when(row_id % 10 == 6, row_id)
    )
    skewed_df = spark.range(20_000).select(
        join_key.alias("key"), row_id.alias("row_id")
    )
    lookup_df = spark.range(-1, 5000).select(
        row_id.alias("key"), (row_id * 2).alias("other")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined_df) < 0.25


def test_tiled_join_spreads_hot_key_and_matches_standard_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    keys = ["crowded"] * 200 + ["rare", None]
    left_df = make_df(
        spark, [*enumerate(keys), (0, "crowded"), (0, "left only")], "a int, key string"
    )
    right_df = make_df(spark, list(enumerate(keys)), "b int, key string")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df, "key", "a", "b") == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert largest_task_share(joined_df) < 1 / 3
