"""Frequent itemset mining for pairs and triples of errors that co-occur in a suite run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count_distinct,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from failsift.analytics.builds import SUITE_RUN_KEYS
from failsift.operators.events import error_events
from failsift.operators.joins import lookup_join, tiled_join
from failsift.sources.workspace import materialize

_BITS = 62


def frequent_error_sets(executions: DataFrame, min_runs: int = 5) -> DataFrame:
    """Find all sets of two or three signatures that co-occur in at least ``min_runs`` suite runs.

    Itemsets are built level by level, as in Apriori: only frequent signatures are paired, and only
    frequent pairs that share their least frequent signature are extended.

    The widest runs (those with the most signatures) would generate the most combinations, so they
    are excluded from candidate generation. Fewer than ``min_runs`` runs are excluded, so every
    frequent itemset still occurs in another run. Their contribution to the support count is added
    from a bitmask.

    The remaining runs are deduplicated by their frequent signatures and expanded once, with a
    weight. Pairs are counted as they are generated, and only frequent pairs are materialized.
    """
    events = error_events(executions.filter(col("build_id").isNotNull()))
    run_signatures = materialize(events.select(*SUITE_RUN_KEYS, "signature").distinct())
    total_runs = run_signatures.agg(count_distinct(*SUITE_RUN_KEYS)).scalar()
    run_signatures = run_signatures.withColumn(
        "wide_bit", _wide_run_bit(run_signatures, min(min_runs - 1, _BITS))
    )

    frequent_items = materialize(
        run_signatures.groupBy("signature")
        .agg(F.count("*").alias("runs"), bit_or("wide_bit").alias("wide_runs"))
        .filter(col("runs") >= min_runs)
        .withColumn("id", monotonically_increasing_id())
    )
    narrow_run_items = lookup_join(
        run_signatures.filter(col("wide_bit") == 0), frequent_items, ["signature"]
    )
    items = materialize(
        _deduplicate_runs(
            narrow_run_items.select(*SUITE_RUN_KEYS, "id", "runs", "wide_runs")
        )
    )
    pairs = materialize(
        _frequent_itemsets(_extend_itemsets(items, "a"), ["a"], min_runs)
    )
    pair_occurrences = materialize(_pair_occurrences(pairs, items))
    triples = _frequent_itemsets(
        _extend_itemsets(pair_occurrences, "b"), ["a", "b"], min_runs
    )

    itemsets = pairs.withColumnRenamed("id", "b").unionByName(
        triples, allowMissingColumns=True
    )
    for item_column in ("a", "b", "id"):
        signature_lookup = frequent_items.select("id", "signature").toDF(
            item_column, f"name_{item_column}"
        )
        itemsets = lookup_join(itemsets, signature_lookup, [item_column], "left")
    sorted_signatures = array_sort(array("name_a", "name_b", "name_id"))
    return itemsets.select(
        *(
            sorted_signatures[index].alias(f"signature_{suffix}")
            for index, suffix in enumerate("abc")
        ),
        "suite_runs",
        (col("suite_runs") / total_runs).alias("support"),
    )


def _wide_run_bit(run_signatures: DataFrame, count: int) -> Column:
    """Return a unique bit flag for each of the ``count`` runs with the most signatures, otherwise 0."""
    widest_runs = (
        run_signatures.groupBy(*SUITE_RUN_KEYS)
        .count()
        .orderBy(desc("count"), *SUITE_RUN_KEYS)
        .take(count)
    )
    run_bit = lit(0).cast("bigint")
    for index, run in enumerate(widest_runs):
        matches_run = (col("build_id") == run.build_id) & (
            col("test_suite") == run.test_suite
        )
        run_bit = when(matches_run, 1 << index).otherwise(run_bit)
    return run_bit


def _deduplicate_runs(items: DataFrame) -> DataFrame:
    """Keep one run per distinct set of two or more ids, with the number of such runs as ``weight``."""
    itemset_hashes = (
        bit_xor(xxhash64(lit(salt), "id")).alias(salt) for salt in ("high", "low")
    )
    distinct_runs = (
        items.groupBy(*SUITE_RUN_KEYS)
        .agg(F.count("*").alias("width"), *itemset_hashes)
        .filter(col("width") > 1)
        .groupBy("width", "high", "low")
        .agg(F.min(struct(*SUITE_RUN_KEYS)).alias("run"), F.count("*").alias("weight"))
        .select("run.*", "weight")
    )
    return lookup_join(items, distinct_runs, SUITE_RUN_KEYS)


def _pair_occurrences(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Find the runs containing each pair, searching only runs with its less frequent item ``a``."""
    item_runs = items.select(*SUITE_RUN_KEYS, "id", "wide_runs").toDF(
        *SUITE_RUN_KEYS, "a", "a_wide_runs"
    )
    pair_runs = lookup_join(
        lookup_join(item_runs, pairs.select("a", "id"), ["a"]),
        items,
        [*SUITE_RUN_KEYS, "id"],
    )
    wide_run_bitmask = col("wide_runs").bitwiseAND(col("a_wide_runs"))
    return pair_runs.withColumn("wide_runs", wide_run_bitmask).drop("a_wide_runs")


def _extend_itemsets(itemsets: DataFrame, prefix_column: str) -> DataFrame:
    """Extend each run's itemsets by one signature.

    ``id`` is an itemset's last and most frequent item, described by ``runs`` and ``wide_runs``. It
    is renamed to ``prefix_column``, and the new ``id`` comes from each itemset with the same prefix
    and a more frequent last item.
    """
    last_item_columns = ["id", "runs", "wide_runs"]
    join_keys = itemsets.drop(*last_item_columns).columns
    prefixes = itemsets.select(*join_keys, *last_item_columns).toDF(
        *join_keys, prefix_column, "fixed_runs", "fixed_wide_runs"
    )
    runs = col("runs")
    prefix_runs = col("fixed_runs")
    wide_run_bitmask = col("wide_runs").bitwiseAND(col("fixed_wide_runs"))
    return (
        tiled_join(prefixes, itemsets, join_keys)
        .filter(
            (prefix_runs < runs)
            | ((prefix_runs == runs) & (col(prefix_column) < col("id")))
        )
        .select(
            *join_keys, prefix_column, "id", "runs", wide_run_bitmask.alias("wide_runs")
        )
    )


def _frequent_itemsets(
    itemsets: DataFrame, prefix_columns: list[str], min_runs: int
) -> DataFrame:
    support_count = F.sum("weight") + bit_count(F.max("wide_runs"))
    counts = itemsets.groupBy(*prefix_columns, "id").agg(
        support_count.alias("suite_runs")
    )
    return counts.filter(col("suite_runs") >= min_runs)
