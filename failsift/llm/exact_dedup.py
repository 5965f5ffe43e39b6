"""Exact deduplication that handles heavy hitters separately to avoid skew.

Misra-Gries summaries find every digest that accounts for more than ``1 / (counters + 1)`` of the
rows. A second pass verifies those candidates and selects the row to keep for each. These hot keys
are broadcast, so their duplicates are resolved map-side. All other rows are shuffled by digest,
and none of their groups exceeds that fraction.

Texts are compared by SHA-256 digest. No normalisation is applied, but null is treated as empty.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from failsift.llm.screening import screen
from failsift.llm.storage import stage_table

MAX_COUNTERS = 4096


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def mark_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Among identical texts, the row with the largest id is kept, with null ids ranked last. Duplicate
    rows each count towards ``group_size``, and exactly one row per group is ``kept``.
    ``counters`` bounds the size of the summaries and the broadcast. It does not affect the result.
    """
    # A surrogate id distinguishes duplicate rows. It is stable as the table is written immediately.
    serial = monotonically_increasing_id().alias("serial")
    digests = stage_table(docs.select("doc_id", text_digest().alias("digest"), serial))
    keep_serial = F.max(struct("doc_id", "serial"))["serial"].alias("winner")
    hot_keys = broadcast(heavy_hitters(digests, counters, keep_serial))
    hot_df = digests.join(hot_keys, "digest").withColumn(
        "kept", col("serial") == col("winner")
    )
    window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cold_df = digests.join(hot_keys, "digest", "left_anti").select(
        "doc_id",
        F.max("doc_id").over(window).alias("keep_id"),
        count("*").over(window).alias("group_size"),
        (row_number().over(_dedup_window()) == 1).alias("kept"),
        "digest",
    )
    return cold_df.unionByName(hot_df.select(cold_df.columns))


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return the row that ``mark_exact_duplicates`` keeps for each text, with all input columns.

    Ties on both id and text are broken arbitrarily. Unique texts skip the shuffle whenever
    ``screen`` can rule them out as duplicates.
    """
    rows = docs.select(
        "doc_id", text_digest().alias("digest"), struct("*").alias("row")
    )
    digests = stage_table(rows.drop("row"))
    hot_keys = heavy_hitters(digests, counters)
    digest_counts = (
        _drop_hot_key_duplicates(digests, hot_keys).groupBy("digest").count()
    )
    duplicates = stage_table(digest_counts.filter(col("count") > 1))
    candidates, unique_rows = screen(
        _drop_hot_key_duplicates(rows, hot_keys), duplicates, "digest"
    )
    ranked = candidates.withColumn("rank", row_number().over(_dedup_window()))
    deduplicated = ranked.filter(col("rank") == 1)
    return deduplicated.select("row").union(unique_rows.select("row")).select("row.*")


def heavy_hitters(digests: DataFrame, counters: int, *extra_aggs: Column) -> DataFrame:
    """Find duplicate digests that account for more than ``1 / (counters + 1)`` of the rows.

    Returns at most ``counters`` digests, each with its ``keep_id``, exact ``group_size`` and
    ``extra_aggs``. ``digests`` is scanned three times.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from misra_gries(batches, counters).to_batches()

    schema = "digest binary, weight bigint"
    # Summaries are mergeable (Agarwal et al., 2012): sum them and keep the largest counters.
    candidates = (
        digests.select("digest", lit(1).cast("bigint").alias("weight"))
        .mapInArrow(summarise, schema)
        .groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"), "digest")
        .limit(counters)
    )
    return stage_table(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.max("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            *extra_aggs
        )
        .filter(col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def misra_gries(batches: Iterable[pa.RecordBatch], counters: int) -> pa.Table:
    """Build a Misra-Gries summary of at most ``counters`` digests.

    Weights are underestimated by at most ``total / (counters + 1)``. After each batch, the largest
    weight outside the top ``counters`` is subtracted from all weights.
    """
    summary = pa.schema({"digest": pa.binary(), "weight": pa.int64()}).empty_table()
    for batch in batches:
        merged = pa.concat_tables([summary, pa.table(batch).cast(summary.schema)])
        sums = merged.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = sums["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table({"digest": sums["digest"], "weight": weights}).filter(
            weights > 0
        )
    return summary


def _drop_hot_key_duplicates(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Drop hot-key rows whose id is not ``keep_id``, using a broadcast join to avoid a shuffle."""
    joined = df.join(broadcast(hot_keys), "digest", "left")
    is_duplicate = col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(
        col("keep_id")
    )
    return joined.filter(~is_duplicate)


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
