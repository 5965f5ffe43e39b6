"""Skew-resistant joins that stay parallel when a hot key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from failsift.operators.partitions import is_broadcast_sized, shuffle_partitions
from failsift.operators.screening import screen

TILE_ROWS = 1024
SALT_ROWS = 20_000

_SAMPLE_ONE_IN = 64
# Caps the broadcast list of hot keys. Keys beyond the cap are still joined, but not salted.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS_PER_TASK = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys``, allowing a hot key to be split across tasks.

    Spark broadcasts ``lookup_df`` if it is small enough; otherwise AQE splits skewed partitions
    at runtime. AQE skips this when the join shares its partitioning with an adjacent operator,
    such as an aggregation on the same keys. Adding a hash of the keys as an extra join key
    forces a dedicated shuffle, so the skew join optimization is always allowed.
    """
    key_hash = _hash_keys(keys)
    key_aliases = {key: f"_table_{key}" for key in ("_route", *keys)}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    hashed_lookup = lookup_df.withColumn("_route", key_hash).withColumnsRenamed(
        key_aliases
    )
    return (
        df.withColumn("_route", key_hash)
        .join(
            hashed_lookup,
            key_conditions if condition is None else [*key_conditions, condition],
            how,
        )
        .drop("_route", *key_aliases.values())
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    *,
    identity: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Run ``lookup_join`` with salting. Use when skew is expected and ``df`` is cheap to sample.

    Similar rows compress so well that Spark detects their skew late or not at all. Unless
    ``lookup_df`` can be broadcast, hot keys are detected in a deterministic sample based on
    ``identity``. Their rows are spread across salt buckets of about ``SALT_ROWS`` rows, and only
    the lookup rows for those keys are replicated.
    """
    if is_broadcast_sized(lookup_df):
        return lookup_join(df, lookup_df, keys, how, condition)
    row_hash = xxhash64(*identity)
    hot_keys = (
        df.filter(row_hash % _SAMPLE_ONE_IN == 0)
        .groupBy(_hash_keys(keys).alias("_hot"))
        .agg(ceil(count("*") * _SAMPLE_ONE_IN / SALT_ROWS).alias("_lots"))
        .filter(col("_lots") > 1)
        .orderBy(desc("_lots"), "_hot")
        .limit(_MAX_SALTED_KEYS)
    )
    max_salts = _MAX_SALTS_PER_TASK * shuffle_partitions(df)
    num_salts = least(coalesce("_lots", lit(1)), lit(max_salts))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_hot_keys = side.join(
            broadcast(hot_keys), _hash_keys(keys) == col("_hot"), "left"
        )
        return with_hot_keys.select(*side.columns, salt.alias("_salt"))

    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    salted = add_salt(df, pmod(row_hash, num_salts))
    return lookup_join(
        salted, replicated_lookup, [*keys, "_salt"], how, condition
    ).drop("_salt")


def sparse_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``salted_join`` optimized for a wide ``df`` with few matching rows.

    Rows known to have no match bypass the shuffle. Both inputs are read more than once.
    """
    if is_broadcast_sized(lookup_df):
        return lookup_join(df, lookup_df, keys, "left")
    candidates, unmatched = prefilter_by_keys(df, lookup_df, keys)
    joined = salted_join(candidates, lookup_df, keys, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and the rest."""
    key_hash = _hash_keys(keys).alias("_probe")
    candidates, unmatched = screen(
        df.select("*", key_hash), lookup_df.select(key_hash), "_probe"
    )
    return candidates.drop("_probe"), unmatched.drop("_probe")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, distributing the work for hot keys evenly.

    A few kilobytes under one key can produce millions of comparisons, which size-based skew
    detection misses. Each key's rows are hashed into tiles of about ``TILE_ROWS`` rows per side,
    and every pair of left and right tiles gets its own join key. Both inputs are read twice.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).unionByName(
        right.select(*keys, lit(False).alias("_is_left"))
    )
    tile_counts = (
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if("_is_left") / TILE_ROWS).alias("_left_tiles"),
            ceil(count_if(~col("_is_left")) / TILE_ROWS).alias("_right_tiles"),
        )
        .filter((col("_left_tiles") > 0) & (col("_right_tiles") > 0))
    )
    join_keys = [*keys, "_left_tile", "_right_tile"]

    def assign_tiles(side: DataFrame, tile_col: str, other_tile_col: str) -> DataFrame:
        return (
            lookup_join(side, tile_counts, keys)
            .select(
                *side.columns,
                pmod(xxhash64(*side.columns), col(f"{tile_col}s")).alias(tile_col),
                explode(sequence(lit(0), col(f"{other_tile_col}s") - 1)).alias(
                    other_tile_col
                ),
            )
            .repartition(shuffle_partitions(side), *join_keys)
        )

    right_tiles = assign_tiles(right, "_right_tile", "_left_tile").hint("merge")
    joined = assign_tiles(left, "_left_tile", "_right_tile").join(
        right_tiles, join_keys
    )
    return joined.drop("_left_tile", "_right_tile")


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash keys as strings so that equal keys of different numeric types get the same hash."""
    return xxhash64(*(col(key).cast("string") for key in keys))
