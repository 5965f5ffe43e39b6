"""Exact Jaccard similarity joins on sets of words, without comparing all pairs.

Each set's words are sorted by ascending frequency. Two sets can only meet the threshold if their
first shared words appear early in both lists, so candidates are generated by joining on keys built
from each set's prefix (prefix and position filtering; Xiao, Wang, Lin and Yu, 2008). Small sets
use pairs of prefix words as keys, which keeps buckets small even when no single word is rare.
Every candidate is verified, and there are no false negatives.

A *sets* DataFrame has a ``words`` array without duplicates, plus any other columns. Join results
hold those other columns in the ``left`` and ``right`` structs.
"""

import functools
import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from failsift.operators.graph import connected_components
from failsift.operators.joins import lookup_join, salted_join, tiled_join
from failsift.sources.workspace import materialize

# Larger sets would produce too many prefix word pairs, so they use single words as keys.
_PAIRED_SIZE = 40

# A bucket gets another pivot if more than this many sets remain and the last pivot matched at
# least this fraction. For fewer sets, pairwise comparison is faster than another iteration.
_CROWD_SETS = 2048
_WORTHWHILE_SHARE = 1 / 16
_ROUNDING_TOLERANCE = 1e-9


def similarity_self_join(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each unordered pair of rows whose ``similarity`` meets the threshold, exactly once."""
    sets_with_ids = _assign_set_ids(sets)
    sorted_sets = _sort_words_by_frequency(sets_with_ids, count("*") > 1)
    keys = _self_join_keys(sorted_sets, threshold)
    candidates = _find_candidate_pairs(
        keys, keys.filter("is_indexed"), ["key"], threshold, _is_larger()
    )
    return _attach_source_rows(
        _verify_pairs(candidates, sorted_sets, threshold), sets_with_ids, sets_with_ids
    )


def similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each ``left`` row to every ``right`` row whose ``similarity`` meets the threshold."""
    is_left = col("is_left")
    sets_with_ids = _assign_set_ids(
        left.withColumn("is_left", lit(True)).unionByName(
            right.withColumn("is_left", lit(False)), allowMissingColumns=True
        )
    )
    sorted_sets = _sort_words_by_frequency(
        sets_with_ids, bool_or(is_left) & bool_or(~is_left), "is_left"
    )
    size = col("size")
    min_overlap = _ceil_fraction(threshold, col("size"))
    size_bounds = (
        when(is_left, min_overlap).otherwise(size),
        when(is_left, _ceil_fraction(1 / threshold, size)).otherwise(size),
    )
    keys = materialize(_prefix_keys(sorted_sets, threshold, *size_bounds))
    candidates = _find_candidate_pairs(
        keys.filter(is_left), keys.filter(~is_left), ["key"], threshold
    )
    return _attach_source_rows(
        _verify_pairs(candidates, sorted_sets, threshold),
        sets_with_ids.filter(is_left).select("set_id", *left.columns),
        sets_with_ids.filter(~is_left).select("set_id", *right.columns),
    )


def group_by_similarity(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add a ``group_id`` shared by rows that are transitively connected through similar pairs.

    Only connectivity is needed, not every pair, so each bucket first compares its sets with one
    pivot. Sets that match it are not compared with each other, or with any set too far from the
    pivot to match one of them, since Jaccard distance satisfies the triangle inequality.
    Buckets that remain oversized get another pivot. A million near-duplicates of a few texts
    then need a few million comparisons rather than a quadratic number.
    """
    sets_with_ids = _assign_set_ids(sets)
    sorted_sets = _sort_words_by_frequency(sets_with_ids, count("*") > 1)
    keys = _self_join_keys(sorted_sets, threshold)

    def assign_blocks(df: DataFrame, probe_block: int, index_block: int) -> DataFrame:
        block_cols = lit(probe_block).alias("probes_at"), lit(index_block).alias(
            "indexed_at"
        )
        return df.select(*keys.columns, *block_cols)

    pivot_edges, blocks, remaining = [], [], keys
    for step in itertools.count(1):
        members = materialize(_compare_with_pivots(remaining, sorted_sets, threshold))
        matched = members.filter("matches")
        unmatched = members.filter(~col("matches"))
        pivot_edges.append(matched.select("a", "b"))
        blocks += [
            assign_blocks(matched, step, -step),
            assign_blocks(unmatched.filter("is_in_reach"), -step, step),
        ]
        blocks.append(assign_blocks(unmatched.filter(~col("stays_crowded")), 0, 0))
        remaining = unmatched.filter("stays_crowded").select(*keys.columns)
        if remaining.isEmpty():
            break

    blocking_keys = functools.reduce(DataFrame.unionByName, blocks)
    probes = blocking_keys.withColumnRenamed("probes_at", "place")
    index = blocking_keys.filter("is_indexed").withColumnRenamed("indexed_at", "place")
    candidates = _find_candidate_pairs(
        probes, index, ["key", "place"], threshold, _is_larger()
    )
    verified = _verify_pairs(candidates, sorted_sets, threshold).select("a", "b")
    components = connected_components(
        functools.reduce(DataFrame.unionByName, pivot_edges, verified)
    )
    return sets_with_ids.join(components, col("set_id") == col("node"), "left").select(
        *sets.columns, coalesce("component", "set_id").alias("group_id")
    )


def _compare_with_pivots(
    keys: DataFrame, sorted_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each set ``a`` with the pivot ``b`` of its bucket.

    Flags whether the set matches the pivot (``matches``), whether it could match another set that
    does (``is_in_reach``), and whether its bucket needs another pivot (``stays_crowded``).
    """
    pivot = min_by("set_id", xxhash64("set_id")).alias("b")
    pivots = keys.filter("is_indexed").groupBy("key").agg(pivot)
    members = salted_join(
        keys.withColumn("a", col("set_id")), pivots, ["key"], identity=["a"]
    )
    is_pivot = col("a") == col("b")
    scores = _score_pairs(
        members.filter(~is_pivot).select("a", "b").distinct(), sorted_sets, threshold
    )
    members = materialize(
        lookup_join(members, scores, ["a", "b"], "left").withColumns(
            {
                "matches": is_pivot | col("matches"),
                "distance": zeroifnull(1 - col("similarity")),
            }
        )
    )
    num_matched = count_if("matches")
    num_sets = count("*")
    needs_pivot = (num_sets - num_matched > _CROWD_SETS) & (
        num_matched >= _WORTHWHILE_SHARE * num_sets
    )
    radius = F.max(when(col("matches"), col("distance"))).alias("radius")
    bucket_stats = members.groupBy("key").agg(
        radius, needs_pivot.alias("stays_crowded")
    )
    max_distance = col("radius") + float(1 - threshold) + _ROUNDING_TOLERANCE
    return lookup_join(members, bucket_stats, ["key"]).withColumn(
        "is_in_reach", col("distance") <= max_distance
    )


def _assign_set_ids(sets: DataFrame) -> DataFrame:
    return materialize(sets.withColumn("set_id", monotonically_increasing_id()))


def _sort_words_by_frequency(
    sets_with_ids: DataFrame, can_be_shared: Column, *passthrough_cols: str
) -> DataFrame:
    """Return each set's full ``size`` and its ``words``, rarest first, minus unmatchable words."""
    words = sets_with_ids.select(
        "set_id",
        *passthrough_cols,
        F.size("words").alias("size"),
        explode("words").alias("word"),
    )
    frequencies = (
        words.groupBy("word")
        .agg(count("*").alias("frequency"), can_be_shared.alias("can_be_shared"))
        .filter("can_be_shared")
    )
    sorted_words = sort_array(collect_list(struct("frequency", "word")))["word"]
    shared_words = salted_join(words, frequencies, ["word"], identity=["set_id"])
    return materialize(
        shared_words.groupBy("set_id", *passthrough_cols, "size").agg(
            sorted_words.alias("words")
        )
    )


def _ceil_fraction(fraction: Fraction, size: Column) -> Column:
    """Return ``ceil(fraction * size)`` as an integer column."""
    return ceil(size.cast("bigint") * fraction.numerator / fraction.denominator).cast(
        "int"
    )


def _self_join_keys(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate keys for a self-join in which the larger set probes and the smaller is indexed."""
    size = col("size")
    keys = _prefix_keys(sorted_sets, threshold, _ceil_fraction(threshold, size), size)
    min_index_overlap = _ceil_fraction(2 * threshold / (1 + threshold), size)
    return materialize(keys.withColumn("is_indexed", col("reach") >= min_index_overlap))


def _prefix_keys(
    sorted_sets: DataFrame, threshold: Fraction, min_size: Column, max_size: Column
) -> DataFrame:
    """Generate prefix keys for joining to indexed sets of ``min_size`` to ``max_size`` words.

    ``reach`` is an upper bound on the overlap, assuming the key's words are the first words that
    the two sets share.
    """
    num_words = F.size("words")
    max_skipped = num_words - _ceil_fraction(threshold, col("size"))

    def build_word_key(word: Column, position: Column) -> Column:
        return struct(
            xxhash64(word).alias("key"), (num_words - position).alias("reach")
        )

    def build_pair_keys(second: Column, position: Column) -> Column:
        max_overlap = (num_words - position + 1).alias("reach")
        return transform(
            F.slice("words", 1, position),
            lambda first: struct(xxhash64(first, second).alias("key"), max_overlap),
        )

    # Sets up to this size can meet the threshold with a single shared word.
    single_word_max_size = int(1 / threshold)
    uses_word_keys = (min_size <= single_word_max_size) | (max_size > _PAIRED_SIZE)
    uses_pair_keys = (max_size > single_word_max_size) & (min_size <= _PAIRED_SIZE)
    word_prefix = F.slice(
        "words", 1, when(uses_word_keys, max_skipped + 1).otherwise(0)
    )
    pair_prefix = F.slice(
        "words", 1, when(uses_pair_keys, max_skipped + 2).otherwise(0)
    )
    keys = concat(
        transform(word_prefix, build_word_key),
        flatten(transform(pair_prefix, build_pair_keys)),
    )
    return sorted_sets.filter(max_skipped >= 0).select("*", inline(keys)).drop("words")


def _is_larger() -> Column:
    size_a, size_b = col("size_a"), col("size_b")
    return (size_a > size_b) | ((size_a == size_b) & (col("a") > col("b")))


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    union_size = col("size_a") + col("size_b") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _find_candidate_pairs(
    probes: DataFrame,
    index: DataFrame,
    join_keys: list[str],
    threshold: Fraction,
    condition: Column | None = None,
) -> DataFrame:
    """Return the distinct pairs ``a``, ``b`` that share a key and could meet the threshold."""

    def alias_side(keys: DataFrame, side: str) -> DataFrame:
        aliases = (side, f"size_{side}", f"reach_{side}")
        return keys.select(*join_keys, "set_id", "size", "reach").toDF(
            *join_keys, *aliases
        )

    can_match = _meets_threshold(least("reach_a", "reach_b"), threshold)
    return (
        tiled_join(alias_side(probes, "a"), alias_side(index, "b"), join_keys)
        .filter(can_match if condition is None else can_match & condition)
        .select("a", "b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sorted_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    return _score_pairs(pairs, sorted_sets, threshold).filter("matches").drop("matches")


def _score_pairs(
    pairs: DataFrame, sorted_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in ("a", "b"):
        sets = sorted_sets.select("set_id", "size", "words").toDF(
            side, f"size_{side}", f"words_{side}"
        )
        pairs = lookup_join(pairs, sets, [side])
    overlap = F.size(array_intersect("words_a", "words_b"))
    similarity = (overlap / (col("size_a") + col("size_b") - overlap)).alias(
        "similarity"
    )
    return pairs.select(
        "a", "b", similarity, _meets_threshold(overlap, threshold).alias("matches")
    )


def _attach_source_rows(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    for id_col, side, sets in (("a", "left", left), ("b", "right", right)):
        source_row = struct(*sets.drop("set_id", "words").columns).alias(side)
        pairs = lookup_join(
            pairs, sets.select(col("set_id").alias(id_col), source_row), [id_col]
        )
    return pairs.select("left", "right", "similarity")
