"""Test the similarity joins against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from failsift.operators import similarity
from failsift.operators.similarity import (
    similarity_join,
    similarity_self_join,
    group_by_similarity,
)
from failsift.plans.wording import error_families
from tests.support import plain
from tests.support.frames import assert_same_rows, make_df, collect_sorted_rows, run_sql

SCHEMA = "name int, words array<string>"


def generate_set_variants(seed):
    """Generate word sets by applying successive random edits to base sets of 0 to 100 words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(160)]
    sets = []
    for size in (0, 1, 2, 3, 5, 9, 20, 33, 40, 48, 100):
        words = set(random.Random(size).sample(vocabulary, size))
        for _ in range(14):
            sets.append(frozenset(words))
            max_edits = 1 + size // 10
            words -= set(
                rng.sample(sorted(words), min(len(words), rng.randint(0, max_edits)))
            )
            words |= set(rng.sample(vocabulary, rng.randint(0, max_edits)))
    return sets


def create_word_sets_df(spark, sets):
    return make_df(
        spark, [(name, sorted(words)) for name, words in enumerate(sets)], SCHEMA
    )


def matches(pairs, threshold):
    scored = ((a, b, plain.jaccard(left, right)) for (a, left), (b, right) in pairs)
    return [(a, b, float(score)) for a, b, score in scored if score >= threshold]


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_similarity_self_join_matches_brute_force(spark, threshold):
    sets = generate_set_variants(1)
    actual_df = similarity_self_join(
        create_word_sets_df(spark, sets), threshold
    ).selectExpr(
        "least(left.name, right.name)", "greatest(left.name, right.name)", "similarity"
    )
    assert_same_rows(
        actual_df, matches(itertools.combinations(enumerate(sets), 2), threshold)
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 3)], ids=str)
def test_similarity_join_matches_brute_force(spark, threshold):
    left = generate_set_variants(2)
    right = generate_set_variants(3)
    actual_df = similarity_join(
        create_word_sets_df(spark, left), create_word_sets_df(spark, right), threshold
    )
    expected = matches(itertools.product(enumerate(left), enumerate(right)), threshold)
    assert_same_rows(
        actual_df.select("left.name", "right.name", "similarity"), expected
    )


def test_groups_follow_chains_of_pairs(spark):
    sets = generate_set_variants(4)
    threshold = Fraction(4, 5)
    edges = [
        pair[:2]
        for pair in matches(itertools.combinations(enumerate(sets), 2), threshold)
    ]
    labels = collect_sorted_rows(
        group_by_similarity(create_word_sets_df(spark, sets), threshold),
        "name",
        "group_id",
    )
    assert plain.group_by_label(labels) == plain.components(range(len(sets)), edges)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs produced by each `tiled_join` call."""
    pair_counts = []
    original_join = similarity.tiled_join

    def counting_join(*args):
        pair_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(similarity, "tiled_join", counting_join)
    return pair_counts


def test_large_cluster_avoids_all_pairs_comparison(spark, compared):
    sets = [{*"abcdefghijkl", f"own{i}"} for i in range(3000)]
    groups_df = group_by_similarity(create_word_sets_df(spark, sets), Fraction(4, 5))
    assert groups_df.select("group_id").distinct().count() == 1
    assert sum(compared) < 10 * len(sets)


def test_disconnected_clusters_in_same_bucket_avoid_all_pairs_comparison(
    spark, compared
):
    # Words 1 and 2 are the rarest shared words in the first two clusters, so both land in that bucket.
    base_sets = ["12abcdefghij", "12klmnopqrst", *["abcdefghijklmnopqrst"] * 2]
    sets = [
        {*base, f"own{i}x{n}"} for i, base in enumerate(base_sets) for n in range(2500)
    ]
    groups_df = group_by_similarity(create_word_sets_df(spark, sets), Fraction(4, 5))
    assert collect_sorted_rows(groups_df.groupBy("group_id").count(), "count") == [
        (2500,),
        (2500,),
        (5000,),
    ]
    assert sum(compared) < 10 * len(sets)


def test_additional_pivots_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_CROWD_SETS", 6)
    test_groups_follow_chains_of_pairs(spark)


def test_error_families(spark, data_dir):
    event_counts = Counter(
        event["signature"] for event in run_sql(data_dir, "error_events")
    )
    sets = [(signature, plain.extract_words(signature)) for signature in event_counts]
    edges = [
        pair[:2] for pair in matches(itertools.combinations(sets, 2), Fraction(4, 5))
    ]
    expected = [
        (
            signature,
            min(family),
            len(family),
            sum(event_counts[member] for member in family),
        )
        for family in plain.components(event_counts, edges)
        for signature in family
    ]
    assert_same_rows(error_families(spark, data_dir), expected)
