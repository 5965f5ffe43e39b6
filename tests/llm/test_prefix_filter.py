"""Prefix filtering on large buckets of templated texts. All test data is synthetic."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import length, lit

from failsift.llm.line_dedup import LineSimilarityConfig
from failsift.llm.linking import TileSize, linked_components
from failsift.llm.near_dedup import SimilarityConfig, mark_near_duplicates
from failsift.llm.prefix_filter import PrefixFilter
from tests.llm.support import (
    bag,
    make_documents_df,
    replace_random_words,
    generate_text,
    shingles,
    reference_similarity_components,
    words,
)

LINES = LineSimilarityConfig()
CHARACTER_FILTER = PrefixFilter("content", LINES.shingles, LINES.threshold)
TEMPLATE = (
    "This page was generated for you by the example archive, under the visitor number"
)


def make_nodes_df(spark, texts, roots):
    rows = list(zip(itertools.count(), roots, texts))
    nodes_df = spark.createDataFrame(rows, "node bigint, root bigint, content string")
    return nodes_df.withColumn("size", length("content"))


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1])
def test_every_similar_pair_shares_a_bucket(spark, threshold):
    rng = random.Random(0)
    token_sets = [set(rng.sample(range(24), rng.randint(0, 22))) for _ in range(300)]
    token_sets += [set(range(100, 120)), set(range(103, 120))]
    nodes_df = make_nodes_df(
        spark,
        [" ".join(map(str, tokens)) for tokens in token_sets],
        range(len(token_sets)),
    )
    word_filter = PrefixFilter(
        "content", SimilarityConfig(shingle_words=1).shingles, threshold
    )
    buckets = [set() for _ in token_sets]
    for row in word_filter.regroup(nodes_df).collect():
        buckets[row.node].add(row.neighbourhood)

    min_similarity = Fraction(str(threshold))
    pairs = itertools.combinations(enumerate(token_sets), 2)
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= min_similarity * len(a | b)
    ]
    assert similar_pairs and all(buckets[i] & buckets[j] for i, j in similar_pairs)


def test_two_dissimilar_components_produce_no_candidates(spark):
    suffixes = ["quartz jumping fox vow", "blizzard whisky gem cup"]
    texts = [f"{TEMPLATE} {suffixes[i % 2]}{i // 2:02}" for i in range(200)]
    assert CHARACTER_FILTER.regroup(make_nodes_df(spark, texts, [0, 1] * 100)).isEmpty()


def test_comparison_count_is_linear_for_large_bucket_just_below_threshold(spark):
    rng = random.Random(0)
    num_texts = 6000
    num_duplicates = 100
    texts = [f"{TEMPLATE} {rng.getrandbits(96):024x}" for _ in range(num_texts)]
    texts += [f"{text}!" for text in texts[:num_duplicates]]
    bucket_df = make_nodes_df(spark, texts, range(len(texts))).withColumn(
        "neighbourhood", lit(0)
    )
    comparison_count = spark.sparkContext.accumulator(0)

    def are_linked_spy(lines):
        comparison_count.add(len(lines))
        return LINES.are_linked(lines)

    roots_df = linked_components(
        bucket_df, are_linked_spy, TileSize(64, 1 << 16), CHARACTER_FILTER.regroup
    )
    assert bag(roots_df) == bag((num_texts + i, i) for i in range(num_duplicates))
    assert comparison_count.value < 2 * num_texts


def test_components_from_split_buckets_match_all_pairs_comparison(spark, monkeypatch):
    input_counts = []
    original_regroup = PrefixFilter.regroup

    def regroup_spy(self, nodes_df):
        input_counts.append(nodes_df.count())
        return original_regroup(self, nodes_df)

    monkeypatch.setattr(PrefixFilter, "regroup", regroup_spy)
    template = generate_text("form", 200)
    texts = [
        replace_random_words(template, [1, 4, 9, 10, 11][i % 5], i) for i in range(300)
    ]
    texts += [replace_random_words(text, 1, -i) for i, text in enumerate(texts[:60])]
    config = SimilarityConfig(3, 0.85)
    tile_size = TileSize(8, 2048, first_pass_members=8)
    marked_df = mark_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), config, tile_size
    )
    shingle_sets = [shingles(words(text, lower=True), 3) for text in texts]
    expected = enumerate(
        reference_similarity_components(shingle_sets, config.threshold)
    )
    assert bag(marked_df.select("doc_id", "component_id")) == bag(expected)
    assert input_counts[0] > 200
