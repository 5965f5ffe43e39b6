import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from failsift.llm.linking import TileSize, linked_components
from failsift.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from failsift.llm.ragged import Ragged
from failsift.llm.union_find import LINK_SCHEMA, union_find
from tests.llm.support import (
    EDGE_CASE_ROWS,
    bag,
    reference_components,
    make_documents_df,
    replace_random_words,
    generate_text,
    shingles,
    reference_similarity_components,
    words,
)

SMALL_TILES = TileSize(members=16, shingles=4096)


def expected_marks(rows, config):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [
        shingles(words(row[1], lower=True), config.shingle_words) for row in rows
    ]
    roots = [
        rows[i][0]
        for i in reference_similarity_components(shingle_sets, config.threshold)
    ]
    return bag(
        (r[0], len(shingle_set), root, r[0] == root)
        for r, shingle_set, root in zip(rows, shingle_sets, roots)
    )


def mixed_corpus():
    """Build clusters on both sides of the threshold, a chain of edits, and unrelated texts."""
    base = generate_text("base", 200)
    other = generate_text("other", 30)
    passage = generate_text("passage", 70)
    texts = [replace_random_words(base, i % 8, i) for i in range(150)] + [base] * 20
    texts += [replace_random_words(other, i % 3, i) for i in range(40)]
    texts += [f"{passage} {generate_text(i, i)}" for i in range(40)]
    texts.append(generate_text("chain", 300))
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 4, step))
    texts += [generate_text(i, 100) for i in range(50)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("resemblance", "tile"),
    [(SimilarityConfig(), TileSize()), (SimilarityConfig(3, 0.85), SMALL_TILES)],
)
def test_components_match_all_pairs_reference(spark, configure, resemblance, tile):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = mixed_corpus()
    marked = mark_near_duplicates(make_documents_df(spark, rows), resemblance, tile)
    assert bag(marked) == expected_marks(rows, resemblance)


def test_edge_case_rows_and_threshold_boundary(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    sizes = [("a", 20), ("a", 17), ("b", 1000), ("b", 850), ("c", 1000), ("c", 849)]
    rows = [
        *EDGE_CASE_ROWS,
        *((200 + i, make_text(*size)) for i, size in enumerate(sizes)),
    ]
    rows.append((None, make_text("a", 19)))
    marked = bag(
        mark_near_duplicates(make_documents_df(spark, rows), SimilarityConfig(3, 0.85))
    )
    assert marked == expected_marks(rows, SimilarityConfig(3, 0.85))
    assert [row[2] for row in marked if row[0] in range(200, 206)] == [
        200,
        200,
        202,
        202,
        204,
        205,
    ]


def test_detects_superset_when_shared_hashes_are_evicted_from_sketch(spark):
    rows = []
    for pair in range(200):
        size = 51 + 17 * (pair % 4)
        for n_shingles in (size, size * 20 // 17):
            rows.append(
                (len(rows), " ".join(f"{pair}x{i}" for i in range(n_shingles + 2)))
            )
    marked = mark_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.85)
    )
    assert bag(marked.select("doc_id", "component_id")) == bag(
        (i, i - i % 2) for i in range(400)
    )


def test_keeps_one_unmodified_row_per_component(spark):
    text = generate_text(0, 200)
    other = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (3, replace_random_words(text, 1, 0)),
        (4, text),
        (None, text),
        (None, other),
    ]
    docs = make_documents_df(spark, [*rows, (7, None), (8, ""), (8, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.exceptAll(docs).isEmpty()
    assert bag(deduplicated.select("doc_id")) == [(3,), (7,), (8,), (None,)]


def test_union_sketches_estimate_jaccard_similarity():
    config = SimilarityConfig(sketch_size=256)
    text = generate_text(0, 3000)
    texts = [replace_random_words(text, n_edits, 0) for n_edits in (0, 30, 200, 2500)]
    sketches = Ragged.from_arrow(config.sketch(pa.array(texts)).field("sketch"))
    shingle_sets = [shingles(words(text), 5) for text in texts]
    exact_jaccard = np.array(
        [[len(a & b) / len(a | b) for b in shingle_sets] for a in shingle_sets]
    )
    assert config.estimate(sketches) == pytest.approx(exact_jaccard, abs=0.1)


def test_large_near_duplicate_cluster_takes_linear_work(spark):
    nodes_compared = spark.sparkContext.accumulator(0)

    def link_all_pairs(contents):
        nodes_compared.add(len(contents))
        return np.ones((len(contents), len(contents)), bool)

    nodes = spark.range(5000).toDF("node")
    nodes = nodes.withColumns(
        dict.fromkeys(["neighbourhood", "size", "content"], lit(1))
    )
    roots = linked_components(nodes, link_all_pairs, TileSize(members=50, shingles=50))
    assert bag(roots.groupBy("root").count()) == [(0, 4999)]
    assert nodes_compared.value < 2 * 5000


@pytest.mark.parametrize("links_per_shard", [60, 10**6])
def test_union_find_handles_chain_star_and_random_graphs(spark, links_per_shard):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(200, 399)), (5, 5)]
    edges += [(rng.randrange(400, 800), rng.randrange(400, 800)) for _ in range(220)]
    roots = union_find(spark.createDataFrame(edges, LINK_SCHEMA), links_per_shard)
    assert bag(roots) == bag(
        (i, root) for i, root in enumerate(reference_components(800, edges)) if i > root
    )
