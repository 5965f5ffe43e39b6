import random

from failsift.operators.graph import connected_components, resolve_chain_roots
from tests.support import plain
from tests.support.costs import collect_task_metrics
from tests.support.frames import assert_same_rows, make_df, collect_sorted_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(500)]
    edges += [(1000, leaf) for leaf in range(1001, 1300)] * 2
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    labels = collect_sorted_rows(
        connected_components(make_df(spark, [*edges, (-1, -1)], "a bigint, b bigint"))
    )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert plain.group_by_label(labels) == plain.components(nodes, edges)
    assert all((label, label) in labels for label in {label for _, label in labels})


def test_chain_roots_are_resolved_per_key(spark):
    edges = [("chain", node, node - 1) for node in range(1, 70)]
    edges += [("fork", 5, 4), ("fork", 6, 4), ("fork", 4, 3), ("fork", 9, 8)]
    expected = [("chain", node, 0, node) for node in range(1, 70)]
    expected += [
        ("fork", 5, 3, 2),
        ("fork", 6, 3, 2),
        ("fork", 4, 3, 1),
        ("fork", 9, 8, 1),
    ]
    roots_df = resolve_chain_roots(
        make_df(spark, edges, "key string, node bigint, target bigint"), ["key"]
    )
    assert_same_rows(roots_df, expected)


def test_resolved_chains_are_not_reshuffled_every_iteration(spark, configure):
    long_chain = [(0, node, node - 1) for node in range(1, 17)]
    short_chains = [(key, 1, 0) for key in range(1, 5001)]
    edges_df = make_df(
        spark, long_chain + short_chains, "key bigint, node bigint, target bigint"
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = []
    metrics = collect_task_metrics(
        spark,
        lambda: rows.extend(
            collect_sorted_rows(resolve_chain_roots(edges_df, ["key"]))
        ),
    )
    assert rows == [(key, node, 0, node) for key, node, _ in long_chain + short_chains]
    assert metrics.shuffled_rows < 3 * len(short_chains)
