"""Graph algorithms that converge in a logarithmic number of iterations, even on long chains."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from failsift.operators.joins import lookup_join, prefilter_by_keys
from failsift.operators.partitions import is_broadcast_sized
from failsift.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the ``a``-``b`` edge list with its connected ``component``.

    Each iteration ranks nodes by a newly seeded hash and merges those with the same minimum-rank
    node within two hops, removing a constant fraction of nodes (local contraction; Lacki, Mirrokni
    and Wlodarczyk, 2018). A component's label is one of its own nodes. Self-loops are ignored.
    """
    empty_labels = edges.select(
        col("a").alias("node"), col("a").alias("component")
    ).limit(0)
    contractions = []
    edges = materialize(_symmetrize_edges(edges))
    while not edges.isEmpty():
        contraction = materialize(_best_within_two_hops(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = materialize(
            _symmetrize_edges(
                _relabel(_relabel(edges, "a", contraction), "b", contraction)
            )
        )

    labels = contractions.pop() if contractions else empty_labels
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def resolve_chain_roots(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Follow ``node`` -> ``target`` edges within each ``keys`` group to the root of each chain.

    The graph must be acyclic, with at most one outgoing edge per node. Returns each node's final
    ``target`` and ``distance``. Each iteration doubles unresolved path lengths (pointer jumping).
    """
    unresolved = materialize(
        edges.withColumns({"distance": lit(1).cast("bigint"), "at_end": lit(False)})
    )
    resolved = []
    while not unresolved.isEmpty():
        next_hops = functools.reduce(
            DataFrame.unionByName, resolved, unresolved
        ).select(
            *keys,
            col("node").alias("target"),
            struct("target", "distance", "at_end").alias("onward"),
        )
        if resolved and not is_broadcast_sized(next_hops):
            # Most chains are short, so later iterations need only a few of the paths.
            next_hops, _ = prefilter_by_keys(next_hops, unresolved, [*keys, "target"])
        extended = materialize(
            lookup_join(unresolved, next_hops, [*keys, "target"], "left").select(
                *keys,
                "node",
                coalesce("onward.target", "target").alias("target"),
                (col("distance") + coalesce("onward.distance", lit(0))).alias(
                    "distance"
                ),
                coalesce("onward.at_end", lit(True)).alias("at_end"),
            )
        )
        resolved.append(extended.filter(col("at_end")))
        unresolved = extended.filter(~col("at_end"))
    return functools.reduce(DataFrame.unionByName, resolved, unresolved).drop("at_end")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    a, b = col("a"), col("b")
    return (
        edges.filter(a != b)
        .select(stack(lit(2), a, b, b, a).alias("a", "b"))
        .distinct()
    )


def _best_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_endpoint = when(hash_rank("a") < hash_rank("b"), col("a")).otherwise(col("b"))
    one_hop_min = (
        edges.select("b", min_endpoint.alias("near"))
        .groupBy("b")
        .agg(min_by("near", hash_rank("near")).alias("near"))
    )
    return (
        lookup_join(edges, one_hop_min, ["b"])
        .groupBy(col("a").alias("node"))
        .agg(min_by("near", hash_rank("near")).alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    relabelled = lookup_join(df, label_lookup, [column], "left")
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")
