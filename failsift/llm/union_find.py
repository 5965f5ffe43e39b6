"""Distributed union-find (connected components) with a bounded number of edges per task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    stack,
    xxhash64,
)

from failsift.llm.storage import stage_table
from failsift.operators.joins import lookup_join

LINK_SCHEMA = "node bigint, root bigint"
LINKS_PER_SHARD = 250_000


def union_find(links: DataFrame, links_per_shard: int = LINKS_PER_SHARD) -> DataFrame:
    """Given ``node``-``root`` edges, map each node to the smallest node in its component.

    Component roots and isolated nodes have no output row. Each iteration shards the edges by
    their larger endpoint and runs union-find on each shard in memory. This leaves at most one
    edge per node and shard, so high-degree nodes cannot overload a task. Between iterations, a
    join performs path halving, and Spark can split its skewed keys. The two steps alternate like
    the star operations of Kiveris et al. (2014), and the iteration count is logarithmic in the
    length of the longest path. ``links`` is read twice.
    """
    n_shards = max(1, math.ceil(links.count() / links_per_shard))
    links = links.select(greatest("node", "root"), least("node", "root")).toDF(
        "node", "root"
    )
    shard_id = pmod(xxhash64("node", "root"), lit(n_shards))
    while True:
        grouped = links.withColumn("shard", shard_id).groupBy("shard")
        forest = stage_table(grouped.applyInArrow(_union_find_shard, LINK_SCHEMA))
        if n_shards == 1 or _is_flat(forest):
            return forest
        links = _halve_paths(forest)
        shard_id = pmod(xxhash64("node"), lit(n_shards))


def local_union_find(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Run union-find in memory, mapping each non-root node to its component's smallest node."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    roots = nodes[parent]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _union_find_shard(links: pa.Table) -> pa.Table:
    return pa.table(
        local_union_find(links["node"].to_numpy(), links["root"].to_numpy())
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself a root."""
    nodes = forest.select(stack(lit(2), "node", lit(1), "root", lit(0))).toDF(
        "end", "below"
    )
    degrees = nodes.groupBy("end").agg(
        F.max("below").alias("below"), count("*").alias("uses")
    )
    return degrees.filter((col("below") == 1) & (col("uses") > 1)).count() == 0


def _halve_paths(forest: DataFrame) -> DataFrame:
    parents_df = forest.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    joined_df = lookup_join(forest, parents_df, ["root"], "left")
    return joined_df.select("node", coalesce("onward", "root").alias("root"))
