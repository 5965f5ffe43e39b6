"""Connected components of verified links from candidate blocks, without materialising all pairs.

A *block* (the ``neighbourhood`` column) is a group of potentially similar nodes. Each block is
compared in *tiles* of bounded size, using matrix operations within a task, and a tile emits fewer
links than it has members.

A block that does not fit in one tile is *oversized*. Its tiles overlap randomly, so a block of
near-duplicates is connected in one linear pass. Only its *residual* nodes, those left outside its
largest component, are then compared with all the other tiles. If there are many residual nodes,
the block is first split into smaller blocks. A link is skipped only if its endpoints are already
connected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from failsift.llm.ragged import Ragged, dense_ids, sorted_unique
from failsift.llm.storage import stage_table
from failsift.llm.tasks import chunks, map_groups
from failsift.llm.union_find import LINK_SCHEMA, union_find, local_union_find
from failsift.operators.joins import lookup_join

# Maps the ``content`` of a batch of nodes to a boolean adjacency matrix.
LinkPredicate = Callable[[pa.Array], np.ndarray]
# Takes one row per ``node`` with its current ``root``, and assigns it to any number of new
# blocks, such that linked nodes with different roots share a block.
Regrouping = Callable[[DataFrame], DataFrame]

# One in this many members of an oversized block is replicated to a second tile to connect the two.
_BRIDGE_ONE_IN = 4
# Small tiles are batched into one matrix. The batch size is the full tile size divided by this.
_SMALL_TILE_SHARE = 16
_INCIDENCE_CELLS = 1 << 21


@dataclass(frozen=True)
class TileSize:
    """Limits on average tile size. They affect memory and speed, but never cause missed links.

    Work is quadratic in the number of members, so the first pass uses small tiles. Only tile pairs
    benefit from being large, as fewer rows are replicated. An oversized block is considered for
    splitting when its residual nodes fill more than ``stray_tiles`` tiles.
    """

    members: int = 512
    shingles: int = 1 << 19
    first_pass_members: int = 64
    stray_tiles: int = 8


def linked_components(
    members: DataFrame,
    are_linked: LinkPredicate,
    tile: TileSize = TileSize(),
    regroup: Regrouping | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the ``root`` of every ``node`` linked directly or transitively to a smaller node.

    ``members`` has one row per ``neighbourhood`` and ``node``, with the node's ``content`` and its
    ``size`` in shingles. All links within a block are found, and any ``known`` links are included.
    ``regroup`` pools the oversized blocks that it splits, so links between them are found as well.
    """
    weight = greatest("size", lit(tile.shingles // tile.members)).cast("bigint")
    members = stage_table(
        members.select("neighbourhood", "node", weight.alias("weight"), "content")
    )
    tiles_by_weight = F.sum("weight") / tile.shingles
    n_nodes = count("*")
    n_tiles = ceil(greatest(tiles_by_weight, n_nodes / tile.first_pass_members))
    oversized = stage_table(
        members.groupBy("neighbourhood")
        .agg(n_tiles.alias("tiles"))
        .filter(col("tiles") > 1)
    )
    links = _find_tile_links(_assign_tiles(members, oversized), are_linked, tile)
    roots = union_find(links if known is None else links.unionByName(known))
    if oversized.isEmpty():
        return roots

    oversized_members = lookup_join(
        members, oversized.select("neighbourhood"), ["neighbourhood"], "left_semi"
    )
    with_roots = lookup_join(oversized_members, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = stage_table(with_roots)
    plan = stage_table(_plan_oversized_blocks(with_roots, tile))

    def add_residual_links(block_plan: DataFrame) -> DataFrame:
        return roots.unionByName(
            _find_tile_links(_tile_pairs(with_roots, block_plan), are_linked, tile)
        )

    should_split = col("stray_tiles") > tile.stray_tiles
    regrouped = (
        _split_oversized_blocks(with_roots, plan.filter(should_split), regroup)
        if regroup
        else None
    )
    if regrouped is None:
        return union_find(add_residual_links(plan))
    known_links = add_residual_links(plan.filter(~should_split))
    return linked_components(regrouped, are_linked, tile, known=known_links)


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Count the distinct values shared by each pair of rows. The diagonal holds the set sizes."""
    n_sets = len(sets.lengths)
    values, rows = np.divmod(
        sorted_unique(dense_ids(sets.values) * n_sets + sets.owners()), n_sets
    )
    sizes = np.bincount(rows, minlength=n_sets)
    # Only values in multiple rows matter. Reindex them and multiply the incidence matrix in chunks.
    is_shared = np.bincount(values) > 1
    rows = rows[is_shared[values]]
    values = (np.cumsum(is_shared) - 1)[values[is_shared[values]]]
    overlap = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = max(1, _INCIDENCE_CELLS // n_sets)
    for offset in range(0, is_shared.sum(), chunk_size):
        start, end = np.searchsorted(values, [offset, offset + chunk_size])
        incidence = np.zeros((values[end - 1] - offset + 1, n_sets), np.float32)
        incidence[values[start:end] - offset, rows[start:end]] = 1
        overlap += (incidence.T @ incidence).astype(np.int64)
    np.fill_diagonal(overlap, sizes)
    return overlap


def jaccard_reaches(sets: Ragged, threshold: float) -> np.ndarray:
    """Test each pair of non-empty rows for Jaccard similarity >= ``threshold``, without rounding."""
    overlap = intersection_sizes(sets)
    sizes = overlap.diagonal()
    ratio = as_fraction(threshold)
    return (
        overlap * ratio.denominator
        >= (sizes[:, None] + sizes - overlap) * ratio.numerator
    )


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that 17/20 meets 0.85 exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and up to 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _assign_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Assign each member to one tile of its block, and some members of oversized blocks to two."""
    n_tiles = coalesce("tiles", lit(1))
    primary_hash, bridge_hash, sample_hash = (
        xxhash64("node", lit(seed)) for seed in range(3)
    )
    secondary_hash = when(sample_hash % _BRIDGE_ONE_IN == 0, bridge_hash).otherwise(
        primary_hash
    )
    indices = array_distinct(
        array(pmod(primary_hash, n_tiles), pmod(secondary_hash, n_tiles))
    )
    assigned = lookup_join(members, oversized, ["neighbourhood"], "left").withColumn(
        "at", explode(indices)
    )
    tile_id = xxhash64("neighbourhood", "at")
    return assigned.select(tile_id.alias("tile"), "node", "weight", "content")


def _plan_oversized_blocks(members: DataFrame, tile: TileSize) -> DataFrame:
    """Compute ``main_root``, tile counts and replication cost for each block with residual nodes."""
    main_weight = col("main.weight")
    residual_weight = col("total") - col("main.weight")
    main_tiles = ceil(main_weight / tile.shingles)
    residual_tiles = ceil(residual_weight / tile.shingles)
    pairing_cost = (
        residual_weight * (residual_tiles + main_tiles - 1.0)
        + main_weight.cast("double") * residual_tiles
    )
    return (
        members.groupBy("neighbourhood", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("neighbourhood")
        .agg(
            F.max(struct("weight", "root")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .filter(residual_weight > 0)
        .select("neighbourhood", "main.root", main_tiles, residual_tiles, pairing_cost)
        .toDF("neighbourhood", "main_root", "main_tiles", "stray_tiles", "copied")
    )


def _split_oversized_blocks(
    members: DataFrame, plan: DataFrame, regroup: Regrouping
) -> DataFrame | None:
    """Regroup the blocks in ``plan``. Return None if it is empty or tile pairing costs no more."""
    (pairing_cost,) = plan.agg(F.sum("copied")).first()
    if pairing_cost is None:
        return None
    to_split = lookup_join(
        members, plan.select("neighbourhood"), ["neighbourhood"], "left_semi"
    )
    nodes = to_split.select("node", "root", col("weight").alias("size"), "content")
    regrouped = regroup(stage_table(nodes.dropDuplicates(["node"])))
    return (
        regrouped
        if regrouped.agg(zeroifnull(F.sum("size"))).first()[0] < pairing_cost
        else None
    )


def _tile_pairs(members: DataFrame, plan: DataFrame) -> DataFrame:
    """Pair each residual tile with every other tile in its block, using roots as node ids."""
    residual_tiles = col("stray_tiles")
    main_tiles = col("main_tiles")
    is_residual = col("root") != col("main_root")
    node_hash = xxhash64("node")
    main_tile_idx = residual_tiles + pmod(node_hash, main_tiles)
    tile_idx = when(is_residual, pmod(node_hash, residual_tiles)).otherwise(
        main_tile_idx
    )
    target_tiles = sequence(
        lit(0), residual_tiles + when(is_residual, main_tiles).otherwise(0) - 1
    )
    paired = lookup_join(members, plan, ["neighbourhood"]).select(
        "*",
        tile_idx.alias("own"),
        explode(array_remove(target_tiles, tile_idx)).alias("other"),
    )
    pair_id = xxhash64("neighbourhood", least("own", "other"), greatest("own", "other"))
    return paired.select(
        pair_id.alias("tile"), col("root").alias("node"), "weight", "content"
    )


def _find_tile_links(
    tiles: DataFrame, are_linked: LinkPredicate, tile: TileSize
) -> DataFrame:
    """Return a reduced set of links that preserves the connected components of each ``tile``."""

    def find_links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tile_ids, nodes, weights = (
            batch[name].to_numpy() for name in ("tile", "node", "weight")
        )
        bounds = np.r_[
            0, np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, len(tile_ids)
        ]
        tile_weights = np.add.reduceat(weights, bounds[:-1])
        for chunk in chunks(tile_weights, tile.shingles // _SMALL_TILE_SHARE):
            rows = slice(bounds[chunk.start], bounds[chunk.stop])
            chunk_tiles = tile_ids[rows]
            chunk_nodes = nodes[rows]
            is_candidate = (chunk_tiles[:, None] == chunk_tiles) & (
                chunk_nodes[:, None] < chunk_nodes
            )
            if is_candidate.any():
                left, right = np.nonzero(
                    is_candidate & are_linked(batch["content"][rows])
                )
                yield local_union_find(chunk_nodes[left], chunk_nodes[right])

    return stage_table(map_groups(tiles, "tile", find_links, LINK_SCHEMA))
