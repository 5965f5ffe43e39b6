"""Nearest-neighbour search over suite error profiles.

A suite's profile is its vector of event counts per signature, compared by cosine similarity. A few
errors occur in most suites, so a self-join on signature would compare nearly all pairs.

Instead, weighted MinHash samples each suite's errors with probability equal to their squared
weight. All suites use the same random numbers, so more similar profiles collide more often
(consistent sampling; Moulton and Jiang, 2018). Many low-weight errors count as much as a few
high-weight ones with the same total. Suites are sorted by several orderings of their hashes, and
adjacent pairs are scored.

This gives a lower bound on each suite's best similarity. The exact search hash-partitions suites
into tiles, and each suite queries every tile whose upper bound allows a higher score. Sampling
therefore affects only the amount of work, never the resulting similarity. Each task scores one tile
against a batch of query suites and keeps the best match per query, so discarded pairs are never
shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from failsift.operators import joins
from failsift.operators.counts import ERROR, SUITE_KEYS, count_events
from failsift.operators.events import error_events
from failsift.operators.joins import lookup_join, salted_join
from failsift.operators.running import last_non_null, total, with_running_aggregates
from failsift.sources.workspace import materialize

ORDERINGS = 32

_DRAWS_PER_ORDERING = 16
_UNIFORM_STEPS = 1 << 52
# Tile size as a multiple of the join tile size. This bounds the number of pairs per task.
_TILE_SCALE = 3
_ENTRY_KEYS = ("suite", "error")
# Similarities that differ by less than this are treated as equal.
_ROUNDING_TOLERANCE = 1e-12


def similar_suites(
    executions: DataFrame, min_events: int = 10, orderings: int = ORDERINGS
) -> DataFrame:
    """Return each suite's nearest ``similar_suite`` and their exact cosine ``similarity``.

    Only suites with at least ``min_events`` are compared, and those that share no error are
    omitted. Increasing ``orderings`` reduces the work left for the exact search.
    """
    counts = materialize(count_events(error_events(executions), ERROR))
    suites = _index_suites(counts, min_events)
    entries = _normalized_profiles(counts, suites)
    shared_entries = entries.filter(col("holders") > 1)
    candidate_pairs = _sorted_neighbour_pairs(
        _weighted_minhashes(entries, orderings), orderings
    ).union(_max_weight_pairs(shared_entries))
    initial_matches = materialize(
        _best_matches(_score_pairs(candidate_pairs, shared_entries))
    )

    num_tiles = _count_tiles(suites)
    tiled_entries = shared_entries.withColumn(
        "tile", pmod(xxhash64("test_suite"), lit(num_tiles))
    )
    blocks = _partition_into_blocks(
        _candidate_tiles(tiled_entries, initial_matches),
        tiled_entries,
        party_size=suites.count() // num_tiles + 1,
    )
    best_matches = _best_matches(initial_matches.union(_score_blocks(blocks)))
    suite_names = suites.select("suite", "test_suite")
    named_matches = lookup_join(
        best_matches, suite_names.toDF("partner", "similar_suite"), ["partner"]
    )
    return lookup_join(named_matches, suite_names, ["suite"]).select(
        "test_suite", "similar_suite", "similarity"
    )


def _index_suites(counts: DataFrame, min_events: int) -> DataFrame:
    """Assign a numeric ``suite`` ID, in name order, to each suite with at least ``min_events``."""
    return materialize(
        counts.groupBy("test_suite")
        .agg(
            F.sum("events").alias("total"),
            count("*").alias("width"),
            sqrt(F.sum(col("events") ** 2)).alias("length"),
        )
        .filter(col("total") >= min_events)
        .orderBy("test_suite")
        .select(
            "test_suite",
            "width",
            "length",
            monotonically_increasing_id().alias("suite"),
        )
    )


def _normalized_profiles(counts: DataFrame, suites: DataFrame) -> DataFrame:
    """Return L2-normalized profiles with one row per suite and signature.

    ``holders`` counts the suites with the signature, and ``heaviest`` holds its maximum weight and
    the corresponding suite. ``error`` is the signature's surrogate key, and ``seed`` is its hash,
    used for deterministic sampling.
    """
    entries = salted_join(counts, suites, SUITE_KEYS, identity=ERROR)
    entries = entries.withColumn("weight", col("events") / col("length"))
    signature_stats = materialize(
        entries.groupBy("signature")
        .agg(
            count("*").alias("holders"),
            F.max(struct("weight", _suite_sort_key().alias("suite"))).alias("heaviest"),
        )
        .filter(col("holders") > 1)
        .withColumn("error", monotonically_increasing_id())
    )
    indexed_entries = lookup_join(
        entries, signature_stats, ["signature"], "left"
    ).fillna({"holders": 1})
    return materialize(
        indexed_entries.withColumn("seed", xxhash64("signature")).drop("signature")
    )


def _suite_sort_key() -> Column:
    """Return a key that sorts suites by signature count, then by ID."""
    return struct("width", "suite")


def _weighted_minhashes(entries: DataFrame, num_hashes: int) -> DataFrame:
    """Compute each suite's MinHash values (``draws``), sampling errors by squared weight."""
    sample_hash = xxhash64("seed", "draw")
    uniform = (pmod(sample_hash, lit(_UNIFORM_STEPS)) + 0.5) / _UNIFORM_STEPS
    return (
        entries.withColumn("draw", explode(sequence(lit(1), lit(num_hashes))))
        .groupBy("suite", "test_suite", "width", "draw")
        .agg(min_by(sample_hash, -log(uniform) / col("weight") ** 2).alias("winner"))
        .groupBy("suite", "test_suite", "width")
        .agg(
            sort_array(collect_list(struct("draw", "winner")))["winner"].alias("draws")
        )
    )


def _sorted_neighbour_pairs(suites: DataFrame, orderings: int) -> DataFrame:
    """Return the (``own``, ``other``) suite pairs that are adjacent in any MinHash ordering."""
    ordering = col("ordering")

    def get_minhash(position: Column) -> Column:
        """Return the ordering's own hash at position 1, and a pseudorandom one elsewhere."""
        random_index = pmod(F.hash(ordering, position), lit(orderings))
        return get("draws", when(position == 1, ordering).otherwise(random_index))

    sort_keys = materialize(
        suites.withColumn("ordering", explode(sequence(lit(0), lit(orderings - 1))))
        .withColumn(
            "key", transform(sequence(lit(1), lit(_DRAWS_PER_ORDERING)), get_minhash)
        )
        .withColumn("lead", get("key", 0))
        # Vary the tie-breaker so suites with identical hashes sort differently in each ordering.
        .withColumn("lot", xxhash64("lead", "width", "test_suite"))
        .select(_suite_sort_key().alias("own"), "lead", "key", "lot")
    )
    pairs = with_running_aggregates(
        sort_keys, ["lead"], ["key", "lot", "own"], other=last_non_null(col("own"))
    )
    return pairs.filter(col("other").isNotNull()).select("own", "other")


def _max_weight_pairs(shared_entries: DataFrame) -> DataFrame:
    """Pair each suite with the max-weight suite for the error that adds most to their similarity.

    This resolves the many suites that share only a single widespread error.
    """
    contribution = struct(col("weight") * col("heaviest.weight"), "heaviest.suite")
    candidates = shared_entries.withColumn("own", _suite_sort_key()).filter(
        col("own") != col("heaviest.suite")
    )
    return candidates.groupBy("own").agg(F.max(contribution)["suite"].alias("other"))


def _unresolved_suites(
    shared_entries: DataFrame, initial_matches: DataFrame
) -> DataFrame:
    """Return suites whose initial match may be improved, with the threshold ``to_match``."""
    weight = col("weight")
    similarity = zeroifnull("similarity")
    upper_bound = least(sqrt(F.sum(weight**2)), F.sum(weight * col("heaviest.weight")))
    return (
        shared_entries.groupBy("suite")
        .agg(upper_bound.alias("limit"))
        .join(initial_matches, "suite", "left")
        .filter(col("limit") > similarity + _ROUNDING_TOLERANCE)
        .select("suite", (similarity - _ROUNDING_TOLERANCE).alias("to_match"))
    )


def _count_tiles(suites: DataFrame) -> int:
    """Return the minimum tile count such that each tile fits in a task and each core gets a block.

    A profile is replicated up to once per tile, so fewer, larger tiles are preferred.
    """
    num_cores = suites.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(math.sqrt(num_cores), suites.count() / (_TILE_SCALE * joins.TILE_ROWS))
    )


def _candidate_tiles(tiled_entries: DataFrame, initial_matches: DataFrame) -> DataFrame:
    """Pair each unresolved ``suite`` with every ``tile`` that may contain its nearest neighbour.

    A pair's similarity comes from its rarest shared error and from more common ones, so the bounds
    at that error cap it. Tiles are pruned using the maximum bounds of their suites for each error.
    This skips the many suites with a low weight for a hot error, unless they share a tile with a
    high-weight suite.
    """
    bounds = _with_cosine_bounds(tiled_entries)
    weight = col("weight")
    threshold = col("to_match")
    query_entries = materialize(
        salted_join(
            bounds,
            materialize(_unresolved_suites(tiled_entries, initial_matches)),
            ["suite"],
            identity=_ENTRY_KEYS,
        )
        .filter(least("reach", weight * col("heaviest") + col("ceiling")) > threshold)
        .select(*_ENTRY_KEYS, "weight", "rest", "ceiling", "to_match")
    )
    tile_bounds = bounds.groupBy("error", "tile").agg(
        *(F.max(name).alias(f"other_{name}") for name in ("weight", "rest", "ceiling"))
    )
    prefix_bound = least(col("rest") * col("other_rest"), "ceiling", "other_ceiling")
    return materialize(
        salted_join(query_entries, tile_bounds, ["error"], identity=_ENTRY_KEYS)
        .filter(weight * col("other_weight") + prefix_bound > threshold)
        .select("suite", "tile", "to_match")
        .distinct()
    )


def _score_blocks(blocks: DataFrame) -> DataFrame:
    """Score each block's query suites against its tile, keeping similarities above ``to_match``."""
    entry_columns = ("suite", "length", "events")
    is_query = col("to_match").isNotNull()
    return (
        blocks.groupBy("meeting", "error")
        .agg(
            collect_list(when(is_query, struct(*entry_columns, "to_match"))).alias(
                "visitors"
            ),
            collect_list(when(~is_query, struct(*entry_columns))).alias("hosts"),
        )
        .select("meeting", "hosts", inline("visitors"))
        .select("*", inline("hosts").alias("partner", "other_length", "other_events"))
        .filter(col("suite") != col("partner"))
        .groupBy("suite", "partner", "meeting")
        .agg(_cosine().alias("similarity"), F.max("to_match").alias("to_match"))
        .filter(col("similarity") > col("to_match"))
        .drop("meeting", "to_match")
    )


def _partition_into_blocks(
    candidate_tiles: DataFrame, tiled_entries: DataFrame, party_size: int
) -> DataFrame:
    """Create one partition per block, holding the entries of a tile and a batch of query suites.

    A batch has at most roughly ``party_size`` suites. ``meeting`` is the block ID, and grouping by
    it requires no further shuffle.
    """
    num_batches = col("parties")
    last_block_id = col("last_meeting")
    tiles = materialize(
        candidate_tiles.groupBy("tile")
        .agg(ceil(count("*") / party_size).alias("parties"))
        .withColumn("last_meeting", F.sum(num_batches).over(Window.orderBy("tile")) - 1)
    )
    (num_blocks,) = tiles.agg(F.sum(num_batches)).first()
    entries = tiled_entries.select(*_ENTRY_KEYS, "length", "events")

    block_id = (last_block_id - pmod(xxhash64("suite"), num_batches)).alias("meeting")
    block_assignments = lookup_join(candidate_tiles, tiles, ["tile"]).select(
        "suite", block_id, "to_match"
    )
    tile_block_ids = explode(
        sequence(last_block_id - num_batches + 1, last_block_id)
    ).alias("meeting")
    replicated_entries = lookup_join(tiled_entries, tiles, ["tile"]).select(
        *entries.columns, tile_block_ids
    )
    return (
        lookup_join(entries, block_assignments, ["suite"])
        .unionByName(replicated_entries, allowMissingColumns=True)
        .withColumn("meeting", col("meeting").cast("int"))
        .repartitionById(num_blocks or 1, "meeting")
    )


def _with_cosine_bounds(shared_entries: DataFrame) -> DataFrame:
    """Add similarity upper bounds for each entry's prefix: its suite's more common errors.

    ``rest`` is the L2 norm of the prefix, and ``reach`` is the norm including the entry.
    ``ceiling`` is the dot product of the prefix with the maximum weight of each error.
    """
    weight = col("weight")
    prefix_sums = with_running_aggregates(
        shared_entries.withColumns(
            {"rarity": -col("holders"), "heaviest": col("heaviest.weight")}
        ),
        ["suite"],
        ["rarity", "error"],
        squares=total(weight**2),
        ceiling=total(weight * col("heaviest")),
    )
    prefix_norm = sqrt("squares")
    inclusive_norm = sqrt(col("squares") + weight**2)
    norms = prefix_norm.alias("rest"), inclusive_norm.alias("reach")
    return materialize(
        prefix_sums.select(
            *_ENTRY_KEYS, "tile", "weight", "heaviest", "ceiling", *norms
        )
    )


def _score_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each pair's cosine similarity in both directions.

    Only the profile with fewer signatures is expanded, so a very large one is just probed.
    """
    pairs = pairs.select(
        least("own", "other")["suite"].alias("narrow"),
        greatest("own", "other")["suite"].alias("wide"),
    ).distinct()
    counts = entries.select(*_ENTRY_KEYS, "events", "length")
    smaller_profiles = counts.toDF("narrow", "error", "events", "length")
    larger_profiles = counts.toDF("wide", "error", "other_events", "other_length")
    terms = lookup_join(
        lookup_join(pairs, smaller_profiles, ["narrow"]),
        larger_profiles,
        ["wide", "error"],
    )
    scores = terms.groupBy("narrow", "wide").agg(_cosine().alias("similarity"))
    symmetric_pairs = stack(lit(2), "narrow", "wide", "wide", "narrow")
    return scores.select(symmetric_pairs.alias("suite", "partner"), "similarity")


def _cosine() -> Column:
    """Return the cosine similarity aggregate over a pair's shared errors.

    The summed terms are whole numbers, so summation order cannot affect ties.
    """
    dot_product = F.sum(col("events").cast("double") * col("other_events"))
    return least(dot_product / F.max(col("length") * col("other_length")), lit(1.0))


def _best_matches(scores: DataFrame) -> DataFrame:
    """Return each suite's highest-scoring match, breaking ties by lowest ``partner``.

    Each task shuffles only its local best match per suite.
    """
    rank_window = Window.partitionBy("suite").orderBy(desc("similarity"), "partner")
    ranked = scores.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") == 1).drop("place")
