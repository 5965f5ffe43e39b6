"""Near-duplicate document detection with bottom-k sketches.

Each document is represented as its set of word shingles, after ASCII lowercasing. Shingles are
hashed with a single 64-bit hash function, and a sketch holds the ``k`` smallest hashes of a set.
An inverted index on those hashes generates candidate pairs, the union of two sketches estimates
their Jaccard similarity, and pairs that may reach the threshold are verified on their full sets.

Similar sketches differ in few hashes, so they must share one of their rarest. Only those hashes
generate candidates, which keeps the long posting lists of common phrases out of the search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from failsift.llm.exact_dedup import text_digest
from failsift.llm.linking import (
    LinkPredicate,
    TileSize,
    as_fraction,
    intersection_sizes,
    jaccard_reaches,
    linked_components,
)
from failsift.llm.prefix_filter import PrefixFilter
from failsift.llm.ragged import (
    Ragged,
    dictionary_encode,
    lengths_to_offsets,
    shingle_hashes,
    sorted_unique,
    split_words,
)
from failsift.llm.screening import screen
from failsift.llm.storage import stage_table
from failsift.llm.tasks import map_text, struct_array, sanitize_text
from failsift.operators.joins import lookup_join

# Repetitive texts have few distinct shingles, so memory use is also estimated from text length.
_BYTES_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    A text with fewer than ``shingle_words`` words yields a single shingle. ``miss_rate`` bounds the
    false negative rate for a pair exactly at ``threshold``; the rate falls steeply above that.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-6

    @property
    def tolerance(self) -> int:
        """Maximum number of unshared hashes in a union sketch before the pair is pruned."""
        k = self.sketch_size
        p_mismatch = float(1 - as_fraction(self.threshold))
        pmf = [
            math.comb(k, n) * p_mismatch**n * (1 - p_mismatch) ** (k - n)
            for n in range(k + 1)
        ]
        return k - int(np.searchsorted(np.cumsum(pmf[::-1]), self.miss_rate, "right"))

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return the shingle hashes of each text, including duplicates."""
        words, vocabulary = dictionary_encode(split_words(pc.ascii_lower(texts)))
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        shingles = shingle_hashes(
            words.with_values(hashes[words.values]), self.shingle_words
        )
        return shingles.with_values(shingles.values.view(np.int64))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the distinct shingle count and bottom-k sketch of each text."""
        shingle_sets = [sorted_unique(row) for row in self.shingles(texts).rows()]
        sizes = np.array([len(values) for values in shingle_sets], np.int64)
        bottom_k = np.concatenate(
            [values[: self.sketch_size] for values in shingle_sets]
        )
        sketches = Ragged(
            bottom_k, lengths_to_offsets(np.minimum(sizes, self.sketch_size))
        )
        return struct_array(n_shingles=sizes, sketch=sketches.to_arrow())

    def estimate(self, sketches: Ragged) -> np.ndarray:
        """Estimate pairwise Jaccard similarity as the shared fraction of each union sketch.

        A union sketch is the union of two sketches, up to the hash below which both are complete.
        """
        is_full = sketches.lengths == self.sketch_size
        cutoffs = np.where(
            is_full, sketches.values[sketches.offsets[1:] - 1], np.iinfo(np.int64).max
        )
        sizes = np.stack(
            [np.searchsorted(row, cutoffs, "right") for row in sketches.rows()]
        )
        intersections = intersection_sizes(sketches)
        return intersections / (sizes + sizes.T - intersections)


def mark_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and the document with that
    id is kept. Null, empty and whitespace-only texts match nothing. Null ids sort last, and rows
    with the same id and text get the same result.
    """
    return _assign_components(docs, resemblance, tile).select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Keep only the row with the smallest id in each connected component, with all its columns.

    Ties on id are broken by text digest, then arbitrarily. Rows that are neither superseded nor
    duplicated skip the shuffle whenever ``screen`` can rule them out.
    """
    duplicates = stage_table(
        _assign_components(docs, resemblance, tile)
        .groupBy("doc_id", "digest", (_row_identity() != col("first")).alias("beaten"))
        .count()
        .filter(col("beaten") | (col("count") > 1))
    )
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    candidate_rows, passthrough_rows = screen(rows, duplicates, "doc_id")
    keys_to_drop = duplicates.filter("beaten").select(_join_key())
    deduped = _deduplicate_by_key(candidate_rows, col("row")).join(
        keys_to_drop, "key", "left_anti"
    )
    return deduped.select("row").union(passthrough_rows.select("row")).select("row.*")


def _assign_components(
    docs: DataFrame, resemblance: SimilarityConfig, tile: TileSize
) -> DataFrame:
    """Return each row's id, digest, shingle count and component representative (``first``)."""
    sketch_type = "struct<n_shingles: bigint, sketch: array<bigint>>"
    sketch = map_text("text", resemblance.sketch, sketch_type).alias("sketched")
    sketched = docs.select("doc_id", text_digest().alias("digest"), sketch)
    sketched = stage_table(sketched.select("doc_id", "digest", "sketched.*"))
    # Exact duplicates become one node. Node ids are stable because the table is written eagerly.
    nodes = stage_table(
        sketched.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = stage_table(nodes.join(_candidate_blocks(nodes, resemblance), "node"))
    members = _with_texts(candidates, docs)
    prefix_filter = PrefixFilter(
        "content.text", resemblance.shingles, resemblance.threshold
    )
    roots = linked_components(
        members, _make_link_predicate(resemblance), tile, prefix_filter.regroup
    )

    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    representatives = with_roots.groupBy("root").agg(
        F.min(_row_identity()).alias("first")
    )
    by_digest = lookup_join(with_roots, representatives, ["root"]).select(
        "digest", "first"
    )
    assignments = lookup_join(sketched.drop("sketch"), by_digest, ["digest"], "left")
    return assignments.withColumn("first", coalesce("first", _row_identity()))


def _row_identity() -> Column:
    """Build a struct that identifies and orders rows, even when ids are null or duplicated."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")


def _join_key() -> Column:
    """Encode ``_row_identity`` as a single binary join key."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return concat("digest", doc_id.cast("binary")).alias("key")


def _deduplicate_by_key(docs: DataFrame, value_col: Column) -> DataFrame:
    """Keep one value per ``key``. Duplicates are dropped before the shuffle, which key joins reuse."""
    rows = docs.select("doc_id", text_digest().alias("digest"), value_col)
    keyed = rows.select(_join_key(), rows.columns[-1])
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.withColumn("copy", row_number).filter(col("copy") == 1).drop("copy")


def _candidate_blocks(nodes: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return the blocks (``neighbourhoods``) of each candidate ``node``'s rarest sketch hashes.

    A posting list is identified by its smallest node id, so the many lists shared by the same few
    documents collapse into one block.
    """
    # A hash is missing from another document's sketch if that document lacks it, or if a smaller
    # hash displaces it. A matching document has at most this many differences of either kind.
    ratio = 1 / as_fraction(resemblance.threshold) - 1
    max_mismatches = floor(col("n_shingles") * ratio.numerator / ratio.denominator)
    # A match must therefore share one of the rarest hashes, so this many common ones can be skipped.
    n_skippable = size("sketch") - least(max_mismatches, lit(resemblance.tolerance)) - 1
    postings = nodes.select(
        "node", n_skippable.alias("spare"), explode("sketch").alias("value")
    )
    posting_stats = stage_table(
        postings.groupBy("value")
        .agg(count("*").alias("holders"), F.min("node").alias("neighbourhood"))
        .filter(col("holders") > 1)
    )
    entries = sort_array(collect_list(struct("holders", "value", "neighbourhood")))
    prefix_length = size("rarest_first") - col("spare")
    block_ids = array_distinct(
        F.slice("rarest_first.neighbourhood", lit(1), prefix_length)
    )
    return (
        postings.join(posting_stats, "value")
        .groupBy("node", "spare")
        .agg(entries.alias("rarest_first"))
        .filter(prefix_length > 0)
        .select("node", block_ids.alias("neighbourhoods"))
    )


def _with_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per candidate and block, with the candidate's sketch and full text."""
    candidate_docs, _ = screen(docs.select("doc_id", "text"), candidates, "doc_id")
    texts = _deduplicate_by_key(candidate_docs, sanitize_text().alias("text"))
    joined = texts.join(candidates.select("*", _join_key()), "key")
    return joined.select(
        explode("neighbourhoods").alias("neighbourhood"),
        "node",
        greatest("n_shingles", ceil(octet_length("text") / _BYTES_PER_SHINGLE)).alias(
            "size"
        ),
        struct("sketch", "text").alias("content"),
    )


def _make_link_predicate(resemblance: SimilarityConfig) -> LinkPredicate:
    min_estimate = 1 - (resemblance.tolerance + 0.5) / resemblance.sketch_size

    def are_linked(contents: pa.StructArray) -> np.ndarray:
        sketches, texts = contents.flatten()
        adjacency = resemblance.estimate(Ragged.from_arrow(sketches)) > min_estimate
        np.fill_diagonal(adjacency, False)
        if (candidates := np.flatnonzero(adjacency.any(axis=0))).size:
            shingles = resemblance.shingles(texts.take(candidates))
            adjacency[np.ix_(candidates, candidates)] &= jaccard_reaches(
                shingles, resemblance.threshold
            )
        return adjacency

    return are_linked
