"""Corpus-wide removal of exact and near-duplicate lines.

Each line is represented by its set of character shingles. MinHash LSH generates candidates, exact
Jaccard similarity verifies them, and union-find merges the matches into connected components. The
first line of each component is kept, ordered by document id and then line number.

Lines are split on LF and compared without normalisation. They are identified by a 64-bit hash, so
among 10**11 distinct lines about one in 400 million is treated as a duplicate due to a collision.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    inline,
    lit,
    ltrim,
    octet_length,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from failsift.llm.linking import TileSize, jaccard_reaches, linked_components
from failsift.llm.prefix_filter import PrefixFilter
from failsift.llm.ragged import Ragged, code_points, shingle_hashes
from failsift.llm.storage import stage_table
from failsift.llm.tasks import map_text, sanitize_text

# Small enough for a chunk's hashes to stay in the CPU cache across all permutations.
_SIGNATURE_CHUNK_BYTES = 1 << 17
_PERMUTATION_SEED = 20_000_509

# Hot buckets are detected by sampling. This only affects how a bucket is processed; none is skipped.
_SAMPLE_ONE_IN = 32
_HOT_BUCKET_SAMPLE_THRESHOLD = 4
_MAX_HOT_BUCKETS = 20_000


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for matching lines.

    A line shorter than ``shingle_chars`` is a single shingle, so it matches only exact duplicates.
    """

    shingle_chars: int = 7
    threshold: float = 0.8
    bands: int = 16
    band_rows: int = 5

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity share an LSH bucket.

        This is 0.998 at the default threshold.
        """
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def buckets(self, lines: pa.Array) -> pa.ListArray:
        """Return one bucket hash per MinHash band for each non-empty line."""
        hashes, offsets = shingle_hashes(
            code_points(lines), self.shingle_chars, np.uint32
        )
        odd_hashes = hashes | 1
        multipliers = (
            np.random.PCG64(_PERMUTATION_SEED).random_raw((self.bands, self.band_rows))
            | 1
        )
        buckets = np.zeros((self.bands, len(lines)), np.uint64)
        permuted = np.empty_like(odd_hashes)
        for band, band_multipliers in zip(buckets, multipliers):
            for multiplier in band_multipliers:
                np.multiply(odd_hashes, multiplier.astype(np.uint32), out=permuted)
                band += np.minimum.reduceat(permuted, offsets[:-1]) * multiplier
        bucket_offsets = np.arange(len(lines) + 1) * self.bands
        return Ragged(buckets.T.ravel().view(np.int64), bucket_offsets).to_arrow()

    def shingles(self, lines: pa.Array) -> Ragged:
        """Return each line's shingle hashes, including duplicates."""
        return shingle_hashes(code_points(lines), self.shingle_chars)

    def are_linked(self, lines: pa.Array) -> np.ndarray:
        """Return a mask of the line pairs whose exact Jaccard similarity meets the threshold."""
        return jaccard_reaches(self.shingles(lines), self.threshold)


def remove_duplicate_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row.

    Blank lines are always kept, and a null text counts as one empty line. Null ids sort first.
    Rows with the same id and text are treated as one document and get the same result.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    texts = docs.select(doc_key.alias("doc"), sanitize_text().alias("text"))
    nodes = stage_table(_distinct_lines(texts, config))
    members = _with_lines(stage_table(_candidate_blocks(nodes)), nodes, texts)
    prefix_filter = PrefixFilter("content", config.shingles, config.threshold)
    roots = linked_components(members, config.are_linked, tile, prefix_filter.regroup)

    components = nodes.join(roots, "node", "left").groupBy(coalesce("root", "node"))
    first_lines = components.agg(F.min("place").alias("place")).select("place.*")
    kept_lines = first_lines.groupBy("doc").agg(
        sort_array(collect_list("number")).alias("kept")
    )
    return _rebuild_texts(texts, stage_table(kept_lines))


def _distinct_lines(texts: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return one ``node`` per distinct line, with its ``buckets`` and first occurrence (``place``).

    Each blank line gets its own node and no buckets, so it is always kept.
    """
    lines = texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
    has_word = ltrim("line", lit(string.whitespace)) != ""
    minhash_input = when(has_word, col("line")).otherwise(" ")
    buckets = map_text(
        minhash_input, config.buckets, "array<bigint>", _SIGNATURE_CHUNK_BYTES
    )
    occurrences = lines.select(
        when(has_word, xxhash64("line"))
        .otherwise(xxhash64("doc", "number"))
        .alias("node"),
        struct("doc", "number").alias("place"),
        when(has_word, buckets).alias("buckets"),
    )
    agg_exprs = F.min("place").alias("place"), first("buckets").alias("buckets")
    return occurrences.groupBy("node").agg(*agg_exprs)


def _candidate_blocks(nodes: DataFrame) -> DataFrame:
    """Return the candidate blocks (``neighbourhoods``) of each ``node`` that shares a bucket.

    A block is keyed by its bucket's smallest node, so buckets holding the same lines collapse into
    one block. Block keys for hot buckets are broadcast to avoid sorting skewed window partitions.
    """
    postings = nodes.select(explode("buckets").alias("bucket"), "node")
    hot_buckets = stage_table(
        postings.filter(col("node") % _SAMPLE_ONE_IN == 0)
        .groupBy("bucket")
        .agg(count("*").alias("sampled"), F.min("node").alias("neighbourhood"))
        .filter(col("sampled") >= _HOT_BUCKET_SAMPLE_THRESHOLD)
        .orderBy(desc("sampled"), "bucket")
        .limit(_MAX_HOT_BUCKETS)
    )
    hot_rows = postings.join(broadcast(hot_buckets), "bucket").select(
        "node", "neighbourhood"
    )
    regular_rows = postings.join(broadcast(hot_buckets), "bucket", "left_anti").select(
        "node", F.min("node").over(Window.partitionBy("bucket")).alias("neighbourhood")
    )
    pairs = regular_rows.unionByName(hot_rows).filter(
        col("node") != col("neighbourhood")
    )
    members = pairs.withColumn(
        "node", explode(array("node", "neighbourhood"))
    ).distinct()
    return members.groupBy("node").agg(
        collect_list("neighbourhood").alias("neighbourhoods")
    )


def _with_lines(candidates: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per candidate and block, with the line text from its first occurrence."""
    line_refs = (
        nodes.join(candidates, "node")
        .groupBy("place.doc")
        .agg(
            collect_list(struct("place.number", "node", "neighbourhoods")).alias(
                "wanted"
            )
        )
    )
    content = _lines_at(col("wanted.number")).alias("content")
    joined = texts.join(_with_hash_join_hint(line_refs), "doc").select(
        "wanted", content
    )
    return joined.select(inline(arrays_zip("wanted", "content"))).select(
        explode("wanted.neighbourhoods").alias("neighbourhood"),
        "wanted.node",
        octet_length("content").alias("size"),
        "content",
    )


def _rebuild_texts(texts: DataFrame, kept_lines: DataFrame) -> DataFrame:
    indices = coalesce("kept", array().cast("array<int>"))
    n_lines = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    n_removed = col("n_lines") - size(indices)
    deduped_text = array_join(_lines_at(indices), "\n")
    texts = texts.withColumn("n_lines", n_lines.cast("bigint"))
    return texts.join(_with_hash_join_hint(kept_lines), "doc", "left").select(
        "doc.doc_id",
        when(n_removed == 0, col("text")).otherwise(deduped_text).alias("text"),
        "n_lines",
        n_removed.alias("n_removed"),
    )


def _with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with this narrow table as the build side, to avoid sorting texts."""
    return df.hint("shuffle_hash")


def _lines_at(indices: Column) -> Column:
    """Select the lines of ``text`` at ``indices``. The outer lambda ensures it is split only once."""
    split_once = array(split("text", "\n"))
    return transform(
        split_once, lambda lines: transform(indices, lambda idx: lines[idx])
    )[0]
