"""Compute corpus token frequencies and sum token weights per document.

Token frequencies are highly skewed, so a bounded broadcast of the most frequent tokens resolves
most occurrences map-side. The remaining tokens are joined against the full table. This keeps the
sums exact for any vocabulary size and avoids hot join keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from failsift.llm.ragged import dictionary_encode, lengths_to_offsets
from failsift.llm.storage import stage_table
from failsift.llm.tasks import (
    map_text,
    configure_arrow_batch_size,
    struct_array,
    text_chunks,
    sanitize_text,
)

BROADCAST_TOKENS = 1 << 19

_BROADCAST_TOKEN_BYTES = 48
_CHUNK_BYTES = 4 << 20
# Histogram buckets per doubling of frequency. A bucket is broadcast in full or not at all.
_CLASSES_PER_DOUBLING = 8


@dataclass(frozen=True)
class Tokenizer:
    """A function that splits texts into token lists, and the Spark data type of its tokens."""

    split: Callable[[pa.Array], pa.ListArray]
    token_type: str


def count_corpus(
    docs: DataFrame, tokenizer: Tokenizer, is_training: Column
) -> DataFrame:
    """Count each ``token`` across all texts (``occurrences``) and training texts (``count``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, train_mask in (batch.columns for batch in batches):
            for rows in text_chunks(texts, _CHUNK_BYTES):
                tokens, vocab = dictionary_encode(tokenizer.split(texts[rows]))
                train_ids = tokens.values[
                    np.repeat(np.asarray(train_mask[rows]), tokens.lengths)
                ]
                counts = np.bincount(tokens.values), np.bincount(
                    train_ids, minlength=len(vocab)
                )
                yield pa.record_batch(
                    [vocab, *counts], ["token", "occurrences", "count"]
                )

    configure_arrow_batch_size()
    schema = f"token {tokenizer.token_type}, occurrences bigint, count bigint"
    return stage_table(
        docs.select(sanitize_text().alias("text"), is_training.alias("trains"))
        .mapInArrow(count_batches, schema)
        .groupBy("token")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("count").alias("count"))
    )


def sum_weights(
    docs: DataFrame,
    tables: dict[str, tuple[Tokenizer, DataFrame]],
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> DataFrame:
    """Replace ``text`` with one struct column per weight table, scanning the texts once.

    Each table must have the ``count_corpus`` columns plus ``weight`` for every token in ``docs``.
    Each struct holds the token count (``tokens``), the number seen in training (``known``) and
    the sum of all token weights (``total``). ``broadcast_tokens`` only affects performance.
    """
    head_sums = {
        name: _sum_broadcast_weights(tokenizer, weights_df, broadcast_tokens)
        for name, (tokenizer, weights_df) in tables.items()
    }
    # The nondeterministic row ids are safe because the table is materialized immediately.
    indexed_df = docs.withColumns(head_sums).withColumn(
        "_row", monotonically_increasing_id()
    )
    partial_df = stage_table(indexed_df.drop("text"))

    def sum_rare(name: str) -> DataFrame:
        rare_df = partial_df.select("_row", explode(f"{name}.rare").alias("token"))
        known_count = count_if(col("count") > 0)
        sums = struct(known_count.alias("known"), F.sum("weight").alias("total"))
        return (
            rare_df.join(tables[name][1], "token")
            .groupBy("_row")
            .agg(sums.alias(f"_rare_{name}"))
        )

    def merge_sums(name: str) -> Column:
        sums = (
            (col(name)[field] + zeroifnull(col(f"_rare_{name}")[field])).alias(field)
            for field in ("known", "total")
        )
        return struct(f"{name}.tokens", *sums).alias(name)

    joined_df = reduce(
        lambda df, name: df.join(sum_rare(name), "_row", "left"), tables, partial_df
    )
    return joined_df.select(*docs.drop("text").columns, *map(merge_sums, tables))


def _sum_broadcast_weights(
    tokenizer: Tokenizer, weights_df: DataFrame, limit: int
) -> Column:
    """Compute each text's partial sums over broadcast tokens, listing the rest in ``rare``."""
    lookup = weights_df.sparkSession.sparkContext.broadcast(
        _most_frequent(weights_df, limit)
    )

    def compute_partial_sums(texts: pa.Array) -> pa.StructArray:
        tokens, vocab = dictionary_encode(tokenizer.split(texts))
        # Arrow rehashes the second argument on every call, so pass the smaller array there.
        indices = pc.index_in(lookup.value["token"], vocab)
        matched, indices = (
            lookup.value.filter(indices.is_valid()),
            indices.drop_null().to_numpy(),
        )

        def map_to_tokens(values: np.ndarray) -> np.ndarray:
            vocab_values = np.zeros(len(vocab), values.dtype)
            vocab_values[indices] = values
            return vocab_values[tokens.values]

        is_rare = ~map_to_tokens(np.ones(len(indices), bool))
        rare_offsets = pa.array(
            lengths_to_offsets(tokens.sum_rows(is_rare)), pa.int32()
        )
        return struct_array(
            tokens=tokens.lengths,
            known=tokens.sum_rows(map_to_tokens(matched["count"].to_numpy() > 0)),
            total=tokens.sum_rows(map_to_tokens(matched["weight"].to_numpy())),
            rare=pa.ListArray.from_arrays(
                rare_offsets, vocab.take(tokens.values[is_rare])
            ),
        )

    fields = f"tokens: bigint, known: bigint, total: double, rare: array<{tokenizer.token_type}>"
    return map_text("text", compute_partial_sums, f"struct<{fields}>", _CHUNK_BYTES)


def _most_frequent(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` most frequent short tokens, using a histogram to avoid a sort."""
    short_df = df.filter(
        octet_length(col("token").cast("string")) <= _BROADCAST_TOKEN_BYTES
    )
    frequency_bucket = floor(log2("occurrences") * _CLASSES_PER_DOUBLING)
    histogram = sorted(
        short_df.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    running_totals = np.cumsum([n_tokens for _, n_tokens in histogram])
    over_limit = [
        bucket for (bucket, _), total in zip(histogram, running_totals) if total > limit
    ]
    frequent_df = short_df.filter(frequency_bucket > max(over_limit, default=-1))
    return frequent_df.select("token", "count", "weight").toArrow().combine_chunks()
