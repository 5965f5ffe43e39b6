"""Text scoring with a byte-level context-tree weighting model and a word unigram baseline.

Both models use the same tokens: the words of a text after ASCII lower-casing, plus an end token.
Both are fitted on the full counts of all training texts and are not updated during scoring.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from failsift.llm.context_tree import gram_probabilities
from failsift.llm.ragged import to_ragged_bytes, split_words, sliding_windows
from failsift.llm.token_weights import (
    BROADCAST_TOKENS,
    Tokenizer,
    count_corpus,
    sum_weights,
)

CONTEXT_BYTES = 4

# End-of-text and start-padding sentinels. They cannot occur in lower-cased text.
END, START = "E", "S"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    context_bytes: int = CONTEXT_BYTES,
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> DataFrame:
    """Score every row with models trained on the rows where ``is_training`` is true.

    - ``held_out``: whether the row was excluded from training (``is_training`` is false or null).
    - ``n_tokens``, ``n_known``: the row's token count, and how many of those occur in training.
    - ``train_tokens``: the number of training tokens, the same in every row.
    - ``base_score``: log10 probability under the unigram model with add-0.5 smoothing.
    - ``score``: log10 probability of the space-joined tokens under the context-tree model.
    - ``bits_per_byte``: ``score`` as a code length. Lower means more similar to the training texts.

    A null or empty text has only the end token. Duplicate rows are each counted and scored, and
    null ids pass through. With no training rows, every byte costs 8 bits.
    """
    df = docs.select(
        "doc_id", (~is_training.eqNullSafe(True)).alias("held_out"), "text"
    )
    word_tokenizer = Tokenizer(word_tokens, "string")
    ngram_tokenizer = Tokenizer(
        partial(byte_grams, context_bytes=context_bytes), "bigint"
    )
    ngram_table = gram_probabilities(
        count_corpus(df, ngram_tokenizer, ~col("held_out")), context_bytes
    )

    word_counts = count_corpus(df, word_tokenizer, ~col("held_out"))
    count = col("count")
    train_tokens, vocab_size = word_counts.agg(
        zeroifnull(F.sum(count)), count_if(count > 0)
    ).first()
    unigram_log_prob = log10((count + 0.5) / (train_tokens + 0.5 * (vocab_size + 1)))
    word_table = word_counts.withColumn("weight", unigram_log_prob)

    tables = {
        "words": (word_tokenizer, word_table),
        "grams": (ngram_tokenizer, ngram_table),
    }
    return sum_weights(df, tables, broadcast_tokens).select(
        "doc_id",
        "held_out",
        col("words.tokens").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        col("words.total").alias("base_score"),
        col("grams.total").alias("score"),
        (-math.log2(10) * col("grams.total") / col("grams.tokens")).alias(
            "bits_per_byte"
        ),
    )


def word_tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into lower-cased words and append ``END``."""
    lowered = pc.ascii_lower(texts.cast(pa.string()))
    return split_words(pc.binary_join_element_wise(lowered, END, " "))


def byte_grams(texts: pa.Array, context_bytes: int) -> pa.ListArray:
    """Pack each byte of a text's joined tokens and its preceding context into one integer."""
    joined = pc.binary_join(word_tokens(texts), " ")
    padded = pc.binary_join_element_wise(START * context_bytes, joined, "")
    ngrams = sliding_windows(
        to_ragged_bytes(padded), context_bytes + 1, base=np.uint64(256)
    )
    return ngrams.with_values(ngrams.values.view(np.int64)).to_arrow()
