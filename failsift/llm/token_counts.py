"""Count tokens by dynamic programming over a trie, without materializing ids or shuffling.

The distinct pre-tokens in each chunk of texts are inserted into a trie. Forward scores are
computed once per shared prefix, and each terminal node stores the token count of its best path.
A text's count is the sum over its pre-tokens and equals the length of its SentencePiece encoding.
"""

from os import PathLike
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length, try_divide, zeroifnull

from failsift.llm.lattice import TRIE_CHUNK_BYTES, Lattice, Vocabulary, build_trie
from failsift.llm.ragged import dictionary_encode
from failsift.llm.tasks import cache_per_worker, map_text
from failsift.llm.word_cache import WordCache


def token_count(text: Column | str, model_path: str | PathLike) -> Column:
    """Return the number of tokens in ``text``, or 0 if it is null or empty."""
    model = Path(model_path).read_bytes()
    return map_text(
        text, cache_per_worker(lambda: TokenCounter(model)), "bigint", TRIE_CHUNK_BYTES
    )


def count_tokens(docs: DataFrame, model_path: str | PathLike) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_bytes`` and ``bytes_per_token`` for each document.

    ``bytes_per_token`` is null for texts with no tokens. Rows are processed independently, so
    null document ids and duplicate rows are preserved.
    """
    return docs.select(
        "doc_id",
        token_count("text", model_path).alias("n_tokens"),
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
    ).withColumn("bytes_per_token", try_divide("n_bytes", "n_tokens"))


class TokenCounter:
    """Counts the tokens in each text of a chunk."""

    def __init__(self, model: bytes):
        self._vocabulary = Vocabulary(model)
        self._lattice = Lattice(self._vocabulary)
        self._cache = WordCache(self._terminal_counts)

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens, dictionary = dictionary_encode(self._vocabulary.marked_words(texts))
        return pa.array(
            pre_tokens.sum_rows(self._cache(dictionary).to_numpy()[pre_tokens.values])
        )

    def _terminal_counts(self, pre_tokens: pa.Array) -> pa.Array:
        trie = build_trie(pre_tokens)
        return pa.array(self._lattice.token_counts(trie), pa.int64()).take(trie.ranks)
