"""Encode text with the Hugging Face ``tokenizers`` library, caching results per distinct word."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from failsift.llm.ragged import (
    Ragged,
    dictionary_encode,
    lengths_to_offsets,
    split_words,
)
from failsift.llm.tasks import text_chunks
from failsift.llm.word_cache import WordCache

# Contains every kind of ASCII whitespace, to detect whether a tokenizer is whitespace-sensitive.
_PROBE_TEXT = " One two,  three\n4\t(five)\r\n\nsix's\x0bé\x0cend \n"

_CALL_BYTES = 1 << 16


class CachingTokenizer:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    If the tokenizer discards whitespace, a word's encoding is independent of its context, so
    words are looked up in a bounded cache. Otherwise, each text is encoded in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        per_word_ids = [
            token_id for word in _PROBE_TEXT.split() for token_id in self._encode(word)
        ]
        self.drops_white_space = per_word_ids == self._encode(_PROBE_TEXT)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a uint32 array of token ids for each text."""
        if not self.drops_white_space:
            return [np.array(self._encode(text), "<u4") for text in texts.to_pylist()]
        words, distinct_words = dictionary_encode(split_words(texts))
        encoded = self._cache(distinct_words).take(words.values)
        return Ragged(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.offsets]
        ).rows()

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for rows in text_chunks(words, _CALL_BYTES):
            batch = words[rows].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths[rows] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return Ragged(np.array(ids, "<u4"), lengths_to_offsets(lengths)).to_arrow()
