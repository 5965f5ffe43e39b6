"""Per-document word and line statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from failsift.llm.ragged import (
    Ragged,
    to_ragged_bytes,
    dense_ids,
    filter_lists,
    dictionary_encode,
    sorted_unique,
    split_words,
)
from failsift.llm.tasks import map_text, struct_array

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any three-word window that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before them",
    "n_lettered_words": "words with a letter",
    "n_capital_words": "words whose letters are all capitals",
    "n_decorated_words": "words that end in two or more marks such as !! or ***",
    "n_sentence_ends": "words that end a sentence",
}

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DECORATED = r"[!?#*$%&|<>~^=+]{2}$"
_SENTENCE_END = r"[^.!?][.!?][\"'”’)]?$|[。！？।؟]"
_REPEAT_WIDTH = 3


def text_signals(text: Column | str = "text") -> Column:
    """Return the ``SIGNALS`` as a struct column. All counts are 0 for null or empty text."""
    fields = ", ".join(f"{name}: bigint" for name in SIGNALS)
    return map_text(text, count_signals, f"struct<{fields}>")


def count_signals(texts: pa.Array) -> pa.StructArray:
    """Compute the ``SIGNALS`` for each text. Words and lines are compared by value, not by hash."""
    words, vocab = dictionary_encode(split_words(texts))
    row_ids = words.owners()

    def sum_over_words(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return words.sum_rows(np.asarray(vocab_values)[words.values])

    vocab_bytes = to_ragged_bytes(vocab)
    raw_lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(raw_lines.values)).to_numpy() > 0
    )
    lines, _ = dictionary_encode(filter_lists(raw_lines, has_word))
    repeats_prev = (np.diff(words.values, prepend=-1) == 0) & (
        np.diff(row_ids, prepend=-1) == 0
    )
    return struct_array(
        n_words=words.lengths,
        word_chars=sum_over_words(pc.utf8_length(vocab)),
        n_symbols=sum_over_words(vocab_bytes.sum_rows(_IS_SYMBOL[vocab_bytes.values])),
        n_dup_lines=lines.lengths - _count_distinct(lines),
        n_repeat_words=words.sum_rows(_in_repeated_window(words.values, row_ids)),
        n_lines=lines.lengths,
        n_distinct_words=_count_distinct(words),
        n_stutters=words.sum_rows(repeats_prev),
        n_lettered_words=sum_over_words(pc.match_substring_regex(vocab, r"\pL")),
        n_capital_words=sum_over_words(pc.utf8_is_upper(vocab)),
        n_decorated_words=sum_over_words(pc.match_substring_regex(vocab, _DECORATED)),
        n_sentence_ends=sum_over_words(pc.match_substring_regex(vocab, _SENTENCE_END)),
    )


def _count_distinct(rows: Ragged) -> np.ndarray:
    return np.bincount(
        sorted_unique(rows.owners() << 32 | rows.values) >> 32, None, len(rows.lengths)
    )


def _in_repeated_window(word_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        row_ids[: 1 - _REPEAT_WIDTH] == row_ids[_REPEAT_WIDTH - 1 :]
    )
    ngram_ids = row_ids[starts]
    for offset in range(_REPEAT_WIDTH):
        ngram_ids = dense_ids(ngram_ids * len(word_ids) + word_ids[starts + offset])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return mask
