from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, sqrt

from failsift.llm.linking import intersection_sizes
from failsift.llm.ngrams import count_ngrams
from failsift.llm.ragged import Ragged, code_points, split_words, sliding_windows
from failsift.llm.tasks import chunks, map_groups
from failsift.llm.word_cache import WordCache
from tests.llm.support import bag, words

no_deadline = settings(deadline=None)
texts = st.lists(st.text(" \t\n\x0b\x1c\xa0abé😀", max_size=12), min_size=1, max_size=6)
digit_rows = st.lists(st.lists(st.integers(1, 9), max_size=7), min_size=1, max_size=6)


def make_ragged(rows):
    return Ragged.from_arrow(pa.array(rows, pa.list_(pa.int64())))


@no_deadline
@given(texts)
def test_split_words_and_code_points_handle_sliced_arrays(input_texts):
    array = pa.array(["before", *input_texts, "after"])[1:-1]
    assert split_words(array).to_pylist() == [words(text) for text in input_texts]
    assert ["".join(map(chr, row)) for row in code_points(array).rows()] == input_texts


@no_deadline
@given(digit_rows, st.integers(1, 4))
def test_sliding_windows_do_not_cross_row_boundaries(rows, width):
    def expected_windows(row):
        digits = "".join(map(str, row)).ljust(width if row else 0, "0")
        return [
            int(digits[start : start + width])
            for start in range(len(digits) - width + 1)
        ]

    windows = sliding_windows(make_ragged(rows), width, np.uint64(10))
    assert windows.to_arrow().to_pylist() == list(map(expected_windows, rows))


@no_deadline
@given(digit_rows)
def test_intersection_sizes(rows):
    expected = [[len(set(a) & set(b)) for b in rows] for a in rows]
    assert intersection_sizes(make_ragged(rows)).tolist() == expected


def test_ngrams_are_counted_per_text():
    input_texts = ["banana", "", "a", "ab", "nanana"]
    vectors = count_ngrams(code_points(pa.array(input_texts)), (2, 3))
    for text, counts in zip(
        input_texts, vectors.features.with_values(vectors.weights).rows()
    ):
        expected_counts = Counter(
            text[i : i + n] for n in (2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts) == sorted(expected_counts.values())


def test_only_single_item_chunks_exceed_size_limit():
    bounds = [
        (chunk.start, chunk.stop) for chunk in chunks(np.array([4, 6, 1, 50, 5, 5]), 10)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 4), (4, 6)]


def test_word_cache_memoizes_until_full():
    cache_misses = []

    def compute_lengths(uncached_words):
        cache_misses.extend(uncached_words.to_pylist())
        return pc.utf8_length(uncached_words)

    cache = WordCache(compute_lengths, max_bytes=30)
    for batch in (["a", "bb"], ["long" * 9, "bb", "a"], ["bb", "long" * 9]):
        assert cache(pa.array(batch)).to_pylist() == list(map(len, batch))
    assert cache_misses == ["a", "bb", "long" * 9, "long" * 9]


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})

    def count_by_key(batch):
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        yield pa.record_batch({"key": keys, "count": counts})

    df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    group_counts = map_groups(df, "key", count_by_key, "key bigint, count bigint")
    assert bag(group_counts) == bag((key, 2 * key + 1) for key in range(20))
