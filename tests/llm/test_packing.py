import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from failsift.llm import queries
from failsift.llm.packing import (
    PackingLimits,
    Piece,
    best_fit,
    pack_documents,
    sequence_pieces,
)
from failsift.llm.storage import tokenizer_path
from failsift.llm.tokenizing import CachingTokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    bag,
    make_documents_df,
    generate_text,
    read_stored_rows,
)

PATH = tokenizer_path(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(PATH))
CACHING_TOKENIZER = CachingTokenizer(PATH.read_text("utf-8"))


def ids_of(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def packed_window_sizes(sizes, limits):
    pieces = (
        Piece(doc_id, size, 0, np.zeros(size)) for doc_id, size in enumerate(sizes)
    )
    return [
        [len(piece.ids) for piece in window.pieces]
        for window in best_fit(pieces, limits)
    ]


def sequence_lengths(pieces, rows):
    """Return sorted sequence lengths, asserting gapless coverage of each document and sequence."""
    ids_by_doc = {i: ids_of(text) for i, text in rows}
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids, "<u4")[piece.start :][: piece.length]
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id]
        sequence_offsets[piece.sequence_id] += piece.length
    return sorted(sequence_offsets.values())


def test_best_fit_selects_tightest_window_and_emits_fullest():
    limits = PackingLimits(10, open_windows=2, max_padding=10)
    assert packed_window_sizes([5, 7, 2, 6, 4, 23], limits) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
        [5, 3],
    ]


def test_splits_document_to_fill_window_exceeding_max_padding():
    assert packed_window_sizes(
        [6, 6], PackingLimits(10, open_windows=1, max_padding=3)
    ) == [[6, 4], [2]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=80), st.integers(1, 5), st.integers(0, 6))
def test_only_final_open_windows_can_exceed_max_padding(
    sizes, open_windows, max_padding
):
    window_lengths = list(
        map(
            sum,
            packed_window_sizes(sizes, PackingLimits(32, open_windows, max_padding)),
        )
    )
    assert sum(window_lengths) == sum(sizes) and all(
        0 < size <= 32 for size in window_lengths
    )
    assert all(size >= 32 - max_padding for size in window_lengths[:-open_windows])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" \n\xa0\u0301Σs'1.<|", max_size=30), min_size=1, max_size=4
    )
)
def test_caching_tokenizer_matches_reference_tokenizer(texts):
    assert [[*ids, 2] for ids in CACHING_TOKENIZER(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    tokenizer_json = tokenizer_path("byte_bpe_50k.json").read_text("utf-8")
    (ids,) = CachingTokenizer(tokenizer_json)(pa.array(["two  words\n"]))
    assert ids.tolist() == Tokenizer.from_str(tokenizer_json).encode("two  words\n").ids


def test_partial_windows_are_merged_across_partitions(spark):
    rng = random.Random(0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(i, rng.randrange(90)) for i in range(400)),
            ]
        )
    )
    limits = PackingLimits(128, open_windows=4, max_padding=3)
    sequences = pack_documents(
        make_documents_df(spark, rows, partitions=20), PATH, 2, limits
    )
    lengths = sequence_lengths(sequence_pieces(sequences).collect(), rows)
    assert lengths[-1] == 128 and lengths[2] >= 125


def test_null_ids_and_duplicate_rows_are_packed_as_separate_documents(spark):
    pieces = queries.pack_for_training(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).collect()
    expected = [(doc_id, len(ids_of(text))) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert bag((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0) == bag(
        expected
    )
    assert sum(piece.length for piece in pieces) == sum(
        n_tokens for _, n_tokens in expected
    )


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b c d", 11)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, padding):
    docs = make_documents_df(spark, [(1, text)])
    (sequence,) = pack_documents(docs, PATH, 2, PackingLimits(16), pad_id=7).collect()
    assert sequence.padding == padding
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids_of(text) + [7] * padding


def test_stored_documents_are_packed_with_little_padding(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    lengths = sequence_lengths(queries.packed_pieces(spark, sample_dir).collect(), rows)
    assert lengths[-1] == 4096 and np.mean(lengths) > 0.99 * 4096
