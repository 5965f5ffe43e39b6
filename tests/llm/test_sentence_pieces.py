import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from failsift.llm import queries
from failsift.llm.lattice import build_trie
from failsift.llm.sentence_pieces import (
    Decoder,
    Encoder,
    decode,
    encode,
    encode_documents,
)
from failsift.llm.storage import tokenizer_path
from failsift.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    bag,
    make_documents_df,
    generate_text,
    read_stored_rows,
)

MODEL_PATH = tokenizer_path(queries.SENTENCE_PIECE_MODEL)
MODEL = MODEL_PATH.read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL)
ENCODER = Encoder(MODEL)
DECODER = Decoder(MODEL)
COUNTER = TokenCounter(MODEL)


def test_trie_shares_nodes_for_common_prefixes():
    trie = build_trie(pa.array(["tea", "a", "ten", "té", "t"]))
    assert trie.characters == "ateané"
    assert trie.depths.tolist() == [1, 1, 2, 3, 3, 2]
    assert trie.is_terminal.tolist() == [True, True, False, True, True, True]
    assert trie.ranks.tolist() == [2, 0, 3, 4, 1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" \n\r▁aeinrst.=1", max_size=60), min_size=1, max_size=5
    )
)
def test_ids_counts_and_decoded_texts_match_sentencepiece(texts):
    expected = REFERENCE_PROCESSOR.encode(texts)
    ids = ENCODER(pa.array(texts))
    assert ids.to_pylist() == expected
    assert COUNTER(pa.array(texts)).to_pylist() == list(map(len, expected))
    assert DECODER(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_peak_memory_is_linear_in_word_length():
    word = "".join(generate_text(0, 10_000).split())
    tracemalloc.start()
    ids = ENCODER(pa.array([word]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.to_pylist() == [REFERENCE_PROCESSOR.encode(word)]
    assert peak_bytes < 500 * len(word)


def test_unigram_model_produces_optimal_segmentation():
    # Append a protobuf field that overrides the model type to unigram, keeping the same vocabulary.
    model = MODEL + b"\x12\x02\x18\x01"
    unigram_processor = SentencePieceProcessor(model_proto=model)
    texts = generate_text(0, 400).split()
    ids = Encoder(model)(pa.array(texts)).to_pylist()
    scores = [sum(unigram_processor.get_score(token_ids)) for token_ids in ids]
    assert scores == [
        sum(unigram_processor.get_score(token_ids))
        for token_ids in unigram_processor.encode(texts)
    ]
    assert ids != REFERENCE_PROCESSOR.encode(texts)
    assert unigram_processor.decode(ids) == texts
    assert TokenCounter(model)(pa.array(texts)).to_pylist() == list(map(len, ids))


def test_encodes_and_counts_tokens_for_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (200, "a ▁ mark", None)]
    encoded_rows = [
        (doc_id, text or "", REFERENCE_PROCESSOR.encode(text or ""))
        for doc_id, text, _ in rows
    ]
    docs_df = make_documents_df(spark, rows)
    assert bag(encode_documents(docs_df, MODEL_PATH)) == bag(
        (doc_id, ids, len(ids), "▁" not in text) for doc_id, text, ids in encoded_rows
    )
    decoded_df = docs_df.select(decode(encode("text", MODEL_PATH), MODEL_PATH))
    assert bag(decoded_df) == bag(
        (text.replace("▁", " "),) for _, text, _ in encoded_rows
    )
    assert bag(count_tokens(docs_df, MODEL_PATH)) == bag(
        (
            doc_id,
            len(ids),
            num_bytes := len(text.encode()),
            num_bytes / len(ids) if ids else None,
        )
        for doc_id, text, ids in encoded_rows
    )


def test_decodes_edge_case_token_ids(spark):
    hello_ids = REFERENCE_PROCESSOR.encode("Hello")
    unknown_text = REFERENCE_PROCESSOR.decode([0])
    invalid_byte_id = REFERENCE_PROCESSOR.piece_to_id("<0xFF>")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *hello_ids, 2], "Hello"),
        ([invalid_byte_id], "\ufffd"),
    ]
    cases.append(([*hello_ids, None, -1, 10**6], "Hello" + unknown_text * 3))
    cases_df = spark.createDataFrame(cases, "ids array<int>, text string")
    assert bag(cases_df.select("ids", decode("ids", MODEL_PATH))) == bag(cases)


@pytest.mark.parametrize(
    "query", [queries.sentence_piece_encoding, queries.token_counts]
)
def test_token_counts_for_stored_documents_match_sentencepiece(
    spark, sample_dir, query
):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(REFERENCE_PROCESSOR.encode(text))) for doc_id, text in rows
    ]
    assert bag(query(spark, sample_dir).select("doc_id", "n_tokens")) == bag(expected)
