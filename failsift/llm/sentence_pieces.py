"""SentencePiece encoding (shared-prefix Viterbi) and decoding. Neither requires a shuffle.

Token ids match the SentencePiece library for unigram and BPE models with byte fallback and no
user-defined symbols. Without byte fallback, each unknown character maps to one unknown id.
The model file is read on the driver and serialized with the tasks.
"""

from functools import partial
from os import PathLike
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from failsift.llm.lattice import (
    TRIE_CHUNK_BYTES,
    WORD_MARK,
    Lattice,
    Vocabulary,
    build_trie,
)
from failsift.llm.ragged import (
    Ragged,
    to_ragged_bytes,
    dictionary_encode,
    lengths_to_offsets,
)
from failsift.llm.tasks import cache_per_worker, chunks, map_text, struct_array
from failsift.llm.word_cache import WordCache

_ID_BYTES = 4
_DECODE_CHUNK_IDS = 1 << 18


def encode(text: Column | str, model_path: str | PathLike) -> Column:
    """Encode text as an ``array<int>`` of token ids. Null or empty text yields an empty array."""
    model = Path(model_path).read_bytes()
    return map_text(
        text, cache_per_worker(lambda: Encoder(model)), "array<int>", TRIE_CHUNK_BYTES
    )


def decode(ids: Column | str, model_path: str | PathLike) -> Column:
    """Decode an array of token ids to text.

    A null array decodes to an empty string. Control ids are skipped, null and out-of-vocabulary
    ids are treated as the unknown id, and invalid UTF-8 is replaced with U+FFFD.
    """
    model = Path(model_path).read_bytes()
    decoder = cache_per_worker(lambda: Decoder(model))

    def apply(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return arrow_udf(apply, "string")(ids)


def encode_documents(docs: DataFrame, model_path: str | PathLike) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode to the original text, which holds unless
    normalization is lossy (e.g. the word marker U+2581 decodes to a space). Rows are encoded
    independently, so null document ids and duplicate rows are preserved.
    """
    model = Path(model_path).read_bytes()
    kernel = cache_per_worker(
        lambda: partial(_encode_and_check, Encoder(model), Decoder(model))
    )
    result_type = "struct<ids: array<int>, n_tokens: bigint, round_trips: boolean>"
    encoded = map_text("text", kernel, result_type, TRIE_CHUNK_BYTES).alias("encoded")
    return docs.select("doc_id", encoded).select("doc_id", "encoded.*")


class Encoder:
    """Encodes a chunk of texts, segmenting each distinct word once."""

    def __init__(self, model: bytes):
        self._vocabulary = Vocabulary(model)
        self._lattice = Lattice(self._vocabulary)
        self._cache = WordCache(self._segment)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, distinct_words = dictionary_encode(self._vocabulary.marked_words(texts))
        id_bytes, word_offsets = to_ragged_bytes(
            self._cache(distinct_words).take(words.values)
        )
        return Ragged(
            id_bytes.view("<i4"), word_offsets[words.offsets] // _ID_BYTES
        ).to_arrow()

    def _segment(self, words: pa.Array) -> pa.Array:
        trie = build_trie(words)
        return pa.array(self._lattice.encodings(trie), pa.binary()).take(trie.ranks)


class Decoder:
    """Decodes lists of token ids by concatenating the bytes of each token."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        surfaces = [
            _piece_to_bytes(processor, i, piece) for i, piece in enumerate(pieces)
        ]
        adds_dummy_prefix = processor.normalize("a").startswith(WORD_MARK)
        leading_surfaces = [
            (
                surface[1:]
                if adds_dummy_prefix and piece.startswith(WORD_MARK)
                else surface
            )
            for piece, surface in zip(pieces, surfaces)
        ]
        # The second half holds each piece's start-of-text form, with the dummy prefix removed.
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._is_visible = pc.binary_length(self._surfaces).to_numpy() > 0
        self._size = len(pieces)
        self._unknown = processor.unk_id()

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        slices = chunks(
            id_lists.value_lengths().fill_null(0).to_numpy(), _DECODE_CHUNK_IDS
        )
        return pa.concat_arrays([self._decode(id_lists[rows]) for rows in slices])

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy().copy()
        ids[(ids < 0) | (ids >= self._size)] = self._unknown
        rows = Ragged(
            ids, lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        is_visible = self._is_visible[ids]
        rows = Ragged(ids[is_visible], lengths_to_offsets(rows.sum_rows(is_visible)))
        rows.values[rows.offsets[:-1][rows.lengths > 0]] += self._size

        data, piece_offsets = to_ragged_bytes(self._surfaces.take(rows.values))
        texts = Ragged(data, piece_offsets[rows.offsets]).rows()
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


def _encode_and_check(
    encoder: Encoder, decoder: Decoder, texts: pa.Array
) -> pa.StructArray:
    ids = encoder(texts)
    n_tokens = ids.value_lengths().cast(pa.int64())
    return struct_array(
        ids=ids, n_tokens=n_tokens, round_trips=pc.equal(decoder(ids), texts)
    )


def _piece_to_bytes(
    processor: SentencePieceProcessor, piece_id: int, piece: str
) -> bytes:
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(WORD_MARK, " ").encode()
