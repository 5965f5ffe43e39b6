"""Online, bounded-space bin packing of documents into training sequences.

Each partition keeps a fixed number of open windows (bins). A document goes into the window with
the tightest fit. If it fits none, the fullest window is emitted to free a slot (best-fit with
best-fit closing; Csirik and Johnson, 2001). Windows still open at the end of a partition are
merged in a second pass, and only those are shuffled.
"""

import bisect
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import count, islice
from operator import attrgetter
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    crc32,
    floor,
    inline,
    lit,
    rpad,
    shiftright,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from failsift.llm.storage import stage_table
from failsift.llm.tasks import (
    cache_per_worker,
    configure_arrow_batch_size,
    text_chunks,
    sanitize_text,
)
from failsift.llm.tokenizing import CachingTokenizer

# Underfilled windows from this many partitions are merged as a group, leaving one short sequence.
MERGE_FAN_IN = 16

_ID_BYTES = 4
_TOKENIZE_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 256
# A sequence id is the partition id followed by a counter of this many bits.
_COUNTER_BITS = 32

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    | {"pieces": pa.list_(_PIECE_TYPE)}
)


@dataclass(frozen=True)
class PackingLimits:
    """Limits on sequence length, number of open windows and padding per sequence.

    A window that would close with more than ``max_padding`` unused positions is first filled with
    the start of the document that did not fit. A higher value pads more but splits fewer documents.
    """

    sequence_length: int = 4096
    open_windows: int = 64
    max_padding: int = 32

    def __post_init__(self):
        if self.sequence_length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"nothing can be packed within {self}")


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = replace(self, start=self.start + length, ids=self.ids[length:])
        return replace(self, ids=self.ids[:length]), remainder


@dataclass
class PackedWindow:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        """Append a copy of the piece so that its source buffer can be freed."""
        self.pieces.append(replace(piece, ids=piece.ids.copy()))
        self.room -= len(piece.ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    eos_id: int,
    limits: PackingLimits = PackingLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``ids``, ``pieces`` and ``padding``.

    ``eos_id`` is appended to each document, so a null or empty text yields only that token. Every
    token belongs to exactly one piece. ``ids`` holds little-endian uint32 values, padded with
    ``pad_id`` to the sequence length unless ``n_tokens`` is a power of two. Sequence ids are unique
    but not consecutive. Each input row is packed as a separate document, even if it is a duplicate
    or has a null id. Which documents share a sequence depends on the input partitioning.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    tokenize = cache_per_worker(lambda: CachingTokenizer(tokenizer_json))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_documents(batches, tokenize, eos_id)
        first_id = TaskContext.get().partitionId() << _COUNTER_BITS
        return _to_batches(best_fit(documents, limits), count(first_id))

    def merge_underfilled(underfilled: pa.Table) -> pa.Table:
        underfilled = underfilled.sort_by(
            [("n_tokens", "descending"), ("sequence_id", "ascending")]
        )
        windows = best_fit(_unpack(underfilled), replace(limits, open_windows=1))
        # Every merged window but the last is fuller than any input, so the existing ids suffice.
        batches = _to_batches(windows, iter(underfilled["sequence_id"].to_pylist()))
        return pa.Table.from_batches(batches, _SEQUENCE_SCHEMA)

    configure_arrow_batch_size()
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    windows = stage_table(texts.mapInArrow(pack_partition, schema))
    n_tokens = col("n_tokens")
    free_space = limits.sequence_length - n_tokens
    merged = (
        windows.where(free_space > limits.max_padding)
        .withColumn(
            "group", floor(shiftright("sequence_id", _COUNTER_BITS) / MERGE_FAN_IN)
        )
        .groupBy("group")
        .applyInArrow(merge_underfilled, schema)
    )
    padding = when(bit_count(n_tokens) == 1, 0).otherwise(free_space)
    padded_bytes = ((n_tokens + padding) * _ID_BYTES).cast("int")
    padded_ids = rpad("ids", padded_bytes, lit(struct.pack("<I", pad_id)))
    sequences = windows.where(free_space <= limits.max_padding).unionByName(merged)
    return sequences.withColumns({"ids": padded_ids, "padding": padding})


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their checksum."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    first_byte = (col("offset") * _ID_BYTES + 1).cast("int")
    ids = substring("ids", first_byte, (col("length") * _ID_BYTES).cast("int"))
    return pieces.withColumn("ids", ids).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def best_fit(pieces: Iterable[Piece], limits: PackingLimits) -> Iterator[PackedWindow]:
    """Pack pieces by best fit, yielding each window as it closes and then any still open."""
    by_free_space = attrgetter("room")
    open_windows: list[PackedWindow] = []
    for piece in pieces:
        while size := len(piece.ids):
            best_index = bisect.bisect_left(open_windows, size, key=by_free_space)
            if best_index < len(open_windows):
                window = open_windows.pop(best_index)
            elif (
                size >= limits.sequence_length
                or len(open_windows) < limits.open_windows
            ):
                window = PackedWindow(limits.sequence_length)
            else:
                window = open_windows.pop(0)
                if window.room <= limits.max_padding:
                    yield window
                    continue
            head, piece = piece.cut(window.room)
            window.add(head)
            if window.room:
                bisect.insort(open_windows, window, key=by_free_space)
            else:
                yield window
    yield from open_windows


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenize: Callable[[pa.Array], list], eos_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_id], "<u4")
    for batch in batches:
        doc_ids, texts = batch.columns
        for chunk in text_chunks(texts, _TOKENIZE_BYTES):
            for doc_id, ids in zip(doc_ids[chunk].to_pylist(), tokenize(texts[chunk])):
                yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos]))


def _unpack(sequences: pa.Table) -> Iterator[Piece]:
    for sequence in sequences.to_pylist():
        ids = np.frombuffer(sequence["ids"], "<u4")
        for piece in sequence["pieces"]:
            piece_ids = ids[piece["offset"] : piece["offset"] + piece["length"]]
            yield Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], piece_ids)


def _to_batches(
    windows: Iterator[PackedWindow], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    rows = (_to_row(window, next(sequence_ids)) for window in windows)
    while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)


def _to_row(window: PackedWindow, sequence_id: int) -> dict:
    pieces, offset = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    ids = b"".join(piece.ids for piece in window.pieces)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "ids": ids,
        "pieces": pieces,
    }
