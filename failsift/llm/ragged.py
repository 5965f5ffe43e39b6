"""Ragged arrays: variable-length rows in one flat array, so NumPy can vectorise across texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit constants of the SplitMix64 generator.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9


class Ragged(NamedTuple):
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def sum_rows(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row. Empty rows sum to 0."""
        sums = np.zeros(len(self.offsets) - 1, np.result_type(weights, np.int64))
        nonempty = np.flatnonzero(self.lengths)
        sums[nonempty] = np.add.reduceat(
            weights, self.offsets[nonempty], dtype=sums.dtype
        )
        return sums

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy byte view of an Arrow string or binary array, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32 = str(to_ragged_bytes(texts).values, "utf-8").encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into non-empty words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    parts = pc.ascii_split_whitespace(texts)
    return filter_lists(parts, pc.binary_length(parts.values).to_numpy() > 0)


def filter_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    """Filter the elements of each list with a boolean ``mask`` over the flattened values."""
    offsets = lists.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~mask), offsets)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), lists.values.filter(mask)
    )


def dictionary_encode(lists: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode the list elements, returning the indices and the dictionary."""
    encoded = lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Map ``values`` to consecutive zero-based ids, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster than hashing."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def sliding_windows(rows: Ragged, width: int, base: np.unsignedinteger) -> Ragged:
    """Encode each sliding window of ``width`` values within a row as an integer in radix ``base``.

    The result has the dtype of ``base``. A row shorter than ``width`` yields one zero-padded
    window, and an empty row yields none.
    """
    lengths = rows.lengths
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    digits = rows.values.astype(base.dtype)
    if padding.any():
        digits = np.insert(digits, np.repeat(rows.offsets[1:], padding), 0)
    encoded = digits.copy()
    for shift in range(1, width):
        encoded *= base
        encoded[:-shift] += digits[shift:]

    ends = np.cumsum(lengths + padding)[lengths > 0]
    in_bounds = np.ones(len(digits), bool)
    in_bounds[ends[:, None] - np.arange(1, width)] = False
    return Ragged(
        encoded[in_bounds],
        lengths_to_offsets(np.maximum(lengths + padding - width + 1, 0)),
    )


def shingle_hashes(rows: Ragged, width: int, dtype: type = np.uint64) -> Ragged:
    """Return an unsigned hash of each window produced by ``sliding_windows``."""
    base, mixer = np.array([_GOLDEN_RATIO, _MIXER], np.uint64).astype(dtype)
    hashes, offsets = sliding_windows(rows, width, base)
    for _ in range(2):
        hashes *= mixer
        hashes ^= hashes >> np.iinfo(dtype).bits // 2
    return Ragged(hashes, offsets)
