"""Sparse feature vectors of hashed character n-grams for the text classifiers."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from failsift.llm.ragged import Ragged
from failsift.llm.tasks import struct_array

FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
VECTOR_TYPE = "struct<features: array<int>, weights: array<float>>"

# Small enough for a chunk's arrays to fit in the CPU cache.
NGRAM_CHUNK_BYTES = 1 << 17

# 2**32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = 0x9E3779B1


class Vectors(NamedTuple):
    """Sparse row vectors, stored as ascending feature indices with one weight per index."""

    features: Ragged
    weights: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> "Vectors":
        """Build vectors from an Arrow column of ``VECTOR_TYPE``."""
        features, weights = column.combine_chunks().flatten()
        return cls(Ragged.from_arrow(features), weights.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow column of ``VECTOR_TYPE``."""
        weights = self.features.with_values(self.weights.astype(np.float32))
        return struct_array(
            features=self.features.to_arrow(), weights=weights.to_arrow()
        )

    def normalised(self) -> "Vectors":
        """Return the rows scaled to unit L2 norm."""
        norms = np.sqrt(self.features.sum_rows(self.weights**2)).astype(
            self.weights.dtype
        )
        return Vectors(
            self.features, self.weights / np.repeat(norms, self.features.lengths)
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return self.features.sum_rows(self.weights * dense[self.features.values])

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the linear combination of the rows as a dense vector."""
        scaled = self.weights * np.repeat(coefficients, self.features.lengths)
        return np.bincount(self.features.values, scaled, NUM_FEATURES)


def count_ngrams(characters: Ragged, orders: Sequence[int]) -> Vectors:
    """Count the hashed n-grams of the given orders in each row of code points."""
    lengths = characters.lengths
    ends = characters.offsets[1:]
    key_type = np.min_scalar_type((len(lengths) + 1) << FEATURE_BITS)
    row_keys = np.arange(len(lengths) + 1, dtype=key_type) << FEATURE_BITS
    key_prefixes = np.repeat(row_keys[:-1], lengths)

    code_points = characters.values.astype(np.uint32)
    hashes = np.ones_like(code_points)
    in_bounds = np.ones(len(code_points), bool)
    keys = []
    for order in range(1, max(orders) + 1):
        shifted = code_points[order - 1 :]
        hashes[: len(shifted)] += shifted
        hashes *= np.uint32(_MULTIPLIER)
        hashes ^= hashes >> FEATURE_BITS
        if order in orders:
            keys.append((key_prefixes | hashes >> (32 - FEATURE_BITS))[in_bounds])
        in_bounds[ends[lengths >= order] - order] = False

    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = Ragged(
        (unique_keys & (NUM_FEATURES - 1)).astype(np.int32),
        np.searchsorted(unique_keys, row_keys),
    )
    return Vectors(features, counts.astype(np.float32))
