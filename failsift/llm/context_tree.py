"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision is identified by its bit prefix
and has a context tree over the preceding bytes. A node predicts the next bit with the
Krichevsky-Trofimov (KT) estimator and mixes that with its children's prediction, weighting each by
its likelihood on the training data. The result is a mixture over all depths.

The estimates depend only on counts, not on order, so the model can be built from n-gram counts. A
*gram* is a byte with its context, packed into an integer with the most recent byte in the lowest
bits. The subtrees below the last two context bytes are independent and are computed in parallel.
The top two levels above them have at most 65,536 nodes regardless of corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from failsift.llm.storage import stage_table
from failsift.llm.tasks import map_groups

SUBTREE_DEPTH = 2
# Each subtree must fit in a single task and has at most 256 ** (depth - 1) grams.
MAX_DEPTH = 7

_BITS = range(8)
_NODE_SCHEMA = "keys bigint, zeros double, ones double, log_children double"


@dataclass(frozen=True)
class Level:
    """The nodes at one tree depth. Each key is a context followed by a byte for the bit prefix."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def parents(self, depth: int) -> tuple["Level", np.ndarray]:
        """Return the parent level, with ``depth``-byte contexts, and each node's parent index."""
        keys, parent = np.unique(self.keys % 256 ** (depth + 1), return_inverse=True)
        log_weighted = np.logaddexp(
            log_kt(self.zeros, self.ones), self.log_children
        ) - math.log(2)
        stats = self.zeros, self.ones, log_weighted
        return (
            Level(keys, *(np.bincount(parent, stat, len(keys)) for stat in stats)),
            parent,
        )

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | None
    ) -> np.ndarray:
        """Return the probability of ``bits`` at ``nodes``, mixed with ``child_probs`` if given."""
        bit_counts = np.where(bits, self.ones[nodes], self.zeros[nodes])
        kt_probs = (bit_counts + 0.5) / (self.zeros + self.ones + 1)[nodes]
        if child_probs is None:
            return kt_probs
        log_likelihood = log_kt(self.zeros, self.ones)
        kt_weight = np.exp(
            log_likelihood - np.logaddexp(log_likelihood, self.log_children)
        )[nodes]
        return kt_weight * kt_probs + (1 - kt_weight) * child_probs


def gram_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Add a ``weight`` column with the log10 probability of each gram's byte given its context.

    ``grams`` has ``token``, ``occurrences`` and a training ``count``, which may be 0. It is scanned
    twice: to build the top two levels from the subtrees, and then to predict with the full tree.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(
            f"a context has {SUBTREE_DEPTH} to {MAX_DEPTH} bytes, not {depth}"
        )
    subtree = shiftright("token", 8).bitwiseAND(256**SUBTREE_DEPTH - 1)
    grams = grams.select("token", "occurrences", "count", subtree.alias("subtree"))

    def summarise(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = batch["token"].to_numpy()
        counts = batch["count"].to_numpy()
        for bit in _BITS:
            subtree_roots, _, _ = _aggregate_subtrees(tokens, counts, bit, depth)
            yield pa.record_batch(vars(subtree_roots.parents(SUBTREE_DEPTH - 1)[0]))

    grouped = map_groups(grams, "subtree", summarise, _NODE_SCHEMA).groupBy("keys")
    upper_stats = grouped.sum("zeros", "ones", "log_children").toArrow().sort_by("keys")
    upper = Level(*(column.to_numpy() for column in upper_stats.columns))
    root, root_index = upper.parents(0)

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = batch["token"].to_numpy()
        counts = batch["count"].to_numpy()
        weights = np.zeros(len(tokens))
        for bit in _BITS:
            subtree_roots, nodes, probs = _aggregate_subtrees(
                tokens, counts, bit, depth
            )
            nodes = np.searchsorted(
                upper.keys, subtree_roots.keys % 256**SUBTREE_DEPTH
            )[nodes]
            bits = _bit_of(tokens, bit)
            weights += np.log10(
                root.mix(root_index[nodes], bits, upper.mix(nodes, bits, probs))
            )
        yield batch.drop_columns("subtree").append_column("weight", pa.array(weights))

    schema = "token bigint, occurrences bigint, count bigint, weight double"
    return stage_table(map_groups(grams, "subtree", predict, schema))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability for the given counts of zeros and ones."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _aggregate_subtrees(
    grams: np.ndarray, counts: np.ndarray, bit: int, depth: int
) -> tuple[Level, np.ndarray, np.ndarray]:
    """Return the subtree roots for ``bit``, and each gram's root index and bit probability."""
    byte, bits = grams & 255, _bit_of(grams, bit)
    keys, nodes = np.unique(
        grams - byte + ((byte | 256) >> (8 - bit)), return_inverse=True
    )
    zeros = np.bincount(nodes, counts * ~bits)
    ones = np.bincount(nodes, counts * bits)
    level = Level(keys, zeros, ones, log_children=log_kt(zeros, ones))
    probs = level.mix(nodes, bits, None)
    for parent_depth in range(depth - 1, SUBTREE_DEPTH - 1, -1):
        level, parent = level.parents(parent_depth)
        nodes = parent[nodes]
        probs = level.mix(nodes, bits, probs)
    return level, nodes, probs


def _bit_of(grams: np.ndarray, bit: int) -> np.ndarray:
    return grams & (128 >> bit) > 0


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values, pa.float64()).dictionary_encode()
    lookup = np.array([math.lgamma(value) for value in encoded.dictionary.to_pylist()])
    return lookup[encoded.indices.to_numpy()]
