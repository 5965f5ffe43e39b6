"""Per-word memoization, to avoid recomputing results for words that recur in a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 48 << 20

# New entries are appended as zero-copy chunks, which are compacted once they exceed this count.
_MAX_CHUNKS = 256


class WordCache:
    """Memoizes ``compute`` over arrays of distinct words, computing only the cache misses.

    Entries are added up to ``max_bytes`` and never evicted, since frequent words appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        empty = pa.array([], pa.string())
        self._known = pa.table({"word": empty, "value": compute(empty)})

    def __call__(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        # Arrow rehashes the second argument on every call, so pass the smaller array there.
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        computed = pa.table(
            {"word": words.take(misses), "value": self._compute(words.take(misses))}
        )
        values = [
            *self._known["value"].filter(indices.is_valid()).chunks,
            *computed["value"].chunks,
        ]

        if len(misses) and self._known.nbytes + computed.nbytes <= self._max_bytes:
            self._known = pa.concat_tables([self._known, computed])
            if self._known["word"].num_chunks > _MAX_CHUNKS:
                self._known = self._known.combine_chunks()
        return pa.concat_arrays(values).take(np.argsort(np.concatenate([hits, misses])))
