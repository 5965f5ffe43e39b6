"""Prefix filtering to split large candidate blocks of texts that are similar but below threshold.

Texts generated from one template share most of their shingles, so sketches keep pairing them as
candidates. Only their rarest shingles distinguish them. If all sets are sorted in the same global
order, any two that reach the threshold must share a shingle in their prefixes (prefix and
positional filtering; Xiao et al., 2008). This holds for any order, so shingle frequencies can be
approximated in a fixed-size table without introducing false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, floor, posexplode

from failsift.llm.linking import as_fraction
from failsift.llm.ragged import Ragged, lengths_to_offsets, sorted_unique
from failsift.llm.storage import stage_table
from failsift.llm.tasks import map_text, struct_array, text_chunks, sanitize_text
from failsift.operators.joins import lookup_join

# Shingles whose hashes have the same low bits share a counter. The broadcast ranks take 4 MB.
_COUNTER_BITS = 20
_COUNTERS = 1 << _COUNTER_BITS


@dataclass(frozen=True)
class PrefixFilter:
    """Builds candidate blocks for the column ``text`` from the 64-bit hashes ``shingles`` returns."""

    text: str
    shingles: Callable[[pa.Array], Ragged]
    threshold: float

    def regroup(self, nodes: DataFrame) -> DataFrame:
        """Return one row per ``node`` and block (``neighbourhood``), omitting nodes with no block.

        Any two nodes that reach the threshold share a block, unless they have the same ``root``
        and are therefore already connected. ``nodes`` is scanned three times.
        """
        prefixes = nodes.select("node", "root", self._head(nodes).alias("head"))
        postings = stage_table(prefixes.select("node", "root", "head.*")).select(
            "node", "root", "n_shingles", posexplode("prefix").alias("place", "shingle")
        )
        # Positional filter: if this is the first shared shingle, the overlap is limited to the
        # shingles from this position on, which bounds the size of any matching set.
        size = col("n_shingles")
        ratio = 1 + 1 / as_fraction(self.threshold)
        max_match_size = (
            floor((size - col("place")) * ratio.numerator / ratio.denominator) - size
        )
        posting_stats = stage_table(
            postings.groupBy("shingle")
            .agg(
                F.min("node").alias("neighbourhood"),
                F.min(size).alias("least_size"),
                F.max(max_match_size).alias("most_room"),
                (F.min("root") < F.max("root")).alias("undecided"),
            )
            .filter(col("undecided") & (col("least_size") <= col("most_room")))
        )
        node_blocks = stage_table(
            lookup_join(postings, posting_stats, ["shingle"])
            .filter((col("least_size") <= max_match_size) & (size <= col("most_room")))
            .groupBy("node")
            .agg(collect_set("neighbourhood").alias("neighbourhood"))
        )
        return nodes.join(node_blocks, "node").withColumn(
            "neighbourhood", explode("neighbourhood")
        )

    def _head(self, nodes: DataFrame) -> Column:
        """Compute each text's ``n_shingles`` and its ``prefix`` of rarest shingles.

        The prefix is one longer than the number of shingles a matching text can be missing.
        """
        ranks = nodes.sparkSession.sparkContext.broadcast(self._counter_ranks(nodes))
        max_distance = 1 - as_fraction(self.threshold)

        def compute_prefixes(texts: pa.Array) -> pa.StructArray:
            shingles = self.shingles(texts)
            high_bits, counter_ids = np.divmod(
                shingles.values.view(np.uint64), _COUNTERS
            )
            # Counter ranks are unique, so distinct hashes map to distinct keys.
            keys = (
                ranks.value[counter_ids].astype(np.uint64) << (64 - _COUNTER_BITS)
                | high_bits
            )
            shingle_sets = [
                sorted_unique(row) for row in shingles.with_values(keys).rows()
            ]
            sizes = np.array([len(values) for values in shingle_sets], np.int64)
            lengths = np.minimum(
                sizes, sizes * max_distance.numerator // max_distance.denominator + 1
            )
            rarest = np.concatenate(
                [values[:length] for values, length in zip(shingle_sets, lengths)]
            )
            prefixes = Ragged(rarest.view(np.int64), lengths_to_offsets(lengths))
            return struct_array(n_shingles=sizes, prefix=prefixes.to_arrow())

        return map_text(
            self.text,
            compute_prefixes,
            "struct<n_shingles: bigint, prefix: array<bigint>>",
        )

    def _counter_ranks(self, nodes: DataFrame) -> np.ndarray:
        """Return the rank of each counter, ordered by ascending shingle count."""

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_COUNTERS, np.int64)
            for texts in (batch[0] for batch in batches):
                for chunk in text_chunks(texts):
                    np.add.at(
                        counts, self.shingles(texts[chunk]).values & (_COUNTERS - 1), 1
                    )
            counter_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {"counter": counter_ids, "shingles": counts[counter_ids]}
            )

        texts = nodes.select(sanitize_text(self.text).alias("text"))
        partial_counts = texts.mapInArrow(
            count_shingles, "counter bigint, shingles bigint"
        )
        totals = partial_counts.groupBy("counter").sum("shingles").toArrow()
        counts = np.bincount(
            *(column.to_numpy() for column in totals.columns), _COUNTERS
        )
        return np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)
