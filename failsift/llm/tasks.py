"""Helpers for running vectorized code in Spark tasks on chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from failsift.llm.ragged import lengths_to_offsets
from failsift.operators.partitions import shuffle_partitions

CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly below the largest kernel chunk size, to avoid a tiny trailing chunk in each batch.
_BATCH_BYTES = 7 << 19

TextKernel = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return chunks(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and Python each hold several off-heap copies of a batch. At Spark's default of 64 MB,
    these account for most of an executor's memory overhead.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_text(
    text: Column | str,
    kernel: TextKernel,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of sanitized text. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[rows]) for rows in text_chunks(texts, chunk_bytes)]
        )

    configure_arrow_batch_size()
    return arrow_udf(apply, result_type)(sanitize_text(text))


def cache_per_worker(factory: Callable[[], Callable]) -> Callable:
    """Return a kernel that each Python worker initializes lazily and reuses across tasks.

    A worker keeps its own copy of a broadcast value until it runs a task that does not need it,
    so an empty broadcast list acts as a per-worker cache. Results must not depend on cached state.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def kernel(values: pa.Array):
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0](values)

    return kernel


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    Unlike ``applyInArrow``, this passes many small groups per call. The caller must bound the
    group size. All shuffle partitions are used because the compute cost per byte is high.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch)

    partitioned_df = df.repartition(shuffle_partitions(df), key)
    return partitioned_df.sortWithinPartitions(key).mapInArrow(apply, schema)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffered_key != keys[-1]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
        buffered_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
