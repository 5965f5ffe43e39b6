"""Apply a Bloom filter before a shuffle so that only potentially matching rows are shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

MAX_SCREENED_KEYS = 1 << 23

# Each key sets this many bits in one 64-bit word, giving a false positive rate of about 3%.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 8
_BIT_INDEX_WIDTH = 6


def screen(
    rows: DataFrame, listed: DataFrame, key: str, max_keys: int = MAX_SCREENED_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates, whose ``key`` may be in ``listed``, and definite non-matches.

    Null is treated as a regular key. The filter is broadcast as one 64-bit word per eight keys.
    Above ``max_keys`` keys, filtering is skipped and every row is a candidate. ``listed`` is read
    twice, and ``key`` must have the same type in both DataFrames.
    """
    num_keys = listed.count()
    if num_keys > max_keys:
        return rows, rows.limit(0)
    *bit_hashes, word_hash = (
        shiftright(xxhash64(key), i * _BIT_INDEX_WIDTH)
        for i in range(_BITS_PER_KEY + 1)
    )
    word_index = pmod(word_hash, lit(num_keys // _KEYS_PER_WORD + 1))
    mask = reduce(
        lambda acc, bit_hash: acc.bitwiseOR(_bit_mask(bit_hash)), bit_hashes, lit(0)
    )
    bloom_filter = listed.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        probed.filter(is_candidate)[rows.columns],
        probed.filter(~is_candidate)[rows.columns],
    )


def _bit_mask(bit_hash: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the low-order bits of ``bit_hash``."""
    shift = pmod(bit_hash, lit(1 << _BIT_INDEX_WIDTH)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), shift)
