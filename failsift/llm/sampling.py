"""Bounded, deterministic stratified sampling of training data for the classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

MAX_LABELS = 256

_HASH_RANGE = 1 << 53


def sample_per_label(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct values of ``example`` for each non-null ``label``.

    Examples are counted and sampled by hash, so duplicates and partitioning do not affect the
    result. Each label is downsampled to about twice the limit before any example is shuffled.
    ``df`` is scanned twice. Raises ``ValueError`` for more than ``MAX_LABELS`` labels, since model
    size grows with the number of labels.
    """
    labelled = df.filter(col("label").isNotNull())
    row_hash = pmod(xxhash64("label", "example"), lit(_HASH_RANGE))
    counts = (
        labelled.groupBy("label")
        .agg(count_distinct(row_hash))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")

    cutoffs = (
        when(col("label") == label, 2 * limit / count * _HASH_RANGE)
        for label, count in counts
    )
    sampled = labelled.filter(row_hash < coalesce(*cutoffs, lit(0.0)))
    label_window = Window.partitionBy("label").orderBy(xxhash64("example"), "example")
    return (
        sampled.select("label", "example")
        .distinct()
        .withColumn("lot", row_number().over(label_window))
        .filter(col("lot") <= limit)
    )
