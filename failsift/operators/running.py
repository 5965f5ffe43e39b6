"""Running aggregates over ordered groups of any size.

A window sorts each group in a single task, which does not scale when one test or suite holds a
third of the log. Skewed input is range-partitioned into slices instead. The window runs within
each slice, and the result is then merged with the group's aggregate from the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    last,
    lead,
    lit,
    right,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from failsift.operators.partitions import shuffle_partitions
from failsift.sources.workspace import materialize

SMALL_GROUP_ROWS = 50_000

# Slices are hash-partitioned across tasks, so they must be small enough for several to fit in one.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over consecutive rows that can be computed by merging partial aggregates.

    ``own`` is the value for a single row, ``before`` aggregates the values preceding a row in a
    window, and ``join`` merges an earlier partial aggregate with a later one.
    """

    own: Column
    before: Callable[[Column, WindowSpec], Column]
    join: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum of ``value``, starting from 0."""
    return RunningAggregate(
        value,
        lambda partial, window: zeroifnull(
            F.sum(partial).over(_preceding_window(window))
        ),
        lambda earlier, later: zeroifnull(earlier) + zeroifnull(later),
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null ``value``."""
    return RunningAggregate(
        value,
        lambda partial, window: last(partial, ignorenulls=True).over(
            _preceding_window(window)
        ),
        lambda earlier, later: coalesce(later, earlier),
    )


def concat_last_n(char_col: Column, length: int) -> RunningAggregate:
    """Build a running concatenation of the last ``length`` one-character values, oldest first."""

    def concat_and_truncate(*parts: Column) -> Column:
        return right(concat_ws("", *parts), lit(length))

    return RunningAggregate(
        char_col,
        lambda partial, window: concat_and_truncate(
            collect_list(partial).over(window.rowsBetween(-length, -1))
        ),
        concat_and_truncate,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add ``columns`` that aggregate the rows strictly before each row in its group.

    ``order`` is ascending and must be unique within a group. ``df`` is read more than once, so
    materialize it if it is expensive to compute.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg.before(agg.own, window) for name, agg in columns.items()}

    if not _has_hot_group(df, keys):
        return df.withColumns(aggregate_over(Window.partitionBy(*keys).orderBy(*order)))

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    # Range bounds are sampled, so materialize the slices to keep them consistent across both reads.
    sliced = materialize(
        df.repartitionByRange(_SLICES_PER_TASK * shuffle_partitions(df), *keys, *order)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {
                **aggregate_over(slice_window),
                "_is_last": lead("_slice").over(slice_window).isNull(),
            }
        )
    ).withColumn("_group", struct(*keys))

    group_window = Window.partitionBy("_group").orderBy("_slice")
    carryover_cols = (
        agg.before(agg.join(col(name), agg.own), group_window).alias(name)
        for name, agg in columns.items()
    )
    carryover = (
        sliced.filter("_is_last")
        .withColumns(
            {
                "_carried": struct(*carryover_cols),
                "_part": row_number().over(group_window),
            }
        )
        .filter(col("_part") > 1)
        .select("_slice", "_group", "_carried")
    )
    merged_cols = (
        agg.join(col("_carried")[name], col(name)).alias(name)
        for name, agg in columns.items()
    )
    # Only a slice's first group can span earlier slices, so at most one row per slice is broadcast.
    joined = sliced.join(broadcast(carryover), ["_slice", "_group"], "left")
    return joined.select(*df.columns, *merged_cols)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _has_hot_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds both ``SMALL_GROUP_ROWS`` and the mean rows per task."""
    max_rows, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return total_rows is not None and max_rows > max(
        SMALL_GROUP_ROWS, total_rows / shuffle_partitions(df)
    )
