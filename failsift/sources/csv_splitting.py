"""Split large CSV files on record boundaries, in parallel.

Multiline CSV files are normally not splittable, because a task that starts mid-file cannot tell
whether it is inside a quoted field. Here each chunk of lines is parsed speculatively for both
initial quote states. A window over the results, one narrow row per chunk, resolves the true state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    greatest,
    lag,
    last,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from failsift.functions import csv_text
from failsift.operators.joins import lookup_join
from failsift.sources.workspace import materialize

LINES_PER_CHUNK = 2048

_CHUNK_KEYS = ["chunk", "block", "file_name"]


def splits_from_lines(
    lines: DataFrame, chunk_lines: int = LINES_PER_CHUNK
) -> DataFrame:
    """Group each file's ``line`` rows, ordered by ``block`` and ``line_no``, into splits.

    Each split contains the file's header followed by the records that start in one chunk.
    """
    text = col("text")
    chunks = materialize(
        lines.withColumn("chunk", col("line_no") - col("line_no") % chunk_lines)
        .groupBy(*_CHUNK_KEYS)
        .agg(_concat_ordered("line", "line_no").alias("text"))
        .withColumns(
            {
                "opens": csv_text.ends_inside_quotes(text),
                "stays_open": csv_text.ends_inside_quotes(concat(lit('"'), text)),
            }
        )
    )
    # Materialize the small join sides so accurate size statistics let Spark avoid shuffling text.
    boundaries = materialize(
        _parse_chunk_boundaries(
            chunks.join(materialize(_compute_quote_states(chunks)), _CHUNK_KEYS)
        )
    )
    body = concat_ws("", substr(text, col("head_length") + 1), "tail")
    bodies = chunks.join(materialize(_plan_splits(boundaries)), _CHUNK_KEYS).withColumn(
        "body", body
    )

    is_first = col("first_no") == 0
    header = concat(csv_text.first_record(col("body")), lit("\r\n"))
    headers = materialize(
        bodies.filter(is_first).select("file_name", header.alias("header"))
    )
    return lookup_join(bodies, headers, ["file_name"]).select(
        "file_name",
        concat_ws("", when(~is_first, col("header")), "body").alias("content"),
        is_first.alias("is_first"),
        greatest(col("first_no") - 1, lit(0)).alias("records_before"),
        "cut_off",
    )


def _compute_quote_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's start and end quote states, and flag files truncated inside quotes.

    ``opens`` means a chunk ends inside quotes if it starts outside; ``stays_open`` means it ends
    inside if it starts inside. When they are equal, the chunk resets the state regardless of prior
    chunks. Other chunks preserve or flip it, so their state is the flip parity from the last reset.
    """
    flip = col("opens").cast("int")
    resets_state = col("opens") == col("stays_open")
    flips_before_reset = F.max(
        when(resets_state, col("flips") - flip).otherwise(0)
    ).over(_file_window())
    return (
        chunks.withColumn("flips", F.sum(flip).over(_file_window()))
        .withColumn("ends_inside", (col("flips") - flips_before_reset) % 2 == 1)
        .select(
            *_CHUNK_KEYS,
            "ends_inside",
            lag("ends_inside", default=False)
            .over(_file_window())
            .alias("starts_inside"),
            last("ends_inside").over(_full_file_window()).alias("cut_off"),
        )
    )


def _parse_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Extract each chunk's ``head``, which continues a prior record, and count new ``records``."""
    head = when(col("starts_inside"), csv_text.rest_of_record(col("text"))).otherwise(
        ""
    )
    text_after_head = substr("text", length("head") + 1)
    has_partial_record = col("ends_inside") & (col("head") != col("text"))
    record_count = size(
        csv_text.split_records(text_after_head)
    ) + has_partial_record.cast("int")
    return chunks.withColumn("head", head).select(
        *_CHUNK_KEYS,
        "cut_off",
        when(~col("cut_off"), col("head")).alias("head"),
        when(~col("cut_off"), record_count).otherwise(0).alias("records"),
    )


def _plan_splits(boundaries: DataFrame) -> DataFrame:
    """Return each split's chunk, prefix length to trim, ``tail`` to append and first record number.

    A file without records keeps its first chunk, so that validation can reject it with a reason.
    """
    numbered_chunks = boundaries.withColumn(
        "next_no", F.sum("records").over(_file_window())
    ).withColumns(
        {
            "first_no": col("next_no") - col("records"),
            "head_length": length("head"),
            "stands_for_file": (row_number().over(_file_window()) == 1)
            & (F.sum("records").over(_full_file_window()) == 0),
        }
    )
    tails = (
        numbered_chunks.filter(col("head") != "")
        .groupBy("file_name", col("first_no").alias("next_no"))
        .agg(_concat_ordered("head", "block", "chunk").alias("tail"))
    )
    split_chunks = numbered_chunks.filter((col("records") > 0) | col("stands_for_file"))
    return split_chunks.join(tails, ["file_name", "next_no"], "left")


def _concat_ordered(text_col: str, *order_cols: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(*order_cols, text_col)))[text_col], ""
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_name").orderBy("block", "chunk")


def _full_file_window() -> WindowSpec:
    return _file_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
