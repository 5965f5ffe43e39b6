"""Validate and read CSV exports, each using its own header and column settings.

An *exports* DataFrame has ``file_name``, ``content`` and the settings ``suite_column``,
``status_column`` and ``message_columns``; null settings use the ``Layout`` defaults. If a file
exists but was not loaded, the optional ``unread`` column holds the reason, used as its outcome.

Large exports are divided into *splits*, small CSV chunks that each repeat the header.
``is_first`` and ``records_before`` give a split's offset in the file, and ``cut_off`` indicates
whether the full file ends inside a quoted field. Splits are parsed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from failsift.functions import csv_text
from failsift.functions.status import is_failing
from failsift.functions.text import strip_space
from failsift.operators.counts import sum_columns
from failsift.operators.events import count_messages
from failsift.operators.layout import Layout
from failsift.operators.partitions import repartition_small_input
from failsift.sources.workspace import materialize

SETTING_COLUMNS = ("suite_column", "status_column", "message_columns")
RUN_COUNT_COLUMNS = ("rows_read", "failing_rows", "messages")

MAX_UNSPLIT_EXPORT_BYTES = 4 * 1024 * 1024
RECORDS_PER_SPLIT = 2000


def as_single_split(exports: DataFrame) -> DataFrame:
    """Mark each export as the only split of its file."""
    content = col("content")
    return exports.withColumn(
        "content", csv_text.strip_byte_order_mark(content)
    ).withColumns(
        {
            "is_first": lit(True),
            "records_before": lit(0).cast("bigint"),
            "cut_off": csv_text.ends_inside_quotes(content),
        }
    )


def split_exports(
    exports: DataFrame,
    whole_bytes: int = MAX_UNSPLIT_EXPORT_BYTES,
    piece_records: int = RECORDS_PER_SPLIT,
) -> DataFrame:
    """Split and repartition exports larger than ``whole_bytes``. Others become a single split."""
    if "records_before" in exports.columns:
        return exports
    is_large = coalesce(octet_length("content"), lit(0)) > whole_bytes

    def build_split(offset: Column) -> Column:
        records = concat(
            F.slice("records", 1, 1), F.slice("records", offset + 2, piece_records)
        )
        return struct(
            (offset == 0).alias("is_first"),
            offset.cast("bigint").alias("records_before"),
            array_join(records, "\r\n").alias("content"),
        )

    offsets = sequence(
        lit(0), greatest(size("records") - 2, lit(0)), lit(piece_records)
    )
    splits = (
        as_single_split(exports.filter(is_large))
        .withColumn("records", csv_text.split_records(col("content")))
        .drop("is_first", "records_before", "content")
        .select("*", inline(transform(offsets, build_split)))
        .drop("records")
        .repartition("file_name", "records_before")
    )
    return as_single_split(
        repartition_small_input(exports.filter(~is_large))
    ).unionByName(splits)


def validate_exports(exports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one validation row per file, including the reason for any rejection.

    ``outcome`` is the first that applies of ``not_found``, ``empty``, ``unreadable``,
    ``missing_required``, ``no_message_columns``, ``warned`` and ``ok``; the last two are
    ``accepted``. The three lists of column names are null if there is no header to check.
    ``passthrough_cols`` are included in the output after ``file_name``.
    """
    splits = (
        exports if "records_before" in exports.columns else as_single_split(exports)
    )
    return _validate_headers(splits.filter("is_first")).select(
        "file_name", *passthrough_cols, *_validation_columns()
    )


def scan_exports(exports: DataFrame) -> DataFrame:
    """Parse executions from all accepted exports, with ``messages`` in the configured order.

    Every cell is a string, and null tokens become null. Records with more fields than the header
    are dropped, leaving a gap in ``record_no``; shorter records are padded with nulls.
    """
    return _with_cells(_extract_records(exports)).select(
        "file_name", "record_no", *_execution_columns()
    )


def validate_and_scan(
    exports: DataFrame, whole: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Compute ``validate_exports`` and ``scan_exports`` in a single pass over the content.

    ``row_id`` orders executions by file name, then record number. Reports only need a count of
    non-failing executions, so those rows retain only ``file_name`` unless ``whole`` is set.
    """
    is_header = col("place") == 0
    parsed = (
        _with_cells(_explode_splits(exports).filter(~is_header | col("is_first")))
        .withColumn("findings", when(is_header, struct(*_validation_columns())))
        .select("file_name", "findings", "record_no", *_execution_columns())
    )
    record = when(
        is_failing() | whole, struct(*parsed.drop("file_name", "findings").columns)
    )
    parsed = materialize(parsed.select("file_name", "findings", record.alias("record")))
    is_validation_row = col("findings").isNotNull()
    executions = parsed.filter(~is_validation_row).select("file_name", "record.*")
    return (
        parsed.filter(is_validation_row).select("file_name", "findings.*"),
        executions.withColumn("row_id", struct("file_name", "record_no")),
    )


def find_bad_records(exports: DataFrame) -> DataFrame:
    """Return the raw records in accepted exports that are dropped or padded during parsing."""
    field_count_diff = size("fields") - col("header_fields")
    return (
        _extract_records(exports)
        .filter(field_count_diff != 0)
        .select(
            "file_name",
            "record_no",
            "header_fields",
            size("fields").alias("record_fields"),
            when(field_count_diff > 0, "dropped").otherwise("padded").alias("handling"),
            "record_text",
        )
    )


def run_counts(executions: DataFrame, *keys: str) -> DataFrame:
    """Count rows read, failing rows and their non-blank messages, including rows with no suite."""
    return executions.groupBy(*keys).agg(*run_count_aggregates(executions))


def run_count_aggregates(executions: DataFrame) -> list[Column]:
    """Return the aggregate expressions used by ``run_counts``."""
    message_count = F.sum(when(is_failing(), count_messages(executions)))
    return [
        count("*").alias("rows_read"),
        count_if(is_failing()).alias("failing_rows"),
        coalesce(message_count, lit(0)).alias("messages"),
    ]


def build_run_log(validation: DataFrame, executions: DataFrame) -> DataFrame:
    """Add each file's counts to its ``validation`` row, and the reason if its report is empty."""
    in_report = col("test_suite").isNotNull() & (col("messages") > 0)
    file_counts = (
        run_counts(executions, "file_name", "test_suite")
        .groupBy("file_name")
        .agg(*sum_columns(*RUN_COUNT_COLUMNS), count_if(in_report).alias("report_rows"))
    )
    empty_reason = (
        when(~col("accepted"), "rejected")
        .when(col("rows_read") == 0, "no_rows")
        .when(col("failing_rows") == 0, "no_failures")
        .when(col("messages") == 0, "no_messages")
        .when(col("report_rows") == 0, "no_suites")
    )
    return (
        validation.join(file_counts, "file_name", "left")
        .fillna(0, [*RUN_COUNT_COLUMNS, "report_rows"])
        .withColumn("empty_reason", empty_reason)
    )


def _validate_headers(splits: DataFrame) -> DataFrame:
    """Validate each split's header against its column settings."""
    default_layout = Layout()
    content = col("content")
    message_names = split(
        coalesce("message_columns", lit(default_layout.messages)), ","
    )
    unread_reason = col("unread") if "unread" in splits.columns else lit(None)
    read_error = (
        when(content.isNull(), coalesce(unread_reason, lit("not_found")))
        .when(col("cut_off"), "unreadable")
        .when(csv_text.is_blank_lines(content), "empty")
    )
    header_outcome = (
        when(size("missing_required") > 0, "missing_required")
        .when(size("used_messages") == 0, "no_message_columns")
        .when(size("missing_messages") > 0, "warned")
        .otherwise("ok")
    )

    def in_header(name: Column) -> Column:
        return array_contains("header", name)

    return (
        splits.withColumn("header", csv_text.first_record(content))
        .withColumns(
            {
                "fault": read_error,
                "header": transform(
                    csv_text.split_fields(col("header")), csv_text.unquote
                ),
                "listed": array_remove(transform(message_names, strip_space), ""),
                "required": array(
                    coalesce("suite_column", lit(default_layout.suite)),
                    coalesce("status_column", lit(default_layout.status)),
                ),
            }
        )
        .withColumns(
            {
                "missing_required": F.filter("required", lambda name: ~in_header(name)),
                "missing_messages": F.filter("listed", lambda name: ~in_header(name)),
                "used_messages": F.filter("listed", in_header),
            }
        )
        .withColumn("outcome", coalesce("fault", header_outcome))
        .withColumn("accepted", col("outcome").isin("ok", "warned"))
    )


def _validation_columns() -> list[Column]:
    """Return the per-file result columns from ``_validate_headers``."""
    name_lists = (
        when(col("fault").isNull(), array_join(name, ", ")).alias(name)
        for name in ("missing_required", "missing_messages", "used_messages")
    )
    return [col("outcome"), col("accepted"), *name_lists]


def _explode_splits(exports: DataFrame) -> DataFrame:
    """Explode each validated split into a header row (``place`` 0) and, if accepted, its records."""
    selected_names = concat("required", "used_messages")
    positions = transform(
        selected_names, lambda name: array_position("header", name).cast("int")
    )
    records = when(col("accepted"), csv_text.split_records(col("content")))
    # The generator blocks predicate pushdown, so each record is parsed once regardless of filters.
    fields = explode(array(csv_text.split_fields(col("record_text"))))
    return (
        _validate_headers(split_exports(exports))
        .withColumns(
            {"positions": positions, "header_fields": zeroifnull(size("header"))}
        )
        .select("*", posexplode_outer(records).alias("place", "record_text"))
        .withColumn("place", zeroifnull("place"))
        .withColumns(
            {"record_no": col("records_before") + col("place"), "fields": fields}
        )
    )


def _extract_records(exports: DataFrame) -> DataFrame:
    """Return the data records of accepted exports, with the selected columns' ``positions``."""
    return _explode_splits(exports).filter(col("place") > 0)


def _with_cells(records: DataFrame) -> DataFrame:
    """Drop records with too many fields and extract the selected fields into ``cells``."""
    fields = transform("positions", lambda position: get("fields", position - 1))
    cells = transform(transform(fields, csv_text.unquote), csv_text.null_if_token)
    valid_records = records.filter(zeroifnull(size("fields")) <= col("header_fields"))
    return valid_records.withColumn("cells", cells)


def _execution_columns() -> list[Column]:
    return [
        get("cells", 0).alias("test_suite"),
        get("cells", 1).alias("execution_result"),
        F.slice("cells", 3, size("cells")).alias("messages"),
    ]
