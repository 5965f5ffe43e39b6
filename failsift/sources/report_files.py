"""Read and write CSV reports: UTF-8, display headers, all fields quoted and text left unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    struct,
    transform,
)

from failsift.functions import csv_text
from failsift.operators.counts import COUNT_COLUMNS
from failsift.operators.partitions import shuffle_partitions
from failsift.operators.report import (
    BLOCK_HEADERS,
    display_headers,
    infer_top_n,
    report_headers,
    report_order,
    sort_report,
)
from failsift.sources.csv_files import read_csv_splits
from failsift.sources.files import HadoopFiles

_CSV_OPTIONS = {
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "compression": "none",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 0,
}


def write_report_file(report: DataFrame, output_dir: str, name: str) -> str:
    """Write ``<output_dir>/<name>.csv`` in report order and return its path.

    An existing file with that name is replaced only once the new one is complete; other files in
    the directory are unaffected. A single task writes the file, so use ``write_report_parts`` if
    there are too many suites for one task.
    """
    fs = HadoopFiles(report.sparkSession)
    sorted_report = report.repartition(1).sortWithinPartitions(*report_order(report))
    target_path = f"{output_dir}/{name}.csv"
    with fs.staging_folder(output_dir) as staging_dir:
        display_headers(sorted_report).write.options(**_CSV_OPTIONS).csv(
            staging_dir, header=True
        )
        (part_file,) = fs.glob(f"{staging_dir}/part-*")
        fs.publish(part_file, target_path)
    return target_path


def write_report_parts(report: DataFrame, output_dir: str) -> str:
    """Write CSV part files to a new directory in parallel. File names sort in report order."""
    display_headers(sort_report(report)).write.options(**_CSV_OPTIONS).csv(
        output_dir, header=True
    )
    return output_dir


def write_file_reports(
    reports: DataFrame, file_names: DataFrame, output_dir: str
) -> None:
    """Write a report for each of ``file_names`` to ``<output_dir>/file_name=<name>/`` in parallel.

    The header is written as a data row so that a file with no errors still gets a report. Only
    the partitions for these files are overwritten; other reports are preserved.
    """
    headers = report_headers(infer_top_n(reports))
    header_rows = file_names.select(
        "file_name", lit(0).alias("section"), lit(list(headers.values())).alias("cells")
    )
    cells = array(*(col(name).cast("string") for name in headers))
    (
        reports.withColumns({"section": lit(1), "cells": cells})
        .unionByName(header_rows, allowMissingColumns=True)
        .repartition(shuffle_partitions(reports), "file_name")
        .sortWithinPartitions("file_name", "section", *report_order(reports))
        .select(
            "file_name",
            *(get("cells", i).alias(name) for i, name in enumerate(headers)),
        )
        .write.partitionBy("file_name")
        .options(partitionOverwriteMode="dynamic", **_CSV_OPTIONS)
        .csv(output_dir, mode="overwrite")
    )


def withdraw_file_reports(rejected: DataFrame, output_dir: str) -> None:
    """Overwrite each rejected file's existing report, if any, with a notice of its outcome."""
    spark = rejected.sparkSession
    if not HadoopFiles(spark).glob(output_dir):
        return
    lines = spark.read.schema("value string, file_name string").text(output_dir)
    published = lines.select(coalesce("file_name", lit("")).alias("file_name"))
    notice = concat(
        lit("The report is withdrawn. The file is now rejected as "), "outcome"
    )
    notices = rejected.join(published, "file_name", "left_semi").select(
        "file_name", notice
    )
    writer = notices.write.partitionBy("file_name").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").text(output_dir)


def read_report_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw CSV records of the reports at ``path``, with the header as record 0."""
    content = col("content")
    position = col("place")
    return (
        read_csv_splits(spark, path)
        .withColumn("header", csv_text.first_record(content))
        .select(
            "*",
            posexplode(csv_text.split_records(content)).alias("place", "record_text"),
        )
        .filter((position > 0) | col("is_first"))
        .withColumn("record_no", col("records_before") + position)
        .select("file_name", "header", "record_no", "record_text")
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read published reports in long format: one row per report, suite and populated rank.

    Each file's top N is inferred from its header, and ``report_name`` is its name without ``.csv``.
    Text fields get no type inference, so suite names such as ``007`` or ``NA`` are preserved.
    """

    def parse_block(rank: Column) -> Column:
        start = 1 + (rank - 1) * len(BLOCK_HEADERS)
        counts = (
            get("cells", start + offset).cast("bigint").alias(name)
            for offset, name in enumerate(COUNT_COLUMNS, start=1)
        )
        return struct(
            rank.alias("error_rank"), get("cells", start).alias("message"), *counts
        )

    top_n = regexp_count("header", lit(rf"Top \d+ {BLOCK_HEADERS['message']}"))
    cells = transform(csv_text.split_fields(col("record_text")), csv_text.unquote)
    return (
        read_report_records(spark, path)
        .filter((col("record_no") > 0) & (top_n > 0))
        .withColumn("cells", cells)
        .select(
            regexp_replace("file_name", r"\.csv\z", "").alias("report_name"),
            get("cells", 0).alias("test_suite"),
            inline(transform(sequence(lit(1), top_n), parse_block)),
        )
        .filter(col("events") > 0)
    )
