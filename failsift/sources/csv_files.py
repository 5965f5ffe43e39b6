"""Read CSV files of any size, with varying headers, as exports.

Small files are read whole, one row each, and are never shuffled. Large files are read as splits.
"""

import posixpath
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
)

from failsift.functions.times import as_timestamp_ntz
from failsift.operators.exports import SETTING_COLUMNS, as_single_split
from failsift.operators.joins import lookup_join
from failsift.operators.layout import InputError, Layout
from failsift.sources.csv_splitting import LINES_PER_CHUNK, splits_from_lines
from failsift.sources.files import HadoopFiles
from failsift.sources.listing import list_tree

MAX_UNSPLIT_FILE_BYTES = 16 * 1024 * 1024

# Treat compressed files as large, since file size is a poor estimate of uncompressed size.
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst|lz4|snappy|deflate)\z"
# Hidden names that Spark's readers skip, and the subset that is Spark or Hadoop metadata.
_HIDDEN_NAME_PATTERN = r"(?:\.[^/]*|_[^/=]*)"
_METADATA_PATH_PATTERN = (
    r"(?:\A|/)(?:_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc)\z"
)
# Spark's readers also skip files that Hadoop is still copying.
_IGNORED_PATH_PATTERN = rf"(?:/{_HIDDEN_NAME_PATTERN}|\._COPYING_)\z"


def read_csv_exports(
    spark: SparkSession,
    path: str,
    layout: Layout = Layout(),
    settings: DataFrame | None = None,
    rename: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read the file, folder or glob at ``path`` into an exports DataFrame.

    ``file_name`` is the path relative to ``path``, transformed by ``rename`` if given. ``layout``
    specifies the columns to use. ``settings`` overrides it per ``file_name``; a file that is listed
    there but missing gets null content. Spark cannot read files or folders whose names start with
    ``_`` or ``.``, so these are flagged as ``hidden``.
    """
    listing = _list_entries(spark, path)
    hidden_names = _hidden_names(listing)
    null_string = lit(None).cast("string")
    hidden_exports = as_single_split(
        hidden_names.withColumns({"content": null_string, "unread": lit("hidden")})
    )
    exports = _read_splits(listing, path, MAX_UNSPLIT_FILE_BYTES, LINES_PER_CHUNK)
    rename_exprs = {"file_name": rename(col("file_name"))} if rename else {}
    exports = exports.unionByName(hidden_exports, allowMissingColumns=True).withColumns(
        rename_exprs
    )
    if settings is None:
        exports = exports.withColumns(dict.fromkeys(SETTING_COLUMNS, null_string))
    else:
        settings = settings.select("file_name", *SETTING_COLUMNS)
        existing_files = (
            _readable_file_names(listing).union(hidden_names).withColumns(rename_exprs)
        )
        missing_files = settings.join(
            existing_files, "file_name", "left_anti"
        ).withColumn("content", null_string)
        exports = lookup_join(exports, settings, ["file_name"], "left")
        exports = exports.unionByName(
            as_single_split(missing_files), allowMissingColumns=True
        )
    return exports.fillna(_layout_to_settings(layout))


def read_csv_splits(
    spark: SparkSession,
    path: str,
    max_unsplit_bytes: int = MAX_UNSPLIT_FILE_BYTES,
    chunk_lines: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read all files at ``path`` as text splits, with ``file_name`` relative to ``path``."""
    return _read_splits(
        _list_entries(spark, path), path, max_unsplit_bytes, chunk_lines
    )


def stream_csv_exports(
    spark: SparkSession, folder: str, layout: Layout = Layout()
) -> DataFrame:
    """Stream uncompressed CSV files arriving in ``folder`` as exports, one row per file.

    A row holds up to 2 GB. Larger files are flagged as ``too_large`` instead of failing the stream.
    Read those with ``read_csv_exports``, which splits them.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = spark.readStream.load(
        folder, "binaryFile", schema, recursiveFileLookup=True
    )
    within_size_limit = col("length") <= int(
        spark.conf.get("spark.sql.sources.binaryFile.maxLength")
    )
    metadata_cols = (
        _file_name(spark, folder, col("_metadata.file_path")).alias("file_name"),
        as_timestamp_ntz(col("modificationTime")).alias("uploaded_at"),
        *(
            lit(value).alias(name)
            for name, value in _layout_to_settings(layout).items()
        ),
    )
    oversized_files = files.filter(~within_size_limit).select(
        *metadata_cols, lit("too_large").alias("unread")
    )
    readable_files = files.filter(within_size_limit).select(
        *metadata_cols, _decode_utf8("content")
    )
    return readable_files.unionByName(oversized_files, allowMissingColumns=True)


def percent_decode(text: Column) -> Column:
    """Percent-decode a URI path or partition folder name, treating ``+`` as a literal."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _decode_utf8(col_name: str) -> Column:
    """Decode a column as UTF-8, replacing invalid byte sequences with U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string")).alias(col_name)


def _layout_to_settings(layout: Layout) -> dict[str, str]:
    return dict(
        zip(
            SETTING_COLUMNS,
            (layout.suite, layout.status, ",".join(layout.message_names)),
        )
    )


def _list_entries(spark: SparkSession, path: str) -> DataFrame:
    """List files and folders with their ``file_name``, ``size`` and visibility to Spark readers."""
    if not HadoopFiles(spark).matches(path):
        raise InputError(f"there is no input at {path}")
    is_visible = ~col("path").rlike(_IGNORED_PATH_PATTERN)
    file_name = _file_name(spark, path, col("path")).alias("file_name")
    return list_tree(spark, path, enter=is_visible).select(
        file_name, "size", is_visible.alias("is_seen")
    )


def _readable_file_names(listing: DataFrame) -> DataFrame:
    """Return all readable file names, including zero-byte files, which yield no row in a scan."""
    return listing.filter(col("is_seen") & col("size").isNotNull()).select("file_name")


def _hidden_names(listing: DataFrame) -> DataFrame:
    """Return the outermost hidden files and folders, excluding Spark's markers and checksums."""
    name = col("file_name")
    is_hidden, has_hidden_ancestor = (
        name.rlike(rf"(?:\A|/){_HIDDEN_NAME_PATTERN}{end}") for end in "$/"
    )
    return listing.filter(
        is_hidden & ~has_hidden_ancestor & ~name.rlike(_METADATA_PATH_PATTERN)
    ).select(name)


def _read_splits(
    listing: DataFrame, path: str, max_unsplit_bytes: int, chunk_lines: int
) -> DataFrame:
    spark = listing.sparkSession
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    file_name = _file_name(spark, path, col("_metadata.file_path")).alias("file_name")
    is_large = (col("_metadata.file_size") > max_unsplit_bytes) | (
        col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    )
    small_files = files.filter(~is_large).select(file_name, _decode_utf8("content"))
    empty_files = _readable_file_names(listing.filter(col("size") == 0))
    splits = as_single_split(
        small_files.unionByName(empty_files.withColumn("content", lit("")))
    )
    if files.filter(is_large).count() == 0:
        return splits

    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    lines = lines.select(
        file_name,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        concat(_decode_utf8("value"), lit("\n")).alias("line"),
    )
    return splits.unionByName(splits_from_lines(lines, chunk_lines))


def _file_name(spark: SparkSession, path: str, uri: Column) -> Column:
    return percent_decode(_relative_path(spark, path, uri))


def _relative_path(spark: SparkSession, path: str, uri: Column) -> Column:
    """Return ``uri`` relative to ``path``, or to its base folder if ``path`` is a file or glob."""
    fs = HadoopFiles(spark)
    literal_prefix, *glob_suffix = re.split(r"[*?\[{]", path, maxsplit=1)
    root = (
        posixpath.dirname(literal_prefix) if glob_suffix or fs.is_file(path) else path
    )
    pattern = rf"(?s)\A[^/]*(?://[^/]*)?+/(?:[^/]*/){{{fs.depth(root or '.')}}}(.*)"
    return regexp_extract(uri, pattern, 1)
