"""Restore a folder of CSV files from a table of uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, regexp_extract, xxhash64

from failsift.operators.partitions import shuffle_partitions
from failsift.sources.csv_files import percent_decode

# Spark lists folders in parallel only if there are more than 32.
_MIN_SHARDS = 64
# Matches an export's output path. Spark writes an empty name as the Hive default partition.
_UNPACKED_EXPORT = (
    r"\Ashard=\d+/file_name=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/part-[^/]*\z"
)


def unpack_exports(exports: DataFrame, folder: str) -> None:
    """Write each export's content to a separate file.

    Files are sharded across subfolders, so each listing task handles many files rather than one.
    """
    num_partitions = shuffle_partitions(exports)
    shard = pmod(xxhash64("file_name"), lit(max(num_partitions, _MIN_SHARDS))).alias(
        "shard"
    )
    contents = exports.filter(col("content").isNotNull()).select(
        shard, "file_name", "content"
    )
    contents.repartition(num_partitions, "shard").write.partitionBy(
        "shard", "file_name"
    ).text(folder)


def upload_name(unpacked_path: Column) -> Column:
    """Extract an upload's original ``file_name`` from its path relative to the drop folder."""
    return percent_decode(regexp_extract(unpacked_path, _UNPACKED_EXPORT, 1))
