"""A Parquet table that applies each batch of changes exactly once, tracked by batch ID.

Each batch is written to a new directory and committed with a marker file, so a job can fail at
any point and be rerun safely. Nothing is updated or deleted in place, and a batch writes only the
rows it changes. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from failsift.operators.joins import salted_join
from failsift.sources.files import HadoopFiles

# Reads that need more buckets (``part`` values) than this fall back to a full scan.
MAX_LISTED_PARTS = 1024

_COMMIT_MARKER = "_COMMITTED"
_BATCH_NAME_PATTERN = r"[\w.-]+"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf".*/(\d+)-(full|changes|since\d+)-({_BATCH_NAME_PATTERN})-[0-9a-f]+"
)
# Compaction includes an older commit only if it is at most this multiple of the newer ones' size.
_MERGE_RATIO = 2


@dataclass(frozen=True)
class _Commit:
    folder: str
    number: int
    kind: str
    batch: str

    @property
    def first(self) -> int:
        """The number of the oldest commit whose changes are included in this one."""
        if self.kind == "changes":
            return self.number
        return 0 if self.kind == "full" else int(self.kind.removeprefix("since"))


def hash_part(*columns: str) -> Column:
    """Return a hash bucket expression to use as ``part`` when the keys have no useful order."""
    return pmod(xxhash64(*columns), lit(4 * MAX_LISTED_PARTS))


class StoredTable:
    """A table at ``path`` that supports upserts on non-null ``keys``, or only appends without keys.

    Once more than ``compact_after`` commits are active, the next batch compacts the newest ones
    into its own commit. A large older commit is skipped until later changes reach a similar size.

    ``part`` is a non-null integer expression that assigns each row to a bucket; equal keys must
    map to the same bucket. Compacted commits are clustered by it, so ``read_near`` and
    ``read_matching`` can skip the row groups of buckets that a batch does not affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_after: int = 24,
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema)
        self._file_schema = f"{schema}, _commit bigint, _deleted boolean, _part bigint"
        self._compact_after = compact_after
        self._part = part
        self._files = HadoopFiles(spark)
        self._known_commits: list[_Commit] = []

    @property
    def columns(self) -> list[str]:
        """The names of the table's columns."""
        return self._schema.fieldNames()

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return [commit.batch for commit in self._commits()]

    def has(self, batch_id: str | int) -> bool:
        """Return whether this batch has been committed."""
        return str(batch_id) in self.batches()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._reconcile(lit(True))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows in the same buckets as ``df``. May include other buckets too."""
        return self._reconcile(self._in_parts_of(df))

    def read_matching(
        self, df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current rows that match ``df`` on ``keys`` (by default, all key columns)."""
        keys = list(keys or self.keys)
        versions = self._scan(_active_commits(self._commits())).filter(
            self._in_parts_of(df)
        )
        lookup_keys = df.select(*keys)
        if keys == self.keys:
            versions = versions.join(lookup_keys, keys, "left_semi")
        else:
            lookup_keys = lookup_keys.distinct()
            versions = salted_join(
                versions, lookup_keys, keys, "left_semi", identity=self.keys
            )
        return self._latest(versions).filter(~col("_deleted")).select(*self.columns)

    def read_batch(self, batch_id: str | int) -> DataFrame:
        """Read the rows inserted or updated by the given batch."""
        commit = {commit.batch: commit for commit in self._commits()}[str(batch_id)]
        is_batch_upsert = (col("_commit") == commit.number) & ~col("_deleted")
        return self._scan([commit]).filter(is_batch_upsert).select(*self.columns)

    def apply(
        self, batch_id: str | int, df: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have at most one row per key, or append it if there are no keys.

        Rows where ``delete_if`` is true delete their key instead. Reapplying a committed batch ID
        is a no-op.
        """
        if self.has(batch_id):
            return
        changes = self._as_changes(df, delete_if)
        active = _active_commits(self._commits())
        if not (to_compact := self._due_for_merge(active)):
            self._commit(batch_id, "changes" if active else "full", changes)
            return
        kind = "full" if to_compact == active else f"since{to_compact[0].first}"
        changes = self._latest(self._scan(to_compact).unionByName(changes))
        if kind == "full":
            changes = changes.filter(~col("_deleted"))
        if self._part is not None:
            changes = changes.hint("rebalance", "_part").sortWithinPartitions("_part")
        self._commit(batch_id, kind, changes)

    def overwrite(self, batch_id: str | int, df: DataFrame) -> None:
        """Overwrite the table with ``df``, unless this batch is already committed."""
        if not self.has(batch_id):
            self._commit(batch_id, "full", self._as_changes(df))

    def replace(self, batch_id: str | int, old: DataFrame, new: DataFrame) -> None:
        """Upsert ``new`` and delete the keys that are in ``old`` but not in ``new``."""
        deletes = old.select(*self.keys).join(new, self.keys, "left_anti")
        df = new.unionByName(
            deletes.withColumn("_gone", lit(True)), allowMissingColumns=True
        )
        self.apply(batch_id, df, col("_gone"))

    def combine(self, batch_id: str | int, df: DataFrame, *aggregates: Column) -> None:
        """Aggregate ``df`` with the matching stored rows by key and upsert. Reads ``df`` twice."""
        combined = self.read_matching(df).unionByName(df.select(*self.columns))
        self.apply(batch_id, combined.groupBy(*self.keys).agg(*aggregates))

    def superseded_folders(self) -> list[str]:
        """List the directories whose Parquet files are no longer read. Keep their marker files."""
        commits = self._commits()
        active = _active_commits(commits)
        return [commit.folder for commit in commits if commit not in active]

    def _as_changes(self, df: DataFrame, delete_if: Column | None = None) -> DataFrame:
        return df.select(
            *(df[field.name].cast(field.dataType) for field in self._schema),
            lit(len(self._commits())).cast("bigint").alias("_commit"),
            (lit(False) if delete_if is None else delete_if.eqNullSafe(True)).alias(
                "_deleted"
            ),
        ).withColumn("_part", lit(self._part).cast("bigint"))

    def _commit(self, batch_id: str | int, kind: str, changes: DataFrame) -> None:
        if not re.fullmatch(_BATCH_NAME_PATTERN, str(batch_id)):
            raise ValueError(
                f"batch names hold only letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        commit_dir = f"{self.path}/{len(self._commits()):09d}-{kind}-{batch_id}-{uuid.uuid4().hex[:8]}"
        changes.write.parquet(commit_dir)
        self._files.create(f"{commit_dir}/{_COMMIT_MARKER}")

    def _due_for_merge(self, active: list[_Commit]) -> list[_Commit]:
        if len(active) <= self._compact_after:
            return []
        sizes = [self._files.size(commit.folder) for commit in active]
        start = len(active) - 1
        while start and sizes[start - 1] <= _MERGE_RATIO * sum(sizes[start:]):
            start -= 1
        return active[start:]

    def _commits(self) -> list[_Commit]:
        """Return all commits. They are immutable and cached, so later calls only list new ones."""
        commits = self._known_commits or self._find("*")
        while commits and (
            new_commits := self._find(f"{commits[-1].number + 1:09d}-*")
        ):
            commits = commits + new_commits
        self._known_commits = commits
        return commits

    def _find(self, pattern: str) -> list[_Commit]:
        markers = self._files.glob(f"{self.path}/{pattern}/{_COMMIT_MARKER}")
        matches = (
            _COMMIT_FOLDER_PATTERN.fullmatch(marker.removesuffix(f"/{_COMMIT_MARKER}"))
            for marker in markers
        )
        return [
            _Commit(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        commit_dirs = [commit.folder for commit in commits]
        df = self.spark.read.schema(self._file_schema).parquet(*commit_dirs)
        return df if commit_dirs else df.limit(0)

    def _in_parts_of(self, df: DataFrame) -> Column:
        if self._part is None or not self._commits():
            return lit(True)
        parts = [
            part
            for (part,) in df.select(self._part).distinct().take(MAX_LISTED_PARTS + 1)
        ]
        if len(parts) > MAX_LISTED_PARTS:
            return lit(True)
        # Rows written before ``part`` was configured have a null ``_part``.
        return col("_part").isin(parts) | col("_part").isNull()

    def _reconcile(self, predicate: Column) -> DataFrame:
        active = _active_commits(self._commits())
        if not self.keys or len(active) <= 1:
            df = self._scan(active).filter(predicate)
        else:
            base, changes = (
                self._scan(commits).filter(predicate)
                for commits in (active[:1], active[1:])
            )
            df = base.join(changes, self.keys, "left_anti").unionByName(
                self._latest(changes)
            )
        return df.filter(~col("_deleted")).select(*self.columns)

    def _latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest version of each key, including tombstones."""
        if not self.keys:
            return changes
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_commit"))
        )
        return changes.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")


def _active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits not superseded by a later compaction or overwrite, oldest first."""
    active, remaining = [], len(commits)
    while remaining:
        active.insert(0, commits[remaining - 1])
        remaining = active[0].first
    return active
