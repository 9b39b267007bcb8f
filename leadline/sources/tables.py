"""Parquet tables with atomic, idempotent writes.

Data is never overwritten. Each write atomically commits a new numbered directory, and writing an
existing commit number is a no-op. A job that uses batch IDs as commit numbers can therefore replay
any batch safely. Like Spark's checkpoints, this requires a file system with atomic renames and a
single writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from leadline.operators.dedup import latest_by_key
from leadline.operators.lookup import prefilter_by_keys
from leadline.operators.records import union
from leadline.sources.files import Location

COMMIT_PREFIX = "commit="
RETIRED_PREFIX = "_retired-"
MANIFEST = "_commit.json"

PARQUET_OPTIONS = {
    # Tasks read whole row groups, so small ones keep reads parallel even if few tasks wrote them.
    "parquet.block.size": 8 * 2**20,
    # Each row group retries dictionary encoding, which should fall back early on payloads and IDs.
    "parquet.dictionary.page.size": 16 * 2**10,
}

# Compact changes into a snapshot at this commit interval. If the snapshot is large and the changes
# are comparatively small, defer until they justify a rewrite or there are too many change commits.
COMPACT_EVERY = 16
LARGE_SNAPSHOT_BYTES = 2**30
WORTHWHILE_SHARE = 0.25
MAX_CHANGES = 512


def select_or_empty(
    spark: SparkSession, rows: DataFrame | None, schema: str
) -> DataFrame:
    """Select the columns in ``schema``, or return an empty DataFrame for an unwritten table."""
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*StructType.fromDDL(schema).names)


def running_query_id(spark: SparkSession) -> str | None:
    """Return the ID of the streaming query whose batch this thread is processing, if any."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class Commits:
    """A log of numbered, immutable commits, each stored as a Parquet directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self._written: set[int] = set()

    def numbers(self, before: int | None = None) -> list[int]:
        """List the existing commit numbers in ascending order."""
        dir_names = (
            name for name in self.root.names() if name.startswith(COMMIT_PREFIX)
        )
        numbers = (int(name.removeprefix(COMMIT_PREFIX)) for name in dir_names)
        return sorted(number for number in numbers if before is None or number < before)

    def folder(self, number: int) -> Location:
        return self.root / f"{COMMIT_PREFIX}{number}"

    def write(
        self,
        rows: DataFrame,
        number: int,
        partition_by: str | None = None,
        note: object = None,
    ) -> bool:
        """Write ``rows`` as commit ``number``. Return False if that commit already exists."""
        commit_dir = self.folder(number)
        query_id = running_query_id(self.spark)
        if commit_dir.exists():
            self._check_writer(number, query_id)
            return False
        if number == 0 or (query_id and not self._written):
            for latest_commit in self.numbers()[-1:]:
                self._check_writer(latest_commit, query_id)

        if partition_by:
            rows = rows.hint("rebalance", partition_by)
        staging = self.root / f"_pending-{uuid.uuid4().hex}"
        manifest = {
            "schema": rows.schema.jsonValue(),
            "query_id": query_id,
            "note": note,
        }
        try:
            rows.write.options(**PARQUET_OPTIONS).parquet(
                staging.path, partitionBy=partition_by
            )
            (staging / MANIFEST).write_text(json.dumps(manifest))
        except Exception:
            staging.remove()
            raise
        staging.rename(commit_dir)
        self._written.add(number)
        return True

    def read(self, *numbers: int) -> DataFrame | None:
        """Read the given commits, or return None if none are given."""
        if not numbers:
            return None
        return self.read_folders(
            [self.folder(number).path for number in numbers], numbers[-1]
        )

    def read_all(self) -> DataFrame | None:
        """Read all commits, or return None if nothing has been written."""
        return self.read(*self.numbers())

    def read_folders(self, paths: Sequence[str], schema_commit: int) -> DataFrame:
        """Read commit or partition directories using the schema of commit ``schema_commit``."""
        schema = StructType.fromJson(self._manifest(schema_commit)["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*paths).select(*schema.names)

    def stream(self, schema: StructType | str) -> DataFrame:
        """Stream all existing and future commits. A commit is never split across micro-batches."""
        self.root.make_folder()
        reader = self.spark.readStream.schema(schema)
        return reader.parquet(self.root.path, recursiveFileLookup=True)

    def note(self, number: int) -> object:
        """Return the custom JSON metadata stored with a commit."""
        return self._manifest(number)["note"]

    def discard_before(self, number: int) -> None:
        """Delete this instance's commits before ``number``. Commits from earlier runs are kept."""
        for expired_commit in [
            commit for commit in sorted(self._written) if commit < number
        ]:
            self.folder(expired_commit).remove()
            self._written.remove(expired_commit)

    def _manifest(self, number: int) -> dict:
        return json.loads((self.folder(number) / MANIFEST).read_text())

    def _check_writer(self, number: int, query_id: str | None) -> None:
        """Raise if the commit was written by a different streaming query.

        A new checkpoint restarts batch IDs at 0, which would otherwise be mistaken for a replay.
        """
        if self._manifest(number)["query_id"] not in (None, query_id):
            raise FileExistsError(
                f"{self.root.path} was written from another checkpoint"
            )


class VersionedTable:
    """A table that is fully replaced on each write. Readers see the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = Commits(spark, path)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version (below ``before``, if given), or return None if none exists."""
        return self.versions.read(*self.versions.numbers(before)[-1:])

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``rows`` as the next version and read it back."""
        version = max(self.versions.numbers(), default=-1) + 1
        self.versions.write(rows, version, partition_by)
        return self.versions.read(version)

    def retire_older(self) -> list[str]:
        """Leave only the latest version visible, including to plain Parquet readers.

        Older versions written by this instance are deleted. It does not own those from earlier
        runs, so it only hides them. Returns all hidden directories, which are safe to delete.
        """
        self.versions.discard_before(max(self.versions.numbers(), default=0))
        root = self.versions.root
        for version in self.versions.numbers()[:-1]:
            self.versions.folder(version).rename(root / f"{RETIRED_PREFIX}{version}")
        return [
            (root / name).path
            for name in root.names()
            if name.startswith(RETIRED_PREFIX)
        ]

    def carry_over(self, rows: DataFrame, batch_no: int) -> bool:
        """Save ``rows`` for the next micro-batch, retaining only the versions needed for replay."""
        self.versions.discard_before(
            max(self.versions.numbers(batch_no), default=batch_no)
        )
        return self.versions.write(rows, batch_no)


class PartitionedTable:
    """A table with dynamic partition overwrite: a load replaces only the partitions it contains.

    The partition column must contain non-null dates or integers.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str):
        self.loads = Commits(spark, path)
        self.partition_by = partition_by

    def read(
        self, partitions: Collection[object] | None = None, before: int | None = None
    ) -> DataFrame | None:
        """Read the latest load of all or selected partitions. Return None if there are no loads."""
        commits = self.loads.numbers(before)
        if not commits:
            return None
        prefix = f"{self.partition_by}="
        paths = {
            name.removeprefix(prefix): f"{load_dir.path}/{name}"
            for load_dir in map(self.loads.folder, commits)
            for name in load_dir.names()
            if name.startswith(prefix)
        }
        selected = (
            paths.keys() if partitions is None else paths.keys() & map(str, partitions)
        )
        if not selected:
            return self.loads.read(commits[-1]).limit(0)
        return self.loads.read_folders(
            [paths[value] for value in sorted(selected)], commits[-1]
        )

    def replace_partitions(self, rows: DataFrame, load_no: int) -> None:
        self.loads.write(rows, load_no, self.partition_by)


class KeyedTable:
    """A merge-on-read output table with upserts by key. Each upsert writes only the changed rows.

    Reads merge the latest snapshot with subsequent changes and keep the latest row per key,
    determined by ``order`` if given and by commit order otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = ("_commit",),
        compact_every: int = COMPACT_EVERY,
    ):
        self.changes = Commits(spark, f"{path}/changes")
        self.snapshots = Commits(spark, f"{path}/snapshots")
        self.keys = keys
        self.order = order
        self.compact_every = compact_every

    def upsert(self, rows: DataFrame, number: int) -> bool:
        """Insert or update ``rows``. Keys must be unique and commit numbers must increase."""
        self._compact(number)
        return self.append(rows, number)

    def append(self, rows: DataFrame, number: int) -> bool:
        """Like :meth:`upsert`, but skip compaction so all retained versions stay readable."""
        commit_df = rows.withColumn("_commit", expr(f"{number}L"))
        return self.changes.write(commit_df.sortWithinPartitions(*self.keys), number)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the table, optionally as it was before a commit. Return None if not yet written."""
        snapshots, changes = self._parts(before)
        if not snapshots and not changes:
            return None
        df = union(self.snapshots.read(*snapshots), self.changes.read(*changes))
        return (df if len(snapshots + changes) == 1 else self._latest(df)).drop(
            "_commit"
        )

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame | None:
        """Like :meth:`read`, but prefilter to the keys in ``keys_df``, allowing false positives."""
        df = self._history(before)
        if df is None:
            return None
        return self._latest(prefilter_by_keys(df, keys_df, self.keys, "join")).drop(
            "_commit"
        )

    def changed_in(self, number: int) -> DataFrame:
        """Return the rows written in the given commit."""
        return self.changes.read(number).drop("_commit")

    def _history(self, before: int) -> DataFrame | None:
        """Return all retained rows, including superseded ones, or None if not yet written."""
        snapshots, changes = self._parts(before)
        if not snapshots and not changes:
            return None
        return union(self.snapshots.read(*snapshots), self.changes.read(*changes))

    def _compact(self, before: int) -> None:
        """Compact the history into a new snapshot once enough changes have accumulated.

        Commits superseded by the previous snapshot are only deleted now, so readers can finish.
        """
        snapshots, changes = self._parts(before)
        if not self._should_compact(snapshots, changes):
            return
        self.snapshots.write(
            self._latest(self._history(before)).sort(*self.keys), changes[-1]
        )
        for previous_snapshot in snapshots:
            self.snapshots.discard_before(previous_snapshot)
            self.changes.discard_before(previous_snapshot + 1)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshots = self.snapshots.numbers(before)[-1:]
        changes = self.changes.numbers(before)
        return snapshots, [
            number for number in changes if not snapshots or number > snapshots[0]
        ]

    def _should_compact(self, snapshots: list[int], changes: list[int]) -> bool:
        if not changes or len(changes) % self.compact_every:
            return len(changes) > MAX_CHANGES
        snapshot_bytes = sum(
            self.snapshots.folder(number).size() for number in snapshots
        )
        changed_bytes = sum(self.changes.folder(number).size() for number in changes)
        return snapshot_bytes <= max(
            LARGE_SNAPSHOT_BYTES, changed_bytes / WORTHWHILE_SHARE
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, self.keys, self.order)
