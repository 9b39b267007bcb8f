"""Per-key version history, stored as a bucketed table in the Spark catalog."""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from leadline.operators.dedup import latest_by_key
from leadline.session import state_partitions
from leadline.sources.files import Location

BUCKETS_PREFIX = "buckets-"

# Maximum size of the IN list used for bucket pruning. A longer list would prune few buckets.
MAX_LISTED_KEYS = 1_000


class KeyHistoryTable:
    """An append-only table of all versions of each ``key``, with their ``ts_ms`` and ``seq``.

    Duplicate versions, e.g. from a replayed batch, do not affect lookups. As with Spark's state
    partitions, the number of ``buckets`` is fixed at creation. The table is partitioned by
    ingestion hour, so appends avoid listing its existing files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: str,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.key = key
        root = Location(spark, path)
        layout = min(
            root.names(),
            default=f"{BUCKETS_PREFIX}{buckets or state_partitions(spark)}",
        )
        self.buckets = int(layout.removeprefix(BUCKETS_PREFIX))
        table_dir = root / layout
        table_dir.make_folder()
        self._folder, self._columns = table_dir, columns
        self.name = f"leadline_versions_{hashlib.sha256(table_dir.uri().encode()).hexdigest()[:24]}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({columns}, added_hour BIGINT) USING parquet
            PARTITIONED BY (added_hour)
            CLUSTERED BY ({key}) SORTED BY ({key}, ts_ms) INTO {self.buckets} BUCKETS
            LOCATION {{folder}}""",
            folder=table_dir.uri(),
        )
        if table_dir.names():
            spark.catalog.recoverPartitions(self.name)

    def append(self, versions: DataFrame) -> None:
        """Append versions to the current hour's partition.

        Range partitioning by bucket and ``seq`` keeps the file count low while still spreading a
        hot key's bucket across tasks.
        """
        bucket_id = pmod(F.hash(self.key), lit(self.buckets))
        hour = lit(int(datetime.now(UTC).strftime("%Y%m%d%H")))
        partitioned_df = versions.repartitionByRange(self.buckets, bucket_id, "seq")
        partitioned_df.withColumn("added_hour", hour).write.insertInto(self.name)

    def size(self) -> int:
        """Return the table size in bytes."""
        return self._folder.size()

    def read(self) -> DataFrame:
        """Return a snapshot of all versions. Later appends are not visible in the result."""
        return self.spark.read.schema(self._columns).parquet(
            self._folder.path, recursiveFileLookup=True
        )

    def in_force(self, intervals: DataFrame) -> DataFrame:
        """Return the versions in effect at any time from each key's ``from_ms`` to its ``to_ms``.

        ``intervals`` must have one row per key. It is shuffled to match the table's bucketing,
        which avoids shuffling the history.
        """
        lookup_keys = [
            key for (key,) in intervals.select(self.key).head(MAX_LISTED_KEYS + 1)
        ]
        self.spark.catalog.refreshTable(self.name)
        history = self.spark.table(self.name).drop("added_hour")
        if len(lookup_keys) <= MAX_LISTED_KEYS:
            history = history.filter(col(self.key).isin(lookup_keys))
        # Of the versions at or before the start of an interval, keep only the latest.
        candidates = history.join(intervals.hint("shuffle_hash"), self.key).filter(
            "ts_ms <= to_ms"
        )
        tagged_df = candidates.withColumn(
            "_within", expr("if(ts_ms > from_ms, seq, NULL)")
        )
        return latest_by_key(tagged_df, [self.key, "_within"]).select(*history.columns)
