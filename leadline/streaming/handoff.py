"""Pass rows between a job's queries, or between consecutive micro-batches of one query.

Skew-safe joins need a whole batch as a static DataFrame, while Spark's state store is only
available to streams. A job that needs both runs two queries linked by a staging directory, which
the upstream query writes and the downstream query streams. Staged data is temporary and is
deleted once both queries have processed it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from leadline.operators.records import union
from leadline.sources.tables import Commits
from leadline.streaming.job import cached_batch


class Progress(NamedTuple):
    """A job's progress: its clock time and the latest arrival time of the records it has read."""

    clock_ms: int | None = None
    arrival_ms: int | None = None

    def advanced(self, other: "Progress") -> "Progress":
        """Return the field-wise maximum of this progress and ``other``, ignoring None values."""
        non_null_times = (
            [ms for ms in pair if ms is not None] for pair in zip(self, other)
        )
        return Progress(*(max(times, default=None) for times in non_null_times))


@dataclass(frozen=True)
class DownstreamBatch:
    """A downstream micro-batch, with the upstream batch IDs it ``received`` and its results."""

    number: int
    received: list[int]
    outcomes: DataFrame
    has_outcomes: bool


class Handoff:
    """Stages rows for a job's downstream query, tagging each with its upstream ``batch_no``.

    Every batch, even an empty one, also writes a marker row with its ID and the job's clock time.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self._sent = Commits(spark, path)
        self._schema = StructType.fromDDL(
            f"{columns}, batch_no BIGINT, mark_no BIGINT, clock TIMESTAMP"
        )
        self._last_received: list[int] = []

    def send(
        self, df: DataFrame | None, batch_id: int, progress: Progress = Progress()
    ) -> None:
        """Stage a batch's rows and marker, skipping batches that are already committed."""
        marker = self._sent.spark.range(1, numPartitions=1).select(
            lit(batch_id).alias("mark_no"),
            timestamp_millis(lit(progress.clock_ms).cast("long")).alias("clock"),
        )
        staged_df = union(
            None if df is None else df.withColumn("batch_no", lit(batch_id)), marker
        )
        self._sent.write(staged_df.to(self._schema), batch_id, note=progress)

    def is_unused(self) -> bool:
        return not self._sent.numbers()

    def progress(self, before: int | None = None) -> Progress:
        """Return the latest committed progress, optionally limited to batch IDs below ``before``."""
        batch_ids = self._sent.numbers(before)
        return Progress(*self._sent.note(batch_ids[-1])) if batch_ids else Progress()

    @property
    def rows(self) -> DataFrame:
        """The stream of staged rows, excluding batch markers."""
        return _drop_batch_markers(self._stream)

    @property
    def clock(self) -> DataFrame:
        """The stream of the job's ``clock`` timestamps, taken from the batch markers."""
        return self._stream.select("clock").filter("clock IS NOT NULL")

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, which the current or previous downstream batch must have received."""
        return _drop_batch_markers(self._sent.read(*batch_ids))

    def arrived_after(
        self, cutoff_ms: int, first_batch_id: int, last_batch_id: int
    ) -> DataFrame:
        """Return the rows that arrived after ``cutoff_ms`` in an inclusive range of batches.

        The last batch's progress must have an arrival time later than ``cutoff_ms``.
        """

        def is_past_cutoff(batch_id: int) -> bool:
            arrival_ms = Progress(*self._sent.note(batch_id)).arrival_ms
            return (
                batch_id >= first_batch_id
                and arrival_ms is not None
                and arrival_ms > cutoff_ms
            )

        batch_ids = list(
            takewhile(is_past_cutoff, reversed(self._sent.numbers(last_batch_id + 1)))
        )
        return self.read(batch_ids).filter(col("ts_ms") > cutoff_ms)

    def follow(
        self, results: DataFrame, handler: Callable[[DownstreamBatch], None]
    ) -> DataStreamWriter:
        """Build the downstream writer, which calls ``handler`` for each micro-batch of ``results``.

        ``results`` is a stream derived from :attr:`rows`.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached_batch(batch_df) as df:
                upstream_ids, count = df.agg(
                    collect_list("mark_no"), F.count("*")
                ).first()
                result_df = _drop_batch_markers(df)
                handler(
                    DownstreamBatch(
                        batch_id,
                        sorted(upstream_ids),
                        result_df,
                        count > len(upstream_ids),
                    )
                )
            if upstream_ids:
                if self._last_received:
                    self._sent.discard_before(min(self._last_received))
                self._last_received = upstream_ids

        markers = self._stream.select("mark_no").filter("mark_no IS NOT NULL")
        return (
            union(results, markers)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    @cached_property
    def _stream(self) -> DataFrame:
        return self._sent.stream(self._schema)


class Feedback:
    """Feeds rows from one micro-batch of a downstream query back as input to the next."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self._sent = Commits(spark, path)
        self._schema = StructType.fromDDL(columns)

    def send(self, df: DataFrame, batch_id: int) -> None:
        self._sent.write(df.to(self._schema), batch_id)
        self._sent.discard_before(batch_id - 1)

    def stream(self) -> DataFrame:
        return self._sent.stream(self._schema)


class LatestRowState:
    """Tracks the maximum row per key saved by earlier batches, using streaming aggregation state.

    An aggregation only emits a key's post-batch value. Saved rows reach this aggregation one batch
    later, so it emits the pre-batch value, which can then be used in any batch DataFrame operation.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ):
        self._saved = Feedback(spark, path, columns)
        self._keys = keys

    def save(self, df: DataFrame, batch_id: int) -> None:
        self._saved.send(df, batch_id)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Stream the stored row for each key in a batch of ``keys_df`` and each key just saved."""
        updates = self._saved.stream()
        rows = updates.select(
            *self._keys, struct(*updates.drop(*self._keys).columns).alias("row")
        )
        grouped = union(rows, keys_df.select(*self._keys)).groupBy(*self._keys)
        latest_df = grouped.agg(F.max("row").alias("row"))
        return latest_df.filter("row IS NOT NULL").select(*self._keys, "row.*")


def _drop_batch_markers(df: DataFrame) -> DataFrame:
    return df.filter("mark_no IS NULL").drop("mark_no", "clock")
