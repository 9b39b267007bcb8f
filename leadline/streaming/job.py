"""Streaming job lifecycle: startup, draining and graceful shutdown."""

import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leadline.functions.requests import CHECK_INTERVAL_MS
from leadline.session import SHUFFLE_PARTITIONS, cached, state_partitions
from leadline.sources.files import Location
from leadline.sources.topics import Topic

SHUTDOWN_SECONDS = 10
POLL_SECONDS = 0.05
STOP_CHECK_SECONDS = 1
STOP_REQUESTS = "stop_requests"

STREAM_DEFAULTS = {
    # State that never expires must be stored on disk, and timers require RocksDB anyway.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Micro-batches are cached too briefly to justify the compression overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.streaming.pollingDelay": "50ms",
}

_start_lock = threading.Lock()


@dataclass(kw_only=True)
class StreamJob(ABC):
    """One or more streaming queries that store their progress and state under ``checkpoint``.

    A job created with the same checkpoint and output as an earlier one resumes where it stopped.
    """

    spark: SparkSession
    checkpoint: str

    # Spark config defaults for the job's queries, applied only to keys the session leaves unset.
    defaults: ClassVar[dict[str, str]] = STREAM_DEFAULTS

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the input queries' writers by name, without a trigger or checkpoint location."""

    def live_writers(self) -> dict[str, DataStreamWriter]:
        """Return the writers to use when running in real time. Defaults to :meth:`writers`."""
        return self.writers()

    def followers(self) -> dict[str, DataStreamWriter]:
        """Return the writers for downstream queries, which only read data written by this job."""
        return {}

    def inputs(self) -> Sequence[Topic]:
        """Return the input topics that determine the job's state and shuffle size."""
        return ()

    @cached_property
    def partitions(self) -> int:
        """The number of shuffle partitions. Checkpointed state keeps its original count."""
        return state_partitions(
            self.spark, sum(topic.size(self.spark) for topic in self.inputs())
        )

    def query_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return f"{self.checkpoint}/{name}"

    def drain(self, stop_event: threading.Event | None = None) -> None:
        """Process all available input, returning early if a stop is requested."""
        drain([self], stop_event)

    def run(
        self,
        stop_event: threading.Event | None = None,
        interval_ms: int = CHECK_INTERVAL_MS,
    ) -> None:
        """Process input as it arrives, until a stop is requested."""
        run([self], stop_event, interval_ms)


@dataclass(kw_only=True)
class PublishingJob(StreamJob):
    """A job that writes to a topic, which consumers can subscribe to before it has any records."""

    output: Topic

    def __post_init__(self) -> None:
        self.output.prepare(self.spark)


def write_updates(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    mode: str = "update",
) -> DataStreamWriter:
    """Build a writer that sends each micro-batch of a streaming aggregation to an idempotent sink.

    Spark only commits aggregation state when a batch is evaluated, so batches that the sink skips
    are still evaluated with a noop write.
    """

    def write_or_evaluate(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    return aggregated_df.writeStream.outputMode(mode).foreachBatch(write_or_evaluate)


def cached_batch(batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache a stateful query's micro-batch within a ``with`` block, so state is updated only once.

    The coalesce does not merge any partitions. It hides the aggregation's output ordering, which
    makes Spark's cache fail if it references a column that has since been renamed.
    """
    return cached(batch_df.coalesce(2**31 - 1))


class Run:
    """Tracks the started queries of one or more jobs."""

    def __init__(self, jobs: Sequence[StreamJob], stop_event: threading.Event | None):
        self.readers: list[StreamingQuery] = []
        self.followers: list[StreamingQuery] = []
        self._stop = stop_event or threading.Event()
        self._mailboxes = [
            Location(job.spark, job.checkpoint) / STOP_REQUESTS for job in jobs
        ]
        self._to_earlier_runs = self._stop_requests()

    @property
    def queries(self) -> list[StreamingQuery]:
        return self.readers + self.followers

    def wait(self, condition: Callable[[], bool]) -> bool:
        """Poll until ``condition`` holds. Return False if stopped first; raise if a query fails."""
        checked_at = time.monotonic()
        while not self._stop.wait(POLL_SECONDS):
            condition_met = condition()
            self.raise_failure()
            if condition_met:
                return True
            if time.monotonic() - checked_at >= STOP_CHECK_SECONDS:
                checked_at = time.monotonic()
                if self._stop_requests() - self._to_earlier_runs or _all_terminated(
                    self.queries
                ):
                    break
        return False

    def raise_failure(self) -> None:
        for query in self.queries:
            if not query.isActive:
                query.awaitTermination()

    def _stop_requests(self) -> set[str]:
        return {name for request_dir in self._mailboxes for name in request_dir.names()}


def drain(jobs: Sequence[StreamJob], stop_event: threading.Event | None = None) -> None:
    """Run jobs concurrently until they have processed all available input."""
    with started(jobs, stop_event, interval_ms=None) as job_run:
        if job_run.wait(lambda: _all_terminated(job_run.readers)):
            # Call twice: the first call may return on a source poll begun before the last write.
            for query in job_run.followers * 2:
                query.processAllAvailable()


def run(
    jobs: Sequence[StreamJob],
    stop_event: threading.Event | None = None,
    interval_ms: int = CHECK_INTERVAL_MS,
    until: Callable[[Sequence[StreamingQuery]], bool] | None = None,
) -> None:
    """Run jobs concurrently, processing input as it arrives.

    All jobs stop when one fails, ``stop_event`` is set, :func:`request_stop` is called for any of
    them, or ``until`` returns True for their queries.
    """
    with started(jobs, stop_event, interval_ms) as job_run:
        job_run.wait(lambda: until is not None and until(job_run.queries))


def request_stop(spark: SparkSession, checkpoint: str) -> None:
    """Signal the job currently using ``checkpoint`` to stop, wherever it runs on the cluster."""
    (Location(spark, checkpoint) / STOP_REQUESTS / uuid.uuid4().hex).write_text("")


@contextmanager
def started(
    jobs: Sequence[StreamJob],
    stop_event: threading.Event | None = None,
    interval_ms: int | None = CHECK_INTERVAL_MS,
) -> Iterator[Run]:
    """Start the jobs' queries and stop them all when the context exits, even on error.

    If ``interval_ms`` is None, input queries use the ``availableNow`` trigger and terminate once
    they have read all available input.
    """
    job_run = Run(jobs, stop_event)
    periodic = {"processingTime": f"{interval_ms or 0} milliseconds"}
    try:
        for job in jobs:
            if interval_ms is None:
                writers, trigger = job.writers(), {"availableNow": True}
            else:
                writers, trigger = job.live_writers(), periodic
            for name, writer in writers.items():
                job_run.readers.append(
                    _start_query(job, name, writer.trigger(**trigger))
                )
            for name, writer in job.followers().items():
                job_run.followers.append(
                    _start_query(job, name, writer.trigger(**periodic))
                )
        yield job_run
        job_run.raise_failure()
    finally:
        _stop(job_run.queries)


def _start_query(job: StreamJob, name: str, writer: DataStreamWriter) -> StreamingQuery:
    with _apply_job_settings(job):
        return writer.option("checkpointLocation", job.query_checkpoint(name)).start()


def _all_terminated(queries: Sequence[StreamingQuery]) -> bool:
    return not any(query.isActive for query in queries)


def _stop(queries: Sequence[StreamingQuery]) -> None:
    """Stop the queries, giving in-flight batches a grace period to finish.

    An interrupted batch is replayed on restart.
    """
    deadline = time.monotonic() + SHUTDOWN_SECONDS
    for query in queries:
        last_completed_id = _last_batch_id(query) if query.isActive else None
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and _last_batch_id(query) == last_completed_id
            and time.monotonic() < deadline
        ):
            time.sleep(POLL_SECONDS)
        query.stop()


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None


@contextmanager
def _apply_job_settings(job: StreamJob) -> Iterator[None]:
    """Temporarily set the job's shuffle partitions and defaults, which a query copies on start."""
    conf = job.spark.conf
    with _start_lock:
        defaults = {
            key: value
            for key, value in job.defaults.items()
            if conf.get(key, None) is None
        }
        settings = {SHUFFLE_PARTITIONS: str(job.partitions), **defaults}
        previous_settings = {key: conf.get(key, None) for key in settings}
        for key, value in settings.items():
            conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)
