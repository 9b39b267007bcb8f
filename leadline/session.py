"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS = "spark.leadline.statePartitions"

INPUT_BYTES_PER_PARTITION = 64 * 2**20

# A cluster under-reports its core count while it is still starting up.
MIN_CORES = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One batch of a lead job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression slows down the planning of each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for the jobs. These settings do not affect job results."""
    builder = SparkSession.builder.appName(f"leadline {name}")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="leadline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def state_partitions(spark: SparkSession, input_bytes: int = 0) -> int:
    """Return the number of state partitions to use for a stream.

    Uses one per core, or several for a large input, capped at the session's shuffle partitions.
    Spark never coalesces streaming state, and even an empty batch opens and commits each partition,
    so excess partitions delay every timer. Set ``spark.leadline.statePartitions`` to override.
    """
    if override := spark.conf.get(STATE_PARTITIONS, None):
        return int(override)
    num_cores = max(
        spark.sparkContext.defaultParallelism, 1 if _is_local(spark) else MIN_CORES
    )
    partitions_per_core = max(
        1, math.ceil(input_bytes / (num_cores * INPUT_BYTES_PER_PARTITION))
    )
    return min(num_cores * partitions_per_core, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def get_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        work_dir or f"{get_shared_dir(spark).rstrip('/')}/leadline-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write a Parquet table so Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    """
    spark = df.sparkSession
    path = get_work_dir(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that submits background calls. On exit, await them and propagate errors."""
    futures = []

    def submit(func: Callable[..., object], *args: object) -> None:
        futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
