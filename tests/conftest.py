"""Shared fixtures for the Spark session and the test input logs."""

import os
from pathlib import Path

import pytest

from leadline.session import build_session
from leadline.sources.topics import FolderTopic
from tests.awkward_logs import generate_edge_case_logs
from tests.logs import as_if_large, append_log_file, setting

# Test jobs are too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:TieredStopAtLevel=1",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Lets all streaming queries share their generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Without Hadoop's native library, the defaults spawn several processes per state file.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark):
    with as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, records in generate_edge_case_logs().items():
        append_log_file(data_dir / f"{name}.parquet", records)
    return str(data_dir)


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions, since stateful batches write files for each, however small."""
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


@pytest.fixture
def lead_job(spark, tmp_path, two_partitions):
    """Return a factory that appends input records and builds jobs sharing a checkpoint and output."""

    def build_job(job_class, quotes=(), contacts=(), **job_options):
        return job_class(
            spark=spark,
            checkpoint=str(tmp_path / "checkpoint"),
            quotes=append_log_file(tmp_path / "quotes", list(quotes)),
            contacts=append_log_file(tmp_path / "contacts", list(contacts)),
            output=FolderTopic(str(tmp_path / "output")),
            **job_options,
        )

    return build_job
