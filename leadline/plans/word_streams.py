"""Queries that run a streaming job over the entire line log and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadline.operators.dedup import latest_by_key
from leadline.operators.requests import STORE_KEY
from leadline.plans import inputs
from leadline.session import get_work_dir
from leadline.sources.topics import FolderTopic
from leadline.streaming.words import (
    FirstSeenWords,
    FrequentWords,
    HourlyWordCounts,
    LineArchive,
    LongWords,
    RunningWordCounts,
    WordCounter,
)


def long_words(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Publish every word longer than five characters, keyed by its line's record key."""
    job_config, output_dir = _build_job_config(spark, data_dir, work_dir)
    output_topic = FolderTopic(output_dir)
    LongWords(**job_config, output=output_topic).drain()
    return output_topic.read(spark, "pos INT").selectExpr(
        "seq", "pos", "record_key", "payload AS word"
    )


def long_word_counts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain a cumulative count of every long word."""
    job_config, output_dir = _build_job_config(spark, data_dir, work_dir)
    counter = WordCounter(**job_config, output=output_dir)
    counter.drain()
    return counter.table.read()


def long_word_counts_takeover(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Restore a stopped deployment's per-partition counts and resume counting."""
    latest_entries = latest_by_key(
        inputs.log(spark, data_dir, inputs.WORD_STORE), STORE_KEY
    )
    initial_counts = (
        latest_entries.filter("record_key IS NOT NULL AND stored_count IS NOT NULL")
        .groupBy(col("record_key").alias("word"))
        .agg(F.sum("stored_count").alias("word_count"))
    )
    job_config, output_dir = _build_job_config(spark, data_dir, work_dir)
    counter = WordCounter(**job_config, output=output_dir)
    restored_counts = counter.start_from(initial_counts).toDF("word", "restored_count")
    counter.drain()
    return (
        counter.table.read()
        .join(restored_counts, "word", "left")
        .selectExpr(
            "word", "coalesce(restored_count, 0) AS restored_count", "word_count"
        )
    )


def state_lookup(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Look up words from the legacy store's changelog in the word counter's checkpointed state."""
    job_config, _ = _build_job_config(spark, data_dir, work_dir)
    counter = WordCounter(**job_config)
    counter.drain()
    lookup_keys = inputs.log(spark, data_dir, inputs.WORD_STORE).selectExpr(
        "record_key AS word"
    )
    return (
        lookup_keys.dropna()
        .distinct()
        .join(counter.stored_counts(), "word", "left")
        .selectExpr("word", "word_count IS NOT NULL AS found", "word_count")
    )


def count_by_value(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Emit each long word with its running count, producing the word counter's changelog."""
    job_config, output_dir = _build_job_config(spark, data_dir, work_dir)
    changelog = FolderTopic(output_dir)
    RunningWordCounts(**job_config, output=changelog).drain()
    return changelog.read(spark, "pos INT").selectExpr(
        "seq", "pos", "record_key AS word", "bigint(payload) AS running_count"
    )


def first_seen_words(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Publish only the first occurrence of each long word."""
    job_config, output_dir = _build_job_config(spark, data_dir, work_dir)
    output_topic = FolderTopic(output_dir)
    FirstSeenWords(**job_config, output=output_topic).drain()
    return output_topic.read(spark, "pos INT").selectExpr(
        "payload AS word", "seq", "record_key", "pos", "ts_ms AS first_ms"
    )


def hourly_word_counts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count long words per event-time hour, routing lines over ten minutes late to a side topic."""
    job_config, output_dir = _build_job_config(spark, data_dir, work_dir)
    job = HourlyWordCounts(
        **job_config,
        output=f"{output_dir}/counts",
        late_lines=FolderTopic(f"{output_dir}/late_lines"),
    )
    job.drain()
    return job.table.read()


def frequent_words_approx(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Find heavy hitters among long words (0.1% frequency threshold) with a fixed-size sketch."""
    job_config, output_dir = _build_job_config(spark, data_dir, work_dir)
    job = FrequentWords(**job_config, output=output_dir)
    job.drain()
    return job.frequent()


def line_log_archive(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Archive the line log as JSON Lines partitioned by day, and read it back for replay."""
    job_config, output_dir = _build_job_config(spark, data_dir, work_dir)
    archive = LineArchive(**job_config, output=output_dir)
    archive.drain()
    return archive.read()


def _build_job_config(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> tuple[dict, str]:
    """Return the keyword arguments common to all word jobs, and an output directory."""
    base_dir = get_work_dir(spark, work_dir)
    lines = inputs.topic(data_dir, inputs.LINES)
    return {
        "spark": spark,
        "checkpoint": f"{base_dir}/checkpoint",
        "lines": lines,
    }, f"{base_dir}/output"
