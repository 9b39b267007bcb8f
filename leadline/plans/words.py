"""Batch text-processing queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    row_number,
)

from leadline.batch.merges import DailyWordCounts, list_arrival_weeks
from leadline.functions.text import words
from leadline.operators import words as operators
from leadline.plans import inputs
from leadline.session import get_work_dir
from leadline.sources.tables import VersionedTable


def text_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line log as a table of keyed lines, using its declared schema."""
    return inputs.log(spark, data_dir, inputs.LINES).selectExpr(
        "seq", "ts_ms", "partition_no", "record_key", "payload AS line"
    )


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into lowercase words, with the record key and each word's position."""
    lines = inputs.log(spark, data_dir, inputs.LINES)
    return operators.explode_words(lines).select("seq", "pos", "record_key", "word")


def filter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the long words. This is the batch equivalent of the long-word stream."""
    return explode_words(spark, data_dir).transform(operators.filter_words)


def document_word_counts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count the long words in a document corpus and write the counts to a table."""
    documents = spark.read.schema("text STRING").parquet(
        inputs.path(data_dir, "documents")
    )
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/word_counts")
    return table.replace(operators.count_long_words(documents, text="text"))


def word_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word length, compute the output and state size if only longer words were kept."""
    lines = inputs.log(spark, data_dir, inputs.LINES)
    length_stats = (
        lines.select(explode(words("payload")).alias("word"))
        .groupBy("word")
        .count()
        .groupBy(length("word").alias("word_length"))
        .agg(F.sum("count").alias("occurrences"), count("*").alias("distinct_words"))
    )
    # There is only one row per length, so an unpartitioned window is cheap.
    window = Window.orderBy(desc("word_length")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return length_stats.withColumns(
        {
            f"longer_{metric}": coalesce(F.sum(metric).over(window), lit(0))
            for metric in ("occurrences", "distinct_words")
        }
    )


def top_words_by_sender(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return each sender's top long words, with their share of that sender's long-word count."""
    lines = inputs.log(spark, data_dir, inputs.LINES).filter("record_key IS NOT NULL")
    counts = operators.count_long_words(lines, "record_key")
    totals = counts.groupBy("record_key").agg(F.sum("word_count").alias("total"))
    rank_window = Window.partitionBy("record_key").orderBy(desc("word_count"), "word")
    return (
        counts.withColumn("word_rank", row_number().over(rank_window))
        .filter(col("word_rank") <= top)
        .join(totals, "record_key")
        .selectExpr(
            "record_key",
            "word_rank",
            "word",
            "word_count",
            "word_count / total AS share",
        )
    )


def word_counts_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count long words before and after deduplicating redelivered lines.

    Duplicates match on key, payload and ``sent_at``. Lines with a null ``sent_at`` are all kept.
    """
    lines = inputs.log(spark, data_dir, inputs.LINES)
    grouped_df = lines.groupBy("sent_at", "record_key", "payload").agg(
        count("*").alias("copies")
    )
    deduped_count = expr("if(sent_at IS NULL, copies, 1) AS originals")
    return (
        operators.explode_long_words(grouped_df, "copies", deduped_count)
        .groupBy("word")
        .agg(F.sum("copies").alias("raw_count"), F.sum("originals").alias("word_count"))
    )


def word_counts_merge(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge weekly loads into word counts by event date, so late lines update earlier dates."""
    lines = inputs.log(spark, data_dir, inputs.LINES)
    daily_counts = DailyWordCounts(
        spark, f"{get_work_dir(spark, work_dir)}/daily_word_counts"
    )
    for week_start_ms in list_arrival_weeks(lines):
        daily_counts.load_week(lines, week_start_ms)
    return daily_counts.read()
