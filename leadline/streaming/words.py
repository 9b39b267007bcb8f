"""Streaming jobs on a log of text lines.

State is managed by Spark's built-in streaming aggregations, which partially aggregate frequent
words in each task before the shuffle and update only the words in the current batch.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    least,
    struct,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from leadline.functions.text import LONG_WORD_THRESHOLD
from leadline.functions.times import HOUR_MS, MINUTE_MS, floor_ms, utc_day
from leadline.operators.dedup import latest_by_key
from leadline.operators.records import union
from leadline.operators.running import with_running_counter
from leadline.operators.words import (
    count_long_words,
    explode_long_words,
    posexplode_long_words,
)
from leadline.schemas import ARRIVAL_ORDER
from leadline.session import cached
from leadline.sources.tables import Commits, KeyedTable, VersionedTable
from leadline.sources.topics import Topic
from leadline.streaming.job import PublishingJob, StreamJob, write_updates

WORD_ORDER = (*ARRIVAL_ORDER, "pos")
ALLOWED_LATENESS_MS = 10 * MINUTE_MS

# A sketch that tracks this many words overestimates a count by at most 0.022% of all occurrences.
MAX_TRACKED_WORDS = 10_000
MIN_FREQUENCY_RATIO = 0.001

ARCHIVED_LINE_SCHEMA = (
    "seq BIGINT, day DATE, ts_ms BIGINT, sent_ms BIGINT, partition_no INT,"
    " record_key STRING, payload STRING"
)


@dataclass(kw_only=True)
class LongWords(PublishingJob):
    """Publishes every long word with its line's key and its position ``pos`` in the line."""

    lines: Topic
    longer_than: int = LONG_WORD_THRESHOLD

    def writers(self) -> dict[str, DataStreamWriter]:
        words = posexplode_long_words(self.lines.stream(self.spark), self.longer_than)
        records = words.selectExpr("seq", "ts", "record_key", "word AS payload", "pos")
        return {"words": records.writeStream.foreachBatch(self.output.publish)}


@dataclass(kw_only=True)
class CountingJob(StreamJob):
    """Base class for jobs whose ``counts`` query keeps a cumulative count of every long word."""

    lines: Topic

    def inputs(self) -> list[Topic]:
        return [self.lines]

    @cached_property
    def _starting_counts(self) -> Commits:
        return Commits(self.spark, f"{self.checkpoint}/starting_counts")

    def start_from(self, counts: DataFrame, *extra_columns: str) -> DataFrame:
        """Seed the job with another counter's counts and return them with ``extra_columns``.

        Only the first call per checkpoint has an effect, so it is safe to repeat after a restart.
        """
        self._starting_counts.write(
            counts.select("word", "word_count", *extra_columns), 0
        )
        return self._starting_counts.read(0)

    def stored_counts(self) -> DataFrame:
        """Read the word counts from the state store without modifying it."""
        state = self.spark.read.format("statestore").load(
            self.query_checkpoint("counts")
        )
        return state.select("key.word", "value.*").toDF("word", "word_count")

    def _counts(self, lines: DataFrame) -> DataFrame:
        initial_counts = self._starting_counts.stream("word STRING, word_count BIGINT")
        words = explode_long_words(lines, expr("1L AS word_count"))
        return (
            union(words, initial_counts)
            .groupBy("word")
            .agg(F.sum("word_count").alias("word_count"))
        )


@dataclass(kw_only=True)
class WordCounter(CountingJob):
    """Keeps cumulative long-word counts and upserts them into the table at ``output``, if set."""

    output: str | None = None

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.output, ["word"])

    def writers(self) -> dict[str, DataStreamWriter]:
        counts = self._counts(self.lines.stream(self.spark))
        if self.output is None:
            return {"counts": counts.writeStream.outputMode("update").format("noop")}
        return {"counts": write_updates(counts, self.table.upsert)}


@dataclass(kw_only=True)
class RunningWordCounts(CountingJob, PublishingJob):
    """Publishes the running count for each occurrence of a long word, keyed by the word."""

    def restore(self, changelog: Topic) -> DataFrame:
        """Restore the counts from a previously published changelog after checkpoint loss.

        Counts increase monotonically, so a word's highest count is its latest, even with duplicate
        or out-of-order delivery. Returns the ``word``, ``word_count`` and ``seq`` columns.
        Only the first call per checkpoint has an effect.
        """
        records = changelog.read(self.spark)
        updates = records.selectExpr(
            "record_key AS word", "bigint(payload) AS word_count", "seq"
        )
        return self.start_from(latest_by_key(updates, ["word"], ["word_count"]), "seq")

    def writers(self) -> dict[str, DataStreamWriter]:
        lines = self.lines.stream(self.spark)
        totals = self._counts(lines).toDF("word", "total")
        occurrences_and_totals = union(
            posexplode_long_words(lines).select("word", *WORD_ORDER), totals
        )
        return {"counts": write_updates(occurrences_and_totals, self._publish)}

    def _publish(self, batch: DataFrame, batch_id: int) -> bool:
        """Publish running counts derived from the batch's word occurrences and updated totals."""
        with cached(batch):
            occurrences = batch.filter("total IS NULL").drop("total")
            totals = batch.filter("total IS NOT NULL").select("word", "total")
            records = with_running_counter(
                occurrences, totals, ["word"], WORD_ORDER, "total"
            ).selectExpr(
                "seq",
                "timestamp_millis(ts_ms) AS ts",
                "word AS record_key",
                "string(total) AS payload",
                "pos",
            )
            return self.output.publish(records, batch_id)


@dataclass(kw_only=True)
class FirstSeenWords(PublishingJob):
    """Publishes only the first occurrence of each long word, with the key of its line."""

    lines: Topic

    def inputs(self) -> list[Topic]:
        return [self.lines]

    def writers(self) -> dict[str, DataStreamWriter]:
        words = posexplode_long_words(self.lines.stream(self.spark))
        # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
        by_word = words.withColumn("batch_time", current_timestamp()).groupBy("word")
        first_occurrences = by_word.agg(
            F.min(struct(*WORD_ORDER, "record_key")).alias("first"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
        return {"words": write_updates(first_occurrences, self._publish)}

    def _publish(self, batch: DataFrame, batch_id: int) -> bool:
        """Publish the words updated in this batch that did not appear in any earlier batch."""
        records = batch.filter("first_batch = last_batch").selectExpr(
            "first.seq",
            "timestamp_millis(first.ts_ms) AS ts",
            "first.record_key",
            "word AS payload",
            "first.pos",
        )
        return self.output.publish(records, batch_id)


@dataclass(kw_only=True)
class HourlyWordCounts(StreamJob):
    """Upserts long-word counts per event-time hour and routes late lines to ``late_lines``.

    Lateness is a line's arrival time minus its send time; no watermark is used. Windows never
    close, so the result is independent of batch boundaries and batch order.
    """

    lines: Topic
    output: str
    late_lines: Topic
    lateness_ms: int = ALLOWED_LATENESS_MS

    def inputs(self) -> list[Topic]:
        return [self.lines]

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.output, ["hour_ms", "word"])

    def writers(self) -> dict[str, DataStreamWriter]:
        lines = self.lines.stream(self.spark)
        sent_ms = unix_millis(least("sent_at", "ts"))
        is_late = col("ts_ms") - sent_ms > self.lateness_ms
        on_time = lines.filter(~is_late).withColumn(
            "hour_ms", floor_ms(sent_ms, HOUR_MS)
        )
        late = lines.filter(is_late).drop("ts_ms")
        return {
            "counts": write_updates(
                count_long_words(on_time, "hour_ms"), self.table.upsert
            ),
            "late_lines": late.writeStream.foreachBatch(self.late_lines.publish),
        }


@dataclass(kw_only=True)
class FrequentWords(StreamJob):
    """Tracks the most frequent long words in a fixed-size top-k sketch, saved at ``output``."""

    lines: Topic
    output: str
    tracked_words: int = MAX_TRACKED_WORDS

    @cached_property
    def summary(self) -> VersionedTable:
        return VersionedTable(self.spark, self.output)

    def writers(self) -> dict[str, DataStreamWriter]:
        sketch = explode_long_words(self.lines.stream(self.spark)).selectExpr(
            f"approx_top_k_accumulate(word, {self.tracked_words}) AS sketch",
            "count(*) AS total",
        )
        return {
            "sketch": write_updates(sketch, self.summary.carry_over, mode="complete")
        }

    def frequent(self, min_ratio: float = MIN_FREQUENCY_RATIO) -> DataFrame:
        """Return words whose ``estimate`` (an upper bound) is at least ``min_ratio * total``."""
        estimates = self.summary.read().selectExpr(
            f"inline(approx_top_k_estimate(sketch, {self.tracked_words})) AS (word, estimate)",
            "total",
        )
        return estimates.filter(f"estimate >= {min_ratio} * total")


@dataclass(kw_only=True)
class LineArchive(StreamJob):
    """Archives a log losslessly as JSON Lines, partitioned by arrival date."""

    lines: Topic
    output: str

    def writers(self) -> dict[str, DataStreamWriter]:
        records = self.lines.stream(self.spark).select(
            "seq",
            utc_day("ts_ms").alias("day"),
            "ts_ms",
            unix_millis("sent_at").alias("sent_ms"),
            "partition_no",
            "record_key",
            "payload",
        )
        writer = records.writeStream.format("json").partitionBy("day")
        return {"archive": writer.option("path", self.output)}

    def read(self) -> DataFrame:
        """Read the archived records."""
        schema = StructType.fromDDL(ARCHIVED_LINE_SCHEMA)
        records = self.spark.read.json(
            self.output, schema, mode="FAILFAST", encoding="UTF-8"
        )
        return records.select(*schema.names)

    def as_log(self) -> DataFrame:
        """Return the archived records in the original log schema, for replay to a topic."""
        return self.read().selectExpr(
            "seq",
            "timestamp_millis(ts_ms) AS ts",
            "timestamp_millis(sent_ms) AS sent_at",
            "partition_no",
            "record_key",
            "payload",
        )
