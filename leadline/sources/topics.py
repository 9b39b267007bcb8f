"""Topic abstractions for streaming jobs: keyed logs backed by Parquet files or Kafka."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, encode, lit, struct, unix_millis
from pyspark.sql.types import StructType

from leadline.functions.times import arrived_before
from leadline.schemas import LOG_SCHEMA
from leadline.sources.files import Location
from leadline.sources.logs import read_log, stream_log, with_arrival_ms
from leadline.sources.tables import Commits, running_query_id

# Kafka offsets are per partition. offset * MAX_KAFKA_PARTITIONS + partition is unique per topic.
MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    """A keyed log with the columns of :data:`leadline.schemas.LOG_SCHEMA`."""

    def read(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        """Read all records, including any extra published columns given as DDL (``"pos INT"``)."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all existing and future records."""

    def size(self, spark: SparkSession) -> int:
        """Return the known size of the existing records in bytes."""

    def limits_batches(self) -> bool:
        """Return whether a rate limit may keep a micro-batch from reading all available records."""

    def prepare(self, spark: SparkSession) -> None:
        """Initialize the topic so it can be read even if nothing has been published yet."""

    def publish(self, records: DataFrame, batch_id: int) -> bool:
        """Append a batch of records with ``seq``, ``ts``, ``record_key`` and ``payload``.

        Returns False, without evaluating ``records``, if the batch is known to be committed.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing a batch is idempotent."""

    path: str
    files_per_batch: int | None = None
    _writers: dict[str | None, Commits] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        return read_log(spark, self.path, ", ".join([LOG_SCHEMA, *extra_columns]))

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_log(spark, self.path, self.files_per_batch)

    def size(self, spark: SparkSession) -> int:
        return sum(match.size() for match in Location(spark, self.path).matches())

    def limits_batches(self) -> bool:
        return bool(self.files_per_batch)

    def prepare(self, spark: SparkSession) -> None:
        Location(spark, self.path).make_folder()

    def publish(self, records: DataFrame, batch_id: int) -> bool:
        # Cache one writer per query so directory ownership is only checked once.
        spark = records.sparkSession
        commit_log = self._writers.setdefault(
            running_query_id(spark), Commits(spark, self.path)
        )
        return commit_log.write(records, batch_id)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery: a replayed batch is published again.

    Requires the Spark Kafka connector on the classpath. ``options`` are passed to the connector.
    The message timestamp is used as the arrival time, so it should be set by the broker.
    """

    servers: str
    name: str
    records_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.source_options())
        return from_kafka(reader.option("includeHeaders", True).load(), *extra_columns)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.source_options())
        if self.records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.records_per_batch)
        return from_kafka(reader.load())

    def size(self, spark: SparkSession) -> int:
        """Return 0, since the Spark Kafka connector does not report topic size."""
        return 0

    def limits_batches(self) -> bool:
        return bool(self.records_per_batch) or "maxOffsetsPerTrigger" in self.options

    def prepare(self, spark: SparkSession) -> None:
        """Do nothing. Topic creation is left to the broker and its administrators."""

    def publish(self, records: DataFrame, batch_id: int) -> bool:
        writer = to_kafka(records).write.format("kafka").mode("append")
        writer.options(**self._connection(), topic=self.name).save()
        return True

    def source_options(self) -> dict[str, str]:
        """Return the source options. Jobs start at the earliest offset unless checkpointed."""
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class TimeRangeTopic:
    """A topic wrapper that filters reads to arrival times in ``[since_ms, until_ms)``."""

    topic: Topic
    since_ms: int | None = None
    until_ms: int | None = None

    def read(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        return self._within(self.topic.read(spark, *extra_columns))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._within(self.topic.stream(spark))

    def size(self, spark: SparkSession) -> int:
        return self.topic.size(spark)

    def limits_batches(self) -> bool:
        return self.topic.limits_batches()

    def prepare(self, spark: SparkSession) -> None:
        self.topic.prepare(spark)

    def publish(self, records: DataFrame, batch_id: int) -> bool:
        return self.topic.publish(records, batch_id)

    def _within(self, records: DataFrame) -> DataFrame:
        if self.since_ms is not None:
            records = records.filter(~arrived_before(self.since_ms))
        if self.until_ms is not None:
            records = records.filter(arrived_before(self.until_ms))
        return records


def from_kafka(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert Kafka source rows to log records, reading extra columns from message headers."""
    header_exprs = (
        f"CAST(string(get(filter(headers, header -> header.key = '{column.name}'), 0).value)"
        f" AS {column.dataType.simpleString()}) AS `{column.name}`"
        for ddl in extra_columns
        for column in StructType.fromDDL(ddl)
    )
    records = messages.selectExpr(
        f"`offset` * {MAX_KAFKA_PARTITIONS} + `partition` AS seq",
        "`timestamp` AS ts",
        "CAST(NULL AS TIMESTAMP) AS sent_at",
        "`partition` AS partition_no",
        "CAST(key AS STRING) AS record_key",
        "CAST(value AS STRING) AS payload",
        *header_exprs,
    )
    return with_arrival_ms(records)


def to_kafka(records: DataFrame) -> DataFrame:
    """Serialize log records to UTF-8 keys and values for the Kafka sink, preserving nulls.

    A hot key is written by several tasks concurrently, so each message carries its log position in
    headers. Sorting by ``ts_ms``, ``seq`` and, for words, ``pos`` restores the order. Columns
    outside the log schema are also written as headers.
    """
    log_columns = {*StructType.fromDDL(LOG_SCHEMA).names, "ts_ms"}
    header_values = {"ts_ms": unix_millis("ts"), "seq": col("seq")}
    header_values |= {
        name: col(name) for name in records.columns if name not in log_columns
    }
    headers = (
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    return records.select(
        encode("record_key", "UTF-8").alias("key"),
        encode("payload", "UTF-8").alias("value"),
        array(*headers).alias("headers"),
    )
