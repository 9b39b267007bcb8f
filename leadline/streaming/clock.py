"""Clock and heartbeat streams that advance a job's time while its input is idle."""

from pyspark.sql import DataFrame, SparkSession

from leadline.sources.tables import Commits


class Clock:
    """A log of clock ticks that a job reads alongside its input.

    A drained job derives its time from record arrival times, so its clock stalls at the last
    record. Ticks are part of the stream, so they are replayed with their batch after a crash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._marks = Commits(spark, path)

    def advance_to(self, timestamp_ms: int) -> None:
        """Advance the clock, declaring that the next batch will have read all earlier records."""
        tick_df = self._marks.spark.sql(
            "SELECT bigint(:ms) AS ts_ms", {"ms": timestamp_ms}
        )
        self._marks.write(tick_df, timestamp_ms)

    def stream(self) -> DataFrame:
        """Return the stream of clock ticks, with ``ts`` and ``ts_ms`` columns."""
        ticks = self._marks.stream("ts_ms BIGINT")
        return ticks.selectExpr("timestamp_millis(ts_ms) AS ts", "ts_ms")


def heartbeat(spark: SparkSession) -> DataFrame:
    """Return a stream that forces a batch per trigger, with one processing-time ``ts_ms`` row."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().selectExpr("unix_millis(current_timestamp()) AS ts_ms")
