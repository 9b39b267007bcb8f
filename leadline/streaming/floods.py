"""Sliding-window alerts for users who send too many quotes."""

import threading
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from leadline.functions.times import MINUTE_MS, floor_ms
from leadline.operators.leads import quote_records
from leadline.operators.records import union
from leadline.session import cached
from leadline.sources.tables import Commits, VersionedTable, select_or_empty
from leadline.sources.topics import Topic
from leadline.streaming.clock import Clock
from leadline.streaming.job import StreamJob

ALERT_SCHEMA = "user_id STRING, window_ms BIGINT, quotes BIGINT, offers BIGINT"
ALERT_COLUMNS = ("user_id", "window_ms", "quotes", "offers")


@dataclass(kw_only=True)
class FloodAlerts(StreamJob):
    """Writes one alert for each user and sliding window with at least ``min_quotes`` quotes.

    An alert is written to ``closed`` under ``output`` once a later record or clock tick moves the
    watermark past its window. Draining also writes alerts for open windows to ``open``. For
    out-of-order input, ``lateness_ms`` sets the watermark delay, which keeps windows open longer.
    Quotes that exceed the allowed lateness may be missing from some counts and are written to
    ``late``.
    """

    quotes: Topic
    output: str
    window_ms: int = 5 * MINUTE_MS
    slide_ms: int = MINUTE_MS
    min_quotes: int = 10
    lateness_ms: int = 0

    def inputs(self) -> list[Topic]:
        return [self.quotes]

    @cached_property
    def clock(self) -> Clock:
        return Clock(self.spark, f"{self.checkpoint}/clock")

    @cached_property
    def closed(self) -> Commits:
        return Commits(self.spark, f"{self.output}/closed")

    @cached_property
    def open(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/open")

    @cached_property
    def late(self) -> Commits:
        return Commits(self.spark, f"{self.output}/late")

    @cached_property
    def _latest_arrival(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.checkpoint}/latest_arrival")

    def writers(self) -> dict[str, DataStreamWriter]:
        quotes = quote_records(self.quotes.stream(self.spark))
        window = F.window(
            "ts", f"{self.window_ms} milliseconds", f"{self.slide_ms} milliseconds"
        )
        # Rows with a null user_id advance the watermark but are not counted.
        events = union(
            self.clock.stream(), quotes.select("seq", "ts", "user_id", "quotes_number")
        )
        windows = (
            events.withWatermark("ts", f"{self.lateness_ms} milliseconds")
            .groupBy("user_id", window)
            .agg(
                count("user_id").alias("quotes"), F.sum("quotes_number").alias("offers")
            )
        )
        alerts_and_events = union(self._alerts(windows), events.drop("ts_ms"))
        return {"alerts": alerts_and_events.writeStream.foreachBatch(self._write)}

    def drain(self, stop_event: threading.Event | None = None) -> None:
        """Process all available input, then write the alerts for windows that are still open."""
        super().drain(stop_event)
        if self._latest_arrival.versions.numbers():
            state = self.spark.read.format("statestore").load(
                self.query_checkpoint("alerts")
            )
            windows = state.select("key.*", "value.*").toDF(
                "user_id", "window", "quotes", "offers"
            )
            self.open.replace(self._alerts(windows))
            self.open.retire_older()

    def read(self, with_open: bool = False) -> DataFrame:
        """Return finalized alerts, optionally including open-window alerts from the last drain."""
        closed_df = select_or_empty(self.spark, self.closed.read_all(), ALERT_SCHEMA)
        if not with_open:
            return closed_df
        open_df = select_or_empty(self.spark, self.open.read(), ALERT_SCHEMA)
        return union(
            closed_df, open_df.join(closed_df, ["user_id", "window_ms"], "left_anti")
        )

    def _alerts(self, windows: DataFrame) -> DataFrame:
        return windows.filter(col("quotes") >= self.min_quotes).selectExpr(
            "user_id", "unix_millis(window.start) AS window_ms", "quotes", "offers"
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write finalized alerts and late quotes, and update the latest arrival time.

        ``batch_df`` contains both the alerts finalized by this micro-batch and its input records.
        """
        previous_df = self._latest_arrival.read(before=batch_id)
        previous_max_ms = lit(previous_df.first()[0] if previous_df else None).cast(
            "long"
        )
        first_window_end_ms = floor_ms(
            unix_millis("ts") - self.window_ms, self.slide_ms
        ) + (self.slide_ms + self.window_ms)
        is_late = isnotnull("user_id") & (
            first_window_end_ms <= previous_max_ms - self.lateness_ms
        )
        with cached(batch_df):
            alert_count, late_count = batch_df.select(
                count("quotes"), count_if(is_late)
            ).first()
            if alert_count:
                self.closed.write(
                    batch_df.dropna(subset="quotes").select(*ALERT_COLUMNS), batch_id
                )
            if late_count:
                self.late.write(
                    batch_df.filter(is_late).drop(*ALERT_COLUMNS[1:]), batch_id
                )
            max_arrival_ms = greatest(F.max(unix_millis("ts")), previous_max_ms).alias(
                "ts_ms"
            )
            self._latest_arrival.carry_over(batch_df.select(max_arrival_ms), batch_id)
