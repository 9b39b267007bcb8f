"""Stateful operators that use Spark's keyed state and timers to emit rows when they are due.

A state store call from Python costs far more than a row in an Arrow batch. Jobs therefore resolve
what they can within a batch in the JVM, and send only the pending rows to these operators.
Pass-through columns are serialized as JSON, since pandas would alter their nulls.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from leadline.functions.requests import CHECK_INTERVAL_MS
from leadline.functions.times import floor_ms
from leadline.operators.records import union
from leadline.session import state_partitions
from leadline.streaming.clock import heartbeat

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The state variable name used by all processors, and each processor's state schema.
HELD = "held"
ALARM_SCHEMA = "user_id STRING, due_ms BIGINT"
BURST_SCHEMA = (
    "ts_ms BIGINT, seq BIGINT, last_ms BIGINT, burst_size BIGINT, content STRING"
)
PENDING_EVENTS_SCHEMA = "events ARRAY<STRING>, due_ms ARRAY<BIGINT>"

MAX_TIMESTAMP_MS = 2**63 - 1

Frames = Iterator[pd.DataFrame]


def emit_when_due(
    alarms: DataFrame,
    clock: DataFrame | None,
    initial_alarms: DataFrame | None = None,
    num_salts: int | None = None,
) -> DataFrame:
    """Emit each ``user_id`` once its ``due_ms`` has passed, with the firing time as ``rung_ms``.

    Uses event time from the ``clock`` stream, or processing time if it is None. ``initial_alarms``
    provides the initial state, which Spark loads only in the query's first batch.

    Alarms due in the same second share a list and a timer. They are salted into ``num_salts``
    buckets, one per partition by default, to avoid skew when many are due at the same time.
    """
    spark = alarms.sparkSession
    num_salts = num_salts or state_partitions(spark)

    def group_by_second(df: DataFrame) -> GroupedData:
        second = floor_ms("due_ms", CHECK_INTERVAL_MS).alias("second_ms")
        salt = pmod(xxhash64("user_id"), lit(num_salts)).alias("lane")
        return df.select(second, salt, "user_id", "due_ms").groupBy("second_ms", "lane")

    if clock is None:
        # After a restart, Spark does not evaluate timers until a source triggers a batch.
        timed_alarms = union(alarms, heartbeat(spark).where(lit(False)))
    else:
        timed_alarms = _with_clock_watermark(alarms, clock)
    return group_by_second(timed_alarms).transformWithStateInPandas(
        _AlarmProcessor(StructType.fromDDL(ALARM_SCHEMA), in_real_time=clock is None),
        StructType.fromDDL(f"{ALARM_SCHEMA}, rung_ms BIGINT"),
        outputMode="Update",
        timeMode="ProcessingTime" if clock is None else "EventTime",
        initialState=(
            None if initial_alarms is None else group_by_second(initial_alarms)
        ),
    )


def sessionize_stream(
    partial_bursts: DataFrame, clock: DataFrame, gap_ms: int
) -> DataFrame:
    """Merge partial bursts by ``user_id`` and emit each burst after ``gap_ms`` of inactivity.

    Input and output have the columns of :data:`BURST_SCHEMA`. Each input resets its user's timer.
    """
    by_user = _with_clock_watermark(partial_bursts, clock).groupBy("user_id")
    return by_user.transformWithStateInPandas(
        _DebounceProcessor(StructType.fromDDL(BURST_SCHEMA), gap_ms),
        StructType.fromDDL(f"user_id STRING, {BURST_SCHEMA}"),
        outputMode="Update",
        timeMode="EventTime",
    )


def join_with_timeout(
    events: DataFrame,
    answers: DataFrame,
    clock: DataFrame,
    timeout_ms: int,
    num_salts: int,
) -> DataFrame:
    """Join each ``event`` to its user's first ``answer`` within ``timeout_ms``, or null on timeout.

    Both streams have ``user_id``, ``ts_ms`` and ``seq``. An answer must be strictly later than the
    event, and is not retained for later batches. Events are salted into ``num_salts`` buckets and
    answers are replicated to each. ``num_salts`` must not change for the life of a checkpoint.
    """
    salted = events.withColumn("lane", pmod(F.hash("event"), lit(num_salts)))
    replicated = answers.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    by_user = _with_clock_watermark(union(salted, replicated), clock).groupBy(
        "user_id", "lane"
    )
    return by_user.transformWithStateInPandas(
        _TimeoutJoinProcessor(StructType.fromDDL(PENDING_EVENTS_SCHEMA), timeout_ms),
        StructType.fromDDL("event STRING, answer STRING"),
        outputMode="Update",
        timeMode="EventTime",
    )


def _with_clock_watermark(df: DataFrame, clock: DataFrame) -> DataFrame:
    """Drive the watermark from ``clock``. Data rows have no event time, so none is dropped as late."""
    watermarked = union(df, clock).withWatermark("clock", "0 seconds")
    return watermarked.where("clock IS NULL").drop("clock")


def _timer_expiry_ms(due_ms: int) -> int:
    """Return ``due_ms`` + 1 (capped), as timers fire at expiry but rows are due strictly after."""
    return min(int(due_ms) + 1, MAX_TIMESTAMP_MS)


class _AlarmProcessor(StatefulProcessor):
    """Stores a list of alarms per key, with a timer for the earliest ``due_ms``."""

    def __init__(self, schema: StructType, in_real_time: bool):
        self.schema = schema
        self.in_real_time = in_real_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState(HELD, self.schema)

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues
    ) -> None:
        self._hold(initialState)

    def handleInputRows(
        self, key: tuple, rows: Frames, timerValues: TimerValues
    ) -> Frames:
        for pdf in rows:
            self._hold(pdf)
        return iter(())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Frames:
        if self.in_real_time:
            now_ms = timerValues.getCurrentProcessingTimeInMs()
        else:
            now_ms = timerValues.getCurrentWatermarkInMs()
        alarms = pd.DataFrame(list(self.held.get()), columns=self.schema.names)
        is_due = alarms["due_ms"].to_numpy() < now_ms
        if is_due.any():
            self.held.clear()
            self._hold(alarms[~is_due])
            yield alarms[is_due].assign(rung_ms=now_ms)

    def _hold(self, alarms: pd.DataFrame) -> None:
        if len(alarms):
            self.held.appendList(
                list(zip(*(alarms[name].tolist() for name in self.schema.names)))
            )
            self.handle.registerTimer(_timer_expiry_ms(alarms["due_ms"].min()))


class _TimeoutJoinProcessor(StatefulProcessor):
    """Buffers a key's events in bundles that expire within the same second, with one timer each.

    A timer reads only its own bundle, so its cost is independent of the key's total pending events.
    """

    def __init__(self, schema: StructType, timeout_ms: int):
        self.schema = schema
        self.wait_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        key_schema = StructType().add("timer_ms", "long")
        self.bundles = handle.getMapState(HELD, key_schema, self.schema)

    def handleInputRows(
        self, key: tuple, rows: Frames, timerValues: TimerValues
    ) -> Frames:
        answers = []
        for pdf in rows:
            is_answer = pdf["answer"].notna().to_numpy()
            if is_answer.any():
                answers.append(pdf[is_answer])
            events, ts_ms = (
                pdf[name].to_numpy()[~is_answer] for name in ("event", "ts_ms")
            )
            self._hold(events, ts_ms + self.wait_ms)
        if answers and self.bundles.exists():
            yield from self._answer(pd.concat(answers).sort_values(["ts_ms", "seq"]))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Frames:
        timer_ms = expiredTimerInfo.getExpiryTimeInMs()
        events, due_ms = self._bundle(timer_ms)
        is_expired = due_ms < timerValues.getCurrentWatermarkInMs()
        self.bundles.removeKey((timer_ms,))
        self._hold(events[~is_expired], due_ms[~is_expired])
        if is_expired.any():
            yield pd.DataFrame({"event": events[is_expired], "answer": None})

    def _answer(self, answers: pd.DataFrame) -> Frames:
        answer_ms = np.append(answers["ts_ms"].to_numpy(), MAX_TIMESTAMP_MS)
        for (timer_ms,) in list(self.bundles.keys()):
            events, due_ms = self._bundle(timer_ms)
            next_answer_idx = answer_ms.searchsorted(
                due_ms - self.wait_ms, side="right"
            )
            is_matched = answer_ms[next_answer_idx] <= due_ms
            if is_matched.any():
                self.handle.deleteTimer(timer_ms)
                self.bundles.removeKey((timer_ms,))
                self._hold(events[~is_matched], due_ms[~is_matched])
                matched_answers = answers["answer"].to_numpy()[
                    next_answer_idx[is_matched]
                ]
                yield pd.DataFrame(
                    {"event": events[is_matched], "answer": matched_answers}
                )

    def _hold(self, events: np.ndarray, due_ms: np.ndarray) -> None:
        due_seconds = due_ms // CHECK_INTERVAL_MS
        for second in np.unique(due_seconds):
            mask = due_seconds == second
            timer_ms = _timer_expiry_ms(due_ms[mask].min())
            stored_events, stored_due_ms = self._bundle(timer_ms)
            bundle = [*stored_events, *events[mask]], np.append(
                stored_due_ms, due_ms[mask]
            ).tolist()
            self.bundles.updateValue((timer_ms,), bundle)
            if not len(stored_events):
                self.handle.registerTimer(timer_ms)

    def _bundle(self, timer_ms: int) -> tuple[np.ndarray, np.ndarray]:
        events, due_ms = self.bundles.getValue((timer_ms,)) or ((), ())
        return np.array(events, object), np.array(due_ms, np.int64)


class _Burst(NamedTuple):
    ts_ms: int
    seq: int
    last_ms: int
    burst_size: int
    content: str


class _DebounceProcessor(StatefulProcessor):
    """Stores each user's open burst, with one timer that closes it after the inactivity gap."""

    def __init__(self, schema: StructType, gap_ms: int):
        self.schema = schema
        self.quiet_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState(HELD, self.schema)

    def handleInputRows(
        self, key: tuple, rows: Frames, timerValues: TimerValues
    ) -> Frames:
        partial_bursts = []
        for pdf in rows:
            partial_bursts += map(
                _Burst, *(pdf[name].tolist() for name in _Burst._fields)
            )
        if (stored_burst := self.open.get()) is not None:
            partial_bursts.append(_Burst(*stored_burst))
            self.handle.deleteTimer(self._end_ms(partial_bursts[-1]))
        # The start of a later burst implies that all earlier bursts have closed.
        *closed_bursts, open_burst = self._joined(partial_bursts)
        self.open.update(tuple(open_burst))
        self.handle.registerTimer(self._end_ms(open_burst))
        if closed_bursts:
            yield self._frame(key, closed_bursts)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Frames:
        burst = self.open.get()
        self.open.clear()
        yield self._frame(key, [burst])

    def _joined(self, partial_bursts: list[_Burst]) -> list[_Burst]:
        merged = []
        for burst in sorted(partial_bursts):
            if merged and burst.ts_ms < self._end_ms(merged[-1]):
                merged[-1] = merged[-1]._replace(
                    last_ms=max(merged[-1].last_ms, burst.last_ms),
                    burst_size=merged[-1].burst_size + burst.burst_size,
                )
            else:
                merged.append(burst)
        return merged

    def _end_ms(self, burst: _Burst) -> int:
        return _timer_expiry_ms(burst.last_ms + self.quiet_ms)

    def _frame(self, key: tuple, bursts: Iterable[tuple]) -> pd.DataFrame:
        rows = [(*key, *burst) for burst in bursts]
        return pd.DataFrame(rows, columns=["user_id", *_Burst._fields])
