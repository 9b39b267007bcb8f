"""Wall-clock variant of the delayed lead job, for live use.

Its processing-time timers run in a separate query, which checks them on every trigger even without
new input. The output depends on when the job runs.
"""

import threading
import time
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from leadline.functions.times import epoch_ms
from leadline.operators.leads import REQUEST_COLUMNS, USER, key_contacts_by_user
from leadline.operators.lookup import lookup_join
from leadline.operators.requests import to_released_log
from leadline.streaming.handoff import Progress
from leadline.streaming.job import Run, started
from leadline.streaming.leads import DelayedReleaseJob
from leadline.streaming.matching import QuoteBatch


@dataclass(kw_only=True)
class WallClockLeads(DelayedReleaseJob):
    """Delays each user's first request by ``hold_ms`` of wall-clock time, even if input stops.

    A ``due_rule`` overrides the fixed delay. It is a column or SQL expression over the request and
    its processing time ``now_ms``, and returns the due time in epoch milliseconds, or null to never
    release it. Due times persist across restarts, and overdue requests are released on resume.

    Each quote is joined to the latest contact read so far, regardless of its timestamp. All contacts
    present at startup are read with the first quotes. An output record's ``ts`` is its release time.
    """

    keeps_history: ClassVar[bool] = False

    def catch_up(self, stop_event: threading.Event | None = None) -> None:
        """Run until all available quotes are in the ledger, without waiting for their release."""
        with started([self], stop_event) as run:
            _await_caught_up(run)

    def drain(self, stop_event: threading.Event | None = None) -> None:
        """Run until all available quotes are in the ledger and none is pending release."""
        with started([self], stop_event) as run:
            if (
                _await_caught_up(run)
                and (last_due_ms := self.last_due_ms()) is not None
            ):
                _await_ledger_batch(run, last_due_ms)

    def prepare(
        self, batch: QuoteBatch, previous: Progress, current: Progress
    ) -> DataFrame:
        contacts = key_contacts_by_user(batch.latest_writes.filter("NOT deleted"))
        requests = lookup_join(batch.quotes, contacts, USER).select(*REQUEST_COLUMNS)
        return self.stamp(requests, lit(current_time_ms()))

    def alarm_clock(self) -> None:
        return None

    def release(self, due_requests: DataFrame) -> DataFrame:
        return to_released_log(due_requests, at="rung_ms")


def current_time_ms() -> int:
    return time.time_ns() // 1_000_000


def _await_caught_up(run: Run) -> bool:
    """Wait for the quotes to be ingested, then counted, and then for their timers to be set."""
    return (
        run.wait(lambda: _is_intake_idle(run.readers[0]))
        and _await_ledger_batch(run, current_time_ms())
        and _await_ledger_batch(run, current_time_ms())
    )


def _is_intake_idle(query: StreamingQuery) -> bool:
    status = query.status
    progress = query.lastProgress
    if status["message"].startswith("Waiting") and not status["isDataAvailable"]:
        return True
    # The first batch of a run may be a replay, so it does not show whether new quotes have arrived.
    return (
        progress is not None
        and not progress.sources[0].numInputRows
        and len(query.recentProgress) > 1
    )


def _await_ledger_batch(run: Run, after_ms: int) -> bool:
    """Wait for the ledger query to complete a batch that started after ``after_ms``."""

    def has_finished() -> bool:
        progress = (
            run.followers[0].lastProgress if current_time_ms() > after_ms else None
        )
        return progress is not None and epoch_ms(progress.timestamp) > after_ms

    return run.wait(has_finished)
