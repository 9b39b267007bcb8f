"""Streaming jobs that convert quotes into contact requests in event time."""

from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from leadline.functions.requests import HOLD_MS, is_due, is_fresh, is_held
from leadline.functions.times import DAY_MS
from leadline.operators.dedup import latest_by_key
from leadline.operators.delay import repeats_by, schedule
from leadline.operators.expiry import deduplicate_with_ttl
from leadline.operators.leads import CONTENT_COLUMNS, USER, flatten_matched_quotes
from leadline.operators.lookup import prefilter_by_keys
from leadline.operators.records import IS_VALID, union
from leadline.operators.requests import (
    STORED_FIELDS,
    to_enriched_log,
    to_new_leads_log,
    to_released_log,
    to_request_log,
    request_records,
)
from leadline.operators.running import with_running_counter
from leadline.schemas import (
    ARRIVAL_ORDER,
    JOINED_REQUEST_SCHEMA,
    REQUEST_V4_SCHEMA,
    REQUEST_V5_SCHEMA,
)
from leadline.session import cached
from leadline.sources.tables import Commits
from leadline.sources.topics import Topic
from leadline.streaming.handoff import (
    Feedback,
    LatestRowState,
    Progress,
    DownstreamBatch,
)
from leadline.streaming.lead_job import BEFORE_FIRST_BATCH
from leadline.streaming.ledger import (
    LEDGER_INPUT_SCHEMA,
    LedgerReader,
    aggregate_ledger,
)
from leadline.streaming.matching import (
    STATE_QUERY,
    MatchingJob,
    QuoteBatch,
    StatefulJob,
    TimedJob,
)
from leadline.streaming.timers import ALARM_SCHEMA, emit_when_due

# Maps the metadata columns of a stored request's first quote to their changelog names.
LEAD_ORIGIN = {"ts_ms": "lead_ms", "seq": "lead_seq", "record_key": "lead_key"}
LEAD_ORIGIN_COLUMNS = "lead_ms BIGINT, lead_seq BIGINT, lead_key STRING"

# Above this many users, a release needs most of its batch, so prefiltering by key saves nothing.
MAX_PICKED_USERS = 100_000


@dataclass(kw_only=True)
class EnrichedLeads(MatchingJob):
    """Publishes a request for every quote that matches a contact, keyed by the quote's key.

    The request identifies the user by the contact's id, which may differ from its record key.
    """

    def handle(self, batch: QuoteBatch) -> None:
        if batch.has_quotes:
            self.output.publish(
                to_enriched_log(flatten_matched_quotes(batch.matched())), batch.number
            )


@dataclass(kw_only=True)
class LedgerJob(StatefulJob):
    """Base class for jobs that store each user's first request and count its duplicates."""

    handed_on: ClassVar[str] = LEDGER_INPUT_SCHEMA

    @cached_property
    def store(self) -> LedgerReader:
        return LedgerReader(self.spark, self.query_checkpoint(STATE_QUERY))

    def stored_requests(self, batch_no: int | None = None) -> DataFrame:
        """Return each user's request and duplicate count as of ``batch_no`` (default: latest)."""
        return self.store.read(batch_no)

    def prepare(
        self, batch: QuoteBatch, before: Progress, after: Progress
    ) -> DataFrame:
        return batch.requests()

    def remember(self, rows: DataFrame) -> DataFrame:
        return aggregate_ledger(rows)


@dataclass(kw_only=True)
class DeduplicatedLeads(LedgerJob):
    """Publishes each user's first request immediately. Later duplicates are only counted."""

    def publish(self, batch: DownstreamBatch) -> None:
        entries = batch.outcomes.withColumn("is_new", _is_new(batch))
        self.output.publish(to_new_leads_log(entries), batch.number)


@dataclass(kw_only=True)
class LedgerUpdates(LedgerJob):
    """Publishes the stored request after every joined quote, as a changelog keyed by user id.

    Each record has the ``seq`` and timestamp of the triggering quote, plus the first quote's
    metadata in ``lead_seq``, ``lead_ms`` and ``lead_key``, so it contains the full stored value.
    """

    def restore(self, changelog: Topic) -> DataFrame:
        """Restore state from a published changelog after the checkpoint is lost.

        Counters only increase, so a user's latest record is the one with the highest count, even
        with duplicate or out-of-order delivery. Returns those records, decoded. Only the first
        call on a checkpoint has an effect.
        """
        records = request_records(
            changelog.read(self.spark, LEAD_ORIGIN_COLUMNS)
        ).filter(IS_VALID)
        writes = records.select(
            *USER, "seq", *LEAD_ORIGIN.values(), *CONTENT_COLUMNS, "deduplicated_number"
        )
        restore_log = Commits(self.spark, f"{self.checkpoint}/restored")
        restore_log.write(latest_by_key(writes, USER, ["deduplicated_number"]), 0)
        if self.handoff.is_unused():
            origin_cols = {
                name: col(changelog_name)
                for name, changelog_name in LEAD_ORIGIN.items()
            }
            entries = restore_log.read(0).withColumns(
                {**origin_cols, "restored": lit(True)}
            )
            self.handoff.send(entries, BEFORE_FIRST_BATCH)
        return restore_log.read(0)

    def publish(self, batch: DownstreamBatch) -> None:
        input_batches = [
            batch_no for batch_no in batch.received if batch_no != BEFORE_FIRST_BATCH
        ]
        if not input_batches:
            return
        entries = batch.outcomes.withColumnsRenamed(LEAD_ORIGIN).select(
            *USER, *LEAD_ORIGIN.values(), *CONTENT_COLUMNS, "deduplicated_number"
        )
        arrivals = self.handoff.read(input_batches).select(*USER, *ARRIVAL_ORDER)
        updates = with_running_counter(
            arrivals, entries, USER, ARRIVAL_ORDER, "deduplicated_number"
        )
        updates = updates.withColumn("fresh", is_fresh())
        records = to_request_log(
            updates, REQUEST_V5_SCHEMA, *LEAD_ORIGIN.values(), "fresh", key="user_id"
        )
        self.output.publish(records, batch.number)


@dataclass(kw_only=True)
class DelayedReleaseJob(LedgerJob):
    """Base class for ledger jobs that publish each user's first request once, when it is due.

    A request that is not yet due when it enters the ledger registers an alarm on a Spark timer.
    The fired alarm is fed back into the ledger, which releases the request with its duplicate
    count. Duplicates never reach the timers, and a held request needs no work until it is due.
    """

    hold_ms: int = HOLD_MS
    due_rule: Column | str | None = None

    @abstractmethod
    def alarm_clock(self) -> DataFrame | None:
        """Return the event-time clock stream that drives alarms, or None for processing time."""

    @abstractmethod
    def release(self, due_entries: DataFrame) -> DataFrame:
        """Build the log records for entries that have just become due."""

    def start_from(self, requests: DataFrame) -> None:
        """Bootstrap state from another deployment's store, given one request per user.

        Only the first call on a checkpoint has an effect, so it is safe to call after a restart.
        """
        if self.handoff.is_unused():
            entries = requests.selectExpr(
                *USER, *ARRIVAL_ORDER, *STORED_FIELDS, "true AS restored"
            )
            with cached(entries):
                self._initial_alarms.write(_alarms(entries), BEFORE_FIRST_BATCH)
                self.handoff.send(entries, BEFORE_FIRST_BATCH)

    def last_due_ms(self) -> int | None:
        """Return the latest due time among held requests, or None if there are none."""
        return (
            self.store.read().filter(is_held()).agg(F.max("scheduled_at_ms")).first()[0]
        )

    def stamp(self, requests: DataFrame, now_ms: Column) -> DataFrame:
        """Assign each request a due time, treating it as its user's first request."""
        rule = col("now_ms") + self.hold_ms if self.due_rule is None else self.due_rule
        due_ms = expr(rule) if isinstance(rule, str) else rule
        return schedule(requests.withColumn("now_ms", now_ms), due_ms).drop("now_ms")

    def remember(self, rows: DataFrame) -> DataFrame:
        initial_alarms = self._initial_alarms.read_all()
        fired = emit_when_due(
            self._alarms.stream(), self.alarm_clock(), initial_alarms, self.partitions
        )
        return aggregate_ledger(rows, fired)

    def publish(self, batch: DownstreamBatch) -> None:
        if not batch.has_outcomes:
            return
        is_first = _is_new(batch) & ~col("restored")
        should_release = col("rung_now") | (is_first & col("forwarded"))
        counts = count_if(is_first & is_held()), count_if(should_release)
        held_count, due_count = batch.outcomes.agg(*counts).first()
        if held_count:
            self._alarms.send(_alarms(batch.outcomes.filter(is_first)), batch.number)
        if due_count:
            self.output.publish(
                self.release(batch.outcomes.filter(should_release)), batch.number
            )

    @cached_property
    def _alarms(self) -> Feedback:
        return Feedback(self.spark, f"{self.checkpoint}/feedback", ALARM_SCHEMA)

    @cached_property
    def _initial_alarms(self) -> Commits:
        return Commits(self.spark, f"{self.checkpoint}/restored")


@dataclass(kw_only=True)
class DelayedLeads(DelayedReleaseJob, TimedJob):
    """Holds each user's first request for ``hold_ms``, then publishes it once, keyed by user id.

    The record includes the number of duplicates received during the hold. Duplicates never extend
    the hold, and after the release they only increment the stored counter.

    ``due_rule`` overrides the fixed hold. It is a column or SQL expression over the request and its
    arrival time ``now_ms``, such as ``"now_ms + 1000 * quotes_number"``, that returns the due time
    in epoch milliseconds. If it evaluates to null, the request is stored but never released.

    Requests released by the clock alone, with no quote arriving after their due time, are flagged
    as ``released_idle``.
    """

    def finish(self) -> None:
        """Drain a finished input, then advance the clock to release all held requests."""
        self.drain()
        last_due_ms = self.last_due_ms()
        if last_due_ms is not None:
            self.clock.advance_to(last_due_ms + 1)
            self.drain()

    def prepare(
        self, batch: QuoteBatch, before: Progress, after: Progress
    ) -> DataFrame:
        scheduled = self.stamp(batch.requests(), col("ts_ms"))
        return scheduled.withColumn("forwarded", is_due(after.clock_ms))

    def alarm_clock(self) -> DataFrame:
        return self.handoff.clock

    def release(self, due_entries: DataFrame) -> DataFrame:
        # A rule may return a time before the request arrived, but release cannot precede arrival.
        held_until = expr(
            "if(restored, scheduled_at_ms, greatest(scheduled_at_ms, ts_ms))"
        )
        leads = self._without_later_repeats(
            due_entries.withColumn("until_ms", held_until)
        )
        released_by_input = col("scheduled_at_ms") < self.handoff.progress().arrival_ms
        leads = leads.withColumn("released_idle", ~released_by_input.eqNullSafe(True))
        return to_released_log(leads, "restored", "released_idle")

    def _without_later_repeats(self, leads: DataFrame) -> DataFrame:
        """Exclude duplicates that arrived after ``until_ms`` from each lead's count.

        The batch that advanced the clock past the due time was counted in full, including them.
        """
        is_overcounted = expr("(last_ms > until_ms) <=> true")
        overcounted = leads.filter(is_overcounted)
        bounds = "min(until_ms)", "min(first_batch_no)", "max(last_batch_no)"
        user_count, since_ms, first_batch, last_batch = overcounted.selectExpr(
            "count(*)", *bounds
        ).first()
        if not user_count:
            return leads
        later_requests = self.handoff.arrived_after(since_ms, first_batch, last_batch)
        if user_count <= MAX_PICKED_USERS:
            later_requests = prefilter_by_keys(
                later_requests, overcounted, USER, if_many="keep_all"
            )
        return union(
            repeats_by(overcounted, later_requests, USER, "until_ms"),
            leads.filter(~is_overcounted),
        )


@dataclass(kw_only=True)
class ExpiringLeads(StatefulJob):
    """Deduplicates requests with a TTL of ``memory_ms`` (inclusive) from each user's last lead."""

    memory_ms: int = DAY_MS

    handed_on: ClassVar[str] = JOINED_REQUEST_SCHEMA

    def prepare(
        self, batch: QuoteBatch, before: Progress, after: Progress
    ) -> DataFrame:
        return batch.requests()

    def remember(self, rows: DataFrame) -> DataFrame:
        return self._last_leads.look_up(rows)

    def publish(self, batch: DownstreamBatch) -> None:
        if not batch.received:
            return
        requests = self.handoff.read(batch.received).drop("batch_no")
        leads = deduplicate_with_ttl(requests, USER, self.memory_ms, batch.outcomes)
        self._last_leads.save(leads, batch.number)
        records = to_request_log(
            leads, REQUEST_V4_SCHEMA, "pass_no AS lead_no", key="record_key"
        )
        self.output.publish(records, batch.number)

    @cached_property
    def _last_leads(self) -> LatestRowState:
        schema = "user_id STRING, pass_no BIGINT, ts_ms BIGINT"
        return LatestRowState(self.spark, f"{self.checkpoint}/feedback", schema, USER)


def _is_new(batch: DownstreamBatch) -> Column:
    """Return a predicate for ledger entries whose first request arrived in this batch."""
    return col("first_batch_no") >= batch.received[0] if batch.received else lit(False)


def _alarms(entries: DataFrame) -> DataFrame:
    return entries.filter(is_held()).selectExpr(*USER, "scheduled_at_ms AS due_ms")
