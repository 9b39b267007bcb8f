"""Lead jobs whose timers are cancelled and reset by a subsequent quote or a late-arriving contact.

Rows that can be resolved within one micro-batch are handled with batch operations. Only rows near
the batch boundaries, which an earlier or later batch may affect, go to a stateful operator.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    least,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from leadline.functions.requests import HOLD_MS
from leadline.operators.bursts import sessionize
from leadline.operators.contacts import CONTACT_KEY
from leadline.operators.dedup import first_by_key
from leadline.operators.delay import stamp_due_time
from leadline.operators.leads import HAS_LIVE_CONTACT, USER, join_contacts_asof
from leadline.operators.records import union
from leadline.operators.requests import to_released_log, to_request_log
from leadline.schemas import ARRIVAL_ORDER, REQUEST_V4_SCHEMA
from leadline.sources.state import StateReader
from leadline.sources.tables import Commits
from leadline.streaming.handoff import Progress, DownstreamBatch
from leadline.streaming.matching import STATE_QUERY, QuoteBatch, TimedJob
from leadline.streaming.timers import (
    BURST_SCHEMA,
    HELD,
    PENDING_EVENTS_SCHEMA,
    join_with_timeout,
    sessionize_stream,
)

# Schemas of the JSON payloads passed through the stateful operators.
LEAD_SCHEMA = (
    "quotes_number INT, reference STRING, name STRING, telephone_number STRING"
)
QUOTE_SCHEMA = (
    "user_id STRING, ts_ms BIGINT, seq BIGINT, record_key STRING,"
    " quotes_number INT, reference STRING"
)
CONTACT_SCHEMA = "ts_ms BIGINT, seq BIGINT, name STRING, telephone_number STRING"


@dataclass(kw_only=True)
class DebouncedLeads(TimedJob):
    """Publishes the first request of each user's quote session after ``quiet_ms`` of inactivity."""

    quiet_ms: int = HOLD_MS

    handed_on: ClassVar[str] = (
        f"user_id STRING, {BURST_SCHEMA}, is_whole BOOLEAN, lead STRUCT<{LEAD_SCHEMA}>"
    )

    def open_bursts(self) -> DataFrame:
        """Return the first request and ``burst_size`` of each open session in the state store."""
        state_schema = f"user_id STRING, {BURST_SCHEMA}"
        return _unpack_leads(
            StateReader(
                self.spark, self.query_checkpoint(STATE_QUERY), state_schema, HELD
            ).read()
        )

    def prepare(
        self, batch: QuoteBatch, previous: Progress, current: Progress
    ) -> DataFrame:
        sessions = sessionize(batch.requests().drop("record_key"), USER, self.quiet_ms)
        may_extend_previous = (
            col("ts_ms") - self.quiet_ms <= previous.arrival_ms
        ).eqNullSafe(True)
        is_closed = col("last_ms") + self.quiet_ms < current.clock_ms
        is_complete = is_closed & ~may_extend_previous
        # Only partial sessions go through the stateful operator, so only they need serializing.
        lead = when(is_complete, struct(*StructType.fromDDL(LEAD_SCHEMA).names))
        content = when(~is_complete, _serialize_to_json(LEAD_SCHEMA))
        return sessions.withColumns(
            {"is_whole": is_complete, "lead": lead, "content": content}
        )

    def remember(self, df: DataFrame) -> DataFrame:
        partial_sessions = df.filter("NOT is_whole").drop("is_whole", "batch_no")
        closed_sessions = sessionize_stream(
            partial_sessions, self.handoff.clock, self.quiet_ms
        )
        return union(
            closed_sessions,
            df.filter("is_whole").select(*closed_sessions.columns, "lead"),
        )

    def publish(self, batch: DownstreamBatch) -> None:
        if batch.has_outcomes:
            leads = stamp_due_time(
                _unpack_leads(batch.outcomes, "lead"), self.quiet_ms, clock="last_ms"
            )
            release_columns = {
                "deduplicated_number": expr("burst_size - 1"),
                "forwarded": lit(True),
            }
            self.output.publish(
                to_released_log(leads.withColumns(release_columns)), batch.number
            )


@dataclass(kw_only=True)
class MissedQuoteRecovery(TimedJob):
    """Buffers quotes with no matching contact and publishes them if the contact arrives in time.

    Quotes still unmatched after ``wait_ms`` go to the ``dead_letters`` directory, and those with a
    null user ID go there immediately. Each user's pending quotes are spread across ``lanes`` tasks.
    """

    dead_letters: str
    wait_ms: int = HOLD_MS
    lanes: int = 4

    handed_on: ClassVar[str] = (
        "user_id STRING, ts_ms BIGINT, seq BIGINT, event STRING, answer STRING, is_settled BOOLEAN"
    )

    def waiting_quotes(self) -> DataFrame:
        """Return the pending quotes from the state store."""
        state_schema = f"user_id STRING, lane INT, {PENDING_EVENTS_SCHEMA}"
        state_reader = StateReader(
            self.spark, self.query_checkpoint(STATE_QUERY), state_schema, HELD
        )
        events = state_reader.read().select(explode("events").alias("event"))
        return events.select(from_json("event", QUOTE_SCHEMA).alias("quote")).select(
            "quote.*"
        )

    def look_ahead_ms(self) -> int:
        return self.wait_ms

    def is_concerned(self, batch: QuoteBatch) -> bool:
        return batch.has_quotes or batch.has_writes

    def prepare(
        self, batch: QuoteBatch, previous: Progress, current: Progress
    ) -> DataFrame:
        unmatched = batch.matched().filter(f"NOT ({HAS_LIVE_CONTACT})").drop("contact")
        joined = join_contacts_asof(
            unmatched, _filter_upserts(batch.contact_writes), direction="forward"
        )
        matched_in_time = expr(f"contact.ts_ms - ts_ms <= {self.wait_ms}").eqNullSafe(
            True
        )
        is_expired = col("ts_ms") + self.wait_ms < current.clock_ms
        quotes = joined.select(
            *USER,
            *ARRIVAL_ORDER,
            _serialize_to_json(QUOTE_SCHEMA).alias("event"),
            when(matched_in_time, to_json("contact")).alias("answer"),
            (matched_in_time | is_expired | isnull("user_id")).alias("is_settled"),
        )
        if previous.arrival_ms is None:
            return quotes
        return union(quotes, self._answers(batch.new_writes, previous.arrival_ms))

    def remember(self, df: DataFrame) -> DataFrame:
        pending = df.filter("NOT is_settled")
        quotes = pending.filter("answer IS NULL").select(*USER, *ARRIVAL_ORDER, "event")
        contacts = pending.filter("event IS NULL").select(
            *USER, *ARRIVAL_ORDER, "answer"
        )
        joined = join_with_timeout(
            quotes, contacts, self.handoff.clock, self.wait_ms, self.lanes
        )
        return union(joined, df.filter("is_settled").select(*joined.columns))

    def publish(self, batch: DownstreamBatch) -> None:
        if not batch.has_outcomes:
            return
        outcomes = batch.outcomes.select(
            inline(array(from_json("event", QUOTE_SCHEMA))),
            from_json("answer", CONTACT_SCHEMA).alias("contact"),
        )
        unmatched = outcomes.filter("contact IS NULL").drop("contact")
        Commits(self.spark, self.dead_letters).write(unmatched, batch.number)

        recovered = outcomes.filter("contact IS NOT NULL")
        recovered = recovered.select("*", "contact.name", "contact.telephone_number")
        audit_columns = (
            "contact.seq AS contact_seq",
            "contact.ts_ms - ts_ms AS wait_ms",
        )
        records = to_request_log(
            recovered, REQUEST_V4_SCHEMA, *audit_columns, key="record_key"
        )
        self.output.publish(records, batch.number)

    def _answers(self, changes: DataFrame, last_quote_ms: int) -> DataFrame:
        """Return the new contacts that could be the first match for a quote of an earlier batch."""
        in_window = _filter_upserts(changes).filter(
            col("ts_ms") <= last_quote_ms + self.wait_ms
        )
        candidates = in_window.withColumn(
            "instant", least("ts_ms", lit(last_quote_ms + 1))
        )
        return first_by_key(candidates, [*CONTACT_KEY, "instant"]).select(
            col("record_key").alias("user_id"),
            *ARRIVAL_ORDER,
            _serialize_to_json(CONTACT_SCHEMA).alias("answer"),
            lit(False).alias("is_settled"),
        )


def _filter_upserts(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT deleted").drop("deleted", "contact_id")


def _serialize_to_json(schema_ddl: str) -> Column:
    return to_json(struct(*StructType.fromDDL(schema_ddl).names))


def _unpack_leads(sessions: DataFrame, *struct_columns: str) -> DataFrame:
    """Flatten each session's lead from ``struct_columns``, falling back to its JSON content."""
    lead = coalesce(*struct_columns, from_json("content", LEAD_SCHEMA))
    return sessions.select("*", inline(array(lead))).drop("content", *struct_columns)
