"""Base classes for lead jobs that as-of join each micro-batch of quotes to changing contacts.

Spark's state store holds each user's contact before and after a batch. Together with the batch's
own writes, this covers every on-time quote at a cost independent of the number of users. A late
quote, read after a newer contact write, looks up the older version in a bucketed history table.
The batch is then joined as a static table, so all work stays in the JVM and hot keys are split
into slices.

A backlog larger than the history table is joined against the whole table instead. A single scan
is then cheaper than sorting the quotes by user and looking up each user in the state store.
"""

from abc import abstractmethod
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from leadline.functions.times import SECOND_MS
from leadline.operators.contacts import CONTACT_KEY, contact_records, contact_writes
from leadline.operators.leads import (
    QUOTE_COLUMNS,
    REQUEST_COLUMNS,
    flatten_matched_quotes,
    join_contacts_asof,
    quote_records,
    filter_user_quotes,
)
from leadline.operators.records import IS_MALFORMED, IS_VALID, union
from leadline.operators.validation import (
    drop_decoded_payloads,
    fail_on_malformed,
    union_logs,
)
from leadline.schemas import CONTACT_WRITE_SCHEMA
from leadline.session import cached, side_jobs
from leadline.sources.files import Location
from leadline.sources.tables import Commits
from leadline.sources.versions import KeyHistoryTable
from leadline.streaming.clock import Clock, heartbeat
from leadline.streaming.handoff import Handoff, Progress, DownstreamBatch
from leadline.streaming.job import cached_batch
from leadline.streaming.lead_job import BEFORE_FIRST_BATCH, LeadJob

# Names of a job's two queries, also used for their checkpoints.
INTAKE_QUERY = "intake"
STATE_QUERY = "state"

IS_QUOTE = f"log_name = 'quotes' AND {IS_VALID}"
IS_CONTACT = "log_name = 'contacts'"

# Signals are fed back to a job's later batches: a clock timestamp or a contact's post-batch state.
CONTACT_VERSION_TYPE = f"STRUCT<{CONTACT_WRITE_SCHEMA.partition(', ')[2]}>"
SIGNAL_SCHEMA = f"ts_ms BIGINT, record_key STRING, earlier STRUCT<writes: BIGINT, latest: {CONTACT_VERSION_TYPE}>"

# Unread input below this size is not worth treating as a backlog, however small the history is.
MIN_BACKLOG_BYTES = 8 * 2**20


@dataclass(frozen=True)
class QuoteBatch:
    """The valid quotes and contact writes (``new_writes``) of one micro-batch.

    ``latest_writes`` holds the latest write for each user in the batch, and ``contact_writes``
    holds all writes that can affect its quotes. ``progress`` covers this batch only.
    For a backlog joined against the history, ``latest_writes`` covers only users with new writes.
    """

    number: int
    progress: Progress
    quotes: DataFrame
    new_writes: DataFrame
    latest_writes: DataFrame
    contact_writes: DataFrame
    has_quotes: bool
    has_writes: bool

    def matched(self) -> DataFrame:
        """Join each quote to the contact version in effect at its arrival time."""
        return join_contacts_asof(self.quotes, self.contact_writes)

    def requests(self) -> DataFrame:
        """Return one contact request per quote that matched an active contact."""
        matched = join_contacts_asof(
            self.quotes, self.contact_writes.drop("contact_id")
        )
        return flatten_matched_quotes(matched).select(*REQUEST_COLUMNS)


@dataclass(kw_only=True)
class MatchingJob(LeadJob):
    """Reads both logs as one stream, maintains contact state, and calls :meth:`handle` per batch.

    Contacts may be read ahead of quotes but must not lag behind them, so to limit batch size,
    rate-limit only the quotes. All contact versions are retained, so quotes can be arbitrarily late.
    """

    keeps_history: ClassVar[bool] = True

    @abstractmethod
    def handle(self, batch: QuoteBatch) -> None:
        """Process a batch and emit its results. Implementations must be idempotent."""

    def look_ahead_ms(self) -> int:
        """Return how long after a quote a contact write can still affect it."""
        return 0

    @cached_property
    def contact_history(self) -> KeyHistoryTable:
        path = f"{self.checkpoint}/contact_history"
        return KeyHistoryTable(
            self.spark, path, CONTACT_WRITE_SCHEMA, "record_key", self.partitions
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return self._intake(is_live=False)

    def live_writers(self) -> dict[str, DataStreamWriter]:
        return self._intake(is_live=True)

    def own_sources(self, is_live: bool) -> dict[str, DataFrame]:
        """Return the internal sources read alongside the quote and contact logs."""
        if not self.keeps_history:
            return {}
        return {
            "signals": Commits(self.spark, f"{self.checkpoint}/signals").stream(
                SIGNAL_SCHEMA
            )
        }

    @cached_property
    def _left_contacts(self) -> Commits:
        return Commits(self.spark, f"{self.checkpoint}/signals/contacts")

    @cached_property
    def _drained_sizes(self) -> Location:
        return Location(self.spark, f"{self.checkpoint}/drained_sizes")

    def _is_backlog(self, input_bytes: int) -> bool:
        """Check whether the input since the last drain is one batch at least as large as the history.

        This affects only performance, so the decision may safely differ when a batch is replayed.
        """
        unread_bytes = input_bytes - max(
            map(int, self._drained_sizes.names()), default=0
        )
        return (
            self.keeps_history
            and unread_bytes >= MIN_BACKLOG_BYTES
            and not any(topic.limits_batches() for topic in self.inputs())
            and unread_bytes >= self.contact_history.size()
        )

    def _intake(self, is_live: bool) -> dict[str, DataStreamWriter]:
        input_bytes = (
            0 if is_live else sum(topic.size(self.spark) for topic in self.inputs())
        )
        is_backlog = not is_live and self._is_backlog(input_bytes)

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            self._process(batch_df, batch_no, is_live, is_backlog)
            if input_bytes:
                (self._drained_sizes / str(input_bytes)).make_folder()

        contacts = _prune_columns(contact_records(self.contacts.stream(self.spark)))
        # Up to four sources are polled in order, so none lags behind the one before it.
        records = union_logs(
            **self.own_sources(is_live),
            quotes=_prune_columns(quote_records(self.quotes.stream(self.spark))),
            contacts=_force_exchange_reuse(contacts) if is_backlog else contacts,
        )
        if is_backlog:
            # A checkpoint needs the same sources in every plan, so the quotes stay in this branch.
            # Unlike a literal false, an unsatisfiable bound lets Parquet skip them via pushdown.
            state_input = records.filter(f"log_name != 'quotes' OR seq < {-(2**63)}L")
        else:
            state_input = records = _force_exchange_reuse(records)
        writer = union(
            records, _aggregate_latest_writes(state_input)
        ).writeStream.outputMode("update")
        return {INTAKE_QUERY: writer.foreachBatch(process_batch)}

    def _process(
        self, batch_df: DataFrame, batch_no: int, is_live: bool, is_backlog: bool
    ) -> None:
        with cached_batch(batch_df) as records, side_jobs(self.spark) as submit:
            stats = records.selectExpr(
                f"count_if({IS_MALFORMED}) AS malformed",
                f"count_if({IS_QUOTE}) AS quotes",
                f"count_if({IS_CONTACT}) AS contacts",
                "max(ts_ms) FILTER (WHERE log_name = 'quotes') AS arrival_ms",
                # Ignore the heartbeat while quotes are arriving, as older ones may still be unread.
                """greatest(
                    coalesce(arrival_ms, max(ts_ms) FILTER (WHERE log_name = 'heartbeat')),
                    max(ts_ms) FILTER (WHERE log_name = 'signals')) AS clock_ms""",
            ).first()
            if stats.malformed and self.strict:
                fail_on_malformed(records)
            if stats.malformed:
                submit(self.reject_malformed, records, batch_no)

            quotes = records.filter(IS_QUOTE).select(*QUOTE_COLUMNS)
            writes = contact_writes(records.filter(IS_CONTACT))
            contact_state = records.filter("latest IS NOT NULL")
            history = nullcontext(self.contact_history.read() if is_backlog else None)
            if stats.contacts and self.keeps_history:
                submit(self.contact_history.append, writes)
                if not is_backlog:
                    submit(self._signal, contact_state, batch_no, is_live)
            use_state = (
                batch_no > 0 and stats.quotes and self.keeps_history and not is_backlog
            )
            with (
                self._earlier(quotes, writes, contact_state) if use_state else history
            ) as prior_writes:
                batch = QuoteBatch(
                    number=batch_no,
                    progress=Progress(stats.clock_ms, stats.arrival_ms),
                    quotes=quotes,
                    new_writes=writes,
                    latest_writes=contact_state.select(*CONTACT_KEY, "latest.*"),
                    contact_writes=union(writes, prior_writes),
                    has_quotes=stats.quotes > 0,
                    has_writes=stats.contacts > 0,
                )
                self.handle(batch)

    def _signal(self, contact_state: DataFrame, batch_no: int, is_live: bool) -> None:
        """Feed this batch's changed contact state back to the next batch as signals.

        An aggregation emits only its post-batch state, so the pre-batch state must be fed back.
        A drain lists its input only once, so its signals are not read until the next run.
        A backlog writes no signals, since that run would store all its contacts again. Missing
        signals are detected from the write count, and lookups then fall back to the history table.
        """
        changed = contact_state.filter("NOT writes <=> earlier.writes")
        signals = changed.selectExpr(*CONTACT_KEY, "struct(writes, latest) AS earlier")
        self._left_contacts.write(signals, batch_no)
        if is_live:
            self._left_contacts.discard_before(batch_no - 1)

    def _earlier(
        self, quotes: DataFrame, writes: DataFrame, contact_state: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        """Look up the writes the quotes need from prior batches, preferring state over history."""
        lookup_inputs = union(
            filter_user_quotes(quotes).selectExpr(
                "user_id AS record_key", "ts_ms AS quote_ms"
            ),
            writes.selectExpr(*CONTACT_KEY, "-1L AS unsignalled"),
            contact_state.selectExpr(
                *CONTACT_KEY,
                "writes - coalesce(earlier.writes, 0) AS unsignalled",
                "earlier.latest.ts_ms AS found_ms",
                "latest.ts_ms AS left_ms",
            ),
        )
        lookup_ranges = lookup_inputs.groupBy(*CONTACT_KEY).agg(
            expr("min(quote_ms) AS from_ms"),
            expr(f"max(quote_ms) + {self.look_ahead_ms()} AS to_ms"),
            expr(
                "if(sum(unsignalled) = 0, max(found_ms), max(left_ms)) AS known_since_ms"
            ),
        )
        history_writes = self.contact_history.in_force(
            lookup_ranges.filter("from_ms < known_since_ms")
        )
        versions_expr = "inline(array(earlier.latest, nullif(latest, earlier.latest)))"
        state_writes = contact_state.selectExpr(*CONTACT_KEY, versions_expr)
        return cached(union(state_writes.filter("ts_ms IS NOT NULL"), history_writes))


@dataclass(kw_only=True)
class StatefulJob(MatchingJob):
    """Base class for jobs that send matches to a downstream query holding job-specific state."""

    # Schema of the rows passed from the intake query to the state query.
    handed_on: ClassVar[str]

    @abstractmethod
    def prepare(
        self, batch: QuoteBatch, before: Progress, after: Progress
    ) -> DataFrame:
        """Build the rows to send to the state query for an input batch."""

    @abstractmethod
    def remember(self, rows: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations to the stream of prepared rows."""

    @abstractmethod
    def publish(self, batch: DownstreamBatch) -> None:
        """Process one output batch of the state query. Implementations must be idempotent."""

    def is_concerned(self, batch: QuoteBatch) -> bool:
        """Return whether a batch may produce rows for the state query."""
        return batch.has_quotes

    @cached_property
    def handoff(self) -> Handoff:
        return Handoff(self.spark, f"{self.checkpoint}/handoff", self.handed_on)

    def handle(self, batch: QuoteBatch) -> None:
        if self.is_concerned(batch):
            self._hand_on(batch)

    def followers(self) -> dict[str, DataStreamWriter]:
        return {
            STATE_QUERY: self.handoff.follow(
                self.remember(self.handoff.rows), self.publish
            )
        }

    def _hand_on(self, batch: QuoteBatch) -> None:
        before = self.handoff.progress(before=batch.number)
        after = before.advanced(batch.progress)
        rows = self.prepare(batch, before, after) if self.is_concerned(batch) else None
        self.handoff.send(rows, batch.number, after)


@dataclass(kw_only=True)
class TimedJob(StatefulJob):
    """Base class for stateful jobs with event-time timers driven by quote arrival times.

    The clock follows quote timestamps while quotes arrive, so a backlog gives the same results as
    a live run. An idle live job uses wall-clock time minus ``transit_ms``, the maximum delay
    before a quote becomes readable. Contact writes do not advance the clock.
    """

    transit_ms: int = SECOND_MS

    @cached_property
    def clock(self) -> Clock:
        return Clock(self.spark, f"{self.checkpoint}/signals/clock")

    def own_sources(self, is_live: bool) -> dict[str, DataFrame]:
        heartbeats = heartbeat(self.spark).selectExpr(
            f"ts_ms - {self.transit_ms} AS ts_ms"
        )
        # A filtered-out heartbeat still triggers one batch, firing timers left overdue by a crash.
        return {
            "heartbeat": heartbeats.filter(lit(is_live)),
            **super().own_sources(is_live),
        }

    def handle(self, batch: QuoteBatch) -> None:
        self._hand_on(batch)

    def followers(self) -> dict[str, DataStreamWriter]:
        if self.handoff.is_unused():
            # An empty batch warms up the timers' Python workers while the first input is read.
            self.handoff.send(None, BEFORE_FIRST_BATCH)
        return super().followers()


def _prune_columns(records: DataFrame) -> DataFrame:
    return drop_decoded_payloads(records).drop("ts", "sent_at", "event_id")


def _force_exchange_reuse(records: DataFrame) -> DataFrame:
    """Make all branches of a query reuse one shuffle, so the input is read and decoded only once.

    The generator blocks filter and projection pushdown, which keeps the exchanges identical.
    Contact signals have no ``seq``, so ``record_key`` is needed to spread them across partitions.
    """
    packed = records.select(struct("*").alias("record"))
    return packed.repartition("record.seq", "record.record_key").select(
        inline(array("record"))
    )


def _aggregate_latest_writes(records: DataFrame) -> DataFrame:
    """Compute the ``latest`` contact version and total count of ``writes`` per user in a batch.

    ``earlier`` holds the same two values from the most recent signal.
    """
    writes = contact_writes(records.filter(IS_CONTACT))
    version = struct(*writes.drop(*CONTACT_KEY).columns).alias("version")
    projected = records.to(StructType.fromDDL(f"{SIGNAL_SCHEMA}, user_id STRING"))
    keyed = projected.filter("user_id IS NOT NULL OR earlier IS NOT NULL")
    quotes_and_signals = keyed.selectExpr(
        "coalesce(user_id, record_key) AS record_key", "earlier"
    )
    state_input = union(writes.select(*CONTACT_KEY, version), quotes_and_signals)
    return state_input.groupBy(*CONTACT_KEY).agg(
        F.max("version").alias("latest"),
        count("version").alias("writes"),
        F.max("earlier").alias("earlier"),
    )
