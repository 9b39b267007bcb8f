"""Queries that run a streaming lead job over the quote and contact logs and return its output."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.requests import CALLING_HOURS, HOLD_MS, calling_hours_rule
from leadline.operators.leads import CONTENT_COLUMNS
from leadline.operators.requests import request_records
from leadline.operators.validation import union_logs
from leadline.plans import inputs
from leadline.session import get_work_dir
from leadline.sources.topics import FolderTopic
from leadline.streaming.application import build_application_jobs
from leadline.streaming.fixed_lookup import FixedLookupLeads
from leadline.streaming.job import drain
from leadline.streaming.lead_job import LeadJob
from leadline.streaming.leads import (
    DeduplicatedLeads,
    DelayedLeads,
    EnrichedLeads,
    ExpiringLeads,
    LedgerUpdates,
)
from leadline.streaming.waiting import DebouncedLeads, MissedQuoteRecovery
from leadline.streaming.wall_clock import WallClockLeads

Job = TypeVar("Job", bound=LeadJob)


def enriched_leads(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Convert each quote to a contact request, enriched with the contact as of its arrival time."""
    job = _build_job(EnrichedLeads, spark, data_dir, work_dir)
    return _drain_and_decode(job).select(
        "seq", "record_key", "user_id", *CONTENT_COLUMNS
    )


def lookup_join(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Convert each quote to a contact request, using a preloaded static lookup of all contacts."""
    job = _build_job(FixedLookupLeads, spark, data_dir, work_dir)
    return _drain_and_decode(job).select(
        "seq", "record_key", "user_id", *CONTENT_COLUMNS
    )


def deduplicated_leads(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Publish only each user's first contact request."""
    job = _build_job(DeduplicatedLeads, spark, data_dir, work_dir)
    return _drain_and_decode(job).select(
        "user_id", "seq", "record_key", *CONTENT_COLUMNS, "deduplicated_number"
    )


def ledger_updates(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Publish every write to the deduplication store, tracing each quote to its lead."""
    job = _build_job(LedgerUpdates, spark, data_dir, work_dir)
    return _drain_and_decode(job, "lead_seq BIGINT", "fresh BOOLEAN").selectExpr(
        "seq",
        "user_id",
        "lead_seq",
        "reference AS lead_reference",
        "deduplicated_number",
        "fresh",
    )


def delayed_leads(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Buffer each user's first request for 50 seconds, count its duplicates, and emit it once."""
    job = _build_job(DelayedLeads, spark, data_dir, work_dir)
    return _drain_and_decode(job).select(
        "user_id",
        *CONTENT_COLUMNS,
        "deduplicated_number",
        "scheduled_at_ms",
        "forwarded",
    )


def calling_hours_leads(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    hours: Sequence[int] = CALLING_HOURS,
) -> DataFrame:
    """Emit leads only during calling hours, deferring overnight leads until the morning.

    Leads without a telephone number are never emitted. At the end of the log, the clock advances
    until all other pending leads have been emitted.
    """
    job = _build_job(
        DelayedLeads,
        spark,
        data_dir,
        work_dir,
        due_rule=calling_hours_rule(hours=hours),
    )
    job.finish()
    return request_records(job.output.read(spark, "released_idle BOOLEAN")).select(
        "user_id",
        *CONTENT_COLUMNS,
        "scheduled_at_ms",
        "deduplicated_number",
        "released_idle",
    )


def delayed_leads_takeover(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap from a stopped deployment's state and emit its pending leads without duplicates."""
    job = _build_job(DelayedLeads, spark, data_dir, work_dir)
    job.start_from(inputs.read_restored_requests(spark, data_dir))
    return _drain_and_decode(job, "restored BOOLEAN").select(
        "user_id", "reference", "scheduled_at_ms", "deduplicated_number", "restored"
    )


def delayed_leads_wall_clock(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    hold_ms: int = HOLD_MS,
) -> DataFrame:
    """Delay each user's first request in processing time. Takes at least ``hold_ms`` to run."""
    job = _build_job(WallClockLeads, spark, data_dir, work_dir, hold_ms=hold_ms)
    return _drain_and_decode(job).selectExpr(
        "user_id",
        *CONTENT_COLUMNS,
        "forwarded",
        "scheduled_at_ms",
        "ts_ms AS released_at_ms",
        "deduplicated_number",
    )


def state_snapshot(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Run the delayed lead job and return its state, including pending and emitted requests."""
    job = _build_job(DelayedLeads, spark, data_dir, work_dir)
    job.drain()
    return job.stored_requests().select(
        "user_id",
        *CONTENT_COLUMNS,
        "scheduled_at_ms",
        "forwarded",
        "deduplicated_number",
    )


def leads_with_expiry(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate with a TTL, allowing a new lead once the user's last one is over a day old."""
    job = _build_job(ExpiringLeads, spark, data_dir, work_dir)
    return _drain_and_decode(job, "lead_no BIGINT").select(
        "seq", "user_id", "lead_no", *CONTENT_COLUMNS
    )


def debounced_leads(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Emit one lead per burst of quotes, after 50 seconds of user inactivity."""
    job = _build_job(DebouncedLeads, spark, data_dir, work_dir)
    return _drain_and_decode(job).select(
        "seq", "user_id", "reference", "deduplicated_number", "scheduled_at_ms"
    )


def missed_quote_recovery(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Recover unmatched quotes whose contact arrives at most 50 seconds after them."""
    base_dir = get_work_dir(spark, work_dir)
    job = _build_job(
        MissedQuoteRecovery,
        spark,
        data_dir,
        base_dir,
        dead_letters=f"{base_dir}/dead_letters",
    )
    return _drain_and_decode(job, "contact_seq BIGINT", "wait_ms BIGINT").select(
        "seq",
        "user_id",
        "reference",
        "contact_seq",
        "name",
        "telephone_number",
        "wait_ms",
    )


def broker_topic_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    application_id: str = "leadline",
) -> DataFrame:
    """Run the word and lead jobs as one application and return the published records.

    The topics here are logs exported from a broker. The ``application`` command runs the same
    jobs against a live broker.
    """
    base_dir = get_work_dir(spark, work_dir)

    def get_sink(name: str) -> FolderTopic:
        return FolderTopic(f"{base_dir}/topics/{name}")

    def get_source(name: str) -> FolderTopic:
        return inputs.topic(data_dir, name)

    drain(
        build_application_jobs(
            spark, application_id, get_source, get_sink, f"{base_dir}/checkpoints"
        )
    )
    outputs_by_topic = {
        name: get_sink(name).read(spark) for name in ("long_words", "contact_requests")
    }
    return union_logs(**outputs_by_topic).selectExpr(
        "log_name AS topic", "seq", "record_key", "payload"
    )


def _build_job(
    kind: type[Job],
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    **options: object,
) -> Job:
    base_dir = get_work_dir(spark, work_dir)
    return kind(
        spark=spark,
        checkpoint=f"{base_dir}/checkpoint",
        quotes=inputs.topic(data_dir, inputs.QUOTES),
        contacts=inputs.topic(data_dir, inputs.CONTACTS),
        output=FolderTopic(f"{base_dir}/output"),
        quarantine=f"{base_dir}/quarantine",
        **options,
    )


def _drain_and_decode(job: LeadJob, *extra_columns: str) -> DataFrame:
    """Run a job over all available input, then decode the requests in its output."""
    job.drain()
    return request_records(job.output.read(job.spark, *extra_columns))
