"""Batch queries for deduplicating, delaying and releasing leads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, struct, when

from leadline.batch.backfill import backfill_leads
from leadline.batch.merges import WeeklyLeadDeduplicator, list_arrival_weeks
from leadline.functions.requests import is_due, is_fresh, next_check_ms
from leadline.functions.times import utc_day
from leadline.operators import delay
from leadline.operators.contacts import resolve_identities
from leadline.operators.dedup import (
    first_by_key,
    deduplicate_with_conflicts,
    deduplicate_with_counts,
)
from leadline.operators.leads import (
    CONTENT_COLUMNS,
    HAS_LIVE_CONTACT,
    USER,
    join_contacts_asof,
    quote_records,
)
from leadline.operators.overlap import count_hourly_overlap
from leadline.operators.records import IS_MALFORMED, union
from leadline.plans import inputs
from leadline.schemas import ARRIVAL_ORDER
from leadline.session import checkpoint, get_work_dir


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first quote per event id, with counts of duplicates and content conflicts.

    Each quote with a null event id is treated as a distinct event.
    """
    content_columns = ["user_id", "reference", "quotes_number"]
    quotes = inputs.read_valid_quotes(spark, data_dir).selectExpr(
        *ARRIVAL_ORDER,
        "event_id",
        "if(event_id IS NULL, seq, NULL) AS lone_seq",
        *content_columns,
    )
    events = deduplicate_with_conflicts(
        quotes, ["event_id", "lone_seq"], content_columns
    )
    return events.select("seq", "event_id", *content_columns, "repeats", "conflicts")


def duplicate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplication state: each user's first request and its duplicate count."""
    joined = inputs.read_quotes_with_contacts(spark, data_dir, CONTENT_COLUMNS)
    deduplicated = deduplicate_with_counts(
        joined.select(*USER, *ARRIVAL_ORDER, *CONTENT_COLUMNS), USER
    )
    return deduplicated.select(
        "user_id", "seq", *CONTENT_COLUMNS, "deduplicated_number"
    )


def stamp_due_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each user's first request for 50 seconds after arrival, marked as not forwarded."""
    scheduled = delay.stamp_due_time(
        first_by_key(_read_quote_arrivals(spark, data_dir), USER)
    )
    return scheduled.select("user_id", "seq", "scheduled_at_ms", "forwarded")


def delayed_leads_backfill(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Backfill released leads from the full history in one batch, as on a cold start."""
    released = backfill_leads(
        inputs.log(spark, data_dir, inputs.QUOTES),
        inputs.log(spark, data_dir, inputs.CONTACTS),
        get_work_dir(spark, work_dir),
    )
    return released.select(
        "user_id", *CONTENT_COLUMNS, "deduplicated_number", "scheduled_at_ms", "due_day"
    )


def ledger_merge(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert quotes into the ledger table in weekly batches, publishing only new users."""
    base_dir = get_work_dir(spark, work_dir)
    deduplicator = WeeklyLeadDeduplicator(
        spark, ledger=f"{base_dir}/ledger", leads=f"{base_dir}/leads"
    )
    quotes = inputs.log(spark, data_dir, inputs.QUOTES)
    writes = checkpoint(inputs.read_contact_writes(spark, data_dir))
    for week_start_ms in list_arrival_weeks(quotes):
        deduplicator.merge_week(quotes, writes, week_start_ms)
    return deduplicator.read()


def delayed_release(
    spark: SparkSession, data_dir: str, *, intervals_ms: Sequence[int] = (1_000, 10_000)
) -> DataFrame:
    """Return each lead's release time and duplicate count at release, per polling interval."""
    arrivals = checkpoint(_read_quote_arrivals(spark, data_dir))
    scheduled = delay.stamp_due_time(deduplicate_with_counts(arrivals, USER))
    released = (
        scheduled.withColumn("interval_ms", explode(lit(list(intervals_ms))))
        .withColumn(
            "released_at_ms", next_check_ms("scheduled_at_ms", col("interval_ms"))
        )
        .filter(col("released_at_ms") <= inputs.last_quote_arrival_ms(spark, data_dir))
    )
    return delay.repeats_by(released, arrivals, USER, deadline="released_at_ms").select(
        "interval_ms",
        "user_id",
        "scheduled_at_ms",
        "released_at_ms",
        "deduplicated_number",
    )


def delay_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    delays_s: Sequence[int] = (10, 50, 300, 3_600, 86_400),
) -> DataFrame:
    """Compare delays by the number of duplicates each would catch before leads are released."""
    delay_column = explode(lit(list(delays_s))).alias("delay_s")
    arrivals = checkpoint(_read_quote_arrivals(spark, data_dir))
    leads_by_delay = deduplicate_with_counts(arrivals, USER).select("*", delay_column)
    scheduled = delay.stamp_due_time(leads_by_delay, hold_ms=expr("delay_s * 1000L"))
    is_released = is_due(inputs.last_quote_arrival_ms(spark, data_dir))
    # Add a placeholder row with a null user per delay, so every delay appears even with no leads.
    return (
        union(
            delay.repeats_by(scheduled, arrivals, USER),
            spark.range(1).select(delay_column),
        )
        .groupBy("delay_s")
        .agg(
            count_if(is_released).alias("released"),
            (count("user_id") - count_if(is_released)).alias("held"),
            F.sum(when(is_released, col("deduplicated_number")).otherwise(0)).alias(
                "repeats_caught"
            ),
            count_if(is_released & is_fresh()).alias("released_fresh"),
        )
    )


def held_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of pending requests and the cumulative stored users per hour."""
    first_arrivals = (
        _read_quote_arrivals(spark, data_dir)
        .groupBy(*USER)
        .agg(F.min("ts_ms").alias("ts_ms"))
    )
    hourly_counts = count_hourly_overlap(
        delay.stamp_due_time(first_arrivals), "ts_ms", "scheduled_at_ms"
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    stored_users = (
        F.sum("started").over(Window.orderBy("hour_ms")).alias("stored_users")
    )
    return hourly_counts.select(
        "hour_ms", "started", col("peak").alias("peak_held"), stored_users
    )


def lead_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily quote records by outcome: null, malformed, unmatched, duplicate or lead."""
    records = quote_records(inputs.log(spark, data_dir, inputs.QUOTES))
    writes = inputs.read_contact_writes(spark, data_dir, fields=())
    daily_user_counts = (
        join_contacts_asof(records, writes)
        .groupBy(
            expr(f"if({HAS_LIVE_CONTACT}, user_id, NULL) AS lead"),
            utc_day("ts_ms").alias("day"),
        )
        .agg(
            count("*").alias("records"),
            expr("count_if(status = 'null_payload') AS null_payloads"),
            expr(f"count_if({IS_MALFORMED}) AS malformed"),
            expr(f"count_if({HAS_LIVE_CONTACT}) AS joined"),
        )
    )
    first_day = F.min("day").over(Window.partitionBy("lead"))
    count_columns = ("records", "null_payloads", "malformed", "joined")
    totals = (F.sum(name).alias(name) for name in count_columns)
    return (
        daily_user_counts.withColumn("first_day", first_day)
        .groupBy("day")
        .agg(*totals, expr("count_if(lead IS NOT NULL AND day = first_day) AS leads"))
        .selectExpr(
            "day",
            "records",
            "null_payloads",
            "malformed",
            "records - null_payloads - malformed - joined AS missed",
            "leads",
            "joined - leads AS repeats",
        )
    )


def partition_duplicate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate leads that a separate state store per input partition would produce."""
    joined = inputs.read_quotes_with_contacts(spark, data_dir, ["partition_no"])
    dedup_key = [*USER, "partition_no"]
    partition_leads = first_by_key(joined.select(*dedup_key, *ARRIVAL_ORDER), dedup_key)
    first_arrival = F.min(struct(*ARRIVAL_ORDER)).over(Window.partitionBy(*USER))
    return (
        partition_leads.withColumn("overall", first_arrival)
        .filter("seq != overall.seq")
        .selectExpr(
            "user_id",
            "partition_no",
            "seq",
            "overall.seq AS lead_seq",
            "ts_ms - overall.ts_ms AS gap_ms",
        )
    )


def leads_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate leads across accounts sharing telephone numbers, so a person is called once."""
    joined = inputs.read_quotes_with_contacts(spark, data_dir, ["telephone_number"])
    user_leads = deduplicate_with_counts(
        joined.select(*USER, *ARRIVAL_ORDER, "telephone_number"), USER
    )
    identity_groups = resolve_identities(inputs.read_contact_writes(spark, data_dir))
    person_leads = first_by_key(
        user_leads.join(
            identity_groups.selectExpr("record_key AS user_id", "group_id"), USER
        ),
        ["group_id"],
        accounts=count("*"),
        deduplicated_number=expr("sum(deduplicated_number) + (count(*) - 1)"),
    )
    return person_leads.select(
        "group_id",
        "seq",
        "user_id",
        "telephone_number",
        "accounts",
        "deduplicated_number",
    )


def _read_quote_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user id and arrival order columns of each quote matched to a contact."""
    return inputs.read_quotes_with_contacts(spark, data_dir).select(
        *USER, *ARRIVAL_ORDER
    )
