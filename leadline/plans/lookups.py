"""Batch queries that join quotes to contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leadline.operators.contacts import (
    DETAIL_FIELDS,
    contact_records,
    contact_writes,
    get_current_contacts,
)
from leadline.operators.dedup import first_by_key
from leadline.operators.delay import stamp_due_time
from leadline.operators.leads import (
    HAS_LIVE_CONTACT,
    USER,
    key_contacts_by_user,
    flatten_matched_quotes,
    join_contacts_asof,
    filter_user_quotes,
)
from leadline.operators.lookup import lookup_join
from leadline.operators.records import union
from leadline.operators.requests import to_request_log
from leadline.plans import inputs
from leadline.schemas import ARRIVAL_ORDER, REQUEST_V4_SCHEMA
from leadline.session import checkpoint, get_work_dir
from leadline.sources.tables import VersionedTable

BEFORE_ALL_TIME_MS = -(2**62)


def lookup_join_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to its contact version as of the quote's arrival time."""
    return inputs.read_quotes_with_contacts(spark, data_dir, DETAIL_FIELDS).selectExpr(
        "seq",
        "user_id",
        "contact_seq",
        "ts_ms - contact_ms AS contact_age_ms",
        "name",
        "telephone_number",
    )


def lookup_join_sent_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the as-of join on producer timestamps to correct for out-of-order arrival across logs."""
    sent_ms = expr("unix_millis(coalesce(sent_at, ts))")
    quotes = filter_user_quotes(inputs.read_valid_quotes(spark, data_dir)).withColumn(
        "sent_ms", sent_ms
    )
    contacts = inputs.log(spark, data_dir, inputs.CONTACTS).withColumn(
        "sent_ms", sent_ms
    )
    quotes = inputs.materialize_decoded(quotes.select(*USER, "sent_ms", *ARRIVAL_ORDER))
    writes = inputs.materialize_decoded(
        contact_writes(contact_records(contacts), "sent_ms")
    )
    joined = flatten_matched_quotes(
        join_contacts_asof(quotes, writes, order=("sent_ms", *ARRIVAL_ORDER))
    )
    return joined.select("seq", "user_id", "contact_seq", "name", "telephone_number")


def project_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quotes to current contacts and encode the nested requests as keyed JSON records."""
    contacts = get_current_contacts(inputs.read_contact_writes(spark, data_dir))
    quotes = filter_user_quotes(inputs.read_valid_quotes(spark, data_dir))
    joined = lookup_join(quotes, key_contacts_by_user(contacts), USER)
    return to_request_log(joined, REQUEST_V4_SCHEMA, key="record_key").drop("ts")


def missed_quotes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write unmatched quotes to a dead-letter table with the raw payload and failure reason."""
    writes = inputs.read_contact_writes(spark, data_dir, fields=())
    # A sentinel row before each key's first write distinguishes a contact that has not arrived
    # yet from an unknown one.
    sentinels = writes.selectExpr(
        "record_key", f"{BEFORE_ALL_TIME_MS} AS ts_ms", "0L AS seq"
    )
    quotes = inputs.read_valid_quotes(spark, data_dir)
    joined = join_contacts_asof(quotes, union(writes, sentinels.distinct()))
    unmatched = joined.filter(f"NOT ({HAS_LIVE_CONTACT})").selectExpr(
        *ARRIVAL_ORDER,
        "record_key",
        "payload",
        "user_id",
        "reference",
        """CASE WHEN user_id IS NULL THEN 'no_user' WHEN contact IS NULL THEN 'unknown'
            WHEN contact.deleted THEN 'deleted' ELSE 'not_yet' END AS reason""",
    )
    dead_letter_table = VersionedTable(
        spark, f"{get_work_dir(spark, work_dir)}/dead_letters"
    )
    return dead_letter_table.replace(unmatched).select(
        "seq", "user_id", "reference", "reason"
    )


def replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose lead would change if history were replayed against current contacts."""
    quotes = checkpoint(
        filter_user_quotes(inputs.read_valid_quotes(spark, data_dir)).select(
            *USER, *ARRIVAL_ORDER
        )
    )
    writes = checkpoint(inputs.read_contact_writes(spark, data_dir))
    lead_expr = "struct(seq, struct(name, telephone_number) AS contact)"
    live = flatten_matched_quotes(join_contacts_asof(quotes, writes))
    live = first_by_key(
        live.selectExpr(*USER, *ARRIVAL_ORDER, f"{lead_expr} AS live"), USER
    )
    replay = first_by_key(quotes, USER).join(
        key_contacts_by_user(get_current_contacts(writes)), USER
    )
    return (
        live.join(replay.selectExpr(*USER, f"{lead_expr} AS replay"), USER, "full")
        .filter("NOT (live <=> replay)")
        .selectExpr(
            "user_id",
            "live.seq AS live_seq",
            "replay.seq AS replay_seq",
            """CASE WHEN replay IS NULL THEN 'lost' WHEN live IS NULL THEN 'gained'
                WHEN live.seq != replay.seq THEN 'other_quote' ELSE 'other_contact' END AS drift""",
        )
    )


def stale_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads whose contact changed or was deleted between arrival and due time."""
    joined = inputs.read_quotes_with_contacts(spark, data_dir, DETAIL_FIELDS)
    leads = first_by_key(joined.select(*USER, *ARRIVAL_ORDER, *DETAIL_FIELDS), USER)
    leads_at_due_time = stamp_due_time(leads).selectExpr(
        *USER, "scheduled_at_ms AS ts_ms", "seq", *DETAIL_FIELDS
    )
    return (
        join_contacts_asof(
            checkpoint(leads_at_due_time),
            inputs.read_contact_writes(spark, data_dir, DETAIL_FIELDS),
        )
        .filter(
            "contact.deleted"
            " OR NOT (name <=> contact.name AND telephone_number <=> contact.telephone_number)"
        )
        .selectExpr(
            "user_id",
            "if(contact.deleted, 'deleted', 'changed') AS status",
            "name AS held_name",
            "telephone_number AS held_telephone_number",
            "contact.name AS due_name",
            "contact.telephone_number AS due_telephone_number",
        )
    )
