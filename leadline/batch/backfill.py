"""Backfill of released and held leads from the full quote history."""

from pyspark.sql import DataFrame

from leadline.functions.requests import HOLD_MS
from leadline.functions.times import utc_day
from leadline.operators.contacts import (
    contact_records,
    contact_writes,
    get_current_contacts,
)
from leadline.operators.dedup import deduplicate_with_counts
from leadline.operators.delay import mark_released, repeats_by, stamp_due_time
from leadline.operators.leads import (
    QUOTE_COLUMNS,
    USER,
    key_contacts_by_user,
    quote_records,
    filter_user_quotes,
)
from leadline.operators.validation import (
    drop_decoded_payloads,
    fail_on_malformed,
    get_malformed_records,
    union_logs,
)
from leadline.session import checkpoint
from leadline.sources.logs import last_arrival_ms
from leadline.sources.tables import VersionedTable


def backfill_leads(
    quote_log: DataFrame,
    contact_log: DataFrame,
    output_dir: str,
    hold_ms: int = HOLD_MS,
    as_of_ms: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the ``released``, ``held`` and ``quarantine`` tables under ``output_dir``.

    As on a cold start, all contacts are loaded before the first quote. Quotes are read up to
    ``as_of_ms``, which defaults to the end of the quote log. Returns the released leads as written.
    """
    if as_of_ms is None:
        as_of_ms = last_arrival_ms(quote_log)
    else:
        quote_log = quote_log.filter(f"ts <= timestamp_millis({as_of_ms})")

    records = union_logs(
        quotes=quote_records(quote_log), contacts=contact_records(contact_log)
    )
    records = checkpoint(
        drop_decoded_payloads(records).drop("ts", "sent_at", "event_id")
    )
    if strict:
        fail_on_malformed(records)
    _replace(f"{output_dir}/quarantine", get_malformed_records(records))

    quotes = filter_user_quotes(records).select(*QUOTE_COLUMNS).drop("record_key")
    contacts = get_current_contacts(
        contact_writes(records.filter("log_name = 'contacts'"))
    )
    # A user's quotes either all match a contact or none do, so only the first needs to be joined.
    first_quotes = repeats_by(
        stamp_due_time(deduplicate_with_counts(quotes, USER), hold_ms), quotes, USER
    )
    leads = mark_released(
        first_quotes.join(key_contacts_by_user(contacts), USER), as_of_ms
    )
    leads = checkpoint(
        leads.drop("released_now").withColumn("due_day", utc_day("scheduled_at_ms"))
    )

    _replace(f"{output_dir}/held", leads.filter("NOT forwarded"))
    return _replace(
        f"{output_dir}/released", leads.filter("forwarded"), partition_by="due_day"
    )


def _replace(path: str, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    table = VersionedTable(rows.sparkSession, path)
    written = table.replace(rows, partition_by)
    table.retire_older()
    return written
