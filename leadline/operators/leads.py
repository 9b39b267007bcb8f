"""Decode quote events and enrich them with contact details to build contact requests."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from leadline.operators.contacts import CONTACT_FIELDS
from leadline.operators.lookup import asof_join
from leadline.operators.records import decode
from leadline.schemas import ARRIVAL_ORDER, QUOTE_SCHEMA

USER = ["user_id"]

# Contact request columns: the content fields, those taken from the quote, and the full set.
CONTENT_COLUMNS = ("quotes_number", "reference", "name", "telephone_number")
QUOTE_COLUMNS = (*USER, *ARRIVAL_ORDER, "record_key", "quotes_number", "reference")
REQUEST_COLUMNS = (*USER, *ARRIVAL_ORDER, "record_key", *CONTENT_COLUMNS)

# Whether `join_contacts_asof` matched a quote to a contact that was not deleted.
HAS_LIVE_CONTACT = "contact.deleted <=> false"


def quote_records(log: DataFrame) -> DataFrame:
    """Decode every record of a quote log into a ``status`` and one column per field."""
    return (
        decode(log, QUOTE_SCHEMA)
        .selectExpr(
            "*",
            "value.eventId AS event_id",
            "value.reference AS reference",
            "value.userId AS user_id",
            "value.quotesNumber AS quotes_number",
        )
        .drop("value")
    )


def filter_user_quotes(records: DataFrame) -> DataFrame:
    """Keep quote records with a non-null ``user_id``, which only valid records can have."""
    return records.filter("user_id IS NOT NULL")


def join_contacts_asof(
    quotes: DataFrame,
    writes: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Join each quote to its user's latest contact write at the quote time, as ``contact``.

    The matched write may be a delete, and is null if there is no match. A forward join matches
    the next write instead.
    """
    versions = writes.withColumnRenamed("record_key", "user_id")
    return asof_join(quotes, versions, USER, "contact", order, direction)


def flatten_matched_quotes(matched: DataFrame) -> DataFrame:
    """Keep quotes matched to a live contact, and flatten the ``contact`` struct into columns."""
    fields = [
        name
        for name in matched.schema["contact"].dataType.names
        if name in CONTACT_FIELDS
    ]
    flattened = matched.filter(HAS_LIVE_CONTACT).selectExpr(
        "*",
        "contact.seq AS contact_seq",
        "contact.ts_ms AS contact_ms",
        *(f"contact.{name}" for name in fields),
    )
    return flattened.drop("contact")


def key_contacts_by_user(contacts: DataFrame) -> DataFrame:
    """Select the contact fields, renaming ``record_key`` to ``user_id``, the quotes' join key."""
    return contacts.selectExpr("record_key AS user_id", *CONTACT_FIELDS)
