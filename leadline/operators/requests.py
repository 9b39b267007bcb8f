"""Contact request serialisation, and changelog compaction for partitioned state stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, lit
from pyspark.sql.types import StructType

from leadline.operators.dedup import first_by_key, latest_by_key
from leadline.operators.records import IS_MALFORMED, IS_VALID, decode, encode
from leadline.schemas import (
    ARRIVAL_ORDER,
    REQUEST_V4_SCHEMA,
    REQUEST_V5_SCHEMA,
    REQUEST_V6_SCHEMA,
)

STORE_KEY = ["partition_no", "record_key"]

# Maps each request payload field to the SQL expression that builds it.
WIRE_FIELDS = {
    "userId": "user_id",
    "quotesNumber": "quotes_number",
    "reference": "reference",
    "contactDetails": "struct(name, telephone_number AS telephoneNumber)",
    "deduplicatedNumber": "deduplicated_number",
    "scheduledAt": "scheduled_at_ms",
    "forwarded": "forwarded",
}

STORED_FIELDS = (
    "quotes_number",
    "reference",
    "name",
    "telephone_number",
    "deduplicated_number",
    "scheduled_at_ms",
    "forwarded",
)


def request_records(log: DataFrame) -> DataFrame:
    """Decode a request log of any schema version into a ``status`` and one column per field."""
    return (
        decode(log, REQUEST_V6_SCHEMA)
        .selectExpr(
            "*",
            "value.userId AS user_id",
            "value.quotesNumber AS quotes_number",
            "value.reference AS reference",
            "value.contactDetails.name AS name",
            "value.contactDetails.telephoneNumber AS telephone_number",
            "value.deduplicatedNumber AS deduplicated_number",
            "value.scheduledAt AS scheduled_at_ms",
            "value.forwarded AS forwarded",
        )
        .drop("value")
    )


def to_request_log(
    requests: DataFrame,
    schema: StructType,
    *extra_cols: str,
    key: str,
    at: str = "ts_ms",
) -> DataFrame:
    """Encode requests as log records in ``schema``, keyed by ``key`` and timestamped by ``at``."""
    fields = ", ".join(f"{WIRE_FIELDS[name]} AS {name}" for name in schema.names)
    records = requests.selectExpr(
        "seq",
        f"timestamp_millis({at}) AS ts",
        f"{key} AS record_key",
        f"struct({fields}) AS value",
        *extra_cols,
    )
    return encode(records)


def to_enriched_log(joined: DataFrame) -> DataFrame:
    """Encode joined quotes as log records with the quote's key and ``contact_id`` as user id."""
    requests = joined.withColumn("user_id", col("contact_id"))
    return to_request_log(requests, REQUEST_V4_SCHEMA, key="record_key")


def to_new_leads_log(ledger: DataFrame) -> DataFrame:
    """Encode a ledger's new users as log records with the quote's key and zero duplicates."""
    leads = ledger.filter("is_new").withColumn("deduplicated_number", lit(0))
    return to_request_log(leads, REQUEST_V5_SCHEMA, key="record_key")


def to_released_log(
    leads: DataFrame, *extra_cols: str, at: str = "scheduled_at_ms"
) -> DataFrame:
    """Encode released requests as log records keyed by user id."""
    return to_request_log(leads, REQUEST_V6_SCHEMA, *extra_cols, key="user_id", at=at)


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """Return a request store's final state: one entry per ``partition_no`` and ``user_id``."""
    writes = (
        request_records(changelog)
        .filter(f"record_key IS NOT NULL AND NOT {IS_MALFORMED}")
        .select(*STORE_KEY, *ARRIVAL_ORDER, "status", *STORED_FIELDS)
    )
    entries = latest_by_key(writes, STORE_KEY).filter(IS_VALID)
    return entries.drop("status").withColumnRenamed("record_key", "user_id")


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge each user's ``entries`` across partitions into one request.

    The earliest scheduled entry is kept. The other entries and their own duplicates are added to
    its duplicate count. A user who was forwarded from any partition must not be called again.
    """
    return first_by_key(
        entries,
        ["user_id"],
        ["scheduled_at_ms", "partition_no"],
        entries=count("*"),
        deduplicated_number=expr("sum(deduplicated_number) + (count(*) - 1)"),
        forwarded=bool_or("forwarded"),
    ).drop("partition_no")
