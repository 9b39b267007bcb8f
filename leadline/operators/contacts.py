"""Contact changelog operators: snapshots, change data capture, history and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct, when

from leadline.functions.requests import normalize_phone_number
from leadline.operators.components import connected_components
from leadline.operators.dedup import latest_by_key
from leadline.operators.lookup import lookup_join
from leadline.operators.records import IS_MALFORMED, decode, union
from leadline.operators.running import RunningAggregate, previous_row, with_running
from leadline.schemas import ARRIVAL_ORDER, CONTACT_SCHEMA
from leadline.session import checkpoint

CONTACT_KEY = ["record_key"]
DETAIL_FIELDS = ("name", "telephone_number")
CONTACT_FIELDS = ("contact_id", *DETAIL_FIELDS)

# Whether a decoded record is a tombstone, which deletes its key.
IS_DELETED = "status = 'null_payload'"


def contact_records(log: DataFrame) -> DataFrame:
    """Decode every record of a contact log into a ``status`` and one column per field."""
    return (
        decode(log, CONTACT_SCHEMA)
        .selectExpr(
            "*",
            "value.id AS contact_id",
            "value.name AS name",
            "value.telephoneNumber AS telephone_number",
        )
        .drop("value")
    )


def contact_writes(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return upserts and deletes (flagged ``deleted``), dropping malformed and null-key records."""
    return records.filter(f"record_key IS NOT NULL AND NOT {IS_MALFORMED}").selectExpr(
        *CONTACT_KEY,
        *ARRIVAL_ORDER,
        f"{IS_DELETED} AS deleted",
        *CONTACT_FIELDS,
        *extra_cols,
    )


def get_current_contacts(writes: DataFrame) -> DataFrame:
    """Build the contact lookup table from the latest write per key, excluding deleted keys."""
    return latest_by_key(writes, CONTACT_KEY).filter("NOT deleted")


def diff_contacts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two contact snapshots, returning each key's change ``action`` and new fields."""
    contact = struct(*CONTACT_FIELDS)
    joined = before.select(*CONTACT_KEY, contact.alias("old")).join(
        after.select(*CONTACT_KEY, contact.alias("new")), CONTACT_KEY, "full"
    )
    action = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
        WHEN old = new THEN 'unchanged' ELSE 'updated' END AS action"""
    return joined.selectExpr(*CONTACT_KEY, action, "new.*")


def capture_changes(writes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return writes that change a contact, with before and after images as ``old`` and ``new``.

    ``stored`` holds the latest write per key from previous calls. Older writes are ignored.
    """
    contact = when(~col("deleted"), struct(*CONTACT_FIELDS)).alias("new")
    rows = writes.select(*CONTACT_KEY, *ARRIVAL_ORDER, contact, expr("1L AS _unseen"))
    if stored is not None:
        rows = union(
            rows,
            stored.select(*CONTACT_KEY, *ARRIVAL_ORDER, contact, expr("0L AS _unseen")),
        )
    with_previous = with_running(
        rows,
        CONTACT_KEY,
        ("_unseen", *ARRIVAL_ORDER),
        {"_last": previous_row(ARRIVAL_ORDER, "new")},
    )
    return (
        with_previous.filter("_unseen = 1 AND NOT (new <=> _last.new)")
        .filter("_last IS NULL OR (ts_ms, seq) > (_last.ts_ms, _last.seq)")
        .selectExpr(*CONTACT_KEY, *ARRIVAL_ORDER, "_last.new AS old", "new")
    )


def contact_versions(writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per contact version, with its validity interval."""
    version_count = RunningAggregate(F.sum, expr("if(new IS NULL, 0L, 1L)"))
    changes = checkpoint(capture_changes(writes).withColumn("old", isnotnull("old")))
    numbered = with_running(
        changes, CONTACT_KEY, ARRIVAL_ORDER, {"opened": version_count}
    )
    # An insert opens a new version, a delete closes the current one, and an update does both.
    boundaries = numbered.selectExpr(
        *CONTACT_KEY,
        """stack(2,
            if(new IS NULL, NULL, opened), struct(seq, ts_ms, new), NULL,
            if(old, opened - int(new IS NOT NULL), NULL), NULL, ts_ms
        ) AS (version_no, opening, valid_to_ms)""",
    )
    return (
        boundaries.filter("version_no IS NOT NULL")
        .groupBy(*CONTACT_KEY, "version_no")
        .agg(
            F.max("opening").alias("opening"), F.max("valid_to_ms").alias("valid_to_ms")
        )
        .selectExpr(
            "opening.seq",
            *CONTACT_KEY,
            "version_no",
            "opening.new.*",
            "opening.ts_ms AS valid_from_ms",
            "valid_to_ms",
        )
    )


def resolve_identities(writes: DataFrame) -> DataFrame:
    """Group keys that are linked, directly or transitively, by a current or past phone number."""
    digits = normalize_phone_number("telephone_number").alias("digits")
    phones = checkpoint(
        writes.filter("NOT deleted").select(*CONTACT_KEY, digits).distinct()
    )
    # Link the keys that share a number to a single hub, giving one edge per key, not one per pair.
    non_null_phones = phones.filter("digits IS NOT NULL")
    hubs = (
        non_null_phones.groupBy("digits")
        .agg(F.min("record_key").alias("hub"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(non_null_phones, hubs, ["digits"], spread_by="record_key")
    components = connected_components(edges.selectExpr("record_key AS a", "hub AS b"))
    return (
        phones.select(*CONTACT_KEY)
        .distinct()
        .join(components.withColumnRenamed("node", "record_key"), CONTACT_KEY, "left")
        .selectExpr(
            "record_key",
            "coalesce(group_id, record_key) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
