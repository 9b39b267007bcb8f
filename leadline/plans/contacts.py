"""Queries on the contact changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadline.batch.merges import merge_contacts
from leadline.functions.times import arrived_before, epoch_ms
from leadline.operators.contacts import (
    CONTACT_FIELDS,
    diff_contacts,
    contact_versions,
    get_current_contacts,
    resolve_identities,
)
from leadline.operators.lookup import lookup_join
from leadline.plans import inputs
from leadline.session import checkpoint, get_work_dir
from leadline.sources.tables import VersionedTable
from leadline.streaming.contacts import ContactChangeFeed, ContactUpserts


def latest_by_key(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compact the changelog into a table of the current contacts."""
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/contacts")
    contacts_df = table.replace(
        get_current_contacts(inputs.read_contact_writes(spark, data_dir))
    )
    return contacts_df.select("record_key", "seq", *CONTACT_FIELDS)


def contact_history(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of contact versions for point-in-time lookups."""
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/contact_versions")
    return table.replace(contact_versions(inputs.read_contact_writes(spark, data_dir)))


def contacts_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    increment_from: str = "2024-01-15 12:00",
) -> DataFrame:
    """Load the contacts before ``increment_from``, merge in the rest, and return a per-key diff."""
    changelog_df = inputs.log(spark, data_dir, inputs.CONTACTS)
    in_initial_load = arrived_before(epoch_ms(increment_from))
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/contacts")
    before_df = table.read()
    if before_df is None:
        before_df = merge_contacts(table, changelog_df.filter(in_initial_load))
    after_df = merge_contacts(table, changelog_df.filter(~in_initial_load))
    return diff_contacts(before_df, after_df)


def contacts_upsert_stream(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the stream into a contact table, handling out-of-order records."""
    job = ContactUpserts(**_build_job_kwargs(spark, data_dir, work_dir))
    job.drain()
    return job.table.read().select("record_key", "seq", "deleted", *CONTACT_FIELDS)


def contact_change_feed(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Stream a contact change feed with old and new values, skipping no-op writes."""
    job = ContactChangeFeed(**_build_job_kwargs(spark, data_dir, work_dir))
    job.drain()
    return job.feed.read_all()


def contact_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active contacts whose ID differs from their key, so their requests name another user.

    Both joins are against a table with one row per user. Spark greatly underestimates the size of
    decoded columns and would broadcast those tables, so hints force sort-merge joins instead.
    """
    contacts_df = get_current_contacts(
        inputs.read_contact_writes(spark, data_dir, ["contact_id"])
    )
    active_df = checkpoint(contacts_df.select("record_key", "contact_id"))
    conflicts_df = lookup_join(
        active_df.filter("NOT (contact_id <=> record_key)"),
        active_df.selectExpr("record_key AS contact_id", "true AS is_a_key").hint(
            "merge"
        ),
        ["contact_id"],
        "left",
        spread_by="record_key",
    )
    quotes_df = inputs.read_valid_quotes(spark, data_dir)
    quote_counts_df = quotes_df.groupBy(col("user_id").alias("record_key")).count()
    return conflicts_df.join(
        quote_counts_df.hint("merge"), "record_key", "left"
    ).selectExpr(
        "record_key",
        "contact_id",
        """CASE WHEN contact_id IS NULL THEN 'missing' WHEN is_a_key THEN 'other_contact'
            ELSE 'dangling' END AS kind""",
        "coalesce(count, 0) AS quotes",
    )


def contact_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs linked, directly or transitively, by any telephone number they ever shared."""
    return resolve_identities(inputs.read_contact_writes(spark, data_dir))


def _build_job_kwargs(spark: SparkSession, data_dir: str, work_dir: str | None) -> dict:
    base_dir = get_work_dir(spark, work_dir)
    return {
        "spark": spark,
        "checkpoint": f"{base_dir}/checkpoint",
        "contacts": inputs.topic(data_dir, inputs.CONTACTS),
        "output": f"{base_dir}/output",
    }
