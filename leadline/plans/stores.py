"""Queries on the state store and archive from a previous deployment of the lead job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count

from leadline.batch.erasure import erase_deleted_users
from leadline.batch.sweep import RequestSweeper
from leadline.functions.requests import is_fresh
from leadline.functions.times import epoch_ms
from leadline.operators.leads import CONTENT_COLUMNS
from leadline.operators.records import IS_VALID, union
from leadline.operators.requests import request_records
from leadline.plans import inputs
from leadline.session import get_work_dir
from leadline.sources.tables import VersionedTable


def request_store_restore(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the lead store from its changelog as a table with one request per user."""
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/requests")
    return table.replace(inputs.read_restored_requests(spark, data_dir)).select(
        "user_id",
        *CONTENT_COLUMNS,
        "scheduled_at_ms",
        "entries",
        "deduplicated_number",
        "forwarded",
    )


def fresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored requests with no recorded duplicates."""
    entries = inputs.read_request_store_entries(spark, data_dir)
    return entries.filter(is_fresh()).select(
        "partition_no", "user_id", *CONTENT_COLUMNS
    )


def due_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    now: str = "2024-01-01 00:00:20",
) -> DataFrame:
    """Publish stored requests that are due as of `now` and mark them as forwarded."""
    base_dir = get_work_dir(spark, work_dir)
    now_ms = epoch_ms(now)
    sweeper = RequestSweeper(
        spark, table=f"{base_dir}/requests", published=f"{base_dir}/published"
    )
    sweeper.load(inputs.read_request_store_entries(spark, data_dir))
    return sweeper.sweep(now_ms).selectExpr(
        "partition_no",
        "user_id",
        *CONTENT_COLUMNS,
        "deduplicated_number",
        "scheduled_at_ms",
        f"{now_ms}L - scheduled_at_ms AS overdue_ms",
        "forwarded",
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the archive to find lost, duplicate or unmarked deliveries."""
    lead_key = ["user_id", "scheduled_at_ms"]
    entries = inputs.read_request_store_entries(spark, data_dir).select(
        *lead_key, "forwarded"
    )
    archive = request_records(inputs.log(spark, data_dir, inputs.REQUEST_ARCHIVE))
    status_expr = """CASE
        WHEN forwarded IS NULL THEN 'unknown'
        WHEN NOT forwarded THEN if(deliveries = 0, 'held', 'unmarked')
        WHEN deliveries = 0 THEN 'lost'
        WHEN deliveries = 1 THEN 'ok'
        ELSE 'repeated' END AS status"""
    return (
        union(entries, archive.select(*lead_key, "seq"))
        .dropna(subset=lead_key)
        .groupBy(*lead_key)
        .agg(count("seq").alias("deliveries"), bool_or("forwarded").alias("forwarded"))
        .selectExpr(*lead_key, "deliveries", status_expr)
    )


def erase_deleted_contacts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Copy the request archive, redacting the names and telephone numbers of deleted users."""
    redacted = erase_deleted_users(
        inputs.log(spark, data_dir, inputs.REQUEST_ARCHIVE),
        inputs.read_contact_writes(spark, data_dir),
        VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/cleaned_archive"),
    )
    requests = request_records(redacted).filter(IS_VALID)
    return requests.select(
        "seq", "user_id", "reference", "erased", "name", "telephone_number"
    )
