"""Propagation of contact deletions to the archive of published requests."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from leadline.functions.payloads import drop_json_field
from leadline.operators.contacts import CONTACT_KEY
from leadline.operators.dedup import latest_by_key
from leadline.operators.leads import USER
from leadline.operators.lookup import lookup_join
from leadline.operators.records import IS_MALFORMED
from leadline.operators.requests import request_records
from leadline.schemas import ARRIVAL_ORDER
from leadline.sources.tables import VersionedTable

logger = logging.getLogger(__name__)


def erase_deleted_users(
    archive: DataFrame, contact_writes: DataFrame, target_table: VersionedTable
) -> DataFrame:
    """Copy the archive, redacting the details of users whose latest contact write is a delete.

    Their records are flagged ``erased`` and keep all other fields. Malformed records are dropped,
    since they could contain any user's details. Returns the copy as written.

    Older versions written by this ``target_table`` instance are removed. Versions from earlier runs
    are hidden from readers but stay on disk, and each logs a warning until its owner deletes it.
    """
    writes = contact_writes.select(*CONTACT_KEY, *ARRIVAL_ORDER, "deleted")
    latest_writes = latest_by_key(writes, CONTACT_KEY)
    deleted_users = latest_writes.filter("deleted").selectExpr(
        "record_key AS user_id", "deleted"
    )
    records = request_records(archive).filter(f"NOT {IS_MALFORMED}")
    flagged = lookup_join(records, deleted_users, USER, "left").withColumn(
        "erased", isnotnull("deleted")
    )
    redacted_payload = when(col("erased"), drop_json_field("payload", "contactDetails"))
    redacted = flagged.withColumn("payload", redacted_payload.otherwise(col("payload")))
    written = target_table.replace(
        redacted.select(*archive.drop("erased").columns, "erased")
    )
    for stale_dir in target_table.retire_older():
        logger.warning("the erasure is not complete until %s is deleted", stale_dir)
    return written
