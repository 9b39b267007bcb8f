"""Queries that decode, validate, convert and re-encode entire logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_parse_json

from leadline.functions.payloads import json_type
from leadline.functions.times import format_utc_timestamp
from leadline.operators import records as operators
from leadline.operators.contacts import contact_records
from leadline.operators.leads import quote_records
from leadline.operators.records import IS_MALFORMED, IS_VALID
from leadline.operators.requests import request_records
from leadline.operators.running import row_count, with_running
from leadline.operators.validation import (
    PARTITION_KEY,
    filter_before_stops,
    drop_decoded_payloads,
    get_malformed_records,
    find_partition_stops,
    union_logs,
)
from leadline.plans import inputs
from leadline.schemas import (
    ARRIVAL_ORDER,
    CONTACT_SCHEMA,
    QUOTE_SCHEMA,
    REQUEST_V5_SCHEMA,
    REQUEST_V6_SCHEMA,
    TYPED_REQUEST_SCHEMA,
)
from leadline.session import checkpoint, materialize_as_table, get_work_dir
from leadline.sources.tables import Commits, VersionedTable
from leadline.sources.topics import FolderTopic

QUOTE_FIELDS = ("event_id", "reference", "user_id", "quotes_number")

# Decoder for each JSON log. In a changelog, a null payload is a tombstone and a key is required.
DECODERS = {
    inputs.QUOTES: quote_records,
    inputs.CONTACTS: contact_records,
    inputs.REQUEST_STORE: request_records,
    inputs.REQUEST_ARCHIVE: request_records,
}
CHANGELOGS = (inputs.CONTACTS, inputs.REQUEST_STORE)


def event_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote log record as a typed event with its decode status."""
    records = quote_records(inputs.log(spark, data_dir, inputs.QUOTES))
    return records.select("seq", "ts_ms", "record_key", "status", *QUOTE_FIELDS)


def decode_json(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load the quote log into a typed table and quarantine malformed records."""
    base_dir = get_work_dir(spark, work_dir)
    records = drop_decoded_payloads(_read_decoded_logs(spark, data_dir, inputs.QUOTES))
    records = checkpoint(records.drop("ts", "sent_at"))
    VersionedTable(spark, f"{base_dir}/quarantine").replace(
        get_malformed_records(records)
    )
    quotes = records.filter(IS_VALID).select("seq", "record_key", *QUOTE_FIELDS)
    return VersionedTable(spark, f"{base_dir}/quotes").replace(quotes)


def strict_decode_stop(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Decode each partition up to its first malformed payload; count read and blocked records."""
    records = _read_decoded_logs(spark, data_dir, inputs.QUOTES, inputs.CONTACTS)
    records = checkpoint(records.drop("payload", "ts"))
    partition_stops = materialize_as_table(find_partition_stops(records))
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/decoded")
    written = table.replace(filter_before_stops(records, partition_stops))
    return partition_stops.join(
        written.groupBy(*PARTITION_KEY).count(), PARTITION_KEY, "left"
    ).selectExpr(
        *PARTITION_KEY,
        "stop.seq AS stop_seq",
        "coalesce(count, 0) AS records_read",
        "records - coalesce(count, 0) AS records_blocked",
    )


def payload_quarantine(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records from all JSON logs with a failure reason, partitioned by log."""
    reason_expr = f"""CASE
        WHEN {IS_MALFORMED} THEN status
        WHEN log_name IN {CHANGELOGS} THEN if(record_key IS NULL, 'null_key', NULL)
        WHEN payload IS NULL THEN 'null_payload'
        WHEN user_id IS NULL THEN 'no_user' END AS reason"""
    invalid_records = (
        _read_decoded_logs(spark, data_dir, *DECODERS)
        .selectExpr("log_name", "seq", "record_key", "payload", reason_expr)
        .filter("reason IS NOT NULL")
    )
    quarantine = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/quarantine")
    return quarantine.replace(invalid_records, partition_by="log_name")


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields of all JSON logs by type, to show what the decoders ignore."""
    logs = union_logs(**{name: inputs.log(spark, data_dir, name) for name in DECODERS})
    fields = spark.tvf.variant_explode(try_parse_json(col("payload").outer()))
    return (
        logs.lateralJoin(fields)
        .filter("key IS NOT NULL")
        .groupBy(
            "log_name",
            col("key").alias("field_name"),
            json_type("value").alias("json_type"),
        )
        .agg(
            count("*").alias("records"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )


def text_sink(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Publish the keyed lines unchanged to another topic and read them back."""
    lines = inputs.log(spark, data_dir, inputs.LINES)
    return _publish(lines, f"{get_work_dir(spark, work_dir)}/lines")


def event_sink(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Republish valid quotes as canonical JSON, dropping unknown fields."""
    quotes = operators.decode(
        inputs.log(spark, data_dir, inputs.QUOTES), QUOTE_SCHEMA
    ).filter(IS_VALID)
    return _publish(operators.encode(quotes), f"{get_work_dir(spark, work_dir)}/quotes")


def encode_json(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Republish archived requests of any schema version as canonical v6 (scheduled) JSON."""
    archive = operators.decode(
        inputs.log(spark, data_dir, inputs.REQUEST_ARCHIVE), REQUEST_V6_SCHEMA
    )
    requests = operators.encode(archive.filter(f"NOT {IS_MALFORMED}"))
    return _publish(requests, f"{get_work_dir(spark, work_dir)}/requests")


def typed_request_archive(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Archive the lead store changelog with due times typed as timestamps, then re-encode it."""
    writes = operators.decode(
        inputs.log(spark, data_dir, inputs.REQUEST_STORE), TYPED_REQUEST_SCHEMA
    )
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/typed_requests")
    archive = table.replace(drop_decoded_payloads(writes).drop("ts_ms", "sent_at"))
    records = operators.encode(
        archive.withColumn("scheduled_utc", format_utc_timestamp("value.scheduledAt"))
    )
    status_expr = f"if({IS_MALFORMED}, 'malformed', status) AS status"
    return records.selectExpr(
        "seq", "record_key", status_expr, "scheduled_utc", "payload"
    )


def convert_schema(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Convert archived requests of any schema version to a nested v5 (deduplicated) table."""
    archive = operators.decode(
        inputs.log(spark, data_dir, inputs.REQUEST_ARCHIVE), REQUEST_V6_SCHEMA
    )
    converted = operators.convert(
        archive.select("seq", "value"), target=REQUEST_V5_SCHEMA
    )
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/requests")
    return table.replace(operators.unwrap(converted)).selectExpr(
        "seq",
        "userId AS user_id",
        "quotesNumber AS quotes_number",
        "reference",
        "contactDetails.name",
        "contactDetails.telephoneNumber AS telephone_number",
        "contactDetails IS NOT NULL AS has_contact_details",
        "deduplicatedNumber AS deduplicated_number",
    )


def drop_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every contact version into columns, dropping records whose decoded value is null."""
    records = operators.decode(
        inputs.log(spark, data_dir, inputs.CONTACTS), CONTACT_SCHEMA
    )
    return records.transform(operators.unwrap).selectExpr(
        "seq",
        "record_key",
        "id AS contact_id",
        "name",
        "telephoneNumber AS telephone_number",
    )


def unwrap_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract contact details from lead store writes, skipping writes that have none."""
    writes = operators.decode(
        inputs.log(spark, data_dir, inputs.REQUEST_STORE), REQUEST_V6_SCHEMA
    )
    details = writes.transform(operators.unwrap).transform(
        operators.unwrap, "contactDetails"
    )
    return details.selectExpr(
        "seq", "record_key", "name", "telephoneNumber AS telephone_number"
    )


def rekey_requests(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Re-key archived requests by user id and write them sorted by user and arrival order."""
    archive = request_records(inputs.log(spark, data_dir, inputs.REQUEST_ARCHIVE))
    rekeyed = operators.rekey(archive.filter("user_id IS NOT NULL"), "user_id")
    rekeyed = checkpoint(
        rekeyed.select(*ARRIVAL_ORDER, "old_key", "record_key", "payload")
    )
    numbered = with_running(
        rekeyed, ["record_key"], ARRIVAL_ORDER, {"place": row_count()}
    )
    # Range partitioning keeps a user's records adjacent while letting a hot key span several files.
    ordered = (
        numbered.selectExpr(
            *ARRIVAL_ORDER, "old_key", "record_key", "place - 1 AS user_pos", "payload"
        )
        .repartitionByRange("record_key", "user_pos")
        .sortWithinPartitions("record_key", "user_pos")
    )
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/requests_by_user")
    return table.replace(ordered).drop("ts_ms")


def _read_decoded_logs(
    spark: SparkSession, data_dir: str, *log_names: str
) -> DataFrame:
    return union_logs(
        **{
            name: DECODERS[name](inputs.log(spark, data_dir, name))
            for name in log_names
        }
    )


def _publish(records: DataFrame, path: str) -> DataFrame:
    """Append records that are not already in the topic and return its full contents."""
    spark = records.sparkSession
    topic = FolderTopic(path)
    committed_batch_ids = Commits(spark, path).numbers()
    if committed_batch_ids:
        records = records.join(topic.read(spark), "seq", "left_anti")
    batch_id = max(committed_batch_ids, default=-1) + 1
    topic.publish(records.select("seq", "ts", "record_key", "payload"), batch_id)
    return topic.read(spark).select("seq", "record_key", "payload")
