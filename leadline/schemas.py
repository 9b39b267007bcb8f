"""Schemas for keyed logs and their JSON payloads."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOG_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, sent_at TIMESTAMP, partition_no INT,"
    " record_key STRING, payload STRING"
)
COUNTER_LOG_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, partition_no INT, record_key STRING, stored_count INT"
)

# Schemas for a single contact version and for a quote joined to a contact version.
CONTACT_WRITE_SCHEMA = (
    "record_key STRING, ts_ms BIGINT, seq BIGINT, deleted BOOLEAN,"
    " contact_id STRING, name STRING, telephone_number STRING"
)
JOINED_REQUEST_SCHEMA = (
    "user_id STRING, ts_ms BIGINT, seq BIGINT, record_key STRING,"
    " quotes_number INT, reference STRING, name STRING, telephone_number STRING"
)

# Both sort columns are needed: timestamps can tie and sequence numbers can be assigned late.
ARRIVAL_ORDER = ("ts_ms", "seq")

# Field metadata key for the default value of a missing or null field.
DEFAULT_VALUE_KEY = "if_missing"

QUOTE_SCHEMA = StructType(
    [
        StructField("eventId", StringType()),
        StructField("reference", StringType()),
        StructField("userId", StringType()),
        StructField("quotesNumber", IntegerType(), metadata={DEFAULT_VALUE_KEY: 0}),
    ]
)

CONTACT_DETAILS_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("telephoneNumber", StringType())]
)

CONTACT_SCHEMA = StructType([StructField("id", StringType()), *CONTACT_DETAILS_SCHEMA])

# The three wire formats of a contact request: enriched, deduplicated and scheduled.
REQUEST_V4_SCHEMA = StructType(
    [
        StructField("userId", StringType()),
        StructField("quotesNumber", IntegerType(), metadata={DEFAULT_VALUE_KEY: 0}),
        StructField("reference", StringType()),
        StructField("contactDetails", CONTACT_DETAILS_SCHEMA),
    ]
)
REQUEST_V5_SCHEMA = StructType(
    [
        *REQUEST_V4_SCHEMA,
        StructField("deduplicatedNumber", LongType(), metadata={DEFAULT_VALUE_KEY: 0}),
    ]
)
REQUEST_V6_SCHEMA = StructType(
    [
        *REQUEST_V5_SCHEMA,
        StructField("scheduledAt", LongType()),
        StructField("forwarded", BooleanType(), metadata={DEFAULT_VALUE_KEY: False}),
    ]
)

# Table schema for scheduled requests, with scheduledAt typed as a timestamp.
TYPED_REQUEST_SCHEMA = StructType(
    [
        *REQUEST_V5_SCHEMA,
        StructField("scheduledAt", TimestampType()),
        REQUEST_V6_SCHEMA["forwarded"],
    ]
)
