"""Readers for the logs in a data directory, and derived views shared by several queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from leadline.operators.contacts import (
    CONTACT_FIELDS,
    CONTACT_KEY,
    contact_records,
    contact_writes,
)
from leadline.operators.leads import (
    USER,
    flatten_matched_quotes,
    join_contacts_asof,
    quote_records,
    filter_user_quotes,
)
from leadline.operators.records import IS_VALID
from leadline.operators.requests import merge_entries, compact_changelog
from leadline.operators.skew import is_small
from leadline.schemas import ARRIVAL_ORDER, COUNTER_LOG_SCHEMA
from leadline.session import materialize_as_table
from leadline.sources.logs import last_arrival_ms, read_log
from leadline.sources.topics import FolderTopic

LINES = "text_lines"
QUOTES = "quotes_created"
CONTACTS = "contact_details"
REQUEST_ARCHIVE = "contact_requests"
REQUEST_STORE = "request_store_log"
WORD_STORE = "word_store_log"


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def topic(data_dir: str, name: str) -> FolderTopic:
    return FolderTopic(path(data_dir, name))


def log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a log without duplicates. Only the request archive needs deduplication."""
    if name == WORD_STORE:
        return read_log(spark, path(data_dir, name), COUNTER_LOG_SCHEMA)
    records_df = read_log(spark, path(data_dir, name))
    return records_df.distinct() if name == REQUEST_ARCHIVE else records_df


def materialize_decoded(df: DataFrame) -> DataFrame:
    """Materialize a few decoded columns of a large log, as skew handling scans them three times."""
    return df if is_small(df) else materialize_as_table(df)


def read_valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_records(log(spark, data_dir, QUOTES)).filter(IS_VALID)


def read_contact_writes(
    spark: SparkSession, data_dir: str, fields: Collection[str] = CONTACT_FIELDS
) -> DataFrame:
    """Read contact upserts and deletes. Keep ``fields`` minimal, as a lookup shuffles them all."""
    writes_df = contact_writes(contact_records(log(spark, data_dir, CONTACTS)))
    return writes_df.select(*CONTACT_KEY, *ARRIVAL_ORDER, "deleted", *fields)


def read_quotes_with_contacts(
    spark: SparkSession, data_dir: str, fields: Collection[str] = ()
) -> DataFrame:
    """Read quotes that had an active contact on arrival, with ``fields`` from either side."""
    contact_fields = [name for name in fields if name in CONTACT_FIELDS]
    quote_fields = [name for name in fields if name not in CONTACT_FIELDS]
    quotes_df = filter_user_quotes(quote_records(log(spark, data_dir, QUOTES)))
    quotes_df = materialize_decoded(
        quotes_df.select(*USER, *ARRIVAL_ORDER, *quote_fields)
    )
    writes_df = materialize_decoded(
        read_contact_writes(spark, data_dir, contact_fields)
    )
    return flatten_matched_quotes(join_contacts_asof(quotes_df, writes_df))


def last_quote_arrival_ms(spark: SparkSession, data_dir: str) -> int | None:
    return last_arrival_ms(log(spark, data_dir, QUOTES))


def read_request_store_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_changelog(log(spark, data_dir, REQUEST_STORE))


def read_restored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previous deployment's lead store, merged to one request per user."""
    return merge_entries(read_request_store_entries(spark, data_dir))
