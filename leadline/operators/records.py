"""Decoding, encoding, converting and re-keying log records."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from leadline.functions.columns import ColumnOrName, column
from leadline.functions.conversion import conform_to_schema
from leadline.functions.payloads import Node, parse_payload, to_payload, extract_fields

# Predicates on the status of a decoded record. A null payload is neither valid nor malformed.
IS_VALID = "status = 'valid'"
IS_MALFORMED = "status IN ('not_object', 'bad_number', 'bad_type')"


def decode(
    log: DataFrame, schema: StructType, payload_col: str = "payload"
) -> DataFrame:
    """Decode each payload into a ``status`` and a typed ``value``, which is null unless valid.

    The payload may be text, UTF-8 bytes or a variant, and timestamps are epoch milliseconds. The
    status is ``valid``, ``null_payload``, ``not_object``, ``bad_number`` or ``bad_type``. The last
    two mean that a field at any nesting level does not match its schema type.
    """
    # Filters cannot be pushed through a generator, so each payload is parsed only once.
    parsed = parse_payload(payload_col, log.schema[payload_col].dataType)
    rows = log.withColumn("_tree", explode(array(parsed)))
    rows = rows.withColumn(
        "_found", explode(array(extract_fields(col("_tree"), schema)))
    )
    root = Node(schema, col("_found"), col("_tree"))
    status = (
        when(isnull(payload_col), "null_payload")
        .when(root.found.isNull(), "not_object")
        .otherwise(coalesce(root.fault(), lit("valid")))
    )
    value = when(expr(IS_VALID), root.read())
    return (
        rows.withColumn("status", status)
        .withColumn("value", value)
        .drop("_tree", "_found")
    )


def encode(records: DataFrame, value: str = "value") -> DataFrame:
    """Replace each record's typed ``value`` with its JSON ``payload``."""
    payload = to_payload(value, records.schema[value].dataType)
    return records.withColumn("payload", payload).drop(value)


def convert(records: DataFrame, target: StructType, value: str = "value") -> DataFrame:
    """Convert each ``value`` to the ``target`` schema, matching fields by name recursively."""
    return records.withColumn(
        value, conform_to_schema(col(value), records.schema[value].dataType, target)
    )


def drop_null_values(records: DataFrame, value: str = "value") -> DataFrame:
    """Keep records with a non-null value, even if their key is null."""
    return records.filter(isnotnull(value))


def unwrap(records: DataFrame, value: str = "value") -> DataFrame:
    """Drop records with a null value and flatten the value struct into columns."""
    return drop_null_values(records, value).select("*", f"{value}.*").drop(value)


def rekey(records: DataFrame, key: ColumnOrName) -> DataFrame:
    """Set a new ``record_key`` on each record, keeping the previous one as ``old_key``."""
    return records.withColumns(
        {"old_key": col("record_key"), "record_key": column(key)}
    )


def union(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and skipping ``None``."""
    inputs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), inputs
    )
