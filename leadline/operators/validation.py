"""Malformed record handling: fail fast or quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, when

from leadline.operators.lookup import lookup_join
from leadline.operators.records import IS_MALFORMED, union
from leadline.schemas import ARRIVAL_ORDER

PARTITION_KEY = ["log_name", "partition_no"]


class MalformedRecordError(ValueError):
    """Raised when a strict job encounters a payload that cannot be decoded."""


def union_logs(**logs: DataFrame) -> DataFrame:
    """Union several logs, tagging each record with its ``log_name``."""
    return union(*(df.withColumn("log_name", lit(name)) for name, df in logs.items()))


def drop_decoded_payloads(records_df: DataFrame) -> DataFrame:
    """Keep the raw payload only where decoding failed, to reduce storage."""
    return records_df.withColumn("payload", expr(f"if({IS_MALFORMED}, payload, NULL)"))


def get_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the malformed records of unioned logs, with raw payload and failure ``reason``."""
    return records_df.filter(IS_MALFORMED).selectExpr(
        *PARTITION_KEY, *ARRIVAL_ORDER, "record_key", "payload", "status AS reason"
    )


def fail_on_malformed(records_df: DataFrame) -> None:
    """Raise on the first malformed record in unioned logs, omitting its payload from the error."""
    first_malformed = (
        get_malformed_records(records_df)
        .drop("payload")
        .orderBy(*ARRIVAL_ORDER)
        .first()
    )
    if first_malformed is not None:
        raise MalformedRecordError(
            f"record {first_malformed.seq} in partition {first_malformed.partition_no} of {first_malformed.log_name}"
            f" is malformed: {first_malformed.reason}"
        )


def find_partition_stops(records_df: DataFrame) -> DataFrame:
    """Return each log partition's row count (``records``) and first malformed position (``stop``)."""
    return records_df.groupBy(*PARTITION_KEY).agg(
        count("*").alias("records"),
        F.min(when(expr(IS_MALFORMED), struct(*ARRIVAL_ORDER))).alias("stop"),
    )


def filter_before_stops(records_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Keep the records a fail-fast reader would process before each partition's stop position."""
    joined_df = lookup_join(
        records_df, stops_df.select(*PARTITION_KEY, "stop"), PARTITION_KEY
    )
    return joined_df.filter("stop IS NULL OR (ts_ms, seq) < stop").drop("stop")
