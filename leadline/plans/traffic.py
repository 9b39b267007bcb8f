"""Queries that profile input log traffic for job sizing and tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from leadline.functions.times import utc_day
from leadline.operators import sketches
from leadline.operators.leads import USER, filter_user_quotes
from leadline.operators.requests import request_records
from leadline.operators.running import RunningAggregate, with_running
from leadline.operators.validation import union_logs
from leadline.operators.words import explode_long_words
from leadline.plans import inputs
from leadline.schemas import ARRIVAL_ORDER
from leadline.session import checkpoint, get_work_dir
from leadline.sources.logs import read_log
from leadline.sources.tables import VersionedTable
from leadline.streaming.floods import FloodAlerts


def top_repeat_users(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Return the top users by quote count, which are the hot keys in the lookup and state store."""
    user_stats = checkpoint(
        filter_user_quotes(inputs.read_valid_quotes(spark, data_dir))
        .groupBy(*USER)
        .agg(
            count("*").alias("quotes"),
            count_distinct("event_id").alias("events"),
            F.sum("quotes_number").alias("offers"),
        )
    )
    rank_order = (desc("quotes"), "user_id")
    # Apply the limit first so the unpartitioned window only ranks the top rows.
    return (
        user_stats.orderBy(*rank_order)
        .limit(top)
        .select(
            "user_id",
            row_number().over(Window.orderBy(*rank_order)).alias("user_rank"),
            "quotes",
            "events",
            "offers",
            (col("quotes") / user_stats.agg(F.sum("quotes")).scalar()).alias("share"),
        )
    )


def quote_flood_alerts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Alert on each user with ten or more quotes in a five-minute sliding window.

    Open windows are included with their partial counts, which keep updating if the log grows.
    """
    base_dir = get_work_dir(spark, work_dir)
    job = FloodAlerts(
        spark=spark,
        checkpoint=f"{base_dir}/checkpoint",
        quotes=inputs.topic(data_dir, inputs.QUOTES),
        output=f"{base_dir}/alerts",
    )
    job.drain()
    return job.read(with_open=True)


def approx_store_growth(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Estimate the daily key cardinality of the word and user stores from persisted sketches."""
    day = utc_day("ts_ms").alias("day")
    words = explode_long_words(inputs.log(spark, data_dir, inputs.LINES), day)
    users = inputs.read_valid_quotes(spark, data_dir).select(day, "user_id")
    keys = union_logs(words=words.toDF("day", "key"), users=users.toDF("day", "key"))
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/daily_sketches")
    sketch_df = table.replace(
        sketches.build_distinct_sketches(keys, ["log_name", "day"], "key")
    )
    return sketches.estimate_distinct_growth(sketch_df, "log_name", "day").selectExpr(
        "log_name AS store_name",
        "day",
        "inputs",
        "period_keys AS day_keys",
        "total_keys",
    )


def repeat_gap_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the gap between a user's consecutive quotes, to tune hold time."""
    quotes = filter_user_quotes(inputs.read_valid_quotes(spark, data_dir)).select(
        *USER, *ARRIVAL_ORDER
    )
    prev_ts = RunningAggregate(F.max, col("ts_ms"), inclusive=False)
    lagged_df = with_running(
        inputs.materialize_decoded(quotes),
        USER,
        ARRIVAL_ORDER,
        {"previous_ms": prev_ts},
    )
    gaps = lagged_df.selectExpr("ts_ms - previous_ms AS gap_ms")
    return sketches.estimate_percentiles(gaps, [], "gap_ms", percents, count_as="gaps")


def arrival_lag_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate daily percentiles of arrival lag, to tune a stream's allowed lateness."""
    log_names = (inputs.QUOTES, inputs.CONTACTS, inputs.LINES)
    logs = union_logs(**{name: inputs.log(spark, data_dir, name) for name in log_names})
    lags = logs.select(
        "log_name",
        utc_day("ts_ms").alias("day"),
        expr("ts_ms - unix_millis(sent_at) AS lag_ms"),
    )
    return sketches.estimate_percentiles(
        lags, ["log_name", "day"], "lag_ms", percents, count_as="records"
    )


def seen_user_filter(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Check users with quotes against a persisted Bloom filter of previously published users."""
    # Duplicate records set the same bits, so skip deduplication to avoid a shuffle.
    published = request_records(
        read_log(spark, inputs.path(data_dir, inputs.REQUEST_ARCHIVE))
    )
    table = VersionedTable(spark, f"{get_work_dir(spark, work_dir)}/seen_users")
    bloom_filter = table.replace(sketches.build_bloom_filter(published, "user_id"))
    quotes = filter_user_quotes(inputs.read_valid_quotes(spark, data_dir))
    users = quotes.groupBy(*USER).agg(count("*").alias("quotes"))
    return sketches.might_contain(users, "user_id", bloom_filter, into="maybe_seen")
