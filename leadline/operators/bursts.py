"""Sessionisation: group each key's rows into bursts separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from leadline.functions.times import floor_ms
from leadline.operators.dedup import first_by_key
from leadline.operators.records import union


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    gap_ms: int,
    open_bursts: DataFrame | None = None,
) -> DataFrame:
    """Group each key's rows into bursts in which consecutive rows are at most ``gap_ms`` apart.

    Returns the first row of each burst, with ``last_ms`` and ``burst_size``. Pass ``open_bursts``
    from a previous call to extend them. Rows in the same ``gap_ms`` time bucket always share a
    burst and are pre-aggregated before the shuffle, so the window processes one row per bucket
    even for hot keys.
    """
    aggregates = {"last_ms": F.max("last_ms"), "burst_size": F.sum("burst_size")}
    partial_bursts = union(
        rows.selectExpr("*", "ts_ms AS last_ms", "1L AS burst_size"), open_bursts
    )
    partial_bursts = partial_bursts.withColumn("_span", floor_ms("ts_ms", gap_ms + 1))
    buckets = first_by_key(partial_bursts, [*keys, "_span"], **aggregates)

    window = Window.partitionBy(*keys).orderBy("_span")
    previous_end_ms = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = buckets.withColumn(
        "_after_silence", col("ts_ms") - previous_end_ms > gap_ms
    )
    buckets = buckets.withColumn("_burst", count_if("_after_silence").over(window))
    bursts = first_by_key(
        buckets.drop("_span", "_after_silence"), [*keys, "_burst"], **aggregates
    )
    return bursts.drop("_burst")
