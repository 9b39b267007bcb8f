"""Concurrency counts for overlapping time intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, lit, sequence

from leadline.functions.times import HOUR_MS, MINUTE_MS, floor_ms


def count_hourly_overlap(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Return the ``started`` count and ``peak`` concurrency for each hour with an active interval.

    Both interval bounds are inclusive. Intervals are split at minute boundaries and aggregated per
    millisecond before the running sum, so no window partition exceeds 60,000 rows.
    """
    minutes = sequence(
        floor_ms(start, MINUTE_MS), floor_ms(end, MINUTE_MS), lit(MINUTE_MS)
    )
    segments = intervals.select(start, end, explode(minutes).alias("minute_ms"))
    deltas = segments.selectExpr(
        "minute_ms",
        f"""stack(2,
            greatest(`{start}`, minute_ms), 1, `{start}` >= minute_ms,
            `{end}` + 1, -1, false) AS (at_ms, change, starts)""",
    )
    deltas_per_ms = (
        deltas.filter(f"at_ms < minute_ms + {MINUTE_MS}")
        .groupBy("minute_ms", "at_ms")
        .agg(F.sum("change").alias("change"), count_if("starts").alias("started"))
    )
    active_count = F.sum("change").over(
        Window.partitionBy("minute_ms").orderBy("at_ms")
    )
    return (
        deltas_per_ms.withColumn("now_open", active_count)
        .groupBy(floor_ms("minute_ms", HOUR_MS).alias("hour_ms"))
        .agg(F.sum("started").alias("started"), F.max("now_open").alias("peak"))
    )
