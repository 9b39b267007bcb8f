"""Forecast hourly volume from weekly and daily seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, median, try_divide

from leadline.functions.times import DAY_MS, HOUR_MS, WEEK_MS, utc_day, utc_hour

# Counts more than this many standard deviations from the baseline are treated as outliers.
OUTLIER_DEVIATIONS = 3


def forecast_hourly(
    counts: DataFrame, value_col: str, from_ms: int, horizon_ms: int = WEEK_MS
) -> DataFrame:
    """Return the actual ``value_col`` and a ``forecast`` for each hour starting at ``from_ms``.

    ``counts`` has one row per ``hour_ms``; missing hours are filled with 0. The forecast is the
    weekday level times the hour-of-day share, fitted on hours before ``from_ms``. A median baseline
    identifies spikes and outages, which are clipped so they do not carry into the forecast.

    There is only one row per calendar hour, so all window partitions are small.
    """
    first_ms = min(counts.agg(F.min("hour_ms")).first()[0] or from_ms, from_ms)
    first_midnight_ms = first_ms - first_ms % DAY_MS
    calendar = counts.sparkSession.range(
        first_midnight_ms, from_ms + horizon_ms, HOUR_MS, 1
    )
    hours = (
        calendar.toDF("hour_ms")
        .join(counts, "hour_ms", "left")
        .fillna(0, value_col)
        .withColumns({"day": utc_day("hour_ms"), "hour": utc_hour("hour_ms")})
        .selectExpr(
            "*",
            "weekday(day) AS weekday",
            f"if(hour_ms < {from_ms}, {value_col}, NULL) AS seen",
        )
    )
    day_window, weekday_window, hour_window = map(
        Window.partitionBy, ("day", "weekday", "hour")
    )

    hours = hours.withColumn("day_total", F.sum("seen").over(day_window))
    median_share = median(try_divide("seen", "day_total")).over(hour_window)
    hours = hours.withColumn(
        "usual", median("day_total").over(weekday_window) * median_share
    )
    margin = f"{OUTLIER_DEVIATIONS} * sqrt(usual + 1)"
    clipped = f"least(greatest(seen, usual - {margin}), usual + {margin})"
    hours = hours.selectExpr("*", f"if(seen IS NULL, NULL, {clipped}) AS clipped")

    hours = hours.withColumn("hour_mean", avg("clipped").over(hour_window))
    weekday_factor = try_divide(
        avg("clipped").over(weekday_window), avg("hour_mean").over(weekday_window)
    )
    forecast = coalesce("hour_mean", lit(0.0)) * coalesce(weekday_factor, lit(1.0))
    predictions = hours.select("hour_ms", value_col, forecast.alias("forecast"))
    return predictions.filter(col("hour_ms") >= from_ms)
