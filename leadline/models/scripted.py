"""Bot detection: score users by how automated their quote requests appear."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from leadline.functions.times import MINUTE_MS, utc_hour
from leadline.operators.dedup import first_by_key
from leadline.operators.leads import USER
from leadline.operators.running import RunningAggregate, previous_row, with_running
from leadline.schemas import ARRIVAL_ORDER
from leadline.session import checkpoint

# Maximum gap between consecutive quotes in the same burst.
BURST_GAP_MS = 2 * MINUTE_MS

# A gap counts as regular if it differs from the previous gap by less than this fraction.
STEADY_GAP_TOLERANCE = 0.05

# (low, high) bounds per signal: values up to low are normal, and high or above is conclusive.
SIGNAL_RANGES = {
    "mean_volley": (4, 12),
    "steady_share": (0.2, 0.7),
    "active_hours": (18, 24),
}

# Scores are scaled down for users with fewer quotes than this, as there is less evidence.
FULL_CONFIDENCE_QUOTES = 20
SCRIPTED_THRESHOLD = 0.5


def score_users(quotes: DataFrame) -> DataFrame:
    """Return one row per user with a ``score`` from 0 (human) to 1 (bot) and the underlying signals.

    The signals are large bursts, regular request intervals and activity in all hours of the day.
    Any one is enough to flag a user. Redelivered events are not user activity and are deduplicated.
    """
    deliveries = quotes.selectExpr(
        *USER, *ARRIVAL_ORDER, "event_id", "if(event_id IS NULL, seq, NULL) AS lone_seq"
    )
    events = first_by_key(deliveries, [*USER, "event_id", "lone_seq"]).select(
        *USER, *ARRIVAL_ORDER
    )
    signals = (
        _with_gaps(checkpoint(events))
        .groupBy(*USER)
        .agg(
            count("*").alias("quotes"),
            expr(f"count(*) / (1 + count_if(gap_ms > {BURST_GAP_MS})) AS mean_volley"),
            expr(
                f"count_if(abs(gap_ms - last_gap_ms) < {STEADY_GAP_TOLERANCE} * last_gap_ms) / count(*)"
            ).alias("steady_share"),
            expr("bit_count(bit_or(shiftleft(1, hour))) AS active_hours"),
        )
    )
    human_score = reduce(
        mul,
        (1 - _scale_and_clip(name, *bounds) for name, bounds in SIGNAL_RANGES.items()),
    )
    scored = signals.withColumn(
        "score",
        (1 - human_score) * _scale_and_clip("quotes", 0, FULL_CONFIDENCE_QUOTES),
    )
    return scored.withColumn("scripted", col("score") >= SCRIPTED_THRESHOLD)


def _with_gaps(events: DataFrame) -> DataFrame:
    """Add the UTC ``hour``, the ``gap_ms`` since the user's previous event, and the preceding gap."""
    prev_ts = RunningAggregate(F.max, col("ts_ms"), inclusive=False)
    gaps = with_running(events, USER, ARRIVAL_ORDER, {"last_ms": prev_ts})
    gaps = checkpoint(
        gaps.selectExpr(*USER, *ARRIVAL_ORDER, "ts_ms - last_ms AS gap_ms")
    )
    lagged = with_running(
        gaps, USER, ARRIVAL_ORDER, {"last": previous_row(ARRIVAL_ORDER, "gap_ms")}
    )
    return lagged.withColumns(
        {"last_gap_ms": col("last.gap_ms"), "hour": utc_hour("ts_ms")}
    )


def _scale_and_clip(col_name: str, low: float, high: float) -> Column:
    """Linearly scale a column from [``low``, ``high``] to [0, 1], clipping out-of-range values."""
    return expr(f"least(greatest((double({col_name}) - {low}) / {high - low}, 0), 1)")
