"""Row-level business rules for contact requests."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    when,
)

from leadline.functions.columns import ColumnOrName, column
from leadline.functions.times import DAY_MS, HOUR_MS, SECOND_MS, floor_ms

# How long a user's first request is held, and how often a streaming job polls for due requests.
HOLD_MS = 50 * SECOND_MS
CHECK_INTERVAL_MS = 1 * SECOND_MS

MIN_PHONE_DIGITS = 7

# Start and end hours of the daily calling window, in UTC.
CALLING_HOURS = (8, 20)


def is_fresh() -> Column:
    """Check whether a stored request has had no duplicates."""
    return col("deduplicated_number") == 0


def is_held() -> Column:
    """Check whether a stored request is scheduled and not yet forwarded."""
    return expr("NOT forwarded AND scheduled_at_ms IS NOT NULL")


def is_due(now_ms: Column | int | None) -> Column:
    """Check whether a held request was due strictly before ``now_ms``. Never returns null."""
    return is_held() & coalesce(col("scheduled_at_ms") < now_ms, lit(False))


def next_check_ms(due_ms: ColumnOrName, interval_ms: Column | int) -> Column:
    """Return the next poll time: the first multiple of ``interval_ms`` strictly after ``due_ms``."""
    return floor_ms(due_ms, interval_ms) + interval_ms


def defer_to_calling_hours(
    due_ms: ColumnOrName, hours: Sequence[int] = CALLING_HOURS
) -> Column:
    """Return the earliest time at or after ``due_ms`` within the daily UTC window ``hours``."""
    start_offset_ms, end_offset_ms = (hour * HOUR_MS for hour in hours)
    if not 0 <= start_offset_ms < end_offset_ms <= DAY_MS:
        raise ValueError(f"calling hours must rise within one day, got {hours}")
    window_start_ms = (
        floor_ms(column(due_ms) - end_offset_ms, DAY_MS) + DAY_MS + start_offset_ms
    )
    return greatest(due_ms, window_start_ms)


def calling_hours_rule(
    hold_ms: int = HOLD_MS, hours: Sequence[int] = CALLING_HOURS
) -> Column:
    """Return a due time after the hold and within calling hours, or null without a phone number."""
    due_ms = defer_to_calling_hours(col("now_ms") + hold_ms, hours)
    return when(isnotnull("telephone_number"), due_ms)


def normalize_phone_number(telephone_number: ColumnOrName) -> Column:
    """Strip non-digits, returning null for placeholders (too short or a single repeated digit)."""
    digits = regexp_replace(column(telephone_number), "[^0-9]", "")
    has_different_digits = replace(digits, substring(digits, 1, 1)) != ""
    return when((length(digits) >= MIN_PHONE_DIGITS) & has_different_digits, digits)
