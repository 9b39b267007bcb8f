"""Time helpers that use epoch milliseconds so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_millis,
    to_csv,
    when,
)

from leadline.functions.columns import ColumnOrName, column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FIRST_MONDAY_MS = 4 * DAY_MS


def epoch_ms(instant: str) -> int:
    """Parse an ISO 8601 timestamp into epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(instant)
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - EPOCH) // timedelta(
        milliseconds=1
    )


def floor_ms(ms: ColumnOrName, step_ms: Column | int) -> Column:
    """Round ``ms`` down to a multiple of ``step_ms``."""
    return column(ms) - pmod(ms, lit(step_ms))


def week_start_ms(ms: ColumnOrName) -> Column:
    """Truncate ``ms`` to the start of its week, Monday 00:00 UTC."""
    return floor_ms(column(ms) - FIRST_MONDAY_MS, WEEK_MS) + FIRST_MONDAY_MS


def utc_day(ms: ColumnOrName) -> Column:
    """Return the UTC date of ``ms``."""
    return date_from_unix_date(floor(column(ms) / DAY_MS).cast("int"))


def utc_hour(ms: ColumnOrName) -> Column:
    """Return the UTC hour of ``ms``, from 0 to 23."""
    return (pmod(ms, lit(DAY_MS)) / HOUR_MS).cast("int")


def format_utc_timestamp(instant: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, such as ``2024-01-01T00:00:10.000Z``."""
    csv_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
    return when(isnotnull(instant), to_csv(struct(instant), csv_options))


def arrived_before(cutoff_ms: int) -> Column:
    """Check whether a log record arrived before ``cutoff_ms``. Supports predicate pushdown."""
    return col("ts") < timestamp_millis(lit(cutoff_ms))


def arrived_in_week(monday_ms: int) -> Column:
    """Check whether a log record arrived in the seven days starting at ``monday_ms``."""
    return ~arrived_before(monday_ms) & arrived_before(monday_ms + WEEK_MS)
