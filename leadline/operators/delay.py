"""Delayed release: hold each key's first row, then emit it once with its duplicate count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from leadline.functions.columns import ColumnOrName, column
from leadline.functions.requests import HOLD_MS, is_due
from leadline.operators.lookup import count_events_after_deadline


def schedule(rows: DataFrame, due_ms: ColumnOrName) -> DataFrame:
    """Schedule rows for release at ``due_ms``. Rows with a null due time are never released."""
    schedule_cols = {
        "scheduled_at_ms": column(due_ms).cast("long"),
        "forwarded": lit(False),
    }
    return rows.withColumns(schedule_cols)


def stamp_due_time(
    rows: DataFrame,
    hold_ms: ColumnOrName | int = HOLD_MS,
    clock: ColumnOrName = "ts_ms",
) -> DataFrame:
    """Schedule rows for release ``hold_ms`` after ``clock``, with ``forwarded`` set to false."""
    delay_ms = hold_ms if isinstance(hold_ms, int) else column(hold_ms)
    return schedule(rows, column(clock) + delay_ms)


def mark_released(ledger: DataFrame, now_ms: int | None) -> DataFrame:
    """Mark due rows as ``forwarded``, and flag those released by this call as ``released_now``."""
    marked = ledger.withColumn("released_now", is_due(now_ms))
    return marked.withColumn("forwarded", expr("forwarded OR released_now"))


def repeats_by(
    ledger: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    deadline: str = "scheduled_at_ms",
) -> DataFrame:
    """Wind each ``deduplicated_number`` back to what it was at the row's deadline.

    The ledger has counted all of ``rows``, but a row released among them goes out with only the
    repeats up to then. This makes a release independent of where batches are cut.
    """
    with_counts = count_events_after_deadline(
        ledger, rows, keys, deadline, into="_later"
    )
    count_at_deadline = expr("deduplicated_number - _later")
    return with_counts.withColumn("deduplicated_number", count_at_deadline).drop(
        "_later"
    )
