"""Skew-aware joins of events to static or versioned tables, splitting hot keys across tasks."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from leadline.operators.records import union
from leadline.operators.running import RunningAggregate, with_running
from leadline.operators.skew import SLICE_COLUMN, KeySlices, is_small
from leadline.schemas import ARRIVAL_ORDER

# At eight bytes per key hash, this limits the broadcast to 8 MB.
MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    events: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    spread_by: str = "seq",
) -> DataFrame:
    """Join events to a lookup table with one row per key. Null join keys never match.

    The events of a hot key are salted by the column ``spread_by``, and only that key's table
    row is replicated. Spark decides whether the table is small enough to broadcast.
    """
    salted = events.withColumn("_salt", xxhash64(spread_by))
    slices = KeySlices.of(salted, keys, ["_salt"])
    if not slices.cuts:
        return events.join(table, list(keys), how)
    slice_ids = explode(sequence(slices.first_slice(), slices.last_slice()))
    return (
        salted.withColumn(SLICE_COLUMN, slices.slice_of_row())
        .join(table.withColumn(SLICE_COLUMN, slice_ids), [*keys, SLICE_COLUMN], how)
        .drop(SLICE_COLUMN, "_salt")
    )


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    into: str,
    order: Sequence[str] = ARRIVAL_ORDER,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """As-of join events to ``versions``, adding the match as the struct ``into`` (null if none).

    The ``order`` columns must be integers: the timestamp, followed by tie-breakers for versions.
    A backward join matches the last version at or before the event time, and a forward join the
    first one strictly after it. Null keys and timestamps never match. Both sides are unioned and
    sorted once, which avoids generating event-version pairs.
    """
    sign, agg_func = (1, F.max) if direction == "backward" else (-1, F.min)
    sort_cols = [f"_order{i}" for i in range(len(order) + 1)]

    def build_sort_exprs(side: int) -> list[str]:
        parts = [f"`{order[0]}`", side, *(f"`{name}`" for name in order[1:])]
        return [f"{sign} * {part} AS {name}" for part, name in zip(parts, sort_cols)]

    value_cols = [name for name in versions.columns if name not in (*keys, *order)]
    version_structs = (
        versions.dropna(subset=[*keys, order[0]])
        .selectExpr("*", *build_sort_exprs(side=0))
        .select(*keys, *sort_cols, struct(*order, *value_cols).alias(into))
    )
    merged = union(events.selectExpr("*", *build_sort_exprs(side=1)), version_structs)
    matched = with_running(
        merged, keys, sort_cols, {into: RunningAggregate(agg_func, col(into))}
    )
    return matched.filter(f"{sort_cols[1]} != 0").drop(*sort_cols)


def count_events_after_deadline(
    deadlines: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    deadline: str,
    into: str,
) -> DataFrame:
    """Add to each row the count of its key's events that arrive strictly after its deadline.

    Deadlines must be non-null. A key may have several, and its events are not replicated for each.
    """
    order = ["_time", "_side", "_tie"]
    event_rows = events.selectExpr(
        *keys, "-ts_ms AS _time", "1L AS _side", "seq AS _tie"
    )
    deadline_rows = deadlines.selectExpr(
        "*", f"-`{deadline}` AS _time", "0L AS _side", "0L AS _tie"
    )
    with_counts = with_running(
        union(deadline_rows, event_rows),
        keys,
        order,
        {into: RunningAggregate(F.sum, expr("nullif(_side, 0)"))},
        KeySlices.of(event_rows, keys, order),
    )
    return (
        with_counts.filter("_side = 0")
        .drop(*order)
        .withColumn(into, coalesce(into, lit(0)))
    )


def prefilter_by_keys(
    table: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    if_many: Literal["join", "keep_all"],
) -> DataFrame:
    """Prefilter a large table to the keys in ``keys_df``, which should be cached.

    The result may still contain other keys. Up to ``MAX_BROADCAST_KEYS`` keys are broadcast as
    hashes, so the table is filtered without a shuffle. Above that, ``if_many="join"`` requires a
    shuffle, so callers about to shuffle the table anyway should prefer ``"keep_all"``. For a table
    that is already small, counting the keys is not worth the cost and ``if_many`` applies directly.
    """
    if not is_small(table) and keys_df.count() <= MAX_BROADCAST_KEYS:
        key_hashes = broadcast(keys_df.select(xxhash64(*keys).alias("_wanted")))
        return table.join(key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi")
    if if_many == "keep_all":
        return table
    return table.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")
