"""Deduplication with a TTL: a key is emitted again once its last emitted row has expired.

Whether a row is emitted depends on the previously emitted row, so each key must be scanned in
order. To keep the scan short for hot keys, time is divided into TTL-length periods, starting when
the key can next be emitted. At most one row is emitted per period, and for a hot key it is among
the period's earliest rows, so only those are collected. If a scan needs a row beyond that limit,
it stops, and the next iteration recomputes the periods from that point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, row_number, sort_array, struct

from leadline.operators.lookup import lookup_join
from leadline.operators.records import union
from leadline.schemas import ARRIVAL_ORDER
from leadline.session import checkpoint

# The largest window group limit that Spark applies before a shuffle by default.
ROWS_PER_PERIOD = 1000


def deduplicate_with_ttl(
    rows: DataFrame,
    keys: Sequence[str],
    ttl_ms: int,
    last_emitted: DataFrame | None = None,
    rows_per_period: int = ROWS_PER_PERIOD,
) -> DataFrame:
    """Emit each key's first row, then each row more than ``ttl_ms`` after the last one emitted.

    Emitted rows are numbered from 1 per key as ``pass_no``. ``last_emitted`` holds at most one
    row per key from a previous call to resume from. ``rows_per_period`` trades memory per
    iteration against the number of iterations, and does not affect the result.
    """
    period_ms = ttl_ms + 1
    state = rows.groupBy(*keys).agg(
        F.min("ts_ms").alias("_open_ms"), expr("0L AS _passed")
    )
    if last_emitted is not None:
        previous_state = last_emitted.selectExpr(
            *keys, f"ts_ms + {period_ms} AS _open_ms", "pass_no AS _passed"
        )
        state = (
            union(state, previous_state)
            .groupBy(*keys)
            .agg(F.max("_open_ms").alias("_open_ms"), F.max("_passed").alias("_passed"))
        )

    results = []
    while True:
        candidates = _collect_by_period(rows, state, keys, period_ms, rows_per_period)
        scans = checkpoint(
            candidates.select(*keys, "_passed", _walk(period_ms).alias("_walk"))
        )
        emitted = scans.selectExpr(
            "_passed", "posexplode(_walk.passed) AS (_place, _entry)"
        )
        results.append(
            emitted.selectExpr("_entry.row.*", "_passed + _place + 1 AS pass_no")
        )
        state = scans.filter("_walk.stopped").selectExpr(
            *keys,
            "_walk.open_ms AS _open_ms",
            "_passed + size(_walk.passed) AS _passed",
        )
        if state.isEmpty():
            return union(*results)


def _collect_by_period(
    rows: DataFrame, state: DataFrame, keys: Sequence[str], period_ms: int, limit: int
) -> DataFrame:
    """Collect the first ``limit`` rows of each period into a sorted ``_entries`` array per key.

    Spark applies the limit in each task before the shuffle. When a period reaches the limit, its
    last entry sets ``unseen_until`` to the time up to which rows may have been omitted.
    """
    period_end = f"ts_ms - (ts_ms - _open_ms) % {period_ms} + {period_ms}"
    period_window = Window.partitionBy(*keys, "_period_end").orderBy(*ARRIVAL_ORDER)
    earliest_rows = (
        lookup_join(rows, state, keys)
        .filter("ts_ms >= _open_ms")
        .withColumn("_period_end", expr(period_end))
        .withColumn("_place", row_number().over(period_window))
        .filter(f"_place <= {limit}")
    )
    entry = struct(
        *ARRIVAL_ORDER,
        expr(f"if(_place = {limit}, _period_end, NULL) AS unseen_until"),
        struct(*rows.columns).alias("row"),
    )
    entries = sort_array(collect_list(entry)).alias("_entries")
    return earliest_rows.groupBy(*keys, "_open_ms", "_passed").agg(entries)


def _walk(period_ms: int) -> Column:
    """Scan a key's entries for rows to emit, stopping where an omitted row might qualify."""
    return expr(f"""
        aggregate(
            _entries,
            struct(_open_ms AS open_ms, slice(_entries, 1, 0) AS passed, false AS stopped),
            (walk, entry) -> CASE
                WHEN walk.stopped THEN walk
                WHEN entry.ts_ms >= walk.open_ms THEN struct(
                    entry.ts_ms + {period_ms} AS open_ms,
                    array_append(walk.passed, entry) AS passed,
                    false AS stopped)
                WHEN entry.unseen_until > walk.open_ms THEN struct(
                    walk.open_ms AS open_ms, walk.passed AS passed, true AS stopped)
                ELSE walk
            END)
    """)
