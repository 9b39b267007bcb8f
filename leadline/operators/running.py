"""Per-key running aggregates that stay parallel under heavy key skew.

A window partitioned by key sorts all of that key's rows in one task. Here hot keys are split into
ordered slices, and each slice starts from a seed row that aggregates the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, struct

from leadline.operators.records import union
from leadline.operators.skew import SLICE_COLUMN, KeySlices


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` per key, including or excluding the current row.

    The aggregate must give the same result when applied to partial results, as sum, min and max do.
    """

    aggregate: Callable[[str], Column]
    value: Column
    inclusive: bool = True


def row_count() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within each key."""
    return RunningAggregate(F.sum, expr("1L"))


def previous_row(order_cols: Sequence[str], *columns: str) -> RunningAggregate:
    """Return an aggregate for a key's previous row: a struct of ``order_cols`` and ``columns``."""
    return RunningAggregate(F.max, struct(*order_cols, *columns), inclusive=False)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slices: KeySlices | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by integer columns with nulls first.

    Large inputs are also scanned for sampling and for the seed rows, so checkpoint or cache any
    that are expensive to compute, or pass ``slices`` computed from a cheaper DataFrame.
    """
    slices = slices or KeySlices.of(df, keys, order_cols)
    df = df.withColumns({name: spec.value for name, spec in aggregates.items()})
    if not slices.cuts:
        return _apply_window_aggregates(
            df, Window.partitionBy(*keys).orderBy(*order_cols), aggregates
        )

    sliced_df = df.withColumns(
        {SLICE_COLUMN: slices.slice_of_row(), "_real": lit(True)}
    )
    seeded_df = union(sliced_df, _compute_slice_seeds(sliced_df, slices, aggregates))
    seed_first_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        "_real", *order_cols
    )
    return (
        _apply_window_aggregates(seeded_df, seed_first_window, aggregates)
        .filter("_real")
        .drop(SLICE_COLUMN, "_real")
    )


def with_running_counter(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    counter_col: str,
) -> DataFrame:
    """Enrich each row with its key's columns from ``totals``, with ``counter_col`` as of that row.

    ``totals`` has one row per key, whose counter already includes one increment per row of ``df``.
    This expands aggregate updates into a changelog with one record per input row. Within each
    task, a key's records are emitted oldest first.
    """
    detail_cols = [name for name in totals.columns if name not in (*keys, counter_col)]
    baseline_df = (
        union(totals, df.select(*keys, expr("-1L").alias(counter_col)))
        .groupBy(*keys)
        .agg(
            F.sum(counter_col).alias(counter_col),
            *(F.max(name).alias(name) for name in detail_cols),
        )
        .selectExpr("*", "0L AS _is_row", *(f"0 AS `{name}`" for name in order_cols))
    )
    increments_df = df.selectExpr("*", "1L AS _is_row", f"1L AS `{counter_col}`")
    aggregates = {name: RunningAggregate(F.max, col(name)) for name in detail_cols}
    aggregates[counter_col] = RunningAggregate(F.sum, col(counter_col))
    slices = KeySlices.of(increments_df, keys, ["_is_row", *order_cols])
    counted_df = with_running(
        union(increments_df, baseline_df), keys, slices.order, aggregates, slices
    )
    return counted_df.filter("_is_row = 1").drop("_is_row")


def _apply_window_aggregates(
    df: DataFrame, window: WindowSpec, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    def build_window_expr(name: str, spec: RunningAggregate) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if spec.inclusive else -1
        )
        return spec.aggregate(name).over(frame)

    return df.withColumns(
        {name: build_window_expr(name, spec) for name, spec in aggregates.items()}
    )


def _compute_slice_seeds(
    df: DataFrame, slices: KeySlices, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one seed row per hot-key slice that has preceding values, aggregating those values."""
    slice_totals_df = (
        df.filter(slices.is_hot())
        .filter(" OR ".join(f"`{name}` IS NOT NULL" for name in aggregates))
        .groupBy(*slices.keys, SLICE_COLUMN)
        .agg(*(spec.aggregate(name).alias(name) for name, spec in aggregates.items()))
    )
    slice_window = Window.partitionBy(*slices.keys).orderBy(SLICE_COLUMN)
    cumulative_df = slice_totals_df.select(
        *slices.keys,
        SLICE_COLUMN,
        coalesce(lead(SLICE_COLUMN).over(slice_window), slices.last_slice()).alias(
            "_through"
        ),
        *(
            spec.aggregate(name).over(slice_window).alias(name)
            for name, spec in aggregates.items()
        ),
    )
    target_slices = expr(f"explode(sequence({SLICE_COLUMN} + 1, _through))")
    return (
        cumulative_df.filter(f"{SLICE_COLUMN} < _through")
        .withColumn(SLICE_COLUMN, target_slices)
        .drop("_through")
    )
