"""Deduplication by key: keep the first row, the latest row, or the first with a duplicate count.

These are plain aggregations, so each task reduces a hot key to one row before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by, min_by, struct

from leadline.operators.records import union
from leadline.schemas import ARRIVAL_ORDER


def first_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    **totals: Column
) -> DataFrame:
    """Return each key's first row, with ``totals`` aggregated over its rows. Nulls sort first."""
    return _select_row_per_key(min_by, rows, keys, order, totals)


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each key's latest row. Null values are never filled from earlier rows."""
    return _select_row_per_key(max_by, rows, keys, order, {})


def deduplicate_with_counts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    stored: DataFrame | None = None,
) -> DataFrame:
    """A ledger: each key's first row, and the number of later ones as ``deduplicated_number``.

    A key of the earlier ledger ``stored`` keeps its row and only its counter rises. ``is_new``
    marks the other keys.
    """
    candidates = rows.selectExpr("*", "0L AS deduplicated_number", "true AS is_new")
    if stored is not None:
        existing = stored.withColumn("is_new", lit(False)).select(*candidates.columns)
        candidates = union(candidates, existing)
    duplicate_count = expr("sum(deduplicated_number) + (count(*) - 1)")
    return first_by_key(
        candidates, keys, ("is_new", *order), deduplicated_number=duplicate_count
    )


def deduplicate_with_conflicts(
    rows: DataFrame,
    keys: Sequence[str],
    content_cols: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return each key's first row, with its duplicate count as ``repeats``.

    ``conflicts`` counts the duplicates that differ from the first row in ``content_cols``.
    """
    variants = first_by_key(rows, [*keys, *content_cols], order, _copies=count("*"))
    first_rows = first_by_key(variants, keys, order, _rows=F.sum("_copies"))
    with_counts = first_rows.selectExpr(
        "*", "_rows - 1 AS repeats", "_rows - _copies AS conflicts"
    )
    return with_counts.drop("_rows", "_copies")


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return aggregated.select(*keys, "_row.*", *totals)
