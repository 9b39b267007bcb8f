"""Pairwise comparison of rows within a group, split into tasks of bounded size.

Each side of a group is partitioned into blocks, and a *tile* pairs one left block with one right
block. A task compares the two as matrices and returns a spanning forest of the matches, so no
single task has to materialize a large group or all of its pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import from_arrow_schema

from leadline.llm.corpus import map_groups
from leadline.operators.components import label_components
from leadline.operators.lookup import lookup_join

TILE_KEYS = ("group", "left_block", "right_block")


def compare_in_tiles(
    df: DataFrame,
    block_load: int,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], pa.Table],
    schema: pa.Schema,
    few_groups: bool = False,
) -> DataFrame:
    """Apply ``compare`` to each tile, covering every left-right pair in a group exactly once.

    ``df`` must have the columns ``group``, ``id``, ``is_left`` and ``load``, and is read several
    times. The total load of each block is about ``block_load``. Set ``few_groups`` when the number
    of groups has a fixed bound, to broadcast the per-group block counts and avoid a shuffle.
    """
    block_counts = df.groupBy("group").agg(
        expr(f"ceil(sum(load) FILTER (WHERE is_left) / {block_load}) AS lefts"),
        expr(f"ceil(sum(load) FILTER (WHERE NOT is_left) / {block_load}) AS rights"),
    )
    if few_groups:
        with_counts = df.join(broadcast(block_counts.dropna()), "group")
    else:
        with_counts = lookup_join(df, block_counts.dropna(), ["group"], spread_by="id")
    replicated = with_counts.selectExpr(
        "*",
        "pmod(hash(id), if(is_left, lefts, rights)) AS own",
        "explode(sequence(0, if(is_left, rights, lefts) - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        *(f"`{name}`" for name in df.columns),
        "if(is_left, own, other) AS left_block",
        "if(is_left, other, own) AS right_block",
    )

    def compare_sides(tile: pa.Table) -> pa.Table:
        (batch,) = tile.combine_chunks().to_batches()
        left = batch.filter(batch["is_left"])
        right = batch.filter(pc.invert(batch["is_left"]))
        return (
            compare(left, right) if len(left) and len(right) else schema.empty_table()
        )

    return map_groups(tiles, TILE_KEYS, compare_sides, from_arrow_schema(schema))


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge list's sorted distinct nodes and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return nodes, nodes[label_components(len(nodes), *np.split(node_indices, 2))]
