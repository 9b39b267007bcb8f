"""Bin-pack document chunks into as few training sequences as possible.

Chunks are hash-partitioned into pools of a few thousand. Pools are packed independently, which
wastes about half a sequence per pool. Each pool is optimized on several islands using the genetic
algorithm in :mod:`leadline.llm.grouping_search`. Each island is a Spark group, and after every epoch
a shuffle migrates its best packing to the next island in the pool.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leadline.llm.arrays import lengths_to_offsets, find_runs
from leadline.llm.corpus import map_groups, staged, unpack_row, pack_row
from leadline.llm.grouping_search import BinPacking
from leadline.llm.tokens import SEQUENCE_LENGTH

INDIVIDUAL_SCHEMA = (
    "pool long, island long, items array<long>, lengths array<long>, bins array<long>"
)
PLACEMENT_SCHEMA = "item long, sequence_id long, offset long"


@dataclass(frozen=True)
class IslandSearchConfig:
    """Sequence capacity and search settings. ``children`` is the offspring per island per epoch."""

    capacity: int = SEQUENCE_LENGTH
    pool_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 40
    seed: int = 0

    def found_islands(self, pool: pa.Table) -> pa.Table:
        """Create the initial population for every island in a pool."""
        pool = pool.sort_by("item")
        pool_id, items, lengths = pool["pool"][0].as_py(), *_columns_to_numpy(
            pool, "item", "length"
        )
        individuals = [
            (island, packing)
            for island in range(self.islands)
            for packing in self._problem(lengths, pool_id, island).first_population(
                self.population
            )
        ]
        return _population_to_table(pool_id, items, lengths, individuals)

    def run_epoch(self, population: pa.Table, epoch: int) -> pa.Table:
        """Evolve an island for one epoch and migrate a copy of its best packing to the next island."""
        pool_id, island, items, lengths, packings = _population_from_table(population)
        problem = self._problem(lengths, pool_id, island, epoch + 1)
        survivors = problem.evolve(packings, self.population, self.children)
        migrant = ((island + 1) % self.islands, survivors[0])
        return _population_to_table(
            pool_id,
            items,
            lengths,
            [migrant, *((island, packing) for packing in survivors)],
        )

    def lay_out(self, population: pa.Table) -> pa.Table:
        """Return item placements for a pool's best packing. A sequence's id is its first item's id."""
        pool_id, _, items, lengths, packings = _population_from_table(population)
        bins = min(packings, key=self._problem(lengths, pool_id).cost)
        order = np.argsort(bins, kind="stable")
        bin_starts = np.repeat(*find_runs(bins[order]))
        offsets = lengths_to_offsets(lengths[order])
        items = items[order]
        return pa.table(
            {
                "item": items,
                "sequence_id": items[bin_starts],
                "offset": offsets[:-1] - offsets[bin_starts],
            }
        )

    def _problem(self, lengths: np.ndarray, *seed_keys: int) -> BinPacking:
        return BinPacking(
            lengths, self.capacity, np.random.default_rng([self.seed, *seed_keys])
        )


def pack_pieces(
    chunks: DataFrame, config: IslandSearchConfig = IslandSearchConfig()
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding a ``sequence_id`` and a contiguous ``offset``.

    No pool uses more sequences than best-fit decreasing would. Duplicate rows are separate chunks.
    Rows whose length is null, non-positive or above the capacity get a null ``sequence_id`` and
    ``offset``. Other columns are preserved unless their names collide with the two added ones.
    """
    items = staged(
        chunks.select(
            monotonically_increasing_id().alias("item"),
            col("length").cast("long"),
            pack_row(chunks).alias("row"),
        )
    )
    short_items = items.filter(col("length").between(1, config.capacity - 1)).drop(
        "row"
    )
    num_pools = max(1, math.ceil(short_items.count() / config.pool_size))
    pooled_items = short_items.withColumn(
        "pool", pmod(xxhash64("item"), lit(num_pools))
    )

    population = map_groups(
        pooled_items, ["pool"], config.found_islands, INDIVIDUAL_SCHEMA
    )
    for epoch in range(config.epochs):
        evolve = partial(config.run_epoch, epoch=epoch)
        population = map_groups(
            population, ["pool", "island"], evolve, INDIVIDUAL_SCHEMA
        )
    placements = map_groups(population, ["pool"], config.lay_out, PLACEMENT_SCHEMA)

    is_full_length = col("length") == config.capacity
    packed = items.join(placements, "item", "left").withColumns(
        {
            "sequence_id": when(is_full_length, col("item")).otherwise(
                col("sequence_id")
            ),
            "offset": when(is_full_length, 0).otherwise(col("offset")),
        }
    )
    return unpack_row(packed, "row", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into each sequence's ``ids``, with ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _population_to_table(
    pool_id: int,
    items: np.ndarray,
    lengths: np.ndarray,
    individuals: list[tuple[int, np.ndarray]],
) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "pool": pool_id,
                "island": island,
                "items": items,
                "lengths": lengths,
                "bins": packing,
            }
            for island, packing in individuals
        ]
    )


def _population_from_table(
    population: pa.Table,
) -> tuple[int, int, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Deserialize a population, sorting its packings so results do not depend on row order."""
    *shared_columns, packings = _columns_to_numpy(
        population, "pool", "island", "items", "lengths", "bins"
    )
    return *(column[0] for column in shared_columns), sorted(
        packings, key=np.ndarray.tobytes
    )
