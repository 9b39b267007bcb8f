"""Skew handling: split hot keys into slices so that no task receives all the rows of one key.

A bounded sample identifies the hot keys and their split points. It affects only partitioning:
every row is processed, and results do not depend on the split points.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, min_by, pmod, when, xxhash64

SLICE_COLUMN = "_slice"

SLICES_PER_PARTITION = 16
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 8

# Sample from the lowest 1/16 of the 64-bit hash range. Other rows are filtered out before decoding.
SAMPLE_HASH_THRESHOLD = -(2**63) + 2**60


@dataclass(frozen=True)
class KeySlices:
    """Split points (``cuts``) for a DataFrame's hot keys, each as (key hash, *order values).

    A row's slice index is the number of split points at or before it, so a key's slices are
    numbered consecutively in sort order. Keys with no split point have the single slice 0.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple[int, ...]] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "KeySlices":
        """Split the hot keys of ``df`` into slices of about 1/16 of a shuffle partition.

        ``order_cols`` must be integer columns.
        """
        if is_small(df):
            return cls(keys, order_cols)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = (
            min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES) * SAMPLES_PER_SLICE
        )
        cuts = []
        for _, key_samples in groupby(
            sorted(_sample(df, keys, order_cols, sample_size)), lambda row: row[0]
        ):
            cuts += list(key_samples)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        return cls(keys, order_cols, cuts)

    def is_hot(self) -> Column:
        """Return whether the row's key has any split points."""
        hot_key_hashes = sorted({cut[0] for cut in self.cuts})
        return expr(
            f"xxhash64({_quote_columns(self.keys)}) IN ({_format_long_literals(hot_key_hashes)})"
        )

    def slice_of_row(self) -> Column:
        """Return the row's slice index."""
        return self._slice_at(_quote_columns(self.order))

    def first_slice(self) -> Column:
        """Return the first slice index of the row's key."""
        return self._slice_at("NULL")

    def last_slice(self) -> Column:
        """Return the last slice index of the row's key."""
        return self._slice_at(_format_long_literals([2**63 - 1] * len(self.order)))

    def _slice_at(self, position: str) -> Column:
        """Count the split points at or before (key hash, ``position``) using binary search."""
        # JSON keeps thousands of split points in one plan literal, which Spark parses only once.
        cuts_sql = f"from_json('{json.dumps(self.cuts)}', 'ARRAY<ARRAY<BIGINT>>')"
        probe_sql = f"array(xxhash64({_quote_columns(self.keys)}), {position})"
        steps_sql = ", ".join(
            str(2**bit) for bit in reversed(range(len(self.cuts).bit_length()))
        )
        search_sql = f"""aggregate(array({steps_sql}), 0, (passed, step) ->
            if(get({cuts_sql}, passed + step - 1) <= {probe_sql}, passed + step, passed))"""
        return when(self.is_hot(), expr(search_sql)).otherwise(0)


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the auto-broadcast threshold.

    Data small enough to broadcast cannot overload a single task, so it is not worth sampling.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaf_nodes = df._jdf.queryExecution().withCachedData().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).computeStats().sizeInBytes()
        for i in range(leaf_nodes.size())
    )
    return sum(sizes) <= threshold


def _sample(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], size: int
) -> list[tuple[int, ...]]:
    """Sample up to ``size`` rows uniformly, taking the lowest hash in each of ``size`` buckets."""
    hashed_df = df.select(
        xxhash64(*keys).alias("_key"), *order_cols, xxhash64(*order_cols).alias("_draw")
    )
    sampled_df = (
        hashed_df.filter(f"_draw < {SAMPLE_HASH_THRESHOLD}")
        .dropna()
        .groupBy(pmod("_draw", lit(size)))
        .agg(*(min_by(name, "_draw") for name in ("_key", *order_cols)))
    )
    return [tuple(row[1:]) for row in sampled_df.collect()]


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


def _format_long_literals(numbers: Sequence[int]) -> str:
    return ", ".join(f"{number}L" for number in numbers)
