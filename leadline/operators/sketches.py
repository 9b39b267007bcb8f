"""Sketches for approximate membership, distinct counts and percentiles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    bit_or,
    coalesce,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
    zip_with,
)

from leadline.session import checkpoint

# A split-block Bloom filter sets one bit in each 64-bit word of a key's block. With these sizes
# it uses 2.7 bytes per key and has a false positive rate of about 1 in 5,000.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 24

# A HyperLogLog sketch of 2**14 registers takes at most 16 kB and has a standard error of 0.8%.
REGISTER_BITS = 14

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of a column's values, as a DataFrame with one row per block.

    This lets it be built, stored and probed in parallel, without having to fit on one machine.
    """
    hashes_df = checkpoint(
        df.dropna(subset=key).select(xxhash64(key).alias("_hash")).distinct()
    )
    num_blocks = max(1, math.ceil(hashes_df.count() / KEYS_PER_BLOCK))
    words = array(
        *(bit_or(_bit_mask(word_index)) for word_index in range(WORDS_PER_BLOCK))
    )
    blocks_df = hashes_df.groupBy(_block_index(num_blocks).alias("block_no")).agg(
        words.alias("words")
    )
    return blocks_df.withColumn("blocks", lit(num_blocks).cast("long"))


def might_contain(df: DataFrame, key: str, bloom_df: DataFrame, into: str) -> DataFrame:
    """Add a boolean column ``into`` that is true if the key may be in the Bloom filter.

    Expects distinct keys in ``df`` and a ``bloom_df`` from :func:`build_bloom_filter`.
    """
    first_block = bloom_df.select("blocks").first()
    probes_df = df.withColumn("_hash", xxhash64(key))
    probes_df = probes_df.withColumn(
        "block_no", _block_index(first_block.blocks if first_block else 1)
    )
    bit_masks = array(*(_bit_mask(word_index) for word_index in range(WORDS_PER_BLOCK)))
    all_bits_set = ~array_contains(
        zip_with("words", bit_masks, lambda a, b: a.bitwiseAND(b)), 0
    )
    maybe_present = coalesce(all_bits_set, lit(False)).alias(into)
    return probes_df.join(bloom_df, "block_no", "left").select(
        *df.columns, maybe_present
    )


def build_distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], key: str
) -> DataFrame:
    """Per group, count non-null keys as ``inputs`` and build a mergeable HyperLogLog ``sketch``."""
    # Hash the keys first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(key), REGISTER_BITS)
    grouped = df.dropna(subset=key).groupBy(*group_cols)
    return grouped.agg(count("*").alias("inputs"), sketch.alias("sketch"))


def estimate_distinct_growth(
    sketches_df: DataFrame, series_col: str, period_col: str
) -> DataFrame:
    """Estimate distinct counts by series: per-period ``period_keys``, cumulative ``total_keys``."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy(series_col).orderBy(period_col)
    )
    estimates = {
        "period_keys": hll_sketch_estimate("sketch"),
        "total_keys": hll_sketch_estimate(cumulative_sketch),
    }
    return sketches_df.withColumns(estimates).drop("sketch")


def estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return one approximate percentile per group and ``pct``. Each is an observed value."""
    percentiles = percentile_approx(
        value_col, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    summary_df = (
        df.dropna(subset=value_col)
        .groupBy(*group_cols)
        .agg(count("*").alias(count_as), percentiles.alias(value_col))
        .withColumn("pct", lit(list(percents)))
    )
    exploded_df = summary_df.select(
        *group_cols, count_as, inline(arrays_zip("pct", value_col))
    )
    return exploded_df.select(*group_cols, "pct", count_as, value_col)


def _block_index(num_blocks: int) -> Column:
    return pmod("_hash", lit(num_blocks))


def _bit_mask(word_index: int) -> Column:
    """Return the key's bit mask for one word of its block, using six bits of a second hash."""
    return expr(
        f"shiftleft(1L, int(shiftright(xxhash64(_hash), {6 * word_index}) & 63))"
    )
