"""Resample the sources of a corpus to match target mixture weights, measured in words.

Documents are assigned to shards by a seeded hash. Within a shard, each source's documents are
concatenated in seeded order and split into fixed-size blocks. Sainte-Lague apportionment allocates
blocks first across sources and then across each source's shards, so every shard matches the target
mix on its own. A quota consumes blocks in seeded order and wraps around when they run out, so
upsampling is uniform. Finally, each quota is aligned to the start or end of the document it ends
in, preserving the source's total.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    regexp_count,
    xxhash64,
)

from leadline.llm.apportion import allocate_capped_shares, allocate_sainte_lague
from leadline.llm.corpus import map_groups, staged, unpack_row, pack_row

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A single task allocates all of a source's shards, so past this count shards get larger instead.
MAX_SHARDS = 2**20


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``share`` times the corpus's words, each at most ``max_repeats`` times."""

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 16
    shard_documents: int = 1024
    seed: int = 0

    def among_sources(self, sources: pa.Table) -> pa.Table:
        """Allocate each source a ``target`` word count and an integer number of ``blocks``."""
        sources = sources.sort_by("key")
        sizes = sources["source_size"].to_numpy()
        targets = allocate_capped_shares(
            self.share * sizes.sum(),
            sources["weight"].to_numpy(),
            self.max_repeats * sizes,
        )
        blocks = allocate_sainte_lague(
            targets, round(targets.sum() / self.block_words), self._most(sizes)
        )
        return pa.table(
            {
                "key": sources["key"],
                "source_size": sizes,
                "target": targets,
                "blocks": blocks,
            }
        )

    def among_shards(self, shards: pa.Table) -> pa.Table:
        """Replace a source's total ``blocks`` with the quota allocated to each of its shards."""
        shards = shards.sort_by("shard")
        sizes = shards["shard_size"].to_numpy()
        quotas = allocate_sainte_lague(
            sizes, shards["blocks"][0].as_py(), self._most(sizes)
        )
        return shards.drop_columns("blocks").append_column("blocks", pa.array(quotas))

    def _most(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum blocks each word count can supply, including a final partial block."""
        return -(-self.max_repeats * sizes // self.block_words)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``taken``, the number of words to sample from each document, including repeats.

    ``docs`` has ``doc_id``, ``source`` and ``size`` columns, and ``weights`` has ``source`` and
    ``weight``. Also adds ``source_size``, the source's ``target`` and the row's ``shard``. The
    result depends on the seed, but not on the partitioning.

    A null source is treated like any other, and sources without a positive weight are not sampled.
    A null size counts as 0. Each row is a separate document, even with a null or duplicate id. Other
    columns are preserved unless their names collide with the added ones. Empty input returns no rows.
    """
    num_shards = min(
        max(math.ceil(docs.count() / config.shard_documents), 1), MAX_SHARDS
    )
    sharded_docs = docs.select(
        pack_row(docs).alias("row"),
        _source_key().alias("key"),
        coalesce(col("size").cast("long"), lit(0)).alias("size"),
        xxhash64(lit(config.seed), "doc_id", "size").alias("draw"),
    ).withColumn("shard", pmod("draw", lit(num_shards)))

    doc_sizes = staged(sharded_docs.drop("row"))
    shard_sizes = staged(
        doc_sizes.groupBy("key", "shard").agg(F.sum("size").alias("shard_size"))
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        shard_sizes.groupBy("key")
        .agg(F.sum("shard_size").alias("source_size"))
        .join(source_weights, "key", "left")
        .selectExpr(
            "key", "source_size", "double(coalesce(weight, 0)) AS weight", "0 AS corpus"
        )
    )
    source_schema = "key string, source_size long, target double, blocks long"
    targets = staged(
        map_groups(sources, ["corpus"], config.among_sources, source_schema)
    )
    shard_schema = f"{source_schema}, shard long, shard_size long"
    word_quota = expr(
        f"least(blocks * {config.block_words}, shard_size * {config.max_repeats})"
    )
    block_quotas = staged(
        map_groups(
            shard_sizes.join(targets, "key"), ["key"], config.among_shards, shard_schema
        )
    )
    quotas = staged(
        _align_quotas_to_documents(
            block_quotas.withColumn("words", word_quota), doc_sizes
        )
    )

    with_offsets = sharded_docs.join(quotas, ["key", "shard"]).withColumn(
        "start", _word_offset()
    )
    sampled_words = expr(
        """if(size = 0, 0,
        words DIV shard_size * size + least(size, greatest(0, words % shard_size - start)))"""
    )
    added_columns = ("source_size", "target", "taken", "shard")
    return unpack_row(
        with_offsets.withColumn("taken", sampled_words), "row", *added_columns
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample the documents according to :func:`plan_mix`. Copies keep their original id.

    Texts are never truncated. The one partially sampled document per source is rounded to whole
    copies, so a source deviates from its plan by at most half a document. Documents with no words
    are dropped.
    """
    with_sizes = docs.select(
        pack_row(docs).alias("document"),
        "doc_id",
        "source",
        word_count("text").alias("size"),
    )
    sampled_docs = plan_mix(with_sizes, weights, config).filter(
        "size > 0 AND 2 * taken >= size"
    )
    replicate_expr = "explode(sequence(1, (2 * taken + size) DIV (2 * size)))"
    return sampled_docs.selectExpr("document", replicate_expr).select("document.*")


def _word_offset() -> Column:
    """Return a document's starting word offset within its source and shard."""
    return _sum_before("size", Window.partitionBy("key", "shard").orderBy("draw"))


def _sum_before(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _align_quotas_to_documents(quotas: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Adjust ``words`` so that at most one quota per source ends in the middle of a document.

    Words allocated to partially sampled documents are summed per source, then reallocated to those
    same documents in seeded order, filling each one until the total is exhausted.
    """
    partial_docs = (
        doc_sizes.withColumn("start", _word_offset())
        .join(quotas, ["key", "shard"])
        .withColumn("part", expr("try_mod(words, shard_size) - start"))
        .filter("part > 0 AND part < size")
    )
    window = Window.partitionBy("key")
    remaining = F.sum("part").over(window) - _sum_before(
        "size", window.orderBy(xxhash64("draw"))
    )
    adjustments = partial_docs.withColumn("left", remaining).selectExpr(
        "key", "shard", "least(size, greatest(0, left)) - part AS move"
    )
    with_adjustments = quotas.join(adjustments, ["key", "shard"], "left")
    return with_adjustments.withColumn("words", expr("words + coalesce(move, 0)")).drop(
        "move"
    )


def _source_key() -> Column:
    """Encode the source as a non-null string join key, preserving sort order with nulls last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))
