"""Exact batch BM25 search over an index of hashed max-sketches.

The index is a table of document blocks (see :mod:`leadline.llm.max_sketch`), built without a
shuffle. A bounded batch of queries is sent to every task. For each block, a single lookup of the
batch's terms gives an upper bound on every score. Each query then computes exact scores in
descending order of upper bound, until no remaining bound reaches its current top-k threshold. Only
the top-k results are shuffled. Terms are never shuffle keys, so frequent terms cause no skew.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from leadline.llm.arrays import lengths_to_offsets, lengths_to_row_indices
from leadline.llm.corpus import sanitize_text, staged
from leadline.llm.max_sketch import (
    BLOCK_SCHEMA,
    IMPACT_STEP,
    TERM_PATTERN,
    Block,
    Bm25,
    read_array,
    count_terms,
    hash_terms,
    split_terms,
    read_vocabulary,
)
from leadline.llm.texts import iter_chunks
from leadline.operators.records import union
from leadline.session import get_work_dir

TOP = 10
TERMS_PER_BATCH = 2**14

# Approximate text size of a block. A block holds at most one document per kilobyte of this size.
BLOCK_BYTES = 2**22
DOCUMENT_BYTES = 2**10

# By default, Parquet would buffer 100 of these large rows before checking their size.
LARGE_ROWS = {
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

Batches = Iterable[pa.RecordBatch]


class _Queries(NamedTuple):
    """A query batch. For each of ``item_ids``, ``term_numbers`` holds indices into ``terms``."""

    item_ids: pa.Array
    terms: pa.Array
    term_numbers: list[np.ndarray]

    @classmethod
    def of(cls, query_terms: pa.Table) -> "_Queries":
        items = (
            query_terms["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        terms = query_terms["term"].combine_chunks().dictionary_encode()
        item_idx = items.indices.to_numpy()
        term_idx = terms.indices.to_numpy()[np.argsort(item_idx)]
        term_idx_by_item = np.split(
            term_idx, lengths_to_offsets(np.bincount(item_idx))[1:]
        )[:-1]
        return cls(items.dictionary, terms.dictionary, term_idx_by_item)

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each term's index in ``vocabulary``, or -1 if it is missing."""
        term_idx = pc.index_in(vocabulary, self.terms).fill_null(-1).to_numpy()
        term_ids = np.full(len(self.terms), -1)
        term_ids[term_idx[term_idx >= 0]] = np.flatnonzero(term_idx >= 0)
        return term_ids


class TopDocuments:
    """The running top-k documents for one query, ordered by descending score, then ascending id."""

    def __init__(self, top: int):
        self.top = top
        self.doc_ids = self.scores = np.zeros(0, np.int64)

    def challenge(
        self,
        block: Block,
        upper_bounds: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
    ) -> int:
        """Update the top-k from a block and return the number of documents scored.

        Documents are scored in descending order of upper bound. A bound equal to the threshold is
        not pruned, because ties are broken by the lower id.
        """
        candidates = np.flatnonzero(upper_bounds >= self._threshold())
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        num_scored = 0
        while len(candidates):
            to_score, candidates = np.split(candidates, [self.top + num_scored])
            self._admit(
                block.doc_ids[to_score], block.impacts(to_score, term_ids) @ weights
            )
            candidates = candidates[upper_bounds[candidates] >= self._threshold()]
            num_scored = num_scored + len(to_score)
        return num_scored

    def _threshold(self) -> int:
        return self.scores[-1] if len(self.scores) == self.top else 1

    def _admit(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self._threshold()
        doc_ids = np.concatenate([self.doc_ids, doc_ids[meets_threshold]])
        scores = np.concatenate([self.scores, scores[meets_threshold]])
        top_idx = np.lexsort((doc_ids, -scores))[: self.top]
        self.doc_ids, self.scores = doc_ids[top_idx], scores[top_idx]


@dataclass(frozen=True)
class SearchIndex:
    """A BM25 index over a corpus, stored as a table of ``blocks``."""

    blocks: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, scoring: Bm25 = Bm25()
    ) -> "SearchIndex":
        """Index each document's full ``text`` into a new directory, by default a shared one.

        Rows with a null ``doc_id``, null text or no terms are excluded from the index and its
        statistics. Every other row is a document; ids and texts are not deduplicated. A very long
        text produces a larger block. Other columns are ignored, and the input may be empty.
        """
        valid_docs = docs.filter("doc_id IS NOT NULL")
        texts = valid_docs.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        totals = (
            texts.mapInArrow(_count_documents_and_terms, "documents long, terms long")
            .groupBy()
            .sum()
            .first()
        )
        build_blocks = partial(
            _build_index_blocks, scoring=scoring, totals=tuple(totals), size=BLOCK_BYTES
        )
        index_dir = get_work_dir(docs.sparkSession, path)
        texts.mapInArrow(build_blocks, BLOCK_SCHEMA).write.options(
            **LARGE_ROWS
        ).parquet(index_dir)
        return cls.open(docs.sparkSession, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SearchIndex":
        return cls(spark.read.schema(BLOCK_SCHEMA).parquet(path))

    def search(
        self, items: DataFrame, top: int = TOP, terms_per_batch: int = TERMS_PER_BATCH
    ) -> DataFrame:
        """Return the ``top`` documents for each ``item_id``, using its ``text`` as the query.

        The output columns are ``item_id``, ``rank``, ``doc_id`` and ``score``. Query terms are
        deduplicated, only positive scores are returned, and ties are broken by ascending
        ``doc_id``. Rows with the same ``item_id``, including null, form one query. Null or empty
        text matches nothing. Other columns are ignored.

        The index is scanned once per batch of approximately ``terms_per_batch`` query terms.
        """
        if top < 1:
            raise ValueError("at least one document must be asked for")
        lowercase_text = translate(
            sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
        )
        terms = array_distinct(regexp_extract_all(lowercase_text, lit(TERM_PATTERN), 0))
        query_terms = staged(
            items.select("item_id", explode(terms).alias("term")).distinct()
        )
        num_batches = max(math.ceil(query_terms.count() / terms_per_batch), 1)
        num_docs = self.blocks.agg(F.sum("documents")).first()[0] or 0
        schema = (
            StructType([query_terms.schema["item_id"]])
            .add("doc_id", "long")
            .add("score", "long")
        )

        def rank_batch(batch_id: int) -> DataFrame:
            batch_terms = query_terms.filter(
                pmod(xxhash64("item_id"), lit(num_batches)) == batch_id
            )
            queries = _Queries.of(batch_terms.toArrow())
            weights = Bm25.weights(self._holders(queries), num_docs)
            search_partition = partial(
                _find_top_documents, queries=queries, weights=weights, top=top
            )
            rank_window = Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
            ranked = self.blocks.mapInArrow(search_partition, schema).select(
                "item_id",
                row_number().over(rank_window).alias("rank"),
                "doc_id",
                "score",
            )
            return staged(ranked.filter(col("rank") <= top))

        return union(*map(rank_batch, range(num_batches)))

    def _holders(self, queries: _Queries) -> np.ndarray:
        """Return the document frequency of each query term across the whole index."""

        def sum_doc_freqs(batches: Batches) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(queries.terms), np.int64)
            for batch in batches:
                for row_idx in range(len(batch)):
                    term_ids = queries.ids_in(read_vocabulary(batch, row_idx))
                    counts += read_array(batch, "holders", row_idx)[term_ids] * (
                        term_ids >= 0
                    )
            yield pa.record_batch(
                {"term": np.flatnonzero(counts), "holders": counts[counts > 0]}
            )

        term_stats = self.blocks.select("vocabulary", "holders")
        partial_counts = term_stats.mapInArrow(sum_doc_freqs, "term long, holders long")
        totals = (
            partial_counts.groupBy("term")
            .agg(F.sum("holders").alias("holders"))
            .toArrow()
        )
        doc_freqs = np.zeros(len(queries.terms), np.int64)
        doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
        return doc_freqs


def _count_documents_and_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        doc_lengths = count_terms(chunk["text"])
        yield pa.record_batch(
            {"documents": [np.count_nonzero(doc_lengths)], "terms": [doc_lengths.sum()]}
        )


def _build_index_blocks(
    batches: Batches, scoring: Bm25, totals: tuple[int, int], size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size, DOCUMENT_BYTES):
        terms = split_terms(chunk["text"])
        if len(terms.ids):
            norms = scoring.norms(terms.per_text, *totals)
            yield Block.of(chunk["doc_id"].to_numpy(), terms, norms).as_row()


def _find_top_documents(
    batches: Batches, queries: _Queries, weights: np.ndarray, top: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k documents in a partition, carrying its threshold across blocks."""
    hashes = hash_terms(queries.terms)
    collectors = [TopDocuments(top) for _ in queries.term_numbers]
    if not collectors:
        return
    for batch in batches:
        for row_idx in range(len(batch)):
            block = Block.from_row(batch, row_idx)
            term_ids = queries.ids_in(block.vocabulary)
            is_active = (term_ids >= 0) & (weights > 0)
            impact_steps = block.upper_steps(hashes[:, is_active])
            term_to_row = np.cumsum(is_active) - 1
            for term_idx, collector in zip(queries.term_numbers, collectors):
                active_idx = term_idx[is_active[term_idx]]
                quantized_bounds = weights[active_idx].astype(float) @ impact_steps[
                    term_to_row[active_idx]
                ].astype(float)
                upper_bounds = IMPACT_STEP * quantized_bounds.astype(np.int64)
                collector.challenge(
                    block, upper_bounds, term_ids[active_idx], weights[active_idx]
                )
    yield pa.record_batch(
        {
            "item_id": queries.item_ids.take(
                lengths_to_row_indices(
                    [len(collector.scores) for collector in collectors]
                )
            ),
            "doc_id": np.concatenate([collector.doc_ids for collector in collectors]),
            "score": np.concatenate([collector.scores for collector in collectors]),
        }
    )
