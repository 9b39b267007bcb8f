"""Match words and word prefixes in texts, and find the terms that predict a label.

A *term* is a lowercase word, or a prefix followed by ``*`` that matches every word starting with
it. Each distinct word in a text that matches a term counts as one *hit*.
"""

import heapq
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from leadline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_runs,
)
from leadline.llm.texts import Words, iter_chunks

STEM_LENGTHS = range(3, 9)
MIN_PRECISION = 0.6
MIN_TEXTS = 2
MIN_HITS = 5
SUFFICIENT_HITS = 6
COUNTING_CHUNK_BYTES = 2**22

# Words are split on ASCII punctuation. These characters are only trimmed from the ends of words.
NON_ASCII_PUNCTUATION = "¡¿«»‘’“”„–—…"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with nonzero entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, of length ``num_rows``."""
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)


class WordSets(NamedTuple):
    """The distinct words in each of ``size`` texts.

    Stored as parallel arrays of text indices (``owners``) and vocabulary indices (``ids``).
    """

    size: int
    vocabulary: pa.Array
    owners: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordSets":
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        cleaned = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
        )
        words = Words.split(
            to_binary_array(cleaned, np.diff(offsets)).view(pa.string())
        )
        vocabulary = pc.utf8_trim(words.vocabulary, NON_ASCII_PUNCTUATION)
        return cls(
            len(texts),
            vocabulary,
            *_count_distinct_pairs(words.owners(), words.ids)[:2],
        )

    def count(self, terms: Sequence[str]) -> SparseMatrix:
        """Return the document-term matrix of hit counts. ``terms`` must be distinct."""
        by_length = defaultdict(list)
        for term_id, term in enumerate(terms):
            by_length[len(term) - 1 if term.endswith("*") else None].append(term_id)
        pairs = [np.empty((2, 0), dtype=np.int64)]
        for length, term_ids in by_length.items():
            patterns = pa.array(
                [terms[term_id].removesuffix("*") for term_id in term_ids]
            )
            matches = (
                pc.index_in(self._cut(length), patterns)
                .fill_null(-1)
                .to_numpy()[self.ids]
            )
            hits = np.flatnonzero(matches >= 0)
            pairs.append(
                np.stack([self.owners[hits], np.take(term_ids, matches[hits])])
            )
        return SparseMatrix(*_count_distinct_pairs(*np.hstack(pairs)))

    def tally(self, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of per-term statistics.

        ``hits`` is the hit count, ``marked`` is the label-weighted hit count, and ``texts`` is the
        label-weighted document frequency.
        """
        word_lengths = pc.utf8_length(self.vocabulary).to_numpy()[self.ids]
        for length in (None, *STEM_LENGTHS):
            mask, prefixes = (
                word_lengths >= (length or 1),
                self._cut(length).dictionary_encode(),
            )
            rows, ids, hits = _count_distinct_pairs(
                self.owners[mask], prefixes.indices.to_numpy()[self.ids[mask]]
            )
            weights = {
                "hits": hits,
                "marked": labels[rows] * hits,
                "texts": labels[rows],
            }
            sums = {
                name: np.bincount(ids, weight, len(prefixes.dictionary)).astype(float)
                for name, weight in weights.items()
            }
            terms = pc.binary_join_element_wise(
                prefixes.dictionary, "*" if length else "", ""
            )
            yield pa.record_batch({"term": terms, **sums}).filter(sums["hits"] > 0)

    def _cut(self, length: int | None) -> pa.Array:
        return (
            pc.utf8_slice_codeunits(self.vocabulary, 0, length)
            if length
            else self.vocabulary
        )


def find_discriminative_terms(sample: DataFrame) -> list[str]:
    """Return all terms that occur mostly in the ``text`` of rows whose ``label`` is near 1.

    The terms are collected to the driver, so ``sample`` must be bounded in size.
    """

    def compute_term_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, COUNTING_CHUNK_BYTES):
            yield from WordSets.of(chunk["text"]).tally(chunk["label"].to_numpy())

    ranked_terms = (
        sample.select("text", col("label").cast("double"))
        .mapInArrow(
            compute_term_stats, "term string, hits double, marked double, texts double"
        )
        .groupBy("term")
        # Rounding keeps the ranking from depending on the order of summation.
        .agg(
            *(F.round(F.sum(name)).alias(name) for name in ("hits", "marked", "texts"))
        )
        .filter(
            f"marked >= greatest({MIN_HITS}, {MIN_PRECISION} * hits) AND texts >= {MIN_TEXTS}"
        )
        .orderBy(expr("marked - (hits - marked)").desc(), "term")
    )
    return [row.term for row in ranked_terms.collect()]


def select_covering_terms(
    terms: Sequence[str],
    hits: SparseMatrix,
    is_positive: np.ndarray,
    is_negative: np.ndarray,
) -> list[str]:
    """Greedily select terms to cover each positive text with several hits.

    A term's gain is its hits on positive texts, up to the number each text still needs, minus its
    hits on negative texts. Selection stops when no term has enough gain. No word matches more than
    one selected term.
    """
    costs = np.bincount(hits.columns, hits.values * is_negative[hits.rows], len(terms))
    by_term = np.argsort(hits.columns)
    offsets = lengths_to_offsets(np.bincount(hits.columns, minlength=len(terms)))
    hits_needed = np.where(is_positive, SUFFICIENT_HITS, 0.0)
    selected, excluded_stems = set(), set()
    # Lazy greedy: gains never increase, so only the highest one needs to be recomputed.
    heap = [(-np.inf, term_id) for term_id in range(len(terms))]
    while heap:
        priority, term_id = heapq.heappop(heap)
        term = terms[term_id]
        entries = by_term[offsets[term_id] : offsets[term_id + 1]]
        marginal_hits = np.minimum(
            hits.values[entries], hits_needed[hits.rows[entries]]
        )
        gain = marginal_hits.sum() - costs[term_id]
        overlaps = term in excluded_stems or selected & _stems(term)
        if overlaps or gain < MIN_HITS or np.count_nonzero(marginal_hits) < MIN_TEXTS:
            continue
        if gain < -priority:
            heapq.heappush(heap, (-gain, term_id))
        else:
            selected.add(term)
            excluded_stems |= _stems(term)
            hits_needed[hits.rows[entries]] -= marginal_hits
    return sorted(selected)


def _stems(term: str) -> set[str]:
    """Return the prefix terms that match every word matched by ``term``."""
    word = term.removesuffix("*")
    return {f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)}


def _count_distinct_pairs(
    row_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, id and occurrence count of each distinct pair."""
    pairs = np.sort(row_indices << 32 | ids)
    run_starts, counts = find_runs(pairs)
    return pairs[run_starts] >> 32, pairs[run_starts] & 0xFFFFFFFF, counts
