"""Forward index blocks, with a sketch per document that gives an upper bound on its scores.

A document's term impacts are compressed into a short vector: each term is hashed to a few
coordinates, and each coordinate stores the maximum impact hashed to it. The minimum over a term's
coordinates is therefore at least its true impact, and usually 0 for an absent term (Bruch, Nardini,
Ingber and Liberty, "An approximate algorithm for maximum inner product search over streaming sparse
vectors", 2023). Sketch width scales with document size, so bounds are equally tight for long and
short texts.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from leadline.llm.texts import Words

# A term is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z is lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPACE = ord(" ")
_TERM_BYTES = {*(string.digits + string.ascii_letters).encode(), *range(128, 256)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _TERM_BYTES else SPACE for byte in range(256)
).lower()

# Sketches quantize each impact to one byte, rounding up to a multiple of IMPACT_STEP.
MAX_IMPACT = 1_000_000
IMPACT_STEP = -(-MAX_IMPACT // 255)

# These settings give a false positive rate of at most about 1 in 40 for absent terms.
NUM_HASHES = 4
COORDINATES_PER_TERM = 8
MIN_SKETCH_WIDTH = 256

ARRAY_DTYPES = {
    "holders": "<i4",
    "doc_ids": "<i8",
    "norms": "<i8",
    "sizes": "<i4",
    "term_ids": "<i4",
    "frequencies": "<i4",
    "sketches": "u1",
}
BLOCK_SCHEMA = ", ".join(
    ["documents int, vocabulary string", *(f"{n} binary" for n in ARRAY_DTYPES)]
)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores and ties are reproducible across machines."""

    k1_tenths: int = 8
    b_percent: int = 90

    def norms(self, lengths: np.ndarray, num_docs: int, total_terms: int) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / mean length)``, scaled by 1000 and rounded down."""
        relative_lengths = (
            self.b_percent * num_docs * lengths.astype(object) // max(total_terms, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def impacts(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each term's score contribution per unit of weight, at most ``MAX_IMPACT``."""
        scaled_freqs = 1000 * term_freqs.astype(np.int64)
        return MAX_IMPACT * scaled_freqs // (scaled_freqs + norms)

    @staticmethod
    def weights(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the non-negative inverse document frequency, scaled by 1000 and rounded down."""
        return np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )


@dataclass(frozen=True)
class Block:
    """An index block of documents sorted by ``sizes``, their distinct term counts.

    Each document has ascending ``term_ids`` into the block's ``vocabulary``, with matching
    ``frequencies``. The ``sketches`` of equal width form a matrix with one row per coordinate.
    """

    vocabulary: pa.Array
    holders: np.ndarray
    doc_ids: np.ndarray
    norms: np.ndarray
    sizes: np.ndarray
    term_ids: np.ndarray
    frequencies: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, terms: Words, norms: np.ndarray) -> "Block":
        """Build a block from tokenized documents, skipping those with no terms."""
        vocab_size = len(terms.vocabulary)
        posting_keys, term_freqs = np.unique(
            terms.owners() * vocab_size + terms.ids, return_counts=True
        )
        sizes = np.bincount(posting_keys // vocab_size, minlength=len(doc_ids))
        order = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0) :]
        postings = concat_ranges(sizes[order], lengths_to_offsets(sizes)[order])
        term_ids = posting_keys[postings] % vocab_size
        term_freqs = term_freqs[postings]
        doc_ids = doc_ids[order]
        norms = norms[order]
        sizes = sizes[order]

        impacts = Bm25.impacts(term_freqs, np.repeat(norms, sizes))
        sketches = _build_sketches(
            hash_terms(terms.vocabulary)[:, term_ids], impacts, sizes
        )
        doc_freqs = np.bincount(term_ids, minlength=vocab_size)
        return cls(
            terms.vocabulary,
            doc_freqs,
            doc_ids,
            norms,
            sizes,
            term_ids,
            term_freqs,
            sketches,
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row_index: int) -> "Block":
        return cls(
            read_vocabulary(batch, row_index),
            *(read_array(batch, name, row_index) for name in ARRAY_DTYPES),
        )

    def as_row(self) -> pa.RecordBatch:
        vocab_list = pa.ListArray.from_arrays(
            [0, len(self.vocabulary)], self.vocabulary
        )
        return pa.record_batch(
            {
                "documents": pa.array([len(self.doc_ids)], pa.int32()),
                "vocabulary": pc.binary_join(vocab_list, " "),
                **{
                    name: [getattr(self, name).astype(ARRAY_DTYPES[name]).tobytes()]
                    for name in ARRAY_DTYPES
                },
            }
        )

    def upper_steps(self, hashes: np.ndarray) -> np.ndarray:
        """Return an impact upper bound per hashed term and document, in ``IMPACT_STEP`` units."""
        widths, counts = _width_classes(self.sizes)
        matrices = np.split(self.sketches, lengths_to_offsets(widths * counts)[1:-1])
        bounds = (
            matrix.reshape(width, -1)[hashes & (width - 1)].min(axis=0)
            for matrix, width in zip(matrices, widths)
        )
        return np.hstack(list(bounds))

    def impacts(self, doc_indices: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return the exact impacts of the given terms, with one row per requested document."""
        lookup_keys = doc_indices[:, None] * len(self.vocabulary) + term_ids
        positions = self._pairs.searchsorted(lookup_keys).clip(max=len(self._pairs) - 1)
        impacts = Bm25.impacts(
            self.frequencies[positions], self.norms[doc_indices, None]
        )
        return impacts * (self._pairs[positions] == lookup_keys)

    @cached_property
    def _pairs(self) -> np.ndarray:
        return lengths_to_row_indices(self.sizes) * len(self.vocabulary) + self.term_ids


def read_vocabulary(batch: pa.RecordBatch, row_index: int) -> pa.Array:
    return pc.split_pattern(batch["vocabulary"].slice(row_index, 1), " ").flatten()


def read_array(batch: pa.RecordBatch, name: str, row_index: int) -> np.ndarray:
    return np.frombuffer(batch[name][row_index].as_buffer(), ARRAY_DTYPES[name])


def split_terms(texts: pa.Array) -> Words:
    data, offsets = _normalize_text_bytes(texts)
    return Words.split(to_binary_array(data, np.diff(offsets)).view(pa.string()))


def count_terms(texts: pa.Array) -> np.ndarray:
    """Count the terms in each text without materializing them."""
    data, offsets = _normalize_text_bytes(texts)
    is_boundary = np.concatenate([[True], data == SPACE])
    is_boundary[offsets] = True
    return np.diff(
        np.flatnonzero(is_boundary[:-1] & (data != SPACE)).searchsorted(offsets)
    )


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Hash the terms, returning one row per hash function. Collisions only loosen the bounds."""
    checksums = np.fromiter(
        map(zlib.crc32, terms.cast(pa.binary()).to_numpy(False)), np.uint64
    )
    seeds = np.arange(NUM_HASHES, dtype=np.uint64)[:, None] << 32
    return (mix64(checksums | seeds) >> 1).view(np.int64)


def _normalize_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    return (
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )


def _width_classes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the power-of-two sketch widths and their document counts. ``sizes`` must be sorted."""
    min_widths = np.maximum(
        COORDINATES_PER_TERM * sizes.astype(np.int64), MIN_SKETCH_WIDTH
    )
    widths = np.int64(1) << np.frexp(min_widths - 1)[1]
    run_starts, counts = find_runs(widths)
    return widths[run_starts], counts


def _build_sketches(
    hashes: Sequence[np.ndarray], impacts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    widths, counts = _width_classes(sizes)
    offsets = lengths_to_offsets(widths * counts)
    columns = np.repeat(concat_ranges(counts, offsets[:-1]), sizes)
    width_indices = np.repeat(lengths_to_row_indices(counts), sizes)
    masks = (widths - 1)[width_indices]
    strides = counts[width_indices]
    quantized_impacts = (-(-impacts // IMPACT_STEP)).astype(np.uint8)
    sketches = np.zeros(offsets[-1], np.uint8)
    for posting_hashes in hashes:
        np.maximum.at(
            sketches, columns + (posting_hashes & masks) * strides, quantized_impacts
        )
    return sketches
