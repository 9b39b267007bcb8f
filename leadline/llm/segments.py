"""Content-defined text segmentation, to co-locate identical passages without a global sort.

A *window* is any ``width`` consecutive bytes of a text. Its *anchor* is its minimizer: the minimum
hash among its substrings of half that width. Identical windows have the same anchor regardless of
position. Adjacent windows usually share an anchor, and a *segment* is the bytes covered by such a
run of windows. Every window therefore belongs to exactly one segment, and all its repeats belong to
segments with the same anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from leadline.llm.arrays import (
    SPLITMIX_GAMMA,
    get_bytes_and_offsets,
    lengths_to_row_indices,
    concat_ranges,
    mix64,
)
from leadline.llm.texts import iter_chunk_bounds

# Hashing makes many passes over eight bytes per input byte, so a batch should fit in the CPU cache.
HASH_BATCH_SIZE = 2**15


class Segments(NamedTuple):
    """The text index, start offset, length and anchor of each segment, ordered by position."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray

    def select(self, mask: np.ndarray) -> "Segments":
        return Segments(*(column[mask] for column in self))


def split_into_segments(texts: pa.Array, width: int) -> Segments:
    """Split one or more byte strings into segments, skipping strings shorter than ``width``."""
    batches = []
    for offset, count in iter_chunk_bounds(texts, HASH_BATCH_SIZE):
        segments = _cut(*get_bytes_and_offsets(texts.slice(offset, count)), width)
        batches.append(segments._replace(owners=segments.owners + offset))
    return Segments(*map(np.concatenate, zip(*batches)))


def _cut(data: np.ndarray, offsets: np.ndarray, width: int) -> Segments:
    ngram_size = max(1, (width - 1) // 2)
    ngrams_per_window = width - ngram_size + 1
    minimizers = _sliding_minimum(
        _hash_ngrams(data, ngram_size, len(data) + width), ngrams_per_window
    )

    window_start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    is_boundary = np.concatenate(
        [[True], minimizers[1 : len(data) + 1] != minimizers[: len(data)]]
    )
    is_boundary[offsets] = is_boundary[window_start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    text_idx = np.searchsorted(offsets, starts, side="right") - 1

    # Periodic text can keep one anchor indefinitely, so split long runs to bound segment length.
    segment_counts = np.where(
        starts < window_start_limits[text_idx],
        -(-window_counts // ngrams_per_window),
        0,
    )
    run_idx = lengths_to_row_indices(segment_counts)
    offsets_in_run = concat_ranges(segment_counts) * ngrams_per_window
    return Segments(
        text_idx[run_idx],
        (starts - offsets[text_idx])[run_idx] + offsets_in_run,
        np.minimum(window_counts[run_idx] - offsets_in_run, ngrams_per_window)
        + width
        - 1,
        mix64(minimizers[starts[run_idx]]).view(np.int64),
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int, count: int) -> np.ndarray:
    """Hash the byte n-grams at the first ``count`` positions, zero-padding past the end."""
    padded = np.concatenate(
        [data, np.zeros(count + ngram_size + 8 - len(data), dtype=np.uint8)]
    )
    uint64_view = np.ndarray(count + ngram_size, "<u8", padded, strides=1)
    word_hashes = mix64(uint64_view & np.uint64(256 ** min(ngram_size, 8) - 1))
    hashes = word_hashes[max(ngram_size - 8, 0) :][:count]
    for offset in range(0, ngram_size - 8, 8):
        hashes = hashes * SPLITMIX_GAMMA + word_hashes[offset : offset + count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
