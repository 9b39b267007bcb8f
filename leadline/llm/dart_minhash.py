"""Weighted word-shingle sets and their DartMinHash signatures.

Each possible shingle has a weight-by-time plane of pseudorandom points, called *darts*, that are
the same for all texts. A dart *hits* a text if it falls below the text's weight for that shingle.
Each dart also hashes to one signature coordinate, which keeps its earliest hit. The probability
that two texts match in a coordinate then equals their weighted Jaccard similarity. Since only the
first ``k log k`` hits are needed to fill ``k`` coordinates, the cost per shingle does not grow with
``k`` (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadline.llm.arrays import (
    SPLITMIX_GAMMA,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from leadline.llm.texts import Words

# CDF of the number of darts in a unit region, which is Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])

MAX_MATRIX_CELLS = 2**21


class WeightedSets(NamedTuple):
    """A batch of non-empty sets, stored as distinct hashed ``elements`` and their ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, lengths_to_offsets(self.sizes)[:-1])

    def select(self, set_ids: np.ndarray) -> "WeightedSets":
        indices = concat_ranges(
            self.sizes[set_ids], lengths_to_offsets(self.sizes)[set_ids]
        )
        return WeightedSets(
            self.elements[indices], self.weights[indices], self.sizes[set_ids]
        )


def build_shingle_sets(texts: pa.Array, width: int) -> WeightedSets:
    """Build each text's set of lower-case ``width``-word shingles, weighted by 1 + ln(count).

    A text with fewer words, including an empty one, yields a single shingle of all its words.
    """
    words = Words.split(pc.utf8_lower(texts))
    padded_sizes = np.maximum(words.per_text, width)
    offsets = lengths_to_offsets(padded_sizes)
    padded = np.zeros(offsets[-1] + width, dtype=np.uint64)
    padded[concat_ranges(words.per_text, offsets[:-1])] = _hash_strings(
        words.vocabulary
    )[words.ids]
    hashes = np.zeros(offsets[-1], dtype=np.uint64)
    for i in range(width):
        hashes = hashes * SPLITMIX_GAMMA + padded[i : i + len(hashes)]

    n_shingles = padded_sizes - width + 1
    shingles = hashes[concat_ranges(n_shingles, offsets[:-1])]
    text_ids = lengths_to_row_indices(n_shingles)
    for text_shingles in np.split(shingles, lengths_to_offsets(n_shingles)[1:-1]):
        text_shingles.sort()
    starts, counts = find_runs(text_ids, shingles)
    return WeightedSets(
        mix64(shingles[starts]), 1 + np.log(counts), np.bincount(text_ids[starts])
    )


def compute_signatures(
    sets: WeightedSets, length: int, hits: float | None = None
) -> np.ndarray:
    """Compute each set's signature: the hash of its earliest hit in each of ``length`` coordinates.

    About ``hits`` hits are generated per set. The few sets left with an empty coordinate are
    retried with twice as many. The result does not depend on ``hits``.
    """
    hits = hits or length * (math.log(length) + 2)
    set_ids, darts, times = _generate_darts(sets, until=hits / sets.totals())
    slots = set_ids * length + (mix64(darts) % np.uint64(length)).view(np.int64)
    min_times = np.full(len(sets.sizes) * length, np.inf)
    np.minimum.at(min_times, slots, times)
    earliest_hits = np.flatnonzero(times == min_times[slots])
    signatures = np.zeros((len(sets.sizes), length), dtype=np.uint64)
    signatures.flat[slots[earliest_hits]] = darts[earliest_hits]

    incomplete = np.unique(np.flatnonzero(np.isinf(min_times)) // length)
    if len(incomplete):
        signatures[incomplete] = compute_signatures(
            sets.select(incomplete), length, 2 * hits
        )
    return signatures


def compute_band_keys(sets: WeightedSets, bands: int, band_size: int) -> np.ndarray:
    """Compute one LSH key per set and band. Sets share a key if the whole band matches."""
    banded = compute_signatures(sets, bands * band_size).reshape(-1, bands, band_size)
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(band_size):
        keys = mix64(keys + banded[:, :, i])
    return keys.view(np.int64)


def pairwise_weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of every left set with every right set.

    Each element's weight is decomposed into layers, one per distinct value it takes in any set.
    The minimum of two weights is then the sum of their shared layers, which is a matrix product.
    """
    n_left = len(left.sizes)
    n_sets = len(left.sizes) + len(right.sizes)
    elements, weights, sizes = (np.concatenate(pair) for pair in zip(left, right))
    common = np.flatnonzero(
        np.isin(elements, np.intersect1d(left.elements, right.elements))
    )
    common = common[np.lexsort((weights[common], elements[common]))]
    elements = elements[common]
    weights = weights[common]
    set_ids = lengths_to_row_indices(sizes)[common]

    starts, run_lengths = find_runs(elements)
    weight_deltas = np.diff(weights, prepend=0)
    weight_deltas[starts] = weights[starts]
    layers = np.flatnonzero(weight_deltas)
    set_counts = np.repeat(starts + run_lengths, run_lengths)[layers] - layers

    intersection = np.zeros((n_left, n_sets - n_left))
    batch_size = max(1, MAX_MATRIX_CELLS // n_sets)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(layers), batch_size)
    ):
        has_layer = np.zeros((n_sets, len(layers[batch])))
        has_layer[
            set_ids[concat_ranges(set_counts[batch], layers[batch])],
            lengths_to_row_indices(set_counts[batch]),
        ] = 1
        intersection += (has_layer[:n_left] * weight_deltas[layers[batch]]) @ has_layer[
            n_left:
        ].T
    return intersection / (left.totals()[:, None] + right.totals() - intersection)


def _generate_darts(
    sets: WeightedSets, until: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and time of each dart that hits a set before its ``until`` time.

    Each plane is tiled into regions of one weight unit by one time unit. A region's hash determines
    the number and positions of its darts, so only the regions that a set covers are visited.
    """
    n_strips = np.ceil(sets.weights).astype(np.int64)
    element_idx = lengths_to_row_indices(n_strips)
    level = concat_ranges(n_strips)
    strip_hashes = mix64(
        sets.elements[element_idx] + level.view(np.uint64) * SPLITMIX_GAMMA
    )
    coverage = sets.weights[element_idx] - level
    set_ids = lengths_to_row_indices(sets.sizes)[element_idx]

    n_regions = np.ceil(until).astype(np.int64)[set_ids]
    strip_idx = lengths_to_row_indices(n_regions)
    period = concat_ranges(n_regions)
    region_hashes = mix64(
        strip_hashes[strip_idx] + period.view(np.uint64) * SPLITMIX_GAMMA
    )

    n_darts = np.searchsorted(_POISSON_CDF, region_hashes / 2.0**64)
    region_idx = lengths_to_row_indices(n_darts)
    darts = mix64(
        region_hashes[region_idx]
        + concat_ranges(n_darts).view(np.uint64) * SPLITMIX_GAMMA
    )
    weight_offsets, time_offsets = (darts.view(np.uint32).reshape(-1, 2) / 2.0**32).T
    strip_idx = strip_idx[region_idx]
    times = period[region_idx] + time_offsets
    hit_idx = np.flatnonzero(
        (weight_offsets < coverage[strip_idx]) & (times < until[set_ids][strip_idx])
    )
    return set_ids[strip_idx[hit_idx]], darts[hit_idx], times[hit_idx]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(strings)
    indexed_bytes = (concat_ranges(np.diff(offsets)) * 256 + data).view(np.uint64)
    return mix64(
        np.diff(lengths_to_offsets(mix64(indexed_bytes))[offsets]).view(np.uint64)
    )
