"""Find maximal repeats across many short strings using an enhanced suffix array.

Suffixes with a common prefix form a contiguous interval of the suffix array, and these intervals
nest like the nodes of a suffix tree. A single stack-based pass over the longest common prefix (LCP)
array visits them all (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix
arrays", 2004). An interval's prefix is right-maximal: it cannot be extended to the right in all its
occurrences. If the preceding bytes also differ, it is a maximal repeat, and the interval lists all
of its occurrences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from leadline.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

NO_PRECEDING_BYTE = -1


class SuffixArray(NamedTuple):
    """Sorted suffixes, each stored as a string index, a start offset and a length.

    ``common`` is the LCP array with a trailing 0 sentinel: ``common[i]`` is the length of the
    prefix shared by suffixes ``i - 1`` and ``i``. ``before[i]`` is the byte that precedes suffix
    ``i`` in its string.
    """

    strings: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    common: np.ndarray
    before: np.ndarray


class Occurrences(NamedTuple):
    """Locations of repeats, ordered by repeat id."""

    repeats: np.ndarray
    strings: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def build_suffix_array(strings: pa.Array, min_length: int) -> SuffixArray:
    """Index all suffixes of at least ``min_length`` bytes. No input string may be shorter."""
    data, offsets = get_bytes_and_offsets(strings)
    sizes = np.diff(offsets)
    string_idx = lengths_to_row_indices(sizes - min_length + 1)
    starts = concat_ranges(sizes - min_length + 1)
    lengths = sizes[string_idx] - starts
    positions = offsets[string_idx] + starts
    max_length = sizes.max()

    # The sort key is the zero-padded suffix, then its length to distinguish padding from real zeros.
    padded = np.concatenate([data, np.zeros(max_length + 4, dtype=np.uint8)])
    keys = sliding_window_view(padded, max_length + 4)[positions]
    keys *= np.tri(max_length + 1, max_length + 4, -1, dtype=np.uint8)[lengths]
    keys[:, max_length:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{max_length + 4}").ravel())
    keys = keys[order]
    starts = starts[order]
    lengths = lengths[order]

    is_mismatch = keys[1:] != keys[:-1]
    is_mismatch[:, max_length] = True
    lcp = np.minimum(is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    preceding_bytes = np.where(
        starts > 0, data[positions[order] - 1].astype(np.int16), NO_PRECEDING_BYTE
    )
    return SuffixArray(
        string_idx[order], starts, lengths, np.pad(lcp, 1), preceding_bytes
    )


def iter_lcp_intervals(
    lcp: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (depth, start, exclusive end) for each LCP interval of depth at least ``min_length``.

    Intervals are yielded in post-order (children first). Ranges outside these intervals are skipped.
    """
    depths = np.where(lcp >= min_length, lcp, 0)
    boundaries = np.flatnonzero(np.diff(depths, prepend=0))
    stack = [(0, 0)]
    for position, depth in zip(boundaries.tolist(), depths[boundaries].tolist()):
        start = position - 1
        while stack[-1][0] > depth:
            closed_depth, start = stack.pop()
            yield closed_depth, start, position
        if stack[-1][0] < depth:
            stack.append((depth, start))


def find_maximal_repeats(
    strings: pa.Array, is_repeated: np.ndarray, min_length: int
) -> Occurrences:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes in distinct strings.

    Strings flagged in ``is_repeated`` are treated as if they appeared twice. String boundaries act
    as unique sentinels that never match.
    """
    suffixes = build_suffix_array(strings, min_length)
    intervals = np.fromiter(
        iter_lcp_intervals(suffixes.common, min_length), dtype=(np.int64, 3)
    )

    at_start = suffixes.before == NO_PRECEDING_BYTE
    cumulative_changes = lengths_to_offsets(
        (suffixes.before[1:] != suffixes.before[:-1]) | at_start[1:]
    )
    intervals = intervals[
        cumulative_changes[intervals[:, 2] - 1] > cumulative_changes[intervals[:, 1]]
    ]

    # A repeated string that is not a substring of any other appears only as a leaf of the tree.
    is_unique = suffixes.lengths > np.maximum(suffixes.common[1:], suffixes.common[:-1])
    leaves = np.flatnonzero(at_start & is_unique & is_repeated[suffixes.strings])
    intervals = np.concatenate(
        [intervals, np.column_stack([suffixes.lengths[leaves], leaves, leaves + 1])]
    )

    depths, starts, ends = intervals.T
    repeat_ids = lengths_to_row_indices(ends - starts)
    suffix_idx = concat_ranges(ends - starts, starts)
    return Occurrences(
        repeat_ids,
        suffixes.strings[suffix_idx],
        suffixes.starts[suffix_idx],
        depths[repeat_ids],
    )
