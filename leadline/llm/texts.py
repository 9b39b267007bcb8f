"""Helpers for processing text within a task, using bounded chunks and per-word caching."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from leadline.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
)

SLAB_BYTES = 2**20
ROW_BYTES = 2**7
CACHED_WORD_BYTES = 2**23

TextFunction = Callable[[pa.Array], pa.Array]


def iter_chunk_bounds(
    texts: pa.Array, size: int = SLAB_BYTES, row_bytes: int = ROW_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` for chunks of about ``size`` bytes, without splitting any text.

    Each row adds ``row_bytes`` of overhead, so that empty texts also count toward the chunk size.
    """
    byte_offsets = get_bytes_and_offsets(texts)[1][:-1] + row_bytes * np.arange(
        len(texts)
    )
    return zip(*find_runs(byte_offsets // size))


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    size: int = SLAB_BYTES,
    row_bytes: int = ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``size`` bytes in the ``text`` column."""
    for batch in batches:
        for start, length in iter_chunk_bounds(batch["text"], size, row_bytes):
            yield batch.slice(start, length)


def map_texts(function: TextFunction, text: Column, kind: str) -> Column:
    """Apply ``function`` to chunks of ``text`` in an Arrow UDF with return type ``kind``.

    The function must return one value per input text.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts.slice(*bounds)) for bounds in iter_chunk_bounds(texts)]
        )

    return arrow_udf(apply_in_chunks, kind)(text)


class Words(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded as ``ids`` into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, per_text: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), per_text
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty strings."""
        parts = pc.ascii_split_whitespace(texts)
        words = cls.of(parts.flatten(), parts.value_lengths().to_numpy())
        is_nonempty = words.ids != words.vocabulary.index("").as_py()
        if is_nonempty.all():
            return words
        return cls(
            words.vocabulary, words.ids[is_nonempty], words.sum_per_text(is_nonempty)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_row_indices(self.per_text)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per word, within each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.per_text)])


class WordCache:
    """A size-limited cache for the results of an expensive per-word function.

    Frequent words tend to appear early, so nothing is evicted. Once the cache is full, misses are
    computed without being stored.
    """

    def __init__(self, compute: TextFunction):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values: list[pa.Array] = []

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        indices = pc.index_in(vocabulary, self._words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(indices < 0)
        indices[missing] = len(self._words) + np.arange(len(missing))
        new_words = vocabulary.take(missing)
        values = pa.concat_arrays([*self._values, self._compute(new_words)])
        if self._words.nbytes < CACHED_WORD_BYTES:
            self._words, self._values = pa.concat_arrays([self._words, new_words]), [
                values
            ]
        return values.take(indices)
