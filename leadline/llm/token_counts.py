"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces in a word, ordered by end position. A Viterbi
forward pass then tracks only the best score and its token count at each position, with no lattice
or backtracking. The rules match the unigram model of the ``tokenizers`` library:

- Scores are summed in double precision. Ties are broken in favor of the longest final piece.
- An out-of-vocabulary character can be consumed as unknown, scoring 10 below the lowest score.
- With byte fallback, unknown characters count as one token per UTF-8 byte. Otherwise, each run of
  unknown characters counts as one token.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from leadline.llm.arrays import to_binary_array, get_bytes_and_offsets
from leadline.llm.corpus import sanitize_text
from leadline.llm.texts import WordCache, Words, map_texts

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramCounter:
    """A unigram token counter, defined by piece ``scores`` and a text normalization function."""

    scores: Mapping[str, float]
    normalize: Callable[[str], str]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> "UnigramCounter":
        """Load the pieces, scores and normalizer from a local SentencePiece model file.

        The model type is ignored: a BPE model is treated as a unigram model with the same pieces
        and scores, which segments text differently from BPE merges.
        """
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(len(model))
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            id_ for id_ in ids if not any(check(id_) for check in reserved_checks)
        ]
        scores = {model.id_to_piece(id_): model.get_score(id_) for id_ in regular_ids}
        return cls(scores, model.normalize, any(map(model.is_byte, ids)))

    def count(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``n_tokens`` column, preserving all other columns.

        Null or empty texts have zero tokens. Rows are neither truncated nor deduplicated.
        """
        return docs.withColumn(
            "n_tokens", map_texts(self.count_texts, sanitize_text(), "long")
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        words = self._split(
            pa.array(map(self.normalize, texts.to_pylist()), pa.string())
        )
        return pa.array(
            words.sum_per_text(self._cache(words.vocabulary).to_numpy()[words.ids])
        )

    def count_word(self, word: str) -> int:
        """Return the number of tokens in the best segmentation of a normalized string."""
        if not self._characters.issuperset(word):
            return self._count_with_unknown(word)
        best_scores = [0.0] + [-np.inf] * len(word)
        counts = [0] * (len(word) + 1)
        # Pieces with the same end position come longest first, so a strict comparison breaks ties.
        for last_index, (length, score) in self._automaton.iter(word):
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
        return counts[-1]

    def _count_with_unknown(self, word: str) -> int:
        """Run the Viterbi pass, representing each unknown character as a step of length 0."""
        unknown = (0, self._unknown_score)
        unknown_steps = (
            (i, unknown) for i, char in enumerate(word) if char not in self._characters
        )
        best_states = [(0.0, 0, False)] + [(-np.inf, 0, False)] * len(word)
        steps = sorted(
            chain(self._automaton.iter(word), unknown_steps), key=itemgetter(0)
        )
        for last_index, (length, score) in steps:
            prev_score, count, prev_unknown = best_states[
                last_index + 1 - (length or 1)
            ]
            if prev_score + score > best_states[last_index + 1][0]:
                if length:
                    count += 1
                else:
                    count += (
                        len(word[last_index].encode())
                        if self.byte_fallback
                        else not prev_unknown
                    )
                best_states[last_index + 1] = (prev_score + score, count, not length)
        return best_states[-1][1]

    def _split(self, texts: pa.Array) -> Words:
        """Split texts before each run of ``SPACE_MARK``, if no token can span that boundary."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._words_are_apart:
            byte0, byte1, byte2 = SPACE_MARK.encode()
            mark_offsets = np.flatnonzero(data == byte0)
            mark_offsets = mark_offsets[
                (data[mark_offsets + 1] == byte1) & (data[mark_offsets + 2] == byte2)
            ]
            is_boundary[mark_offsets] = True
            is_boundary[mark_offsets + 3] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(bounds)).view(pa.string())
        return Words.of(words, np.diff(np.searchsorted(bounds, offsets)))

    @cached_property
    def _words_are_apart(self) -> bool:
        has_multiword_piece = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.scores
        )
        return SPACE_MARK in self.scores and not has_multiword_piece

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(map(self.count_word, words.to_pylist()), "int64")
        )
