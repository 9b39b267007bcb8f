"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Line features are based on word shapes and repetition, never on the words themselves, so one model
works for all languages with space-delimited words. The CRF also uses the features of the previous
and next lines, so a short heading is classified in context.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from leadline.llm.arrays import (
    SPLITMIX_GAMMA,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)
from leadline.llm.corpus import clean_labels, sample_documents, sanitize_text, staged
from leadline.llm.crf import ChainField
from leadline.llm.texts import Words, map_texts, iter_chunks

# Punctuation that surrounds words in ordinary prose, and characters that end a sentence.
PROSE_PUNCTUATION = ".,;:'\"()“”‘’«»"
SENTENCE_TERMINATORS = ".!?…"
SHORT_WORD, LONG_WORD = 3, 20
NUM_LINE_FEATURES = 31


class Lines(NamedTuple):
    """The non-blank lines of a batch of texts, with per-text line counts and line features."""

    per_text: np.ndarray
    texts: pa.Array
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        split = pc.split_pattern(texts, "\n")
        words = Words.split(split.flatten())
        non_blank = np.flatnonzero(words.per_text)
        lines = split.flatten().take(non_blank)
        doc_indices = lengths_to_row_indices(split.value_lengths())[non_blank]
        features = _extract_line_features(
            lines, words._replace(per_text=words.per_text[non_blank]), doc_indices
        )
        return cls(np.bincount(doc_indices, minlength=len(texts)), lines, features)


@dataclass(frozen=True)
class QualityModel:
    field: ChainField

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

        The score is the expected fraction of characters in good lines. Null, empty and blank texts
        score 0. Each row is scored independently on its full ``text``, without truncation. Existing
        ``score`` and ``predicted`` columns are overwritten; all other columns are preserved.
        """
        scored = docs.withColumn(
            "score", map_texts(self._score_texts, sanitize_text(), "double")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def line_scores(self) -> Column:
        """Return each non-blank ``line`` of ``text`` with its probability of being ``good``."""
        return_type = "array<struct<line: string, good: double>>"
        return map_texts(self._label_lines, sanitize_text(), return_type)

    def _marginals(self, lines: Lines) -> np.ndarray:
        features = _add_neighbour_features(lines.features, lines.per_text)
        return self.field.marginals(features, lines.per_text)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        doc_indices = lengths_to_row_indices(lines.per_text)
        lengths = pc.utf8_length(lines.texts).to_numpy()
        good_chars = np.bincount(
            doc_indices, lengths * self._marginals(lines), len(texts)
        )
        return pa.array(
            (good_chars / np.bincount(doc_indices, lengths, len(texts)).clip(1)).clip(
                0, 1
            )
        )

    def _label_lines(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        scored_lines = pa.StructArray.from_arrays(
            [lines.texts, self._marginals(lines)], ["line", "good"]
        )
        return to_list_array(scored_lines, lines.per_text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 50_000,
    max_lines_per_document: int = 1_000,
    deduplicate: bool = True,
) -> "QualityModel":
    """Train on a sample of at most ``max_documents`` documents and ``max_lines`` lines.

    A document longer than ``max_lines_per_document`` contributes that many consecutive lines, at an
    offset derived from a hash of its id. ``labels`` has the columns ``doc_id`` and ``label`` (1 for
    good), and lines inherit their document's label. Each training sequence concatenates two
    documents; otherwise the CRF would never see a transition between different labels.
    Null and conflicting labels are ignored. With no usable labels, every line scores 0.5.
    If ``deduplicate`` is set, sampled texts that appear to be duplicates are counted once.
    """
    sample = sample_documents(docs, clean_labels(labels), max_documents, deduplicate)
    lines = sample.withColumn("draw", xxhash64("doc_id")).mapInArrow(
        lambda batches: _sample_labelled_lines(batches, max_lines_per_document),
        "draw long, line long, label int, features array<double>",
    )
    lines = staged(staged(lines).orderBy("draw", "line").limit(max_lines)).toArrow()
    lines = lines.sort_by([("draw", "ascending"), ("line", "ascending")])
    _, line_counts = find_runs(lines["draw"].to_numpy())
    features = lines["features"].combine_chunks().flatten().to_numpy()
    context_features = _add_neighbour_features(
        features.reshape(-1, NUM_LINE_FEATURES), line_counts
    )
    sequence_lengths = np.bincount(lengths_to_row_indices(line_counts) // 2)
    return QualityModel(
        ChainField.fit(context_features, lines["label"].to_numpy(), sequence_lengths)
    )


def _sample_labelled_lines(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = Lines.of(chunk["text"])
        start_offsets = chunk["draw"].to_numpy() % (lines.per_text - limit + 1).clip(1)
        doc_indices = lengths_to_row_indices(lines.per_text)
        positions = concat_ranges(lines.per_text, -start_offsets)
        yield pa.record_batch(
            {
                "draw": chunk["draw"].take(doc_indices),
                "line": positions,
                "label": chunk["label"].take(doc_indices),
                "features": to_list_array(
                    lines.features.ravel(), np.full(len(doc_indices), NUM_LINE_FEATURES)
                ),
            }
        ).filter((positions >= 0) & (positions < limit))


def _add_neighbour_features(
    features: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features.

    At a text boundary, the line's own features are used in place of the missing neighbour's.
    """
    indices = np.arange(len(features))
    positions = concat_ranges(line_counts)
    prev_indices = indices - (positions > 0)
    next_indices = indices + (positions < np.repeat(line_counts - 1, line_counts))
    return np.column_stack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones(len(indices)),
        ]
    )


def _extract_line_features(
    lines: pa.Array, words: Words, doc_indices: np.ndarray
) -> np.ndarray:
    """Return per-line word feature fractions, their square roots and three line-level features."""
    line_indices = words.owners()
    word_features = [
        shape[words.ids] for shape in _extract_word_shape_features(words.vocabulary)
    ]
    ids = words.ids.astype(np.uint64)
    trigram_hashes = (
        ids * SPLITMIX_GAMMA + np.roll(ids, 1)
    ) * SPLITMIX_GAMMA + np.roll(ids, 2)
    positions = concat_ranges(words.per_text)
    word_features += [
        (ids == np.roll(ids, 1)) & (positions > 0),
        _seen_before(line_indices, ids),
        _seen_before(
            np.where(positions > 1, doc_indices[line_indices], ~np.arange(len(ids))),
            trigram_hashes,
        ),
    ]
    starts = lengths_to_offsets(words.per_text)[:-1]
    counts = [
        np.add.reduceat(feature, starts, dtype=np.int64) for feature in word_features
    ]
    fractions = np.column_stack(counts) / words.per_text[:, None]
    char_counts = pc.utf8_length(lines).to_numpy()
    line_codes = lines.dictionary_encode().indices.to_numpy().astype(np.uint64)
    line_features = (
        np.log(words.per_text).clip(max=6) / 6,
        np.log(char_counts / words.per_text).clip(max=4) / 4,
        _seen_before(doc_indices, line_codes),
    )
    return np.column_stack([fractions, np.sqrt(fractions), *line_features])


def _extract_word_shape_features(words: pa.Array) -> list[np.ndarray]:
    """Return context-independent boolean features for each word."""
    trimmed = pc.utf8_trim(words, PROSE_PUNCTUATION)
    fully_trimmed = pc.ascii_trim(trimmed, string.punctuation)
    features = (
        pc.utf8_is_alpha(trimmed),
        pc.utf8_is_lower(words),
        pc.utf8_is_title(words),
        pc.utf8_is_upper(words),
        pc.utf8_is_digit(fully_trimmed),
        pc.invert(pc.utf8_is_alnum(fully_trimmed)),
        pc.not_equal(trimmed, fully_trimmed),
        pc.equal(fully_trimmed, ""),
        pc.not_equal(pc.utf8_rtrim(words, SENTENCE_TERMINATORS), words),
        pc.less_equal(pc.utf8_length(trimmed), SHORT_WORD),
        pc.greater(pc.utf8_length(trimmed), LONG_WORD),
    )
    return [feature.to_numpy(zero_copy_only=False) for feature in features]


def _seen_before(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occurred earlier in the same group."""
    codes = pc.dictionary_encode(
        values * SPLITMIX_GAMMA + group_ids.view(np.uint64)
    ).indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
