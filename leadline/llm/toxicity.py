"""Toxicity scoring with weak supervision.

1. Lexicons and patterns act as labeling functions (voters) on every document. If hand labels
   include toxic texts that no lexicon matches, such as texts in an unsupported language, an
   additional lexicon is mined from them.
2. A generative label model learns the voters' accuracies and correlations from the votes on the
   whole corpus, and converts each document's votes into a probability.
3. A logistic regression is fitted to those probabilities. Its features include both the votes and
   the words and prefixes correlated with them, so it generalizes to texts where all voters abstain.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from leadline.llm.arrays import to_list_array, lengths_to_row_indices, sigmoid
from leadline.llm.corpus import clean_labels, sample_documents, sanitize_text, staged
from leadline.llm.label_model import (
    MAX_VOTERS,
    UNKNOWN,
    LabelModel,
    pack_votes,
    unpack_votes,
)
from leadline.llm.optimize import minimize
from leadline.llm.terms import (
    SparseMatrix,
    WordSets,
    select_covering_terms,
    find_discriminative_terms,
)
from leadline.llm.texts import map_texts
from leadline.llm.voters import DEFAULT_VOTERS, Lexicon, Voters

TRAINING_STEPS = 200

# Hit thresholds at which the mined lexicon votes, and the expected chance hits per distinct word.
QUORUMS = (1, 2, 3)
CHANCE_HIT_RATE = 1 / 500

# Many terms correlate with the label by chance, so they get a stronger L2 penalty than the voters.
VOTE_PENALTY = 0.003
TERM_PENALTY = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with ``weights`` for the voters, the terms and the bias."""

    voters: Voters
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

        The score is the probability that the text is toxic. Null or empty texts score like any
        non-toxic text. Each row is scored only on its own ``text``, without truncation. Existing
        columns with these two names are replaced, and all others are preserved.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(self.features(texts).times(self.weights, len(texts)))
            )

        scored = docs.withColumn(
            "score", map_texts(predict_proba, sanitize_text(), "double")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def voter_accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each voter that voted at least once."""
        names = np.take(self.voters.names, self.label_model.active).tolist()
        return dict(zip(names, self.label_model.accuracies().tolist()))

    def features(self, texts: pa.Array) -> SparseMatrix:
        """Build the feature matrix of votes, log-scaled term hit counts and a bias column."""
        words = WordSets.of(texts)
        votes = self.voters.votes(texts, words)
        hits = words.count(self.terms)
        all_rows = np.arange(len(texts))
        term_offset = votes.shape[1]
        return _build_sparse_matrix(
            (*np.nonzero(votes), 1),
            (hits.rows, term_offset + hits.columns, np.log1p(hits.values)),
            (all_rows, term_offset + len(self.terms), 1),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = DEFAULT_VOTERS,
    max_documents: int = 10_000,
    deduplicate: bool = True,
) -> ToxicityModel:
    """Train a toxicity model on a corpus and optional hand ``labels`` (``doc_id``, ``label``).

    The label model uses the votes on all documents. Lexicon mining and classifier training each use
    a sample of at most ``max_documents``, with no limit on the number of discriminative terms.
    Null and conflicting labels are ignored. With no training documents, every text scores 0.5. If
    ``deduplicate`` is set, sampled texts that appear to be duplicates are counted once.
    """
    if labels is None:
        labels = docs.sparkSession.createDataFrame([], "doc_id long, label int")
    labels = staged(clean_labels(labels))
    voters = _with_mined_lexicon(
        voters, sample_documents(docs, labels, max_documents, deduplicate)
    )
    label_model = _fit_label_model(docs, labels, voters)

    def compute_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(voters.votes(texts, WordSets.of(texts))))

    doc_labels = docs.select("doc_id").distinct().join(labels, "doc_id", "left")
    sample = staged(
        sample_documents(docs, doc_labels, max_documents, deduplicate).withColumn(
            "label",
            coalesce("label", map_texts(compute_posterior, col("text"), "double")),
        )
    )
    model = ToxicityModel(
        voters, label_model, find_discriminative_terms(sample), np.empty(0)
    )
    penalties = np.full(len(voters.names) + len(model.terms) + 1, VOTE_PENALTY)
    penalties[len(voters.names) : -1] = TERM_PENALTY
    features, targets = _collect_features(sample, model.features)
    return replace(model, weights=_fit_logistic(features, targets, penalties))


def _with_mined_lexicon(voters: Voters, labeled_docs: DataFrame) -> Voters:
    """Add voters for terms mined from the toxic texts that the existing lexicons miss.

    These terms may also have harmless uses, so one voter is added per hit threshold and the label
    model learns how many hits are needed.
    """
    terms = find_discriminative_terms(labeled_docs)
    num_lexicons = len(voters.lexicons)

    def extract_features(texts: pa.Array) -> SparseMatrix:
        words = WordSets.of(texts)
        is_covered = voters.votes(texts, words)[:, :num_lexicons].any(axis=1)
        return _build_sparse_matrix(
            words.count(terms), (np.flatnonzero(is_covered), len(terms), 1)
        )

    features, labels = _collect_features(labeled_docs, extract_features)
    is_hit = features.columns < len(terms)
    hits = SparseMatrix(*(array[is_hit] for array in features))
    is_covered = np.isin(np.arange(len(labels)), features.rows[~is_hit])
    mined_terms = select_covering_terms(
        terms, hits, (labels == 1) & ~is_covered, labels == 0
    )
    new_lexicons = {
        f"mined_{min_hits}": Lexicon(mined_terms, min_hits, CHANCE_HIT_RATE)
        for min_hits in QUORUMS
        if mined_terms
    }
    return replace(voters, lexicons={**voters.lexicons, **new_lexicons})


def _fit_label_model(docs: DataFrame, labels: DataFrame, voters: Voters) -> LabelModel:
    """Fit the label model to document counts grouped by vote pattern and hand label.

    The number of voters bounds the size of the table collected to the driver.
    """
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(f"the label model takes at most {MAX_VOTERS} voters")

    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(pack_votes(voters.votes(texts, WordSets.of(texts))))

    doc_votes = docs.select(
        "doc_id", map_texts(encode_votes, sanitize_text(), "long").alias("ballot")
    )
    with_labels = doc_votes.join(labels, "doc_id", "left").fillna(UNKNOWN, "label")
    pattern_counts = (
        with_labels.groupBy("ballot", "label")
        .count()
        .orderBy("ballot", "label")
        .toArrow()
    )
    packed_votes, hand_labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    return LabelModel.fit(
        unpack_votes(packed_votes, len(voters.names)), hand_labels, counts
    )


def _build_sparse_matrix(*parts: tuple) -> SparseMatrix:
    """Build a sparse matrix from ``(rows, columns, values)`` triples, broadcasting scalars."""
    rows, columns, values = map(
        np.concatenate, zip(*(np.broadcast_arrays(*p) for p in parts))
    )
    order = np.argsort(rows, kind="stable")
    return SparseMatrix(rows[order], columns[order], values[order].astype(np.float32))


def _collect_features(
    sample: DataFrame, extract_features: Callable[[pa.Array], SparseMatrix]
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect a bounded sample's features and labels. Only nonzero entries go to the driver."""

    def extract_sparse_rows(texts: pa.Array) -> pa.Array:
        rows, columns, values = extract_features(texts)
        entries = pa.StructArray.from_arrays([columns, values], ["column", "value"])
        return to_list_array(entries, np.bincount(rows, minlength=len(texts)))

    return_type = "array<struct<column: long, value: float>>"
    with_features = sample.withColumn(
        "cells", map_texts(extract_sparse_rows, col("text"), return_type)
    )
    table = with_features.drop("text").toArrow().sort_by("doc_id")
    entries = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    row_indices = lengths_to_row_indices(entries.value_lengths().to_numpy())
    return SparseMatrix(row_indices, columns, values), table["label"].to_numpy()


def _fit_logistic(
    features: SparseMatrix, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression to sparse features and soft labels."""
    rows, columns, values = features

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features.times(weights, len(targets))
        loss = (
            np.logaddexp(0, log_odds).sum()
            - targets @ log_odds
            + penalties @ weights**2 / 2
        )
        errors = (sigmoid(log_odds) - targets)[rows]
        return (
            loss,
            np.bincount(columns, values * errors, len(weights)) + penalties * weights,
        )

    return minimize(objective, np.zeros(len(penalties)), TRAINING_STEPS)
