"""Tests for label model parameter recovery and toxicity classification of held-out documents.

The abusive language in these texts is synthetic test data.
"""

import fnmatch
import itertools
import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from leadline.llm import queries
from leadline.llm.corpus import sample_documents
from leadline.llm.label_model import UNKNOWN, LabelModel
from leadline.llm.toxicity import train_toxicity_model
from tests.llm.corpora import (
    documents,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.logs import rows


def test_accuracies_and_correlations_are_learned_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.15
    rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.5, 0.6, 0.1], [0.01, 0.03, 0.02, 0.05, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 3] & (rng.random(len(votes)) < 0.9)
    votes = np.column_stack([votes, correlated_votes])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        vote_patterns.astype(float), np.full(len(counts), UNKNOWN), counts
    )
    accuracies = true_labels @ votes.astype(int) / votes.sum(axis=0)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.08)
    assert model.correlations(1)[3, 5] > 0.7 and abs(model.correlations(1)[0, 1]) < 0.15
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.95


def test_posteriors_and_accuracies_match_brute_force():
    vote_patterns = list(itertools.product((0, 1), repeat=5))
    counts = np.random.default_rng(1).integers(1, 9, len(vote_patterns)) * 3 ** (
        5 - np.sum(vote_patterns, 1)
    )
    model = LabelModel.fit(
        np.array(vote_patterns, float), np.full(len(vote_patterns), UNKNOWN), counts
    )

    def compute_joint_probs(label, prior):
        pairs = list(itertools.combinations_with_replacement(range(5), 2))
        weights = model.weights[label]
        potentials = [
            math.exp(sum(weights[a, b] * v[a] * v[b] for a, b in pairs))
            for v in vote_patterns
        ]
        return np.array(
            [prior * potential / sum(potentials) for potential in potentials]
        )

    non_toxic = compute_joint_probs(0, 1 - model.prevalence)
    toxic = compute_joint_probs(1, model.prevalence)
    assert model.posterior(np.array(vote_patterns)) == pytest.approx(
        toxic / (non_toxic + toxic)
    )
    assert model.accuracies() == pytest.approx(
        toxic @ vote_patterns / ((non_toxic + toxic) @ vote_patterns)
    )


def test_training_sample_is_deduplicated_unless_disabled(spark):
    docs = documents(spark, [(n, f"text number {n % 3}") for n in range(12)])
    labels = create_labels_df(spark, [(n, 0) for n in range(12)])
    assert [
        sample_documents(docs, labels, 50, deduplicate).count()
        for deduplicate in (True, False)
    ] == [3, 12]


def test_mines_unknown_toxic_terms_and_downweights_noisy_labelling_function(spark):
    def make_text(n):
        synthetic_abuse = " ".join(f"quorx{suffix}" for suffix in words(n, 4))
        snippet = {
            0: "You idiot, worthless scum.",
            1: synthetic_abuse,
            2: "BUY IT ALL NOW!",
        }
        return (
            f"{generate_text(n, 40)} {snippet.get(n % 10, '')} {generate_text(-n, 40)}"
        )

    docs = documents(spark, [(n, make_text(n)) for n in range(600)])
    model = train_toxicity_model(
        docs, create_labels_df(spark, [(n, int(n % 10 < 2)) for n in range(200)])
    )
    assert rows(model.score(docs), "doc_id", "predicted") == [
        (n, n % 10 < 2) for n in range(600)
    ]
    assert (
        model.voter_accuracies()["shouting"]
        < 0.2
        < 0.8
        < model.voter_accuracies()["mined_2"]
    )


def test_scores_match_reference_implementation(spark):
    snippets = [
        "You idiot, worthless scum.",
        "quorxa quorxb, Quorxc!",
        "SHUT UP ALL NOW!",
        "",
        "",
    ]
    texts = [
        f"{generate_text(n, 30)} {snippets[n % 5]} {generate_text(-n, 30)}"
        for n in range(100)
    ]
    docs = documents(spark, enumerate([*texts, "", None]))
    model = train_toxicity_model(
        docs, create_labels_df(spark, [(n, int(n % 5 < 2)) for n in range(60)])
    )

    def score(text):
        unique_words = set(re.findall(r"[^\W_]+", text.lower()))

        def count_matches(term):
            return len(fnmatch.filter(unique_words, term))

        votes = [
            sum(map(count_matches, terms))
            >= min_matches + int(per_word * len(unique_words))
            for terms, min_matches, per_word in model.voters.lexicons.values()
        ]
        votes += [
            bool(re.search(pattern, text)) for pattern in model.voters.patterns.values()
        ]
        features = [
            *votes,
            *(math.log1p(count_matches(term)) for term in model.terms),
            1,
        ]
        return 1 / (1 + math.exp(-np.dot(features, model.weights)))

    actual = [value for _, value in rows(model.score(docs), "doc_id", "score")]
    assert model.terms and actual == pytest.approx(
        [*map(score, [*texts, "", ""])], rel=1e-5
    )


def test_learns_rare_language_terms_alongside_large_toxic_vocabulary(spark):
    def make_text(n):
        common = " ".join(f"{100 + (n // 4 * 7 + k) % 150}wretch" for k in range(30))
        rare = " ".join(f"quorx{suffix}" for suffix in "abc")
        snippet = (
            f"You idiot, scum. {common}" if n % 4 == 0 else rare if n % 100 == 1 else ""
        )
        return f"{generate_text(n, 40)} {snippet} {generate_text(-n, 40)}"

    true_labels = [(n, int(n % 4 == 0 or n % 100 == 1)) for n in range(1000)]
    docs = documents(spark, [(n, make_text(n)) for n, _ in true_labels])
    model = train_toxicity_model(docs, create_labels_df(spark, true_labels[:600]))
    assert rows(model.score(docs), "doc_id", "predicted") == true_labels
    assert "quo*" in model.terms and "quo*" in model.voters.lexicons["mined_1"].terms


def test_held_out_recall_on_sample_corpus(spark, larger_sample_dir):
    scores = queries.toxicity_scores(spark, larger_sample_dir).filter("held_out")
    labelled = scores.join(queries.table(spark, larger_sample_dir, "labels"), "doc_id")
    recalls = dict(
        labelled.groupBy("toxic").agg(expr("avg(int(predicted = toxic))")).collect()
    )
    assert recalls[0] > 0.95 and recalls[1] > 0.8


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()), "ballot")
    labels = create_labels_df(
        spark, [(1, 0), (4, 0), (4, 1), (5, None), (None, 1), (6, 0), (6, 0)]
    )
    scored = train_toxicity_model(docs, labels).score(docs)
    assert rows(scored, "predicted", "ballot") == [(0, "mine")] * len(
        make_edge_case_rows()
    )


def test_handles_empty_input(spark):
    untrained = train_toxicity_model(documents(spark, []))
    assert rows(untrained.score(documents(spark, []))) == []
    assert rows(untrained.score(documents(spark, [(1, None)])), "score") == [(0.5,)]
