"""Tests for exact linear-chain CRF marginals and quality classification of held-out documents."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from leadline.llm import crf, queries
from leadline.llm.crf import ChainField
from leadline.llm.quality import train_quality_model
from tests.llm.corpora import (
    documents,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.logs import rows


def generate_low_quality_text(seed, num_lines):
    """Generate deliberately corrupted text that is either all caps or symbol-heavy."""
    corrupt = (
        (lambda word: word.upper() + "!!") if seed % 2 else (lambda word: word + "###")
    )
    return "\n".join(
        " ".join(map(corrupt, words(f"{seed} {n}", 20))) for n in range(num_lines)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            n,
            (
                generate_text(n, 20 + n)
                if n % 3
                else generate_low_quality_text(n, 1 + n % 5)
            ),
        )
        for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return train_quality_model(documents(spark, texts), create_labels_df(spark, labels))


@pytest.mark.parametrize("stretch", [1, 2, crf.STRETCH])
def test_forward_backward_matches_brute_force(monkeypatch, stretch):
    monkeypatch.setattr(crf, "STRETCH", stretch)
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 2])
    crf_model = ChainField(rng.normal(size=4), rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 4))
    log_partition, marginals = 0, []
    for emissions in np.split(features @ crf_model.weights, lengths.cumsum()[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(emissions))), dtype=int)
        scores = np.exp(
            paths @ emissions
            + crf_model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        log_partition += np.log(scores.sum())
        marginals += list(scores @ paths / scores.sum())
    actual_log_partition, actual_marginals, transition_counts = (
        crf_model.forward_backward(features, lengths)
    )
    assert (actual_log_partition, transition_counts.sum()) == pytest.approx(
        (log_partition, 2 + 4 + 1)
    )
    assert actual_marginals == pytest.approx(marginals)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    good = generate_text("mixed", 81)
    bad = generate_low_quality_text(1001, 2)
    scored = model.score(documents(spark, [(1, f"{good}\n\n{bad}")]))
    score, lines = scored.select("score", model.line_scores()).first()
    assert [round(line.good) for line in lines] == [1, 1, 1, 0, 0]
    assert score == pytest.approx(len(good) / len(good + bad), abs=0.05)
    weighted_mean = np.average(
        [line.good for line in lines], weights=[len(line.line) for line in lines]
    )
    assert score == pytest.approx(weighted_mean)


def test_long_document_does_not_dominate_training_sample(spark, monkeypatch):
    captured_labels, original_fit = [], ChainField.fit
    monkeypatch.setattr(
        ChainField,
        "fit",
        lambda *args: captured_labels.append(args[1]) or original_fit(*args),
    )
    texts = [
        (0, "BUY NOW!!\n" * 50_000),
        *((n, generate_text(n, 27)) for n in range(1, 31)),
    ]
    docs = documents(spark, texts)
    model = train_quality_model(
        docs, create_labels_df(spark, [(n, int(n > 0)) for n in range(31)])
    )
    assert np.bincount(*captured_labels).tolist() == [1000, 30]
    assert rows(model.score(docs), "doc_id", "predicted") == [
        (n, int(n > 0)) for n in range(31)
    ]


def test_held_out_recall_on_sample_corpus(spark, larger_sample_dir):
    scores = queries.quality_scores(spark, larger_sample_dir).filter("held_out")
    labelled = scores.join(queries.table(spark, larger_sample_dir, "labels"), "doc_id")
    recalls = labelled.groupBy("quality").agg(expr("avg(int(predicted = quality))"))
    assert [recall > 0.95 for _, recall in recalls.collect()] == [True, True]


def test_scoring_handles_edge_case_rows(spark, model):
    scored = model.score(
        add_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored)
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    assert {row.predicted for row in scored if row.doc_id in (4, 5, 6)} == {1}


def test_training_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    labels = create_labels_df(
        spark, [(doc_id, int(doc_id != 7)) for doc_id, _ in make_edge_case_rows()]
    )
    scored = train_quality_model(docs, labels, max_lines=100).score(docs)
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(make_edge_case_rows())


def test_handles_empty_input(spark):
    untrained = train_quality_model(documents(spark, []), create_labels_df(spark, []))
    assert rows(untrained.score(documents(spark, []))) == []
    assert rows(untrained.score(documents(spark, [(1, "Text")])), "score") == [(0.5,)]
