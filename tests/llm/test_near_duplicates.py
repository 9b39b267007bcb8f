"""Tests that DartMinHash estimates weighted Jaccard similarity and clusters match brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from leadline.llm import near_duplicates, queries
from leadline.llm.dart_minhash import (
    WeightedSets,
    build_shingle_sets,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from leadline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    components,
    documents,
    make_edge_case_rows,
    add_conflicting_columns,
    words,
)
from tests.logs import rows


def weighted_shingles(text):
    tokens = (text or "").lower().split()
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def jaccard(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (sum(a.values()) + sum(b.values()) - intersection)


def brute_force_clusters(texts):
    sets = {doc_id: weighted_shingles(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if jaccard(sets[a], sets[b]) >= 0.8 - 1e-9
    ]
    return sorted(components(sets, edges).items())


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"new{rng.random()}"
    return tokens


def test_signature_collision_rate_approximates_weighted_jaccard():
    # The element-wise minimums sum to 0.5 + 1 + 2.25 and the maximums to 3.5 + 4 + 2.25 + 0.25.
    sets = WeightedSets(
        np.array([11, 22, 33, 11, 22, 33, 44], dtype=np.uint64),
        np.array([3.5, 1, 2.25, 0.5, 4, 2.25, 0.25]),
        np.array([3, 4]),
    )
    a, b = compute_signatures(sets, 20_000)
    assert (a == b).mean() == pytest.approx(0.375, abs=0.015)


def test_signatures_are_independent_of_batching_and_dart_count():
    texts = pa.array([" ".join(words(seed, 3**seed)) for seed in range(8)])
    batch_signatures = compute_signatures(build_shingle_sets(texts, 5), 64)
    assert (
        batch_signatures == compute_signatures(build_shingle_sets(texts, 5), 64, hits=3)
    ).all()
    assert (
        batch_signatures[5:6]
        == compute_signatures(build_shingle_sets(texts[5:6], 5), 64)
    ).all()


def test_similarities_are_exact_for_repeated_shingles():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aAb", k=rng.randrange(60))) for _ in range(30)]
    left, right = texts[:12], texts[8:]
    expected = [[jaccard(*map(weighted_shingles, (a, b))) for b in right] for a in left]
    actual = pairwise_weighted_jaccard(
        *(build_shingle_sets(pa.array(side), 5) for side in (left, right))
    )
    assert actual == pytest.approx(np.array(expected))


def test_large_clusters_and_transitive_chains_match_brute_force(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 24)
    rng = random.Random(1)
    base = words("base", 120)
    passage = words("passage", 60)
    chain = [words("chain", 100)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    variants = [apply_random_edits(base, rng.randint(0, 4), rng) for _ in range(200)]
    subvariants = [apply_random_edits(variant, 1, rng) for variant in variants[:40]]
    with_shared_prefix = [
        passage + words(seed, rng.randint(3, 40)) for seed in range(60)
    ]
    at_threshold = [words("edge", 54)[:count] for count in (44, 54)]
    corpus = [
        " ".join(tokens)
        for tokens in (
            *variants,
            *subvariants,
            *chain,
            *with_shared_prefix,
            *at_threshold,
        )
    ]
    rng.shuffle(corpus)
    texts = list(enumerate(corpus))

    clusters = cluster_near_duplicates(documents(spark, texts))
    assert rows(clusters, "doc_id", "class_id") == brute_force_clusters(texts)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = rows(queries.table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in brute_force_clusters(texts)
    ]
    assert rows(queries.near_duplicate_documents(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()), "class_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = rows(deduplicated, "doc_id", "text")
    assert [doc_id for doc_id, _ in actual] == [
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        2**63 - 1,
        None,
        None,
    ]
    assert dict(actual)[5].startswith("B ")


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
