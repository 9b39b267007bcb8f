"""Tests that the vector index has high recall and no false positives compared with brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from leadline.llm import embeddings, vector_index
from leadline.llm.embeddings import find_embedding_duplicates, measure_recall
from leadline.llm.quantizer import SLACK, ProductQuantizer
from leadline.llm.vector_index import VectorIndex
from tests.llm.corpora import components, create_df, add_conflicting_columns
from tests.logs import rows


def vectors(spark, pairs):
    return create_df(spark, pairs, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_vectors(base_vectors, cosines, rng):
    orthogonal = rng.normal(size=base_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    return cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal


def compute_exact_adjacency(matrix):
    return (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )


def brute_force_deduplicate(matrix, first_id=0):
    adjacency = compute_exact_adjacency(matrix)
    labels = components(range(len(matrix)), zip(*np.nonzero(np.triu(adjacency))))
    return [
        (first_id + n, adjacency[n].sum(), first_id + labels[n], labels[n] == n)
        for n in labels
    ]


def sample_cluster(centre, size, min_cosine, max_cosine, rng):
    return rotate_vectors(
        np.tile(centre, (size, 1)), rng.uniform(min_cosine, max_cosine, (size, 1)), rng
    )


def test_distance_error_is_bounded_by_quantization_error():
    points = l2_normalize(np.random.default_rng(0).normal(size=(2000, 32)))
    quantizer = ProductQuantizer.fit(points, 10, 0.95, 0.99)
    list_ids, codes, errors = quantizer.encode(points)
    estimated = quantizer.distances(points[:50], 3, codes[list_ids == 3])
    exact = np.linalg.norm(points[:50, None] - points[list_ids == 3], axis=2)
    assert (
        np.abs(estimated - exact) <= errors[list_ids == 3] + SLACK
    ).all() and errors.mean() < 0.6


def test_integer_range_search_finds_all_pairs_in_radius_and_none_beyond_slack():
    rng = np.random.default_rng(4)
    points = l2_normalize(rng.normal(size=(2000, 32)))
    quantizer = ProductQuantizer.fit(points, 1, 0.95, 0.99)
    codes = quantizer.encode(points)[1]
    radii = rng.uniform(0.5, 1.3, len(points))
    is_match = np.zeros((70, len(points)), bool)
    for pairs in quantizer.within(points[:70], 0, codes, radii):
        is_match[pairs] = True
    excess_distance = quantizer.distances(points[:70], 0, codes) - radii
    assert (
        is_match[excess_distance <= 0].all() and excess_distance[is_match].max() < SLACK
    )


@pytest.mark.parametrize("sampled, lists", [(3000, 1000), (3000, 3000), (30, 10)])
def test_probes_find_unseen_neighbours_with_few_training_samples_per_list(
    sampled, lists
):
    rng = np.random.default_rng(3)
    quantizer = ProductQuantizer.fit(
        l2_normalize(rng.normal(size=(sampled, 64))), lists, 0.95, 0.99
    )
    queries = l2_normalize(rng.normal(size=(2000, 64)))
    neighbour_lists, _, _ = quantizer.encode(rotate_vectors(queries, 0.95, rng))
    query_indices, probed_lists = quantizer.probes(queries)
    assert (probed_lists == neighbour_lists[query_indices]).sum() >= 0.97 * len(queries)


def test_recall_for_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1500, 60)))
    matrix = np.vstack(
        [
            base_vectors,
            7 * rotate_vectors(base_vectors, rng.uniform(0.94, 0.96, (1500, 1)), rng),
        ]
    )
    df = vectors(spark, enumerate(matrix))
    result = find_embedding_duplicates(df, sample_size=1000)
    actual = np.array(rows(result))[:, 1]
    expected = compute_exact_adjacency(matrix).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    even_id_recall = actual[::2].sum() / expected[::2].sum()
    assert measure_recall(df, result, every=2) == pytest.approx(even_id_recall)


def test_skewed_list_and_exact_duplicates_match_brute_force(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(300, 16)))
    cluster = rotate_vectors(
        np.tile(background[0], (300, 1)), rng.uniform(0.96, 1, (300, 1)), rng
    )
    matrix = rng.permutation(
        np.vstack([background, cluster, np.repeat(cluster[:2], 100, axis=0)])
    )
    actual = rows(
        find_embedding_duplicates(vectors(spark, enumerate(matrix)), recall=1.0)
    )
    assert actual == brute_force_deduplicate(matrix)


def test_adjacent_cliques_and_border_points_match_brute_force(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(vector_index, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(vector_index, "MIN_WAVE_PROBES", 1)
    monkeypatch.setattr(vector_index, "WAVE_PROBES_PER_VECTOR", 3)
    rng = np.random.default_rng(5)
    background = l2_normalize(rng.normal(size=(200, 20)))
    (adjacent_centre,) = sample_cluster(background[0], 1, 0.955, 0.955, rng)
    cliques = [
        sample_cluster(centre, 300, 0.99, 1, rng)
        for centre in (background[0], adjacent_centre)
    ]
    border_points = sample_cluster(background[0], 200, 0.85, 0.99, rng)
    matrix = rng.permutation(
        np.vstack(
            [background, *cliques, border_points, cliques[0][:9], border_points[:9]]
        )
    )
    assert rows(
        find_embedding_duplicates(vectors(spark, enumerate(matrix)))
    ) == brute_force_deduplicate(matrix)


def test_clique_members_are_excluded_from_candidates(spark):
    rng = np.random.default_rng(6)
    background = l2_normalize(rng.normal(size=(2001, 64)))
    matrix = np.vstack(
        [sample_cluster(background[0], 1000, 0.99, 1, rng), background[1:]]
    )
    df = (
        vectors(spark, enumerate(matrix))
        .toDF("id", "vector")
        .selectExpr("*", "1L AS copies")
    )
    index = VectorIndex.fit(df, len(matrix), 0.95, 0.99, sample_size=2000)
    entries = index.entries(df)
    assert rows(entries.filter("list = -1"), "id", "probes") == [
        (n, []) for n in range(1000)
    ]
    candidates = rows(index.candidates(entries), "id")
    assert len(candidates) < 400 and all(n >= 1000 for (n,) in candidates)


def test_each_dimensionality_is_searched_separately_even_for_a_single_clique(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(7)
    input_rows = []
    expected = []
    for size, dim, min_cosine in [(100, 12, 0.999), (60, 5, 0.9), (4, 50_000, 0.97)]:
        matrix = sample_cluster(
            l2_normalize(rng.normal(size=dim)), size, min_cosine, 1, rng
        )
        expected += brute_force_deduplicate(matrix, len(input_rows))
        input_rows += list(enumerate(matrix, len(input_rows)))
    assert rows(find_embedding_duplicates(vectors(spark, input_rows))) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
    ]
    duplicate_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1e-320, -0.0]),
    ]
    unmatched_rows = [(23, [1.0, 0.0, 0.0]), (24, [-1.0, 0.0]), (None, [1.0, 0.0])]
    df = add_conflicting_columns(
        vectors(
            spark, [*enumerate(invalid_vectors * 2), *duplicate_rows, *unmatched_rows]
        ),
        "vector",
    )
    assert rows(find_embedding_duplicates(df)) == [
        *((n, 0, n, True) for n in range(12)),
        *((n, 2, 20, n == 20) for n in (20, 21, 22)),
        *((n, 0, n, True) for n in (23, 24, None)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(vectors(spark, [])).collect() == []
