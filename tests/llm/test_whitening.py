"""Tests that rank-one updates and the distributed fit match a dense eigendecomposition."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from leadline.llm import queries, whitening
from leadline.llm.spectrum import Scatter, Spectrum, rank_one_update
from leadline.llm.whitening import fit_whitening
from tests.llm.corpora import create_df, add_conflicting_columns
from tests.logs import rows


def embeddings(spark, vectors):
    indexed_vectors = [
        (n, None if vec is None else list(vec)) for n, vec in enumerate(vectors)
    ]
    return create_df(
        spark, indexed_vectors, vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    )


def assert_eigendecomposition(eigvals, eigvecs, matrix):
    assert np.all(np.diff(eigvals) >= 0)
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(eigvals))).max() < 1e-12
    assert (
        np.abs(eigvecs * eigvals @ eigvecs.T - matrix).max()
        <= 1e-12 * np.abs(matrix).max()
    )


@settings(deadline=None, max_examples=200)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 12), st.integers(1, 7)),
        elements=st.sampled_from([0, 1, -1, 2, 1 + 1e-15, 1e-8, -1e-14, 1e6]),
    )
)
def test_updates_stay_accurate_with_repeated_eigenvalues_and_tiny_weights(updates):
    eigvals = np.zeros(updates.shape[1])
    eigvecs = np.eye(updates.shape[1])
    for row in updates:
        eigvals, eigvecs = rank_one_update(eigvals, eigvecs, row)
    assert_eigendecomposition(eigvals, eigvecs, updates.T @ updates)


def test_merged_spectra_match_full_dataset_without_refinement():
    rng = np.random.default_rng(0)
    scales = 10.0 ** -np.arange(12)
    partitions = [
        rng.normal(n, scales, (size, 12)) for n, size in enumerate((1, 5, 90))
    ]
    spectra = [
        Spectrum.empty(12).updated(Scatter.of(partition)) for partition in partitions
    ]
    merged = reduce(Spectrum.merged, spectra)
    full_scatter = Scatter.of(np.vstack(partitions))
    assert merged.count == 96 and merged.mean == pytest.approx(full_scatter.mean)
    assert_eigendecomposition(
        merged.values, merged.vectors, full_scatter.rows.T @ full_scatter.rows
    )


def test_distributed_fit_matches_dense_fit_with_large_mean(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 3)
    monkeypatch.setattr(whitening, "BLOCK_ROWS_PER_DIMENSION", 1)
    rng = np.random.default_rng(1)
    vectors = 1e6 + rng.normal(size=(600, 20)) @ rng.normal(size=(20, 20))
    vectors[:200] = vectors[0]
    model = fit_whitening(embeddings(spark, vectors).repartition(10), components=4)

    variances, eigvecs = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.variances == pytest.approx(variances[:-5:-1], rel=1e-12)
    assert model.explained == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-12
    )
    assert np.abs(eigvecs[:, ::-1].T @ model.components) == pytest.approx(
        np.eye(20, 4), abs=1e-9
    )


def test_sample_embeddings_match_numpy(spark, sample_dir):
    ids, vectors = zip(
        *rows(queries.table(spark, sample_dir, "embeddings"), "vec_id", "embedding")
    )
    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    variances, eigvecs = np.linalg.eigh(np.cov(quantized.T, bias=True))
    expected = ((quantized - quantized.mean(axis=0)) @ eigvecs / np.sqrt(variances))[
        :, :-33:-1
    ]

    actual_pdf = queries.whitened_embeddings(spark, sample_dir).toPandas()
    actual_pdf = actual_pdf.sort_values(["vec_id", "component"])
    columns = {
        name: actual_pdf[name].to_numpy().reshape(len(ids), 32) for name in actual_pdf
    }
    assert columns["vec_id"][:, 0].tolist() == list(ids) and np.all(
        columns["n"] == len(ids)
    )
    assert np.all(columns["component"] == np.arange(1, 33))
    assert np.all(
        columns["deviation"].T
        == ((len(ids) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    )
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    assert np.abs(columns["whitened"] * signs - expected).max() < 1e-8
    assert columns["explained"][0] == pytest.approx(
        variances[:-33:-1] / variances.sum()
    )
    assert columns["identity_error"].max() < 1e-10


def test_handles_invalid_vectors_tied_eigenvalues_and_zero_variance(spark):
    valid_vectors = [[1, 0, 7], [-1, 0, 7], [0, 1, 7], [0, -1, 7]] * 2
    invalid_vectors = [
        None,
        [],
        [1, None, 7],
        [np.nan, 0, 7],
        [-np.inf, 0, 7],
        [1.0] * 5000,
    ]
    embeddings_df = add_conflicting_columns(
        embeddings(spark, valid_vectors + invalid_vectors),
        "vector",
        "width",
        "whitened",
    )
    model = fit_whitening(embeddings_df)
    assert model.count == 8 and model.variances == pytest.approx([0.5, 0.5])

    whitened_df = model.apply(embeddings_df)
    actual = rows(whitened_df, "vec_id", "whitened", "vector")
    assert [np.linalg.norm(row[1]) for row in actual[:8]] == pytest.approx([2**0.5] * 8)
    assert [row[1:] for row in actual[8:]] == [(None, "mine")] * len(invalid_vectors)
    assert model.identity_error(whitened_df) < 1e-12
    assert model.identity_error(whitened_df.where("vec_id = 0")) == pytest.approx(1)


@pytest.mark.parametrize(
    "vectors", [[], [None, [0.1, 0.7], [0.1, 0.7], [0.1, 0.7], [1e30, 0]]]
)
def test_empty_input_and_identical_vectors_have_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
