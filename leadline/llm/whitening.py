"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

1. Each partition maintains an eigendecomposition (spectrum) using centred rank-one updates. Each
   block of vectors is first rotated down to one row per dimension, which avoids most updates.
2. The spectra are merged in a tree reduction, also using rank-one updates.
3. A second pass computes the covariance in the leading eigenvector subspace. Its eigendecomposition
   (the Rayleigh-Ritz step) removes the rounding error accumulated by the updates.

Input vectors are never shuffled, and the driver collects only a few matrices sized by the embedding
dimension.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, forall, posexplode, when

from leadline.llm.arrays import to_list_array
from leadline.llm.corpus import map_groups, staged
from leadline.llm.spectrum import EPSILON, Scatter, Spectrum

COMPONENTS = 32
BLOCK_ROWS_PER_DIMENSION = 256
MERGED_AT_ONCE = 8

SPECTRUM_SCHEMA = "part long, count long, mean array<double>, values array<double>, vectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors.

    The columns of ``components`` are unit vectors, sorted by descending ``variances``.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` vector column, preserving all other columns.

        The result is null if the vector is null, does not match the fitted dimension, or contains
        a null or non-finite element. Each row is transformed independently, including duplicates.
        """
        mean = self.mean
        whitening_matrix = self.components / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            projected = (_to_matrix(vectors, len(mean)) - mean) @ whitening_matrix
            is_not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
            return to_list_array(
                projected.ravel(), is_not_null * whitening_matrix.shape[1]
            )

        is_valid = _is_finite(vector_col) & (F.size(vector_col) == len(mean))
        whitened = arrow_udf(whiten, "array<double>")(
            when(is_valid, _to_double_array(vector_col))
        )
        return rows.withColumn("whitened", when(is_valid, whitened))

    def identity_error(self, rows: DataFrame) -> float:
        """Return the maximum absolute difference between the ``whitened`` covariance and the identity."""
        identity = np.eye(len(self.variances))
        if not len(identity):
            return 0.0
        vectors = rows.select(col("whitened").alias("vector")).dropna()
        covariance, _ = _projected_covariance(
            vectors, np.zeros(len(identity)), identity
        )
        return float(np.abs(covariance - identity).max())


def filter_valid_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Keep rows whose vector is finite and has the most common dimension among finite vectors.

    Null and empty vectors are dropped. Ties are broken in favour of the larger dimension.
    """
    finite_rows = rows.filter(_is_finite(vector_col))
    width_counts = finite_rows.groupBy(F.size(vector_col).alias("width")).count()
    most_common = width_counts.orderBy(desc("count"), desc("width")).first()
    return (
        finite_rows
        if most_common is None
        else finite_rows.filter(F.size(vector_col) == most_common.width)
    )


def fit_whitening(
    rows: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS
) -> Whitening:
    """Fit PCA whitening on the rows kept by :func:`filter_valid_vectors`, using population variance.

    Zero-variance directions cannot be whitened and are dropped, so the model may have fewer
    components than requested, or none if the input is empty or all vectors are identical. Repeated
    eigenvalues get an arbitrary orthogonal basis of their eigenspace. Each component's
    largest-magnitude element is positive. Rows are not deduplicated.
    """
    if components < 1:
        raise ValueError("at least one component must be asked for")
    vectors = filter_valid_vectors(rows, vector_col).select(
        _to_double_array(vector_col).alias("vector")
    )
    spectrum = _reduce_spectra(
        staged(vectors.mapInArrow(_compute_partition_spectrum, SPECTRUM_SCHEMA))
    )
    if spectrum is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)

    # Oversample the basis to separate the last components from close eigenvalues past the cutoff.
    basis = spectrum.vectors[:, -2 * components :]
    covariance, total_variance = _projected_covariance(vectors, spectrum.mean, basis)
    variances, rotation = np.linalg.eigh(covariance)
    noise_floor = (
        16
        * len(basis)
        * EPSILON
        * (variances[-1] + EPSILON * np.abs(spectrum.mean).max() ** 2)
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
    axes = basis @ rotation[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return Whitening(
        spectrum.count, spectrum.mean, axes, variances[top_indices], total_variance
    )


def _compute_partition_spectrum(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spectrum = None
    for block in _iter_scatter_blocks(batches):
        spectrum = (spectrum or Spectrum.empty(len(block.mean))).updated(block)
    if spectrum is not None:
        yield _to_record_batch(spectrum, TaskContext.get().partitionId())


def _iter_scatter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Scatter]:
    block = None
    for batch in filter(len, batches):
        width = len(batch["vector"][0])
        block = block or Scatter.of(np.zeros((0, width)))
        block = block.joined(Scatter.of(_to_matrix(batch["vector"], width)))
        if block.count >= BLOCK_ROWS_PER_DIMENSION * width:
            yield block
            block = None
    if block is not None:
        yield block


def _reduce_spectra(spectra: DataFrame) -> Spectrum | None:
    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _to_record_batch(_merge_spectra(group), group["group"][0].as_py())
        )

    while spectra.count() > MERGED_AT_ONCE:
        grouped = spectra.withColumn("group", expr(f"part DIV {MERGED_AT_ONCE}"))
        spectra = staged(map_groups(grouped, ["group"], merge_group, SPECTRUM_SCHEMA))
    remaining = spectra.toArrow()
    return _merge_spectra(remaining) if len(remaining) else None


def _merge_spectra(spectra: pa.Table) -> Spectrum:
    """Merge spectra in partition order, so that task retries produce identical results."""

    def read_spectrum(row_index: int) -> Spectrum:
        mean, eigenvalues, eigenvectors = (
            spectra[name][row_index].values.to_numpy()
            for name in ("mean", "values", "vectors")
        )
        count = spectra["count"][row_index].as_py()
        return Spectrum(count, mean, eigenvalues, eigenvectors.reshape(len(mean), -1))

    return reduce(
        Spectrum.merged, map(read_spectrum, np.argsort(spectra["part"].to_numpy()))
    )


def _to_record_batch(spectrum: Spectrum, part: int) -> pa.RecordBatch:
    arrays = {
        name: [getattr(spectrum, name).ravel()]
        for name in ("mean", "values", "vectors")
    }
    return pa.record_batch({"part": [part], "count": [spectrum.count], **arrays})


def _projected_covariance(
    vectors: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the vectors' covariance in ``basis`` and their mean squared distance from ``centre``."""
    size = basis.shape[1] + 1

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cross_products = np.zeros((size, size))
        sum_squares = 0.0
        for batch in batches:
            centred = _to_matrix(batch["vector"], len(centre)) - centre
            projected = np.column_stack([np.ones(len(centred)), centred @ basis])
            cross_products += projected.T @ projected
            sum_squares += np.vdot(centred, centred)
        yield pa.record_batch({"sums": [np.append(cross_products, sum_squares)]})

    partial_sums = vectors.mapInArrow(accumulate_moments, "sums array<double>").select(
        posexplode("sums")
    )
    totals = (
        partial_sums.groupBy("pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
        .sort_by("pos")
    )
    sums = totals["sum"].to_numpy() if len(totals) else np.zeros(size**2 + 1)
    means = sums / max(sums[0], 1)
    moments = means[:-1].reshape(size, size)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]), float(means[-1])


def _is_finite(vector_col: str) -> Column:
    return (F.size(vector_col) > 0) & forall(
        _to_double_array(vector_col),
        lambda x: (F.abs(x) < float("inf")).eqNullSafe(True),
    )


def _to_double_array(vector_col: str) -> Column:
    return col(vector_col).cast("array<double>")


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one vector per row."""
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, width)
    )
