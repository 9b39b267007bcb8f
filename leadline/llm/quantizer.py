"""An inverted file index with product quantisation (IVF-PQ) for unit vectors.

Each vector is assigned to the inverted list of its nearest coarse centroid. Its residual is split
into subvectors, each encoded as one byte: the index of the nearest codeword in that subspace's
codebook (Jégou, Douze and Schmid, "Product quantization for nearest neighbor search", 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SUBVECTOR_DIM = 8
NUM_CODEWORDS = 256
KMEANS_ITERATIONS = 8
CODEBOOK_ROWS = 2**13
CALIBRATION_PAIRS = 2**12
DISTANCE_BATCH_SIZE = 2**21
CODE_BATCH_SIZE = 2**9

# Lookup tables store squared distances as 16-bit fixed-point values with this scale factor.
TABLE_SCALE = 2**12

# Hold out one in HOLD_OUT_EVERY vectors from k-means. Margin calibration needs MIN_HELD_OUT of them.
HOLD_OUT_EVERY = 5
MIN_HELD_OUT = 100

# Tolerance for float32 rounding error in distances.
SLACK = 2e-3


@dataclass(frozen=True)
class ProductQuantizer:
    """IVF-PQ quantizer. Probes lists whose squared distance is within ``margin`` of the minimum."""

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, cosine: float, recall: float
    ) -> "ProductQuantizer":
        """Fit to a sample whose dimension is a multiple of :data:`SUBVECTOR_DIM`.

        The margin is calibrated to reach the target ``recall`` for neighbours exactly at the
        ``cosine`` threshold, which are the hardest to find. Calibration uses held-out vectors,
        because centroids are biased towards the training vectors, which would underestimate the
        margin. If the sample is too small to calibrate, all lists are probed.
        """
        rng = np.random.default_rng(0)
        shuffled = rng.permutation(sample.astype(np.float32))
        held_out, training = np.split(shuffled, [len(sample) // HOLD_OUT_EVERY])
        centroids = _kmeans(training, num_lists, rng)
        codebook_sample = training[:CODEBOOK_ROWS]
        residuals = _parts(
            codebook_sample
            - centroids[_find_nearest_centroids(codebook_sample, centroids)]
        )
        codebooks = np.array(
            [_kmeans(subvectors, NUM_CODEWORDS, rng) for subvectors in residuals]
        )
        if len(held_out) < MIN_HELD_OUT:
            return cls(centroids, codebooks, np.inf)

        queries, neighbours = _sample_pairs_at_cosine(cosine, held_out, rng)
        nearest_sq_dist, neighbour_sq_dist = (
            (
                (queries - centroids[_find_nearest_centroids(vectors, centroids)]) ** 2
            ).sum(axis=1)
            for vectors in (queries, neighbours)
        )
        return cls(
            centroids,
            codebooks,
            float(np.quantile(neighbour_sq_dist - nearest_sq_dist, recall)) + SLACK**2,
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the list id of each vector's nearest centroid."""
        return _find_nearest_centroids(vectors.astype(np.float32), self.centroids)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list id (assigned if not given), codes and L2 quantisation error."""
        list_ids = self.homes(vectors) if list_ids is None else list_ids
        vectors = vectors.astype(np.float32)
        subvectors = _parts(vectors - self.centroids[list_ids])
        codes = np.array(
            [_find_nearest_centroids(*pair) for pair in zip(subvectors, self.codebooks)]
        )
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return list_ids, codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def probes(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query index, list id) pairs to probe, as parallel arrays."""
        distances = _squared_distances(queries.astype(np.float32), self.centroids)
        return np.nonzero(
            distances <= distances.min(axis=1, keepdims=True) + self.margin
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric query-to-code distances for one list, with one lookup per subvector."""
        return np.sqrt(_sum_table_lookups(self._tables(queries, list_id), codes)).T

    def within(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate (query, vector) index pairs, including all within ``radii``.

        This is an integer version of :meth:`distances`, batched to fit in the CPU cache. Truncation
        and overflow can only underestimate a distance, so neither causes false negatives.
        """
        uint16_max = np.iinfo(np.uint16).max
        tables = (
            (self._tables(queries, list_id) * TABLE_SCALE)
            .clip(max=uint16_max)
            .astype(np.uint16)
        )
        thresholds = (
            np.ceil(radii**2 * TABLE_SCALE).clip(max=uint16_max).astype(np.uint16)
        )
        for offset in range(0, len(codes), CODE_BATCH_SIZE):
            batch = slice(offset, offset + CODE_BATCH_SIZE)
            candidates = np.flatnonzero(
                _sum_table_lookups(tables, codes[batch]) <= thresholds[batch, None]
            )
            yield candidates % len(queries), candidates // len(queries) + offset

    def _tables(self, queries: np.ndarray, list_id: int) -> np.ndarray:
        """Return squared residual-to-codeword distances, indexed by (subspace, codeword, query)."""
        subvectors = _parts(queries.astype(np.float32) - self.centroids[list_id])
        tables = (
            -2 * self.codebooks @ np.ascontiguousarray(subvectors.transpose(0, 2, 1))
        )
        tables += (self.codebooks**2).sum(axis=2)[:, :, None]
        tables += (subvectors**2).sum(axis=2)[:, None]
        return np.abs(tables, out=tables)


def _sum_table_lookups(tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
    total = tables[0].take(codes[:, 0], axis=0)
    for table, column in zip(tables[1:], codes.T[1:]):
        total += table.take(column, axis=0)
    return total


def _parts(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBVECTOR_DIM).transpose(1, 0, 2)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(
        points, 1 + len(points) * len(centroids) // DISTANCE_BATCH_SIZE
    )
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:size]]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build pairs with the given ``cosine`` by rotating each sampled vector towards another."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    targets = targets + rng.normal(scale=SLACK, size=targets.shape)
    orthogonal = targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
