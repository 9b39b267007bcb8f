"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

In its own eigenbasis, a matrix plus the outer product of a vector is ``diag(d) + outer(z, z)``. Its
eigenvalues are the roots x of the secular equation ``1 + sum(z**2 / (d - x)) = 0``, one after each
pole in ``d``. See Bunch, Nielsen and Sorensen, "Rank-one modification of the symmetric
eigenproblem", 1978; Li, "Solving secular equations stably and efficiently", 1993; and Gu and
Eisenstat, "A stable and efficient algorithm for the rank-one modification of the symmetric
eigenproblem", 1994.
"""

from typing import NamedTuple

import numpy as np

from leadline.llm.arrays import find_runs

EPSILON = float(np.finfo(float).eps)
MAX_SECULAR_STEPS = 100


class Scatter(NamedTuple):
    """The ``count``, ``mean`` and scatter matrix factor (``rows``) of a set of vectors.

    ``rows.T @ rows`` equals the sum of the outer products of the mean-centred vectors.
    """

    count: int
    mean: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Scatter":
        mean = vectors.sum(axis=0) / max(len(vectors), 1)
        return cls(len(vectors), mean, vectors - mean)

    def beside(self, count: int, mean: np.ndarray) -> "Scatter":
        """Return this set's update to another set's scatter, with the combined count and mean."""
        total = count + self.count
        mean_delta = self.mean - mean
        fraction = self.count / max(total, 1)
        rows = np.vstack([self.rows, np.sqrt(count * fraction) * mean_delta])
        return Scatter(total, mean + fraction * mean_delta, rows)

    def joined(self, other: "Scatter") -> "Scatter":
        """Merge two scatters, using QR decomposition to keep at most one row per dimension."""
        update = other.beside(self.count, self.mean)
        return update._replace(
            rows=np.linalg.qr(np.vstack([self.rows, update.rows]), mode="r")
        )


class Spectrum(NamedTuple):
    """A scatter matrix's eigenvalues in ascending order, with its eigenvectors as columns."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Spectrum":
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def updated(self, scatter: Scatter) -> "Spectrum":
        """Add vectors with one rank-one update per centred row, plus one for the change in mean."""
        count, mean, rows = scatter.beside(self.count, self.mean)
        eigvals, eigvecs = self.values, self.vectors
        for row in rows:
            eigvals, eigvecs = rank_one_update(eigvals, eigvecs, row)
        return Spectrum(count, mean, eigvals, eigvecs)

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Merge another spectrum by applying each of its eigenpairs as a rank-one update."""
        rows = (other.vectors * np.sqrt(other.values)).T[other.values > 0]
        return self.updated(Scatter(other.count, other.mean, rows))


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and their eigenvectors after adding ``outer(row, row)``."""
    eigvals, eigvecs, weights = eigvals.copy(), eigvecs.copy(), row @ eigvecs
    active_idx = _deflate(eigvals, eigvecs, weights)
    if len(active_idx):
        poles = eigvals[active_idx]
        eigvals[active_idx], distances = _solve_secular_equation(
            poles, weights[active_idx] ** 2
        )
        eigvecs[:, active_idx] = eigvecs[:, active_idx] @ _compute_rotation(
            poles, distances, weights[active_idx]
        )
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order], eigvecs[:, order]


def _deflate(
    eigvals: np.ndarray, eigvecs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs that need updating, all with distinct eigenvalues.

    An eigenpair is deflated if the update has negligible weight along it. For repeated eigenvalues,
    an in-place Householder reflection concentrates all their weight in one eigenvector.
    """
    norm = np.linalg.norm(weights)
    tolerance = 8 * EPSILON * max(eigvals[-1], norm**2)
    nonzero_idx = np.flatnonzero(np.abs(weights) * norm > tolerance)
    starts, sizes = find_runs(
        np.cumsum(np.diff(eigvals[nonzero_idx], prepend=-np.inf) > tolerance)
    )
    for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
        cluster_idx = nonzero_idx[start : start + size]
        reflector = weights[cluster_idx]
        weights[cluster_idx[0]] = -np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= weights[cluster_idx[0]]
        reflector /= np.linalg.norm(reflector)
        eigvecs[:, cluster_idx] -= 2 * np.outer(
            eigvecs[:, cluster_idx] @ reflector, reflector
        )
    return nonzero_idx[starts]


def _solve_secular_equation(
    poles: np.ndarray, squared_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots and the matrix of ``pole - root`` differences, with one row per root.

    Each root is computed as an offset from its nearest pole, which keeps the differences accurate.
    Each iteration solves a model with only the two adjacent poles, within a shrinking bracket.
    """
    root_idx = np.arange(len(poles))
    gaps = np.append(np.diff(poles), 2 * squared_weights.sum())
    midpoint_residual = 1 + (
        squared_weights / (poles - poles[:, None] - gaps[:, None] / 2)
    ).sum(axis=1)
    use_right_pole = (midpoint_residual < 0) & (root_idx < root_idx[-1])
    origins = poles[root_idx + use_right_pole]
    shifted_poles = poles - origins[:, None]
    left_mask = np.tri(len(poles))
    left_pole = np.where(use_right_pole, -gaps, 0)
    right_pole = np.where(use_right_pole, 0, gaps)
    low = left_pole
    high = right_pole
    offsets = (left_pole + right_pole) / 2

    for _ in range(MAX_SECULAR_STEPS):
        distances = shifted_poles - offsets[:, None]
        terms = squared_weights / distances
        residual = 1 + terms.sum(axis=1)
        unconverged = np.abs(residual) > 16 * EPSILON * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        slopes = terms / distances
        left_slope = (slopes * left_mask).sum(axis=1)
        right_slope = (slopes * (1 - left_mask)).sum(axis=1)
        guess = offsets + _model_step(
            residual, left_pole - offsets, left_slope, right_pole - offsets, right_slope
        )
        # A root may be many orders of magnitude closer to its pole than the previous guess.
        fallback = (low + high) / np.where((low == 0) | (high == 0), 1024, 2)
        offsets = np.where(
            unconverged,
            np.where((low < guess) & (guess < high), guess, fallback),
            offsets,
        )
    return origins + offsets, shifted_poles - offsets[:, None]


def _model_step(
    residual: np.ndarray,
    left_pole: np.ndarray,
    left_slope: np.ndarray,
    right_pole: np.ndarray,
    right_slope: np.ndarray,
) -> np.ndarray:
    """Return the step to the root of a two-pole rational model with this residual and slopes."""
    quadratic = residual - left_pole * left_slope - right_pole * right_slope
    linear = (left_pole + right_pole) * residual - left_pole * right_pole * (
        left_slope + right_slope
    )
    constant = left_pole * right_pole * residual
    with np.errstate(all="ignore"):
        sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * constant * quadratic))
        return np.where(
            linear > 0,
            2 * constant / (linear + sqrt_disc),
            (linear - sqrt_disc) / (2 * quadratic),
        )


def _compute_rotation(
    poles: np.ndarray, distances: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the updated eigenvectors in the previous eigenbasis.

    The weights are recomputed so that the computed roots are exact, which keeps the eigenvectors
    orthogonal even when roots are very close.
    """
    pole_diffs = poles - poles[:, None]
    np.fill_diagonal(pole_diffs, -1)
    corrected_weights = np.copysign(
        np.sqrt(np.prod(distances / pole_diffs, axis=0)), weights
    )
    eigvecs = (corrected_weights / distances).T
    return eigvecs / np.linalg.norm(eigvecs, axis=0)
