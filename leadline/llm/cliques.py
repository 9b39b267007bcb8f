"""Detection of cliques: dense clusters of unit vectors in which every pair is linked.

Two vectors within half the threshold angle of a centre are within the threshold of each other, so
a clique's links can be counted without pairwise comparisons. A vector can only link to a member if
it is within 1.5 times the threshold angle of the centre. Both bounds follow from the triangle
inequality, so the choice of centres affects performance but never a member's links.
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_CANDIDATE_CENTRES = 2**10
MIN_SAMPLED_MEMBERS = 32

# Safety margin that keeps both bounds valid under double-precision rounding of the cosines.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Clique ``centres`` for vectors that are linked at a similarity of at least ``cosine``."""

    centres: np.ndarray
    cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, cosine: float) -> tuple["Cliques", np.ndarray]:
        """Find the cliques in a shuffled sample, and return them with the unassigned vectors."""
        centres, remaining = [], sample.astype(np.float32)
        for candidate in remaining[:MAX_CANDIDATE_CENTRES]:
            neighbours = remaining[remaining @ candidate >= cosine]
            vector_sum = neighbours.sum(axis=0, dtype=np.float64)
            if len(neighbours) < MIN_SAMPLED_MEMBERS or not vector_sum.any():
                continue
            centre = vector_sum / np.linalg.norm(vector_sum)
            is_member = remaining @ centre >= _cosine_of_scaled_angle(0.5, cosine)
            if is_member.sum() >= MIN_SAMPLED_MEMBERS:
                centres.append(centre)
                remaining = remaining[~is_member]
        return cls(np.reshape(centres, (-1, sample.shape[1])), cosine), remaining

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's clique id (or -1) and the (vector index, clique id) candidate pairs.

        A member is only paired with cliques that have a higher id, so no pair is compared twice.
        """
        cosines = vectors @ self.centres.T
        clique_ids = np.arange(len(self.centres))
        is_member = (
            cosines >= _cosine_of_scaled_angle(0.5, self.cosine) + ROUNDING_TOLERANCE
        )
        assignments = np.where(is_member, clique_ids, -1).max(axis=1, initial=-1)
        is_candidate = (
            cosines >= _cosine_of_scaled_angle(1.5, self.cosine) - ROUNDING_TOLERANCE
        )
        return assignments, *np.nonzero(
            is_candidate & (clique_ids > assignments[:, None])
        )


def _cosine_of_scaled_angle(scale: float, cosine: float) -> float:
    return math.cos(min(scale * math.acos(cosine), math.pi))
