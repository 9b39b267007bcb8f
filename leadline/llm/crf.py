"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

A batch is stored as one feature row per position, plus the ``lengths`` of the sequences.
"""

from typing import NamedTuple

import numpy as np

from leadline.llm.arrays import lengths_to_offsets, concat_ranges
from leadline.llm.optimize import minimize

TRAINING_STEPS = 80
STRETCH = 128


class ChainField(NamedTuple):
    """A CRF that scores ``features @ weights`` at each label 1, plus the label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 0.1,
    ) -> "ChainField":
        """Maximise the conditional log-likelihood of ``labels`` with an L2 ``penalty``."""
        non_initial = np.flatnonzero(concat_ranges(lengths))
        observed_transitions = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        observed = np.concatenate([labels @ features, observed_transitions])

        def build_model(params: np.ndarray) -> "ChainField":
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_z, marginals, transition_counts = build_model(params).forward_backward(
                features, lengths
            )
            expected = np.concatenate([marginals @ features, transition_counts.ravel()])
            loss = log_z - params @ observed + penalty / 2 * (params @ params)
            return loss, expected - observed + penalty * params

        return build_model(minimize(objective, np.zeros(len(observed)), TRAINING_STEPS))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        return self.forward_backward(features, lengths)[1]

    def forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, the marginals and the expected transition counts."""
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        forward = emissions + _compute_forward_messages(
            emissions, self.transitions, lengths
        )
        backward = _compute_forward_messages(
            emissions[::-1], self.transitions.T, lengths[::-1]
        )[::-1]
        log_z = np.logaddexp(*(forward + backward).T)

        is_initial = concat_ranges(lengths) == 0
        non_initial = np.flatnonzero(~is_initial)
        suffix_scores = (emissions + backward - log_z[:, None])[non_initial]
        pair_marginals = np.exp(
            forward[non_initial - 1, :, None]
            + self.transitions
            + suffix_scores[:, None, :]
        )
        marginals = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        return log_z[is_initial].sum(), marginals, pair_marginals.sum(axis=0)


def _compute_forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each position and label, compute the log-sum-exp score over all preceding labellings.

    Chunks of a sequence are scanned in parallel and then combined, so long ones need few passes.
    """
    chunk_ids, chunk_offsets = np.divmod(concat_ranges(lengths), STRETCH)
    scores = np.roll(emissions, 1, axis=0)[:, :, None] + transitions
    scores[chunk_ids + chunk_offsets == 0] = 0
    for indices in _group_indices_by_value(chunk_offsets)[1:]:
        scores[indices] = _joined(scores[indices - 1], scores[indices])
    for indices in _group_indices_by_value(chunk_ids)[1:]:
        scores[indices] = _joined(
            scores[indices - chunk_offsets[indices] - 1], scores[indices]
        )
    return scores[:, 0]


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    """Return a list whose i-th entry holds the indices at which ``values`` equals i."""
    return np.split(np.argsort(values), lengths_to_offsets(np.bincount(values))[1:-1])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the label-to-label scores of two adjacent segments by a log-space matrix product."""
    return np.logaddexp(left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:])
