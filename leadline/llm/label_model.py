"""A generative model of a latent binary label and the labeling function (LF) votes on it.

Conditioned on the label, the votes follow a pairwise model with one weight per LF and one per pair
of LFs. Unary weights capture accuracy. Pairwise weights prevent correlated LFs from being double
counted and mutually exclusive LFs from penalizing each other (Ratner et al., "Data Programming",
2016). A *vote pattern* is the votes on one text, encoded as a bitmask. The likelihood depends only
on the number of texts with each pattern, so a whole corpus aggregates into a single table.
"""

from dataclasses import dataclass

import numpy as np

from leadline.llm.arrays import sigmoid
from leadline.llm.optimize import minimize

UNKNOWN = -1
TRAINING_STEPS = 300

# Fitting sums over every possible vote pattern, so its cost is exponential in the number of LFs.
MAX_VOTERS = 20

# Priors, as log odds: positives are rare, an LF fires rarely on negatives and occasionally on
# positives, and LFs are pairwise independent. The priors are heavy-tailed, so most pairs stay
# independent while the rest can be as strongly dependent as the data requires.
LABEL_PRIOR = -2.5
VOTE_PRIOR = (-9.0, -2.0)
VOTE_PRIOR_SCALE = 3.0
PAIR_PRIOR_SCALE = 0.3

# The likelihood has local optima, so fitting tries two initializations: precise LFs and noisy LFs.
NOISY_VOTE = (-3.0, 0.0)
CORRELATED_VOTER_OVERLAP = 0.7
CORRELATED_VOTER_WEIGHT = 10.0


def pack_votes(votes: np.ndarray) -> np.ndarray:
    return votes @ (1 << np.arange(votes.shape[1]))


def unpack_votes(bitmasks: np.ndarray, num_voters: int) -> np.ndarray:
    return (bitmasks[:, None] >> np.arange(num_voters) & 1).astype(float)


@dataclass(frozen=True)
class LabelModel:
    """A pairwise label model over the ``active`` LFs, those that fired at least once.

    ``weights[label]`` is an upper triangular weight matrix. ``together[label]`` holds the
    probability that two LFs both fire, with each LF's marginal probability on the diagonal.
    """

    active: np.ndarray
    prevalence: float
    weights: np.ndarray
    log_totals: np.ndarray
    together: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit the model to rows of ``votes``, weighted by ``counts`` and labeled 0, 1 or UNKNOWN."""
        active = np.flatnonzero(votes.any(axis=0))
        active_votes = votes[:, active]
        identity = np.eye(len(active))
        prior_mode = np.append(np.multiply.outer(VOTE_PRIOR, identity), LABEL_PRIOR)
        scales = np.append(
            [np.where(identity, VOTE_PRIOR_SCALE, PAIR_PRIOR_SCALE)] * 2, 1.0
        )
        label_mask = np.where(labels[:, None] == (1, 0), -np.inf, 0)

        def build_model(params: np.ndarray) -> "LabelModel":
            weights = np.triu(params[:-1].reshape(2, *identity.shape))
            log_partitions, moments = map(
                np.array, zip(*map(_compute_log_partition_and_moments, weights))
            )
            prevalence = sigmoid(params[-1].clip(-30, 30))
            return cls(active, prevalence, weights, log_partitions, moments)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            deviation = params - prior_mode
            log_joint = model._log_joint(votes) + label_mask
            log_likelihoods = np.logaddexp(*log_joint.T)
            soft_counts = counts[:, None] * np.exp(log_joint - log_likelihoods[:, None])
            label_totals = soft_counts.sum(axis=0)
            observed = np.array(
                [(active_votes.T * column) @ active_votes for column in soft_counts.T]
            )
            gradient = np.append(
                np.triu(label_totals[:, None, None] * model.together - observed),
                label_totals.sum() * model.prevalence - label_totals[1],
            )
            loss = np.log1p((deviation / scales) ** 2).sum() - counts @ log_likelihoods
            return loss, gradient + 2 * deviation / (scales**2 + deviation**2)

        noisy_init = np.multiply.outer(
            NOISY_VOTE, identity
        ) + _init_correlation_weights(active_votes, counts)
        initial_points = prior_mode, np.append(noisy_init, LABEL_PRIOR)
        optima = [
            minimize(objective, point, TRAINING_STEPS) for point in initial_points
        ]
        return build_model(min(optima, key=lambda params: objective(params)[0]))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        return sigmoid(np.diff(self._log_joint(votes)).ravel())

    def accuracies(self) -> np.ndarray:
        """Return each active LF's precision: the fraction of its votes that are correct."""
        false_pos, true_pos = (
            np.diagonal(self.together, axis1=1, axis2=2) * self._priors()[:, None]
        )
        return true_pos / (false_pos + true_pos)

    def correlations(self, label: int) -> np.ndarray:
        """Return the correlation matrix of the active LFs, conditioned on ``label``."""
        rates = np.diag(self.together[label])
        std_devs = np.sqrt(rates * (1 - rates))
        return (self.together[label] - np.outer(rates, rates)) / np.outer(
            std_devs, std_devs
        )

    def _priors(self) -> np.ndarray:
        return np.array([1 - self.prevalence, self.prevalence])

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        scores = [
            _score_votes(votes[:, self.active], weights) for weights in self.weights
        ]
        return np.column_stack(scores) - self.log_totals + np.log(self._priors())


def _init_correlation_weights(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return initial weights that couple LFs that almost always fire together.

    If treated as independent, two such LFs would reinforce each other and be mistaken for the label.
    """
    intersection = (votes.T * counts) @ votes
    union = np.add.outer(np.diag(intersection), np.diag(intersection)) - intersection
    couplings = (
        np.triu(intersection > CORRELATED_VOTER_OVERLAP * union, 1)
        * CORRELATED_VOTER_WEIGHT
    )
    return couplings - np.diag((couplings + couplings.T).sum(axis=0) / 2)


def _score_votes(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (votes @ weights * votes).sum(axis=1)


def _compute_log_partition_and_moments(weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the log partition function and the probability that each pair of LFs both fire.

    Vote patterns are scored on a grid of the first half of the LFs by the second half, which avoids
    materializing the full patterns.
    """
    half = len(weights) // 2
    low, high = (
        unpack_votes(np.arange(2**size), size) for size in (half, len(weights) - half)
    )
    scores = low @ weights[:half, half:] @ high.T
    scores += _score_votes(low, weights[:half, :half])[:, None] + _score_votes(
        high, weights[half:, half:]
    )
    max_score = scores.max()
    exp_scores = np.exp(scores - max_score)
    normalizer = exp_scores.sum()
    cross_moments = low.T @ exp_scores @ high
    moments = [
        [(low.T * exp_scores.sum(axis=1)) @ low, cross_moments],
        [cross_moments.T, (high.T * exp_scores.sum(axis=0)) @ high],
    ]
    return max_score + np.log(normalizer), np.block(moments) / normalizer
