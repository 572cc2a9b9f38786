"""Label model and logistic regression for weak supervision. Both are fitted on bounded-size Spark aggregates."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_SMOOTHING = 1e-6


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class LabelModel(NamedTuple):
    """A label model that assumes conditionally independent labelers (Dawid and Skene, 1979).

    ``prevalence`` is the positive class prior, and ``confusion[labeler, label, vote + 1]`` is P(vote | true label).
    """

    prevalence: float
    confusion: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of votes (-1, 0 or 1), or 0 if no vote is positive."""
        log_ratios = np.log(self.confusion[:, 1] / self.confusion[:, 0])[
            np.arange(votes.shape[1]), votes + 1
        ]
        log_odds = np.log(self.prevalence / (1 - self.prevalence)) + log_ratios.sum(
            axis=1
        )
        return logistic(log_odds) * (votes > 0).any(axis=1)

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        prior_share: float = 0.1,
        n_iter: int = 200,
    ) -> LabelModel:
        """Fit by expectation-maximisation on vote patterns and their counts, without ground-truth labels.

        The majority vote initialises the soft labels and is blended in with weight ``prior_share`` at each iteration.
        This fixes which latent class is positive and is the fallback where labelers overlap too little to be compared.
        """
        frequencies = counts / counts.sum()
        one_hot_votes = np.eye(3)[votes + 1]
        soft_labels = majority_vote = logistic(4.0 * votes.sum(axis=1) - 2)
        for _ in range(n_iter):
            soft_labels = soft_labels + prior_share * (majority_vote - soft_labels)
            joint_probs = (
                np.stack([1 - soft_labels, soft_labels], axis=1) * frequencies[:, None]
            )
            vote_probs = (
                np.einsum(
                    "rt,rlv->ltv", joint_probs / joint_probs.sum(axis=0), one_hot_votes
                )
                + _SMOOTHING
            )
            model = cls(
                float(joint_probs[:, 1].sum()),
                vote_probs / vote_probs.sum(axis=2, keepdims=True),
            )
            soft_labels = model.posterior(votes)
        return model


def fit_logistic(
    feature_ids: np.ndarray, targets: np.ndarray, l2: np.ndarray, n_iter: int = 300
) -> np.ndarray:
    """Fit logistic regression by AdaGrad on rows of ``feature_ids`` and soft ``targets``, with per-feature ``l2``."""
    weights = np.zeros(len(l2))
    sum_squared_grads = np.full(len(l2), 1e-2)
    for _ in range(n_iter):
        errors = logistic(weights[feature_ids].sum(axis=1)) - targets
        grads = (
            np.bincount(
                feature_ids.ravel(),
                np.repeat(errors, feature_ids.shape[1]),
                len(weights),
            )
            + l2 * weights
        )
        sum_squared_grads += grads**2
        weights -= 0.5 * grads / np.sqrt(sum_squared_grads)
    return weights
