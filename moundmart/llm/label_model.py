"""A generative label model that learns voter accuracies and dependencies from noisy votes.

Given the latent label, each voter depends on at most one other voter. The dependencies form the
maximum spanning tree over conditional mutual information (Chow and Liu, 1968), so redundant voters
are not double-counted. The tree and conditional probability tables are fitted by expectation
maximisation (EM) on the counts of distinct vote patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLEAN, ABSTAIN, TOXIC = VOTES = range(3)
SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured label model for weak supervision.

    `tables` holds conditional vote probabilities, indexed by voter, label, parent vote and vote.
    `accuracies` holds each voter's accuracy, excluding abstentions. `dependence` holds the pairwise
    mutual information between voters, conditioned on the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    dependence: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        iterations: int = 100,
    ) -> LabelModel:
        """Fit on vote patterns with their `counts` and `labels` (NaN if unlabelled).

        If any labels are known, the total weight of unlabelled patterns is capped at that of the
        labelled ones. This keeps the latent label from drifting to another signal the voters share.
        """
        is_labelled = ~np.isnan(labels)
        num_labelled = counts[is_labelled].sum()
        num_unlabelled = counts[~is_labelled].sum()
        weights = (
            np.where(
                is_labelled | (num_labelled == 0),
                1,
                min(1, num_labelled / max(num_unlabelled, 1)),
            )
            * counts
        )
        soft_labels = _initialize_labels(votes, counts)
        for _ in range(iterations):
            soft_labels = np.where(is_labelled, labels, soft_labels)
            model = cls._most_likely(
                votes, np.stack([1 - soft_labels, soft_labels]) * weights
            )
            soft_labels = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic label for each vote pattern."""
        likelihoods = self.tables[
            np.arange(len(self.parents)), :, votes[:, self.parents], votes
        ]
        log_p_clean, log_p_toxic = (
            np.log(likelihoods).sum(axis=1) + np.log(self.prior)
        ).T
        return np.exp(log_p_toxic - np.logaddexp(log_p_clean, log_p_toxic))

    @classmethod
    def _most_likely(cls, votes: np.ndarray, label_weights: np.ndarray) -> LabelModel:
        """Run the M-step: estimate the model from each pattern's weight under the two labels."""
        voters = np.arange(votes.shape[1])
        one_hot = np.eye(3)[votes].reshape(len(votes), 3 * len(voters))
        # Indexed by label, voter, other voter, vote and other vote.
        pair_counts = (label_weights[:, None] * one_hot.T) @ one_hot
        pair_counts = (
            pair_counts.reshape(2, len(voters), 3, len(voters), 3).transpose(
                0, 1, 3, 2, 4
            )
            + 1e-9
        )
        totals = pair_counts.sum(axis=(3, 4), keepdims=True)
        independent = (
            pair_counts.sum(axis=3, keepdims=True)
            * pair_counts.sum(axis=4, keepdims=True)
            / totals
        )
        joint = pair_counts / totals.sum(axis=0)
        mutual_info = (joint * np.log(pair_counts / independent)).sum(axis=(0, 3, 4))
        parents = _build_max_spanning_tree(mutual_info)
        vote_counts = pair_counts[:, voters, voters].sum(axis=3).transpose(1, 0, 2)
        marginals = _normalize_counts(
            vote_counts
            + SMOOTHING * _normalize_counts(vote_counts.sum(axis=1, keepdims=True))
        )
        tables = (
            pair_counts[:, parents, voters].transpose(1, 0, 2, 3)
            + SMOOTHING * marginals[:, :, None]
        )
        tables[0] = marginals[0][:, None]
        correct = vote_counts[:, 0, CLEAN] + vote_counts[:, 1, TOXIC]
        accuracies = correct / (
            correct + vote_counts[:, 1, CLEAN] + vote_counts[:, 0, TOXIC]
        )
        prior = _normalize_counts(label_weights.sum(axis=1) + (0.9, 0.1))
        return cls(prior, parents, _normalize_counts(tables), accuracies, mutual_info)


def _initialize_labels(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Initialize soft labels, marking patterns with a vote sum well above the mean as toxic."""
    frequencies = counts / max(counts.sum(), 1)
    vote_sums = votes.sum(axis=1)
    deviations = vote_sums - frequencies @ vote_sums
    return np.where(deviations > np.sqrt(frequencies @ deviations**2) / 2, 0.99, 0.01)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree. Root node 0 is its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
