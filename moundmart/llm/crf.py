"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging.

Each token has one value per feature template, and each value has one weight per tag. Emission
scores are relative to the OUTSIDE tag, whose score is fixed at zero.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from moundmart.llm.batches import iter_run_bounds

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
VALUE_BITS = 16
IMPOSSIBLE_SCORE = -1e4


@dataclass(frozen=True)
class Crf:
    """A CRF with `weights[template, BEGIN/INSIDE, value]` and `transitions[tag, next tag]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute BEGIN and INSIDE scores from one array of token feature values per template."""
        return sum(
            table.take(values, axis=1) for table, values in zip(self.weights, features)
        )

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence, with OUTSIDE as the start and end state.

        A tagged span must outscore the all-OUTSIDE path. Tokens are pruned to OUTSIDE when an upper
        bound on every span containing them rules that out. Viterbi decodes the remaining segments.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        gains = (emissions + relative_transitions[:, BEGIN:].max(axis=0)[:, None]).max(
            axis=0
        )
        prefix_sums = np.append(0, np.cumsum(gains))
        best_ends = (
            np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
            + relative_transitions[BEGIN:, OUTSIDE].max()
        )
        is_candidate = best_ends > np.minimum.accumulate(prefix_sums[:-1])
        tags = np.full(len(gains), OUTSIDE, np.int8)
        for start, end in iter_run_bounds(is_candidate):
            if is_candidate[start]:
                tags[start:end] = self.viterbi(emissions[:, start:end])
        return tags

    def viterbi(self, emissions: np.ndarray) -> list[int]:
        scores = np.array([0, -np.inf, -np.inf])
        backpointers = []
        for emission in np.pad(emissions.T, ((0, 0), (1, 0))):
            path_scores = scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0).tolist())
            scores = path_scores.max(axis=0) + emission
        tags = [int((scores + self.transitions[:, OUTSIDE]).argmax())]
        for previous_tags in reversed(backpointers[1:]):
            tags.append(previous_tags[tags[-1]])
        return tags[::-1]


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    epochs: int = 80,
    l2: float = 0.3,
) -> Crf:
    """Fit a CRF on concatenated sequences by maximising the conditional likelihood with AdaGrad.

    `features` is indexed by template and token. Sequences should be short, since all are padded to
    the longest.
    """
    feature_indices = (
        features + (np.arange(len(features))[:, None] << VALUE_BITS)
    ).ravel()
    active_features, feature_indices = np.unique(feature_indices, return_inverse=True)
    is_token = np.arange(lengths.max() + 1) < lengths[:, None]
    padded_tags = np.full(is_token.shape, OUTSIDE)
    padded_tags[is_token] = tags
    observed_counts = np.bincount(
        (3 * np.roll(padded_tags, 1, axis=1) + padded_tags).ravel(), minlength=9
    )
    parameters = np.zeros(9 + 2 * len(active_features))
    squared_grad_sum = 0.1
    transitions = parameters[:9].reshape(3, 3)
    weights = parameters[9:].reshape(2, -1)
    scores = np.tile([0, IMPOSSIBLE_SCORE, IMPOSSIBLE_SCORE], (*is_token.shape, 1))
    for _ in range(epochs):
        scores[is_token, BEGIN:] = (
            weights.take(feature_indices, axis=1).reshape(2, *features.shape).sum(1).T
        )
        marginals, expected_counts = _forward_backward(scores, transitions)
        errors = np.eye(3)[tags] - marginals[is_token]
        weight_grads = (
            np.bincount(feature_indices, np.tile(errors[:, tag], len(features)))
            for tag in TAGS[1:]
        )
        gradient = np.concatenate(
            [observed_counts - expected_counts.ravel(), *weight_grads]
        )
        gradient -= l2 * parameters
        squared_grad_sum = squared_grad_sum + gradient**2
        parameters += 0.7 * gradient / np.sqrt(squared_grad_sum)
    table = np.zeros((2, len(features) << VALUE_BITS), np.float32)
    table[:, active_features] = weights
    return Crf(
        table.reshape(2, len(features), -1).transpose(1, 0, 2).copy(), transitions
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts."""
    exp_emissions = np.exp(scores).transpose(1, 0, 2)
    exp_transitions = np.exp(transitions)
    alphas = [np.tile(np.eye(3)[OUTSIDE], (len(scores), 1))]
    for emission in exp_emissions:
        unnormalized = alphas[-1] @ exp_transitions * emission
        alphas.append(unnormalized / unnormalized.sum(axis=1, keepdims=True))
    marginals = [alphas.pop()]
    expected_counts = np.zeros((3, 3))
    for alpha in reversed(alphas):
        ratio = marginals[-1] / (alpha @ exp_transitions)
        expected_counts += exp_transitions * (alpha.T @ ratio)
        marginals.append(alpha * (ratio @ exp_transitions.T))
    return np.stack(marginals[-2::-1], axis=1), expected_counts
