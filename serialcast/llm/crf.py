"""A linear-chain conditional random field with two labels over the lines of a text.

Label 1 marks content, label 0 everything else. A line's own score is linear in
its features and in those of the lines before and after it; each pair of
neighbouring labels adds a transition weight. Chains of all lengths are handled
together, one position at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LineModel:
    """Feature scaling, line weights (the last one is the constant) and 2 x 2 transition weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @staticmethod
    def neutral(n_features: int) -> LineModel:
        """Knows nothing: every line is content with probability one half."""
        return LineModel(
            np.zeros(n_features), np.ones(n_features), np.zeros(3 * n_features + 1), np.zeros((2, 2))
        )

    def line_scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return with_neighbours((features - self.mean) / self.scale, bounds) @ self.weights

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each line, from the forward and backward passes."""
        return forward_backward(self.line_scores(features, bounds), bounds, self.transitions)[0]

    def best_labels(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of each chain (Viterbi)."""
        return viterbi(self.line_scores(features, bounds), bounds, self.transitions)


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features, those of its neighbours in the text (0 beyond its ends) and a constant 1."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    filled = np.flatnonzero(np.diff(bounds))
    before[bounds[filled]] = 0
    after[bounds[filled + 1] - 1] = 0
    return np.concatenate([features, before, after, np.ones((len(features), 1), features.dtype)], axis=1)


def _steps(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each position, the lines there of all chains that are long enough, longest chain first."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = bounds[:-1][order], lengths[order]
    alive = len(sizes)
    for t in range(int(sizes[0]) if len(sizes) else 0):
        while sizes[alive - 1] <= t:
            alive -= 1
        yield starts[:alive] + t


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 for each line, and the expected number of each label pair."""
    emit = np.exp(np.stack([np.zeros_like(scores), scores], axis=1) - np.maximum(scores, 0)[:, None])
    move = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    steps = list(_steps(bounds))
    for t, at in enumerate(steps):
        here = emit[at] if t == 0 else emit[at] * (forward[at - 1] @ move)
        forward[at] = here / here.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for at in reversed(steps[1:]):
        ahead = emit[at] * backward[at]
        joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        here = ahead @ move.T
        backward[at - 1] = here / here.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def viterbi(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The label sequence of highest total weight of each chain; ties go to label 1."""
    best = np.stack([np.zeros_like(scores), scores], axis=1)
    came = np.zeros(best.shape, dtype=np.int8)
    steps = list(_steps(bounds))
    for at in steps[1:]:
        ways = best[at - 1][:, :, None] + transitions
        came[at] = ways[:, 1] >= ways[:, 0]
        best[at] += ways.max(axis=1)
    labels = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for at in reversed(steps[1:]):
        labels[at - 1] = came[at, labels[at]]
    return labels


def fit(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-3
) -> LineModel:
    """Fit by maximum likelihood with Adam; ``labels`` has one label for each line.

    Without lines of both labels there is nothing to tell apart: the neutral model.
    """
    if not len(labels) or labels.min() == labels.max():
        return LineModel.neutral(features.shape[1])
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    inputs = with_neighbours((features - mean) / scale, bounds).astype(np.float64)
    inner = np.ones(len(labels), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1], labels[at]), 1)
    theta = np.zeros(inputs.shape[1] + 4)
    slope, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, steps + 1):
        chance, pairs = forward_backward(inputs @ theta[:-4], bounds, theta[-4:].reshape(2, 2))
        gradient = np.concatenate([inputs.T @ (chance - labels), (pairs - seen).ravel()]) / len(labels)
        gradient += penalty * theta
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.05 * (slope / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return LineModel(mean, scale, theta[:-4], theta[-4:].reshape(2, 2))
