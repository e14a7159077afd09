"""A small linear-chain conditional random field in numpy.

Training follows the gradient of the log-likelihood (forward-backward sums);
decoding is Viterbi over a padded batch of sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class ChainModel:
    """Labels sequences of tokens, each given as its features' names."""

    def __init__(self, labels: Sequence[str], features: Sequence[str]):
        self.labels = list(labels)
        self.index = {name: i for i, name in enumerate(sorted(features))}
        self.weights = np.zeros((len(self.index), len(self.labels)))
        self.steps = np.zeros((len(self.labels), len(self.labels)))

    def scores(self, tokens: Iterable[Sequence[str]]) -> np.ndarray:
        """Score of each label for each token alone; unknown features say nothing."""
        return np.array([self.weights[[self.index[f] for f in token if f in self.index]].sum(axis=0) for token in tokens])

    def fit(self, sequences: list[tuple[list[list[str]], list[str]]], epochs: int = 60, rate: float = 0.5,
            penalty: float = 0.01) -> ChainModel:
        """Maximizes the penalized likelihood of labelled sequences by adaptive gradient steps."""
        n = len(self.labels)
        seen_w, seen_s = np.full_like(self.weights, 1e-6), np.full_like(self.steps, 1e-6)
        for _ in range(epochs):
            grad_w, grad_s = -penalty * self.weights, -penalty * self.steps
            for tokens, labels in sequences:
                gold = [self.labels.index(x) for x in labels]
                own = self.scores(tokens)
                ahead, back = own.copy(), np.zeros_like(own)
                for t in range(1, len(own)):
                    ahead[t] += _log_sum(ahead[t - 1][:, None] + self.steps, 0)
                for t in range(len(own) - 2, -1, -1):
                    back[t] = _log_sum(self.steps + own[t + 1] + back[t + 1], 1)
                total = _log_sum(ahead[-1], 0)
                chance = np.exp(ahead + back - total)
                for t, token in enumerate(tokens):
                    error = np.eye(n)[gold[t]] - chance[t]
                    grad_w[[self.index[f] for f in token if f in self.index]] += error
                    if t:
                        pair = ahead[t - 1][:, None] + self.steps + own[t] + back[t] - total
                        grad_s -= np.exp(pair)
                        grad_s[gold[t - 1], gold[t]] += 1
            seen_w += grad_w**2
            seen_s += grad_s**2
            self.weights += rate * grad_w / np.sqrt(seen_w)
            self.steps += rate * grad_s / np.sqrt(seen_s)
        return self

    def decode(self, sequences: Sequence[Iterable[Sequence[str]]]) -> list[list[str]]:
        """The most likely labels of each sequence, all sequences at once."""
        if not sequences:
            return []
        alone = [self.scores(tokens) for tokens in sequences]
        size = np.array([len(s) for s in alone])
        own = np.zeros((len(sequences), size.max(), len(self.labels)))
        for k, scores in enumerate(alone):
            own[k, : len(scores)] = scores
        best, came = own[:, 0], np.zeros(own.shape, dtype=np.int64)
        for t in range(1, own.shape[1]):
            ways = best[:, :, None] + self.steps
            live = (t < size)[:, None]
            came[:, t] = np.where(live, ways.argmax(axis=1), np.arange(len(self.labels)))
            best = np.where(live, ways.max(axis=1) + own[:, t], best)
        path = np.zeros(own.shape[:2], dtype=np.int64)
        path[:, -1] = best.argmax(axis=1)
        for t in range(own.shape[1] - 1, 0, -1):
            path[:, t - 1] = came[np.arange(len(path)), t, path[:, t]]
        return [[self.labels[x] for x in path[k, :n]] for k, n in enumerate(size)]
