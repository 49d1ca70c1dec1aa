"""A linear-chain conditional random field over words, in numpy.

A sequence of words gets the tags whose summed scores are greatest: one score
for each word and tag, from features of the word, and one for each pair of
neighbouring tags.  Training maximises the likelihood of a few labelled
sequences; decoding runs the Viterbi algorithm on many sequences at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class ChainModel:
    """``weights``: features x tags; ``moves``: tag x next tag.  Tag 0 means that nothing was found."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.features, self.weights, self.moves = features, weights, moves
        # If tag 0 leads by this much at every word, no other path can win.
        self.safe_lead = 2 * (moves.max() - moves.min())

    def scores(self, found: Sequence[str]) -> np.ndarray:
        """The tags' scores for a word with these features; unknown features don't count."""
        return self.weights[[self.features[f] for f in found if f in self.features]].sum(axis=0)

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best tags of a batch: ``scores`` is sequences x words x tags, padded behind ``lengths``."""
        n, longest, tags = scores.shape
        back = np.zeros((longest, n, tags), np.int8)
        best = scores[:, 0].copy()
        for t in range(1, longest):
            paths = best[:, :, None] + self.moves
            back[t] = paths.argmax(axis=1)
            best = np.where((t < lengths)[:, None], paths.max(axis=1) + scores[:, t], best)
        out = np.zeros((n, longest), np.int8)
        tag, rows = best.argmax(axis=1), np.arange(n)
        for t in range(longest - 1, -1, -1):
            inside = t < lengths
            out[inside, t] = tag[inside]
            if t:
                tag = np.where(inside, back[t, rows, tag], tag)
        return out


def train(sequences: Sequence[tuple[Sequence[Sequence[str]], Sequence[int]]], tags: int, steps: int = 300) -> ChainModel:
    """Fit a model to ``(features of each word, tag of each word)`` sequences by Adam on the penalised likelihood."""
    features: dict[str, int] = {}
    for words, _ in sequences:
        for word in words:
            for f in word:
                features.setdefault(f, len(features))
    seen = []
    for words, gold in sequences:
        on = np.zeros((len(words), len(features)))
        for t, word in enumerate(words):
            on[t, [features[f] for f in word]] = 1
        seen.append((on, np.eye(tags)[list(gold)]))
    parameters = [np.zeros((len(features), tags)), np.zeros((tags, tags))]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        weights, moves = parameters
        slopes = [-0.05 * p for p in parameters]
        for on, gold in seen:
            scores = on @ weights
            ahead, behind = [scores[0]], [np.zeros(tags)]
            for t in range(1, len(scores)):
                ahead.append(_log_sum(ahead[-1][:, None] + moves, 0) + scores[t])
                behind.append(_log_sum(moves + scores[-t] + behind[-1], 1))
            behind = behind[::-1]
            total = _log_sum(ahead[-1], 0)
            slopes[0] += on.T @ (gold - np.exp(np.array(ahead) + behind - total))
            for t in range(1, len(scores)):
                pair = np.exp(ahead[t - 1][:, None] + moves + scores[t] + behind[t] - total)
                slopes[1] += np.outer(gold[t - 1], gold[t]) - pair
        for p, slope, m, v in zip(parameters, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            p += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ChainModel(features, *parameters)
