"""Linear-chain conditional random field on numpy arrays.

Sequences are rows of sparse features per position.  Training follows the
gradient of the log likelihood from forward and backward sums; decoding is
Viterbi over many sequences of one length at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Sequence = list[list[str]]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


@dataclass
class RandomField:
    """Weights per feature and tag, and between successive tags (row 0 holds
    the weights of starting with a tag)."""

    tags: list[str]
    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, sequence: Sequence) -> np.ndarray:
        """Emission score of each position and tag; unknown features are silent."""
        out = np.zeros((len(sequence), len(self.tags)))
        for t, names in enumerate(sequence):
            for i in filter(None, map(self.features.get, names)):
                out[t] += self.emission[i]
        return out

    def decode(self, sequences: list[Sequence]) -> list[list[str]]:
        """The best tags of every sequence."""
        by_length: dict[int, list[int]] = {}
        for i, s in enumerate(sequences):
            by_length.setdefault(len(s), []).append(i)
        out: list[list[str]] = [[] for _ in sequences]
        for length, members in by_length.items():
            for a in range(0, len(members) if length else 0, 4096):
                part = members[a:a + 4096]
                paths = self._viterbi(np.stack([self.scores(sequences[i]) for i in part]))
                for i, path in zip(part, paths.tolist()):
                    out[i] = [self.tags[k] for k in path]
        return out

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        n, length, _ = scores.shape
        best = scores[:, 0] + self.transition[0]
        back = np.zeros(scores.shape, np.int16)
        for t in range(1, length):
            reach = best[:, :, None] + self.transition[1:]
            back[:, t] = reach.argmax(axis=1)
            best = reach.max(axis=1) + scores[:, t]
        path = np.zeros((n, length), np.int64)
        path[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = back[np.arange(n), t, path[:, t]]
        return path


def fit_field(sequences: list[Sequence], targets: list[list[str]], tags: list[str],
              steps: int = 150, rate: float = 0.1, l2: float = 1e-3) -> RandomField:
    """Fit on labelled sequences held in memory; every tag is in ``tags``."""
    number = {tag: k for k, tag in enumerate(tags)}
    features: dict[str, int] = {"": 0}
    for s in sequences:
        for names in s:
            for name in names:
                features.setdefault(name, len(features))
    k = len(tags)
    field = RandomField(tags, features, np.zeros((len(features), k)), np.zeros((k + 1, k)))
    groups: dict[int, list[int]] = {}
    for i, s in enumerate(sequences):
        if s:
            groups.setdefault(len(s), []).append(i)
    tables = []
    width = max((len(names) for s in sequences for names in s), default=1)
    for length, members in groups.items():
        ids = np.zeros((len(members), length, width), np.int64)
        for row, i in enumerate(members):
            for t, names in enumerate(sequences[i]):
                ids[row, t, :len(names)] = [features[x] for x in names]
        tables.append((ids, np.array([[number[x] for x in targets[i]] for i in members])))
    count = max(sum(len(y) for _, y in tables), 1)
    weights = [field.emission, field.transition]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if tables else 1):
        slopes = [l2 * w for w in weights]
        for ids, y in tables:
            field.emission[0] = 0
            for slope, found in zip(slopes, _slopes(field, ids, y)):
                slope += found / count
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    field.emission[0] = 0
    return field


def _slopes(field: RandomField, ids: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus observed counts of features and of tag pairs."""
    scores = field.emission[ids].sum(axis=2)
    n, length, k = scores.shape
    start, step = field.transition[0], field.transition[1:]
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = start + scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + step, 1) + scores[:, t]
    for t in range(length - 2, -1, -1):
        behind[:, t] = _log_sum(step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
    whole = _log_sum(ahead[:, -1], 1)
    share = np.exp(ahead + behind - whole[:, None, None])
    rows = np.arange(n)
    transition = np.zeros_like(field.transition)
    transition[0] = share[:, 0].sum(axis=0)
    np.subtract.at(transition[0], y[:, 0], 1)
    for t in range(1, length):
        pair = np.exp(ahead[:, t - 1, :, None] + step
                      + (scores[:, t] + behind[:, t])[:, None, :] - whole[:, None, None])
        transition[1:] += pair.sum(axis=0)
        np.subtract.at(transition, (y[:, t - 1] + 1, y[:, t]), 1)
    for t in range(length):
        share[rows, t, y[:, t]] -= 1
    emission = np.zeros_like(field.emission)
    np.add.at(emission, ids, share[:, :, None, :])
    return emission, transition
