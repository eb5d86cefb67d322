"""A trie of ordered sets that finds the ones similar to a probe set.

Sets are stored as sorted sequences, and sequences that begin alike share their
first nodes.  A probe walks the trie once.  Its overlap with a shared beginning
is counted once for all sets below, and a subtree is left as soon as the
elements that remain cannot reach the required overlap.
"""

from __future__ import annotations

import numpy as np


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two sequences share from the start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


class PrefixTree:
    """Sets as rows of a trie kept in depth-first order: each set's sequence,
    and how much of it it shares with the set before."""

    def __init__(self, sets: list[np.ndarray]):
        """``sets`` holds each set's elements in one global order."""
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
        self.sets = [sets[i] for i in self.order]
        self.shares = [0] + [common_start(a, b) for a, b in zip(self.sets, self.sets[1:])]

    def similar(self, probe: np.ndarray, percent: int) -> list[int]:
        """Numbers of the sets whose Jaccard index with ``probe`` reaches
        ``percent``; ``probe`` is sorted by value."""
        found: list[int] = []
        if not len(probe):
            return found
        path = np.zeros(1, np.int64)  # overlap at each depth of the current path
        left_at = None  # depth of the node whose subtree was left
        for number, row, share in zip(self.order, self.sets, self.shares):
            if left_at is not None and share >= left_at:
                continue
            rest = row[share:]
            at = np.searchsorted(probe, rest)
            hits = probe[np.minimum(at, len(probe) - 1)] == rest
            overlap = path[share] + np.cumsum(hits)
            path = np.concatenate([path[:share + 1], overlap])
            # A set below a node misses what the path has beside the overlap,
            # and at best holds every probe element that is still to come.
            extra = np.arange(share + 1, len(row) + 1) - overlap
            most = overlap + len(probe) - (at + hits)
            short = np.flatnonzero(100 * most < percent * (len(probe) + extra))
            left_at = share + 1 + int(short[0]) if len(short) else None
            if left_at is None and 100 * path[-1] >= percent * (len(probe) + len(row) - path[-1]):
                found.append(number)
        return found
