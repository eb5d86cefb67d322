"""Words of whole texts as numpy arrays.

Texts arrive in Arrow batches.  They are cut into slices of a few megabytes,
so memory follows the slice and the longest document, never the batch.  Words
are found on the UTF-8 bytes: every delimiter is ASCII, and ASCII bytes never
occur inside a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
PIECE_BYTES = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# Everything in ASCII that is not a letter separates words in this reading.
NOT_LETTER = np.zeros(256, bool)
NOT_LETTER[:128] = [not chr(i).isalpha() for i in range(128)]

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (wrapping arithmetic)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers = tuple(tables)
    return _powers


@dataclass
class TextSlice:
    """Rows ``first`` to ``last`` of a batch: their bytes and byte offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def texts(self) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace")
                for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1
        j = min(max(j, i + 1), n)
        yield TextSlice(i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


@dataclass
class Words:
    """Words of a slice: byte bounds, 64-bit hashes, and the first word of
    each document (one more entry closes the last document)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def _cut_points(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray) -> list[int]:
    """Piece bounds that never cut a word."""
    cuts, at, n = [0], 0, len(data)
    while at < n:
        size = PIECE_BYTES
        while True:
            end = min(at + size, n)
            if end == n:
                break
            k = int(np.searchsorted(offsets, end, "right")) - 1
            boundary = int(offsets[k])
            gaps = np.flatnonzero(blank[data[max(boundary, at, end - 4096):end]])
            if len(gaps):
                end = max(boundary, at, end - 4096) + int(gaps[-1]) + 1
                break
            if boundary > at:
                end = boundary
                break
            size *= 2
        cuts.append(end)
        at = end
    return cuts


def find_words(part: TextSlice, blank: np.ndarray = BLANK,
               fold: np.ndarray | None = None) -> Words:
    """All words of a slice; ``fold`` maps bytes before hashing."""
    data, offsets = part.data, part.offsets
    starts, ends, hashes = [], [], []
    cuts = _cut_points(data, offsets, blank)
    for a, b in zip(cuts[:-1], cuts[1:]):
        piece = data[a:b]
        inside = ~blank[piece]
        edges = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)] - a
        before = np.empty_like(inside)
        before[0] = False
        before[1:] = inside[:-1]
        before[edges] = False
        after = np.empty_like(inside)
        after[-1] = False
        after[:-1] = inside[1:]
        after[edges[edges > 0] - 1] = False
        s = np.flatnonzero(inside & ~before)
        e = np.flatnonzero(inside & ~after)
        if fold is not None:
            piece = fold[piece]
        power, inverse = power_tables(len(piece))
        terms = _BYTE_VALUE[piece]
        terms *= power[:len(piece)]
        first_terms = terms[s]
        total = np.cumsum(terms, out=terms)
        hashes.append(mix((total[e] - total[s] + first_terms) * inverse[s]))
        starts.append(s + a)
        ends.append(e + (a + 1))
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(starts, np.concatenate(ends) if ends else starts,
                 np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
                 np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int, step: int = int(_STEP)) -> np.ndarray:
    """Hash of the ``width`` words from each position on (windows may span
    documents; callers keep those that start early enough)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # Windows double in length, then the binary digits of the width are joined.
    out, done, size, block = None, 0, 1, hashes
    while True:
        if width & size:
            if out is None:
                out = block[:len(hashes) - size + 1]
            else:
                m = len(hashes) - done - size + 1
                out = out[:m] * np.uint64(pow(step, size, 1 << 64)) + block[done:done + m]
            done += size
        if done == width:
            return mix(out[:n])
        m = len(block) - size
        block = block[:m] * np.uint64(pow(step, size, 1 << 64)) + block[size:size + m]
        size *= 2


def count_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between successive bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])
