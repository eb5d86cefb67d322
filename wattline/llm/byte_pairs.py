"""Byte-pair encoding and decoding of whole texts.

Short words are encoded many at a time: each is a row of part ids with a
parallel row of the ranks of adjacent parts.  The lowest rank of every row is
found by a scan, its boundary is deleted by closing the gap, and only the two
neighbouring ranks are looked up again.  Words over ``LONG_WORD`` bytes, where
repeated scans would take quadratic time, go through a heap instead.
"""

from __future__ import annotations

import heapq
import json
import re
from bisect import bisect_left
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wattline.llm.texts import map_texts
from wattline.llm.words import TextSlice

LONG_WORD = 96
KNOWN_WORDS = 400_000
# Contractions, letters, numbers, other signs, and white space, as byte-level
# vocabularies of this family split texts.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts within Latin-1, whose letters, numbers and spaces are few
# enough to name; the standard library's matcher is faster on such classes.
_L, _N, _S = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
SPLIT_LATIN = re.compile(f" ?[{_L}]+|'(?:[stmd]|re|ve|ll)| ?[{_N}]+| ?[^{_S}{_L}{_N}]+"
                         f"|[{_S}]+(?![^{_S}])|[{_S}]+")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself where it is visible, else the next free one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``data`` one after another, and where each begins (and the
    last ends) in the result."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds


class Pieces:
    """Byte strings by number, stored back to back."""

    def __init__(self, pieces: list[bytes]):
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The pieces of each document's ids, joined."""
        data, at = gather(self.data, self.starts[ids], self.lengths[ids])
        raw, at = data.tobytes(), at[bounds].tolist()
        return [raw[a:b] for a, b in zip(at[:-1], at[1:])]


class BytePairCoder:
    """A vocabulary: the bytes of each id, the id of each single byte, special
    strings, and the merges as pairs of ids in order of rank."""

    def __init__(self, pieces: list[bytes], single: np.ndarray, special: dict[str, int],
                 pairs: np.ndarray, merged: np.ndarray):
        self.pieces, self.single, self.special = Pieces(pieces), single, special
        self.merged = np.append(merged, -1).astype(np.int32)
        self.ranks = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.no_pair = np.int32(len(pairs))
        self.decimals = Pieces([b"%d," % i for i in range(len(pieces))])
        self.forget()

    def forget(self) -> None:
        """Start the table of known words anew; special strings are known."""
        self.known = {text: i for i, text in enumerate(self.special)}
        self.word_ids = np.array(list(self.special.values()), np.int32)
        self.word_lengths = np.ones(len(self.special), np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of pairs of ids; negative ids pair with nothing."""
        key = (left.astype(np.int64) << 20) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0), self.ranks[at], self.no_pair)

    def _encode_rows(self, parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode rows of part ids, padded with -1; also returns their lengths."""
        out, out_lengths = np.full(parts.shape, -1, np.int32), lengths.copy()
        width = parts.shape[1]
        row = np.arange(len(parts))
        ranks = np.full(parts.shape, self.no_pair, np.int32)
        if len(self.pairs) and width > 1:
            ranks[:, :-1] = self._look_up(parts[:, :-1], parts[:, 1:])
        column = np.arange(width)
        while len(row):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(row)), at]
            done = best == self.no_pair
            if done.any():
                out[row[done]] = parts[done]
                live = ~done
                row, parts, ranks, at, best = row[live], parts[live], ranks[live], at[live], best[live]
                if not len(row):
                    break
            out_lengths[row] -= 1
            here = np.arange(len(row))
            # Delete the boundary: everything after the merged part moves up.
            source = np.minimum(column + (column > at[:, None]), width - 1) + here[:, None] * width
            parts[here, at] = self.merged[best]
            parts, ranks = parts.ravel()[source], ranks.ravel()[source]
            parts[:, -1], ranks[:, -1] = -1, self.no_pair
            right = np.where(at + 1 < width, parts[here, np.minimum(at + 1, width - 1)], -1)
            ranks[here, at] = self._look_up(parts[here, at], right)
            inner = np.flatnonzero(at > 0)
            before = at[inner] - 1
            ranks[inner, before] = self._look_up(parts[inner, before], parts[inner, before + 1])
        return out, out_lengths

    def _encode_long(self, word: np.ndarray) -> np.ndarray:
        """Encode one long word with a heap of ranks and linked parts."""
        parts = self.single[word].tolist()
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._look_up(self.single[word[:-1]], self.single[word[1:]])
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks.tolist())
                if r < self.no_pair]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j >= n or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n:
                    pair = (parts[a] << 20) | parts[after[a]]
                    at = bisect_left(self.pairs, pair)
                    if at < len(self.pairs) and self.pairs[at] == pair:
                        heapq.heappush(heap, (int(self.ranks[at]), a, parts[a], parts[after[a]]))
        return np.array([p for p in parts if p >= 0], np.int32)

    def learn_words(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = list(words - self.known.keys())
        if not new:
            return
        raw = [w.encode("utf-8", "replace") for w in new]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(raw), np.uint8)
        order = np.argsort(lengths, kind="stable")
        short = int(np.searchsorted(lengths[order], LONG_WORD, "right"))
        found, sizes = [self.word_ids], [self.word_lengths]
        for a in range(0, short, 4096):
            pick = order[a:min(a + 4096, short)]
            column = np.arange(lengths[pick].max())
            at = np.minimum(starts[pick][:, None] + column, len(data) - 1)
            rows = np.where(column < lengths[pick][:, None], self.single[data[at]], -1)
            ids, size = self._encode_rows(rows.astype(np.int32), lengths[pick])
            found.append(ids[column < size[:, None]])
            sizes.append(size)
        for i in order[short:].tolist():
            found.append(self._encode_long(data[starts[i]:starts[i] + lengths[i]]))
            sizes.append(np.array([len(found[-1])]))
        first = len(self.known)
        self.known.update(zip([new[i] for i in order.tolist()], range(first, first + len(new))))
        self.word_ids, self.word_lengths = np.concatenate(found), np.concatenate(sizes)

    def split(self, text: str) -> list[str]:
        """Words of a text; special strings come out whole."""
        try:
            text.encode("latin-1")
            find = SPLIT_LATIN.findall
        except UnicodeEncodeError:
            find = SPLIT.findall
        if not any(s in text for s in self.special):
            return find(text)
        special = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        parts = re.split(f"({special})", text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else find(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's bounds in it."""
        split = [self.split(t) for t in texts]
        self.learn_words(set().union(*split))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64,
                            counts.sum())
        starts = np.cumsum(self.word_lengths) - self.word_lengths
        ids, bounds = gather(self.word_ids, starts[words], self.word_lengths[words])
        return ids, bounds[np.concatenate([[0], np.cumsum(counts)])]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each document's ids."""
        return [raw.decode("utf-8", "replace") for raw in self.pieces.join(ids, bounds)]


def load_coder(path: str) -> BytePairCoder:
    """Read a byte-level vocabulary in the JSON form of the tokenizers library.

    The file is read where this is called; executors get the tables."""
    with open(path, encoding="utf-8") as f:
        told = json.load(f)
    vocabulary, symbols = told["model"]["vocab"], byte_symbols()
    special = {x["content"]: x["id"] for x in told["added_tokens"]}
    pieces = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for text, i in vocabulary.items():
        pieces[i] = text.encode() if text in special else bytes(symbols[c] for c in text)
    for text, i in special.items():
        pieces[i] = text.encode()
    merges = [m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"]]
    keys = np.array([(vocabulary[a] << 20) | vocabulary[b] for a, b in merges], np.int64)
    merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
    single = np.zeros(256, np.int32)
    for c, b in symbols.items():
        single[b] = vocabulary[c]
    return BytePairCoder(pieces, single, special, keys, merged)


def encode_texts(docs: DataFrame, coder: BytePairCoder) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text (null: none)."""

    def encode(part: TextSlice) -> dict:
        ids, bounds = coder.encode(part.texts())
        return {"ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))}

    return map_texts(docs, encode, "ids array<int>")


def token_digests(docs: DataFrame, coder: BytePairCoder) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every
    whole text: a compact record to compare an encoding run with."""

    def digest(part: TextSlice) -> dict:
        ids, bounds = coder.encode(part.texts())
        told = coder.decimals.join(ids, bounds)
        return {"n_tokens": np.diff(bounds),
                "ids_sha256": [sha256(x[:-1]).hexdigest() for x in told],
                "decoded_sha256": [sha256(x.encode()).hexdigest() for x in coder.decode(ids, bounds)]}

    return map_texts(docs, digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark, tables_dir: str, vocabulary: str) -> DataFrame:
    """Token digests of every document under a vocabulary file."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         load_coder(vocabulary))
