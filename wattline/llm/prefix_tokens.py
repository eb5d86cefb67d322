"""Byte-level BPE by dynamic programming over prefixes.

The encoding of every prefix of a byte string ends in one certain token.  Those
last tokens are all that is stored: the whole encoding is read from them from
the end backwards.  Appending bytes never changes the last token of an earlier
prefix, and after an edit only prefixes near it have to be worked out again.

A token can follow another one if the merges that build the two would never run
across their boundary.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from hashlib import sha256
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattline.llm.byte_pairs import SPLIT, SPLIT_LATIN, Pieces
from wattline.llm.texts import map_texts
from wattline.llm.words import TextSlice

#: Encoded words of up to ``KEPT_WORD`` bytes are kept for reuse.  With what
#: Python needs for it, one takes about ``WORD_BYTES``.
KNOWN_BYTES = 128 << 20
WORD_BYTES = 220
KEPT_WORD = 64
#: Transitions and token pairs kept for reuse.
KEPT_STEPS = 2_000_000


def split_words(text: str) -> list[str]:
    """The words that are encoded separately."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT.findall(text)
    return SPLIT_LATIN.findall(text)


class PrefixCoder:
    """A vocabulary of byte strings with their ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        by_rank = sorted(ranks.items(), key=lambda x: x[1])
        self.pieces = Pieces([token for token, _ in by_rank])
        self.lengths = [len(token) for token, _ in by_rank]
        self.parts: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        built = {token: rank for token, rank in by_rank if len(token) == 1}
        for token, rank in by_rank:
            for cut in range(1, len(token)):
                pair = built.get(token[:cut]), built.get(token[cut:])
                if None not in pair and self._apart(*pair):
                    self.parts[rank], self.joined[pair], built[token] = pair, rank, rank
                    break
        # A state is the longest end of the bytes read that begins some token.
        self.states = [b"", *sorted({token[:i] for token in built for i in range(1, len(token) + 1)})]
        self.numbers = {state: i for i, state in enumerate(self.states)}
        self.ending = [[(built[state[i:]], len(state) - i) for i in range(len(state)) if state[i:] in built]
                       for state in self.states]
        self.forget()

    def forget(self) -> None:
        """Drop what is only kept for speed."""
        self.known: dict[str, bytes] = {}
        self.steps: dict[int, int] = {}
        self.fitting: dict[int, bool] = {}
        self.room = KNOWN_BYTES

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens while they are being built.

        Their merges are undone, the latest first.  At each stage two parts
        touch the boundary; they would be joined if the rank of their union came
        before the merges that take them up on either side.  Among equal ranks
        the leftmost merge runs first."""
        left_until = right_until = inf
        while True:
            union = self.joined.get((left, right), inf)
            if union < left_until and union <= right_until:
                return False
            left_made = left if left in self.parts else -1
            right_made = right if right in self.parts else -1
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left_until, left = left, self.parts[left][1]
            else:
                right_until, right = right, self.parts[right][0]

    def extend(self, data: bytes, states: list[int], last: list[int]) -> None:
        """Read ``data``, adding the state and the last token of each longer
        prefix; ``last[i]`` belongs to the first ``i`` bytes."""
        steps, fitting, end = self.steps, self.fitting, len(last)
        state = states[-1]
        for byte in data:
            step = state << 8 | byte
            state = steps.get(step)
            if state is None:
                name = self.states[step >> 8] + bytes([byte])
                while name not in self.numbers:
                    name = name[1:]
                state = steps[step] = self.numbers[name]
            for token, size in self.ending[state]:
                if size == end:
                    break
                pair = last[end - size] << 32 | token
                fits = fitting.get(pair)
                if fits is None:
                    fits = fitting[pair] = self._apart(last[end - size], token)
                if fits:
                    break
            else:
                raise ValueError("the vocabulary lacks some single bytes")
            states.append(state)
            last.append(token)
            end += 1
        if len(steps) + len(fitting) > KEPT_STEPS:
            steps.clear()
            fitting.clear()

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word; a word of the vocabulary is one token."""
        if word in self.ranks:
            return [self.ranks[word]]
        last = [-1]
        self.extend(word, [0], last)
        return self.read_back(last)

    def read_back(self, last: list[int]) -> list[int]:
        """All tokens, read from the last prefix backwards."""
        found, end, lengths = [], len(last) - 1, self.lengths
        while end:
            found.append(last[end])
            end -= lengths[last[end]]
        return found[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        found = []
        for word in split_words(text):
            ids = self.known.get(word)
            if ids is None:
                raw = word.encode("utf-8", "replace")
                ids = array("I", self.encode_word(raw)).tobytes()
                if len(raw) <= KEPT_WORD:
                    self.room -= WORD_BYTES
                    if self.room < 0:
                        self.forget()
                    self.known[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes of each text's ids."""
        bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int64)
        return self.pieces.join(np.frombuffer(b"".join(ids), "<u4").astype(np.int64), bounds)


class PrefixEncoding:
    """The encoding of a byte string that grows or is edited in place."""

    def __init__(self, coder: PrefixCoder):
        self.coder, self.data, self.states, self.last = coder, bytearray(), [0], [-1]

    def append(self, more: bytes) -> None:
        self.data += more
        self.coder.extend(more, self.states, self.last)

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; returns how many
        prefixes were worked out again.

        A last token depends on as many bytes, and as many earlier last tokens,
        as the longest token has.  Once that many came out as before, so do all
        that follow."""
        states, last, shift = self.states, self.last, len(new) - (stop - start)
        self.data[start:stop] = new
        self.states, self.last = states[:start + 1], last[:start + 1]
        self.coder.extend(new, self.states, self.last)
        same, end = 0, start + len(new)
        while end < len(self.data) and same < self.coder.longest:
            self.coder.extend(self.data[end:end + 1], self.states, self.last)
            end += 1
            same = same + 1 if self.last[end] == last[end - shift] else 0
        self.states += states[end + 1 - shift:]
        self.last += last[end + 1 - shift:]
        return end - start

    def ids(self) -> list[int]:
        """Token ids of the whole string."""
        return self.coder.read_back(self.last)


@lru_cache(maxsize=2)
def coder_of(ranks_file: bytes) -> PrefixCoder:
    """The coder of a rank file's content: lines of a base64 token and its rank.
    A Python worker builds it once and keeps its known words between tasks."""
    lines = (line.split() for line in ranks_file.splitlines() if line.strip())
    return PrefixCoder({base64.b64decode(token): int(rank) for token, rank in lines})


def read_ranks(path: str) -> bytes:
    """A rank file as bytes, read where this is called; tasks get its content."""
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text (null: none)."""

    def encode(part: TextSlice) -> dict:
        ids = [coder_of(ranks_file).encode(t) for t in part.texts()]
        bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(
            pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32)))}

    return map_texts(docs, encode, "ids array<int>")


def token_digests(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """Token count, digest of the ids (little-endian unsigned 32-bit integers)
    and digest of the decoded bytes of every whole text."""

    def digest(part: TextSlice) -> dict:
        coder = coder_of(ranks_file)
        ids = [coder.encode(t) for t in part.texts()]
        return {"n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [sha256(x).hexdigest() for x in coder.decode(ids)]}

    return map_texts(docs, digest, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_prefix_tokens(spark: SparkSession, tables_dir: str, ranks_path: str) -> DataFrame:
    """Token digests of every document under a rank file."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_ranks(ranks_path))
