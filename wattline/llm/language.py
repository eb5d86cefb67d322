"""Language identification by a bidirectional gated recurrent network.

The network reads the bytes of a run of letters forwards and backwards and
labels every position; a document's language is pooled from the positions of
its whole text.  The state starts anew at each run (or after 24 bytes of a long
one), so equal runs of a slice are read once and weighted by how often they
occur.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.texts import bounded_sample, map_texts
from wattline.llm.words import (ASCII_LOWER, NOT_LETTER, TextSlice, find_words, mix)

RUN_BYTES = 24
SLICE_BYTES = 6 << 20
MAX_TRAINING_DOCS = 4_000
RUNS_PER_DOC = 40
UNKNOWN = "und"


def letter_runs(part: TextSlice):
    """Bounds, hash and document number of every run of letters."""
    words = find_words(part, NOT_LETTER, ASCII_LOWER)
    pieces = -(-(words.ends - words.starts) // RUN_BYTES)
    word = np.repeat(np.arange(len(pieces)), pieces)
    order = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = words.starts[word] + order * RUN_BYTES
    ends = np.minimum(starts + RUN_BYTES, words.ends[word])
    hashes = mix(words.hashes[word] + order.astype(np.uint64))
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[word]
    return starts, ends, hashes, owner


def run_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes of each run as rows, padded with zero."""
    width = int((ends - starts).max(initial=1))
    at = starts[:, None] + np.arange(width)
    return np.where(at < ends[:, None], ASCII_LOWER[data[np.minimum(at, len(data) - 1)]], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class RecurrentLabeller:
    """Weights of the two directions and of the output layer.

    A direction is (byte table, gate weights, candidate weights): the table
    holds each byte's share of the update gate, reset gate and candidate.
    """

    languages: list[str]
    directions: list[list[np.ndarray]]
    output: np.ndarray
    bias: np.ndarray

    def _read(self, rows: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        table, gates, candidate = self.directions[side]
        size = candidate.shape[0]
        n, width = rows.shape
        states = np.zeros((width, n, size), np.float32)
        h = np.zeros((n, size), np.float32)
        for t in (range(width) if side == 0 else range(width - 1, -1, -1)):
            given = table[rows[:, t]]
            zr = _sigmoid(given[:, :2 * size] + h @ gates)
            z, r = zr[:, :size], zr[:, size:]
            c = np.tanh(given[:, 2 * size:] + (r * h) @ candidate)
            new = c + z * (h - c)
            if side == 1:  # padding comes first here and must leave no trace
                new *= (rows[:, t] > 0)[:, None]
            if keep is not None:
                keep.append((t, h, z, r, c))
            h = states[t] = new
        return states

    def position_scores(self, rows: np.ndarray) -> np.ndarray:
        """Log probability of each language at each position (width, n, k)."""
        both = np.concatenate([self._read(rows, 0), self._read(rows, 1)], axis=2)
        score = both @ self.output + self.bias
        score -= score.max(axis=2, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=2, keepdims=True))

    def run_scores(self, rows: np.ndarray) -> np.ndarray:
        """Log probabilities summed over the positions of each run."""
        return (self.position_scores(rows) * (rows.T > 0)[:, :, None]).sum(axis=0)

    def slopes(self, rows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross-entropy."""
        kept: list[list] = [[], []]
        states = [self._read(rows, side, kept[side]) for side in (0, 1)]
        both = np.concatenate(states, axis=2)
        score = both @ self.output + self.bias
        score = np.exp(score - score.max(axis=2, keepdims=True))
        score /= score.sum(axis=2, keepdims=True)
        score[:, np.arange(len(target)), target] -= 1
        mask = (rows.T > 0)[:, :, None]
        score *= mask / mask.sum()
        size = self.directions[0][2].shape[0]
        found = []
        into = score @ self.output.T
        for side in (0, 1):
            table, gates, candidate = self.directions[side]
            d_table, d_gates = np.zeros_like(table), np.zeros_like(gates)
            d_candidate = np.zeros_like(candidate)
            later = np.zeros((len(rows), size), np.float32)
            for t, h, z, r, c in reversed(kept[side]):
                d = into[t, :, side * size:(side + 1) * size] + later
                if side == 1:
                    d = d * (rows[:, t] > 0)[:, None]
                dc = d * (1 - z) * (1 - c * c)
                dz = d * (h - c) * z * (1 - z)
                drh = dc @ candidate.T
                dr = drh * h * r * (1 - r)
                dzr = np.concatenate([dz, dr], axis=1)
                d_gates += h.T @ dzr
                d_candidate += (r * h).T @ dc
                np.add.at(d_table, rows[:, t], np.concatenate([dzr, dc], axis=1))
                later = d * z + drh * r + dzr @ gates.T
            found += [d_table, d_gates, d_candidate]
        return found + [np.einsum("tnh,tnk->hk", both, score), score.sum(axis=(0, 1))]

    def weights(self) -> list[np.ndarray]:
        return [*self.directions[0], *self.directions[1], self.output, self.bias]


def train_labeller(rows: np.ndarray, target: np.ndarray, languages: list[str], size: int = 12,
                   steps: int = 900, batch: int = 256, rate: float = 0.01,
                   seed: int = 1) -> RecurrentLabeller:
    """Train on padded byte rows with the number of their language."""
    rng = np.random.default_rng(seed)

    def draw(*shape):
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    model = RecurrentLabeller(
        languages, [[draw(256, 3 * size), draw(size, 2 * size), draw(size, size)] for _ in (0, 1)],
        draw(2 * size, len(languages)), np.zeros(len(languages), np.float32))
    weights = model.weights()
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(rows) else 1):
        pick = rng.integers(0, len(rows), batch)
        part = rows[pick]
        part = part[:, :max(1, int((part > 0).sum(1).max()))]
        now = rate * min(1, 3 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, model.slopes(part, target[pick]), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit_language(docs: DataFrame, label: str = "lang", max_docs: int = MAX_TRAINING_DOCS,
                 runs_per_doc: int = RUNS_PER_DOC) -> RecurrentLabeller:
    """Learn from at most ``max_docs`` labelled documents, with up to
    ``runs_per_doc`` letter runs drawn from anywhere in each."""
    rows = docs.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = bounded_sample(rows.select("doc_id"), "doc_id", max_docs)

    def draw(part: TextSlice) -> dict:
        starts, ends, _, owner = letter_runs(part)
        first = np.searchsorted(owner, np.arange(part.last - part.first + 1))
        runs = []
        for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
            # Seeded by the text, so the draw does not depend on partitions.
            rng = np.random.default_rng(crc32(part.data[part.offsets[k]:part.offsets[k + 1]].tobytes()))
            pick = rng.permutation(b - a)[:runs_per_doc] + a
            runs.append([part.data[starts[i]:ends[i]].tobytes() for i in pick])
        return {"runs": runs}

    drawn = (map_texts(rows.select("doc_id", "text").join(chosen, "doc_id", "left_semi"), draw,
                       "runs array<binary>")
             .join(rows.select("doc_id", label).join(chosen, "doc_id", "left_semi"), "doc_id")
             .orderBy("doc_id").toPandas())
    languages = sorted(set(drawn[label])) or [UNKNOWN]
    runs = [(x, languages.index(lang)) for lang, xs in zip(drawn[label], drawn["runs"]) for x in xs]
    table = np.zeros((len(runs), RUN_BYTES), np.uint8)
    for i, (x, _) in enumerate(runs):
        table[i, :len(x)] = ASCII_LOWER[np.frombuffer(x, np.uint8)]
    return train_labeller(table, np.array([k for _, k in runs], np.int64), languages)


def identify_languages(docs: DataFrame, model: RecurrentLabeller) -> DataFrame:
    """``lang_pred`` and ``score`` for every whole text.

    The score is the softmax of the mean log probability over all positions.
    A null text or one without any letter is ``und`` with score 0.
    """

    def label(part: TextSlice) -> dict:
        n = part.last - part.first
        starts, ends, hashes, owner = letter_runs(part)
        _, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        order = where[np.argsort(ends[where] - starts[where], kind="stable")]
        scores = np.zeros((len(hashes), len(model.languages)), np.float32)
        for a in range(0, len(order), 4096):
            pick = order[a:a + 4096]
            scores[pick] = model.run_scores(run_bytes(part.data, starts[pick], ends[pick]))
        scores = scores[where[which]]
        total = np.stack([np.bincount(owner, scores[:, k], n)
                          for k in range(len(model.languages))], axis=1)
        mean = total / np.maximum(np.bincount(owner, ends - starts, n), 1)[:, None]
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        lettered = np.bincount(owner, ends > starts, n) > 0
        for i in np.flatnonzero(lettered):
            raw = part.data[part.offsets[i]:part.offsets[i + 1]]
            if not (~NOT_LETTER[raw] & (raw < 128)).any():
                lettered[i] = any(c.isalpha() for c in raw.tobytes().decode("utf-8", "replace"))
        return {"lang_pred": [model.languages[k] if ok else UNKNOWN
                              for k, ok in zip(best.tolist(), lettered.tolist())],
                "score": np.where(lettered, share[np.arange(n), best], 0.0)}

    return map_texts(docs, label, "lang_pred string, score double", limit=SLICE_BYTES)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Language of every document, learnt without the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language(docs.where(~held_out))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
