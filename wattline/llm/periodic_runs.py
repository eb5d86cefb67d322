"""Stretches in which a document repeats itself periodically, and texts without
the repetitions.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that covers at least four periods and six words, and that no neighbouring
word extends.  Looping text generators and broken exports leave such runs.

Periods under ``SHORT`` are found by comparing all words with those one lag
further on.  For longer ones, at each scale ``s`` (periods of ``s`` to ``2 s``
words), phrases of ``2 s`` words are hashed and the smallest hash of every ``s``
successive phrases is a minimizer.  Inside a run minimizers repeat exactly one
period apart, so neighbouring equal minimizers give a place and a period, which
are then extended to the whole run.  The work grows as n log n in the words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.byte_pairs import gather
from wattline.llm.passages import sliding_least
from wattline.llm.texts import map_texts
from wattline.llm.words import TextSlice, Words, find_words, mix, window_hashes

SHORT = 8
PERIODS = 4
LEAST_WORDS = 6
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def with_borders(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Word hashes of several documents, each closed by a value of its own, so
    that nothing repeats across documents."""
    ends = np.cumsum(counts)
    borders = mix(~np.arange(len(counts), dtype=np.uint64))
    return np.insert(hashes, ends, borders)


def short_runs(values: np.ndarray) -> np.ndarray:
    """Start, end and period of runs with a period under ``SHORT``."""
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(SHORT, len(values))):
        change = np.diff(np.concatenate([[False], values[lag:] == values[:-lag], [False]]).astype(np.int8))
        start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + lag
        found.append(np.stack([start, end, np.full(len(start), lag)], axis=1))
    return np.concatenate(found)


def minimizer_pairs(values: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal neighbouring minimizers, and how far apart they are."""
    phrases = window_hashes(values, 2 * scale)
    if len(phrases) < 2 * scale:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = sliding_least(phrases, scale)
    # A phrase is a minimizer if it is the least of any window that holds it.
    padded = np.concatenate([np.zeros(scale - 1, np.uint64), least, np.zeros(scale - 1, np.uint64)])
    at = np.flatnonzero(~sliding_least(~padded, scale) == phrases)
    at = at[np.argsort(phrases[at], kind="stable")]
    apart = np.diff(at)
    near = (phrases[at[1:]] == phrases[at[:-1]]) & (apart >= scale) & (apart <= 2 * scale)
    return at[:-1][near], apart[near]


def extend(values: np.ndarray, at: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Start, end and period of the stretches around ``at`` in which words one
    lag apart are equal.  Growth is tried in steps of falling powers of two."""
    before, after = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    step = 1 << (len(values).bit_length() - 1)
    while step and len(at):
        blocks = window_hashes(values, step)
        for grown, first in ((after, at + after), (before, at - before - step)):
            inside = (first >= 0) & (first + lags < len(blocks))
            first, then = np.where(inside, first, 0), np.where(inside, first + lags, 0)
            grown += np.where(inside & (blocks[first] == blocks[then]), step, 0)
        step >>= 1
    return np.stack([at - before, at + lags + after, lags], axis=1)


def find_runs(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of documents whose words lie one after another in ``hashes``:
    start, end and period of each, and its document.  ``start`` and ``end`` count
    from the document's first word."""
    found = [short_runs(with_borders(hashes, counts))]
    begins = np.cumsum(counts + 1) - counts - 1
    scale = SHORT
    owner = np.repeat(np.arange(len(counts)), counts)
    places, lags = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while (long := np.flatnonzero(counts >= PERIODS * scale)).size:
        some = with_borders(hashes[np.isin(owner, long)], counts[long])
        at, apart = minimizer_pairs(some, scale)
        shift = begins[long] - (np.cumsum(counts[long] + 1) - counts[long] - 1)
        held_by = np.searchsorted(np.cumsum(counts[long] + 1), at, "right")
        places.append(at + shift[held_by])
        lags.append(apart)
        scale *= 2
    seeds = np.unique(np.stack([np.concatenate(places), np.concatenate(lags)], axis=1), axis=0)
    if len(seeds):
        found.append(extend(with_borders(hashes, counts), seeds[:, 0], seeds[:, 1]))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_WORDS, PERIODS * runs[:, 2])]
    # Multiples of a run's period fill the same stretch; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    own = np.ones(len(runs), bool)
    own[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[own]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    document = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, :2] -= begins[document][:, None]
    return runs, document


def join_words(part: TextSlice, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text of a slice, joined by one space."""
    chosen = np.flatnonzero(keep)
    first = np.searchsorted(chosen, words.first)
    data, at = gather(np.append(part.data, np.uint8(32)), words.starts[chosen],
                      words.ends[chosen] - words.starts[chosen] + 1)
    data[at[1:] - 1] = 32
    bounds = at[first]
    filled = bounds[1:] > bounds[:-1]
    data = np.delete(data, bounds[1:][filled] - 1)
    bounds[1:] -= np.cumsum(filled)
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` (first word, words and period, in order
    of first word and period) and the ``kept`` text of every whole text.

    ``kept`` holds the words, joined by one space, without those that lie in any
    run after its first period.  Null, empty and blank texts have no runs and an
    empty ``kept``.  Nothing is shuffled; repeated rows and ids stay as they are."""

    def collapse(part: TextSlice) -> dict:
        words = find_words(part)
        counts = np.diff(words.first)
        runs, document = find_runs(words.hashes, counts)
        start = words.first[document] + runs[:, 0]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(cover, start + runs[:, 2], 1)
        np.subtract.at(cover, words.first[document] + runs[:, 1], 1)
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(document, np.arange(len(counts) + 1)).astype(np.int32)),
            pa.StructArray.from_arrays(
                [pa.array(x) for x in (runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2])],
                names=["start", "length", "period"]))
        return {"n_words": counts, "runs": lists,
                "kept": join_words(part, words, np.cumsum(cover[:-1]) == 0)}

    return map_texts(docs, collapse, f"n_words bigint, runs {RUNS}, kept string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (the first if several are
    as long) with its exponent in thousandths, and digests of all runs and of the
    kept text.  Without runs the longest is null."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    told = F.concat_ws("", F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.start")).alias("start"), length.alias("length"),
                    period.alias("period"),
                    F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
                    F.sha2(told.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256")))
