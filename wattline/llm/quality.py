"""Quality rules: document statistics, two fixed rules, and boosted trees.

The fixed rules reject texts that are too short or that repeat themselves.  The
trees judge the rest from shares of symbols, capitals and repetition.  Each
share may only lower the verdict as it grows, so a text without any of these
faults always gets the best score the trees can give.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.boosted_trees import Forest, fit_forest
from wattline.llm.texts import map_texts, rewrite_rows
from wattline.llm.words import TextSlice, count_between, find_words, window_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbols_per_word", "dup_line_share", "repeat_share", "capital_share",
          "bare_word_share", "shout_share", "stutter_share")
STATISTICS = ", ".join([f"{c} bigint" for c in COUNTS] + [f"{c} double" for c in SHARES])

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123)) | (np.arange(256) >= 128)
PLAIN = LETTERS | np.isin(np.arange(256), np.arange(48, 58))
SHOUTS = np.isin(np.arange(256), np.frombuffer(b"!", np.uint8))
WINDOW = 5
# Where the trees can split a share.  Texts whose shares lie between the same steps are counted together.
STEPS = np.concatenate([[0.0], 2.0 ** (np.arange(-20, 5) / 2)])


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines), len(lines) - len(set(lines))


def slice_statistics(part: TextSlice) -> dict:
    """The statistics of every text of a slice."""
    data, offsets = part.data, part.offsets
    words = find_words(part)
    n = np.diff(words.first)
    marks = np.zeros(len(data) + 1, np.int32)
    np.add.at(marks, words.starts, 1)
    np.subtract.at(marks, words.ends, 1)
    inside = np.cumsum(marks[:-1]) > 0
    chars = count_between(inside & ((data & 0xC0) != 0x80), offsets)
    symbols = count_between(SYMBOLS[data], offsets)
    letters = count_between(LETTERS[data] & ((data & 0xC0) != 0x80), offsets)
    plain = np.zeros(len(data) + 1, np.int64)
    np.cumsum(PLAIN[data], out=plain[1:])
    bare = count_between(plain[words.ends] == plain[words.starts], words.first)
    lines = np.array([repeated_lines(t) for t in part.texts()]).reshape(-1, 2)
    windows = window_hashes(words.hashes, WINDOW)
    repeats = np.zeros(len(n), np.int64)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if b - a <= WINDOW:
            continue
        _, which, seen = np.unique(windows[a:b - WINDOW + 1], return_inverse=True,
                                   return_counts=True)
        if len(seen) == len(which):
            continue
        cover = np.zeros(b - a + 1, np.int64)
        again = seen[which] > 1
        cover[:-WINDOW] += again
        cover[WINDOW:] -= again
        repeats[i] = np.count_nonzero(np.cumsum(cover[:-1]))
    stutters = np.zeros(len(words.hashes), bool)
    stutters[1:] = words.hashes[1:] == words.hashes[:-1]
    stutters[words.first[:-1][n > 0]] = False
    some = np.maximum(n, 1)
    return {
        "n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines[:, 1],
        "n_repeat_words": repeats,
        "symbols_per_word": symbols / some,
        "dup_line_share": lines[:, 1] / np.maximum(lines[:, 0], 1),
        "repeat_share": repeats / some,
        "capital_share": count_between(CAPITALS[data], offsets) / np.maximum(letters, 1),
        "bare_word_share": bare / some,
        "shout_share": count_between(SHOUTS[data], offsets) / some,
        "stutter_share": count_between(stutters, words.first) / some,
    }


def document_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text; a null text has none of anything."""
    return map_texts(docs, slice_statistics, STATISTICS)


def slice_steps(part: TextSlice) -> dict:
    """For every share of every text of a slice, the number of steps below it."""
    found = slice_statistics(part)
    return {c: np.searchsorted(STEPS, found[c]) for c in SHARES}


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                lost_share: float = 0.002) -> tuple[Forest, float]:
    """Trees fitted on all labelled documents, and the lowest probability that is
    still kept: no more than ``lost_share`` of the good documents lie below it.
    Without labels everything is kept.

    The documents are counted by the steps that their shares reach.  Only these
    counts leave the executors; most texts have few faults, so they are few."""
    steps = map_texts(docs, slice_steps, ", ".join(f"{c} int" for c in SHARES))
    told = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("_good"))
    cells = (steps.join(told, "doc_id").groupBy(*SHARES)
             .agg(F.count("*").alias("_n"), F.sum("_good").alias("_good")).orderBy(*SHARES).toPandas())
    x = np.append(STEPS, np.inf)[cells[list(SHARES)].to_numpy(np.int64)].reshape(-1, len(SHARES))
    n, good = cells["_n"].to_numpy(float), cells["_good"].to_numpy(float)
    forest = fit_forest(x, good / n, signs=[-1] * len(SHARES), weight=n)
    if not good.sum():
        return forest, 0.0
    probability = forest.probability(x)
    order = np.argsort(probability, kind="stable")
    first_kept = np.searchsorted(np.cumsum(good[order]), lost_share * good.sum(), side="right")
    return forest, min(0.5, float(probability[order[first_kept]]))


def judge_texts(forest: Forest, cut: float, min_words: int = 10, max_repeat_percent: int = 20
                ) -> Callable[[TextSlice], dict]:
    """The function that judges the texts of a slice."""

    def judge(part: TextSlice) -> dict:
        found = slice_statistics(part)
        n, again = found["n_words"], found["n_repeat_words"]
        found["base_failed"] = (n < min_words) | (100 * again > max_repeat_percent * n)
        found["quality"] = forest.probability(np.stack([found[c] for c in SHARES], axis=1))
        found["kept"] = ~found["base_failed"] & (found["quality"] >= cut)
        return found

    return judge


def quality_verdicts(docs: DataFrame, forest: Forest, cut: float, min_words: int = 10,
                     max_repeat_percent: int = 20) -> DataFrame:
    """Statistics, fixed rules and verdict of every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated five-word windows.
    ``kept``: passed those, and the trees' probability reaches ``cut``.  Empty
    and null texts fail; repeated rows are judged alike.
    """

    judge = judge_texts(forest, cut, min_words, max_repeat_percent)
    return (map_texts(docs, judge, STATISTICS + ", base_failed boolean, quality double, kept boolean")
            .select("doc_id", *COUNTS, "base_failed", "kept", "quality"))


def keep_good_texts(docs: DataFrame, forest: Forest, cut: float) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all columns."""
    judge = judge_texts(forest, cut)
    return rewrite_rows(docs, lambda part: (None, pa.array(judge(part)["kept"])))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict for every document of a tables folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_verdicts(docs, *fit_quality(docs, labels))
