"""Grouping spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Every word is described by how often each group of letters occurs in it.
One edit adds at most one letter to one group and takes at most one from another.

So words are arranged in a trie whose levels are the letter groups and whose
branches are counts.  A search goes down depth first and may spend one surplus and
one deficit on its way.  Words of a leaf that share their first or second half with
the word looked for are compared with it.

The first levels of the trie deal the words to tasks.  How many levels that takes
follows from the number of words, and a branch that is still large is split.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import stored
from wattline.llm.words import mix, power_tables, text_slices

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: The most frequent letters of European languages have a level each, others
#: share one; the last level counts all letters that are not named.
GROUPS = ("e", "n", "t", "a", "i", "o", "r", "h", "us", "cl", "dgbf")
BRANCH_WORDS = 30_000
HELD_WORDS = 200_000
SEARCHED_AT_ONCE = 4_096


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of the words of all texts, with A to Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

        for batch in batches:
            for part in text_slices(batch.column(0)):
                # Lower-casing bytes leaves all but A to Z alone.
                text = b" ".join(x.encode() for x in part.texts()).lower().decode()
                held.update(w for w in LETTERS.findall(text) if len(w) >= least_letters)
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class Letters:
    """Words as code points, with their count in each letter group."""

    def __init__(self, words: pa.Array):
        texts = words.to_pylist()
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        group = np.full(max(int(self.codes.max(initial=0)) + 1, 128), len(GROUPS))
        for i, letters in enumerate(GROUPS):
            group[[ord(c) for c in letters]] = i
        owner = np.repeat(np.arange(len(texts)), self.lengths)
        levels = len(GROUPS) + 1
        self.counts = np.bincount(owner * levels + group[self.codes],
                                  minlength=len(texts) * levels).reshape(-1, levels)
        power, self.inverse = power_tables(len(self.codes) + 1)
        terms = mix(self.codes.astype(np.uint64) + np.uint64(1)) * power[:len(self.codes)]
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def hashes(self, word: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Hashes of ``size`` letters from ``first`` on."""
        at = self.starts[word] + first
        return (self.total[at + size] - self.total[at]) * self.inverse[at]

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of words differ, by one letter only."""
        size = np.minimum(self.lengths[a], self.lengths[b])
        bounds = np.cumsum(size) - size
        within, total = np.arange(size.sum()) - np.repeat(bounds, size), np.repeat(size, size)

        def shared(first_a: np.ndarray, first_b: np.ndarray, place: np.ndarray) -> np.ndarray:
            same = (self.codes[np.repeat(self.starts[a] + first_a, size) + within]
                    == self.codes[np.repeat(self.starts[b] + first_b, size) + within])
            return np.minimum.reduceat(np.where(same, total, place), bounds)

        start = shared(0 * size, 0 * size, within)
        end = shared(self.lengths[a] - size, self.lengths[b] - size, total - 1 - within)
        longer = np.maximum(self.lengths[a], self.lengths[b])
        return (start < longer) & (start + end >= longer - 1)


class CountTrie:
    """A trie of words by their letter-group counts."""

    def __init__(self, letters: Letters, words: np.ndarray):
        """``words`` are the numbers of the words that the trie holds."""
        self.letters, self.levels = letters, []
        node = np.zeros(len(words), np.int64)
        for level in letters.counts[words].T:
            branches, node = np.unique(node << 32 | level, return_inverse=True)
            self.levels.append(branches)
        length = letters.lengths[words]
        half = length // 2
        self.halves = []
        for first, size in ((0 * half, half), (half, length - half)):
            keys = self._key(node, letters.hashes(words, first, size))
            order = np.argsort(keys, kind="stable")
            self.halves.append((keys[order], words[order]))

    @staticmethod
    def _key(leaf: np.ndarray, half: np.ndarray) -> np.ndarray:
        return mix(half + mix(leaf.astype(np.uint64)))

    def _leaves(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words and leaves within one surplus and one deficit of them, with the
        length of the leaf's words.  Many words go down together; a group that
        grows is halved, so the search stays small."""
        counts = self.letters.counts
        zero = np.zeros(len(words), np.int64)
        waiting = [(0, words, zero, zero, zero)]
        while waiting:
            level, word, node, surplus, deficit = waiting.pop()
            if len(word) > 64 * SEARCHED_AT_ONCE:
                cut = len(word) // 2
                waiting += [(level, *(x[part] for x in (word, node, surplus, deficit)))
                            for part in (slice(cut), slice(cut, None))]
                continue
            if level == len(self.levels):
                yield word, node, self.letters.lengths[word] + surplus - deficit
                continue
            found, branches = [], self.levels[level]
            for change, open_ in ((0, slice(None)), (1, surplus == 0), (-1, deficit == 0)):
                key = node[open_] << 32 | (counts[word[open_], level] + change) & 0xFFFFFFFF
                at = np.minimum(np.searchsorted(branches, key), len(branches) - 1)
                hit = branches[at] == key
                found.append((word[open_][hit], at[hit], (surplus[open_] + (change > 0))[hit],
                              (deficit[open_] + (change < 0))[hit]))
            waiting.append((level + 1, *map(np.concatenate, zip(*found))))

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of ``words`` and a word of the trie that is near it."""
        pairs, all_words = [np.zeros(0, np.int64)], len(self.letters.lengths)
        for a in range(0, len(words), SEARCHED_AT_ONCE):
            for word, leaf, length in self._leaves(words[a:a + SEARCHED_AT_ONCE]):
                half, own = length // 2, self.letters.lengths[word]
                found = []
                for (keys, held), first, size in zip(
                        self.halves, (0 * half, own - (length - half)), (half, length - half)):
                    key = self._key(leaf, self.letters.hashes(word, first, size))
                    low = np.searchsorted(keys, key)
                    many = np.searchsorted(keys, key, "right") - low
                    within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                    found.append(np.stack([np.repeat(word, many), held[np.repeat(low, many) + within]]))
                a, b = np.concatenate(found, axis=1)
                if len(a):
                    near = self.letters.one_edit_apart(a, b)
                    pairs.append(np.unique(a[near] * all_words + b[near]))
        return np.divmod(np.concatenate(pairs), all_words)


def branch_keys(counts: np.ndarray) -> np.ndarray:
    """One number for the counts of the first levels."""
    return np.minimum(counts, 63) @ (64 ** np.arange(counts.shape[1], dtype=np.int64))


def deal_words(words: pa.Array, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The branches in which words are looked for: number of the word, branch, and
    whether it is the word's own.  Of two branches that can hold near words, only
    the one with the larger key is searched."""
    top = np.minimum(Letters(words).counts[:, :levels], 63)
    steps = np.concatenate([np.zeros((1, levels), np.int64), np.eye(levels, dtype=np.int64)])
    changes = np.unique((steps[:, None] - steps[None]).reshape(-1, levels), axis=0)
    own, number = branch_keys(top), np.arange(len(words))
    found = [(number, own, np.ones(len(words), bool))]
    for change in changes[branch_keys(changes) > 0]:
        inside = ((top + change >= 0) & (top + change <= 63)).all(axis=1)
        found.append((number[inside], branch_keys(top[inside] + change), np.zeros(inside.sum(), bool)))
    return tuple(map(np.concatenate, zip(*found)))


def search_branch(rows: pa.Table) -> pa.Table:
    """Per word that is near others in one branch: their number and the best of
    them, the most frequent one and of those the first in code-point order."""
    words, n = rows["word"].combine_chunks(), rows["n"].to_numpy()
    held, own = rows["held"].to_numpy(), rows["own"].to_numpy()
    letters, searched = Letters(words), np.flatnonzero(~held)
    a, b = CountTrie(letters, np.flatnonzero(held)).near(searched) if held.any() else (searched[:0],) * 2
    # Within a word's own branch the other word is searched for as well.
    back = ~own[a]
    a, b = np.concatenate([a, b[back]]), np.concatenate([b, a[back]])
    place = np.empty(len(words), np.int64)
    place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else a
    return pa.table({"word": words.take(pa.array(a[first])), "n_near": np.diff(np.append(first, len(a))),
                     "near": words.take(pa.array(b[first])), "near_n": n[b[first]]})


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, the number ``n_near`` of words near it, and the most frequent of
    them with its count; only words that have any."""
    many, levels = counts.count(), 1
    while many > BRANCH_WORDS * 4 ** (levels - 1) and levels < len(GROUPS):
        levels += 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, branch, own = deal_words(batch["word"], levels)
            searched = batch.take(pa.array(number))
            held = batch.take(pa.array(number[own]))
            for rows, keys, mine, is_held in ((searched, branch, own, False), (held, branch[own], own[own], True)):
                yield pa.RecordBatch.from_pydict({
                    "branch": keys, "word": rows["word"], "n": rows["n"], "own": mine,
                    "held": np.full(len(rows), is_held)})

    dealt = counts.select("word", "n").mapInArrow(
        deal, "branch bigint, word string, n bigint, own boolean, held boolean")
    large = (dealt.where("held").groupBy("branch").agg(F.ceil(F.count("*") / BRANCH_WORDS).cast("int").alias("parts"))
             .where("parts > 1"))
    # A large branch is split: each part holds some words and is searched for all.
    parts = F.coalesce("parts", F.lit(1))
    mine = F.pmod(F.xxhash64("word"), parts).cast("int")
    dealt = (dealt.join(large, "branch", "left")
             .withColumn("part", F.explode(F.when(F.col("held"), F.array(mine))
                                           .otherwise(F.sequence(F.lit(0), parts - 1)))))
    found = (dealt.groupBy("branch", "part")
             .applyInArrow(lambda rows: search_branch(rows), "word string, n_near bigint, near string, near_n bigint"))
    return (found.groupBy("word")
            .agg(F.sum("n_near").alias("n_near"),
                 F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word"))).alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.rank")).alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its forms lead to.  Each round doubles how far
    a word looks, and counts double along the way, so a few rounds are enough."""
    paths = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")))
    while not paths.where("open").isEmpty():
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"),
                               F.col("open").alias("more"))
        paths = stored(paths.where("open").join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"),
                               F.coalesce("more", F.lit(False)).alias("open"))
                       .unionByName(paths.where("not open")))
    return paths.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Every word of the corpus with the form that it is probably a variant of.

    Words have at least ``least_letters`` letters and ``least_count`` occurrences
    (``n``).  ``form`` is the most frequent near word (of several the first in
    code-point order) if it occurs at least ``ratio`` times as often, else null;
    ``root`` is where following forms ends.  Null and empty texts have no words,
    and repeated rows count each time."""
    counts = stored(word_counts(docs, least_letters, least_count))
    known = (counts.join(near_words(counts), "word", "left")
             .withColumn("varies", F.coalesce(F.col("near_n") >= ratio * F.col("n"), F.lit(False))))
    known = stored(known.select("word", F.when(F.col("varies"), F.col("near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(F.col("varies"), F.col("near_n")).alias("form_n")))
    roots = last_forms(known.where("form is not null"))
    return (known.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
