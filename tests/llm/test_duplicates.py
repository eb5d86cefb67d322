"""Duplicate search over made-up texts and vectors, against plain versions."""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from wattline.llm import near_vectors, ngram_join, passages
from wattline.llm.prefix_tree import PrefixTree
from wattline.session import checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"


def corpus(seed=0):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=60))
    texts = [None, "", "a b", "A b", " \n", "x " * 300]
    for _ in range(60):
        text = rng.choices(words, k=rng.randrange(5, 200))
        copy = list(text)
        copy[rng.randrange(len(copy))] = "edit"
        texts += [" ".join(text), " ".join(copy), " ".join(text[:30]) + "  " + shared]
    return texts + texts[:20]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id int")


def smallest_linked(n, links):
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


@pytest.mark.parametrize("block_bytes", [ngram_join.BLOCK_BYTES, 2_000])
def test_near_duplicates_match_all_pairs(spark, block_bytes):
    texts = corpus()
    sets = []
    for t in texts:
        w = re.findall(WORDS, (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    rows = ngram_join.near_duplicates(table(spark, texts), block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == smallest_linked(len(texts), links)


def test_edited_copies_match_all_pairs(spark):
    """Copies of one text with more and more edits lie on both sides of the limit."""
    rng = random.Random(9)
    text = [f"t{i}" for i in range(120)]
    texts = []
    for k in range(150):
        copy = list(text)
        for at in rng.sample(range(120), k % 9):
            copy[at] = f"e{rng.randrange(40)}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(i, j) for i in range(150) for j in range(i)
             if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    rows = ngram_join.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == smallest_linked(150, links)


def test_hashes_of_the_sets_are_not_moved_for_a_join(spark, monkeypatch):
    """Equal sets are told apart by their digests; the hashes go to their block only."""
    plans, keep = [], ngram_join.stored

    def watched(df):
        if "place" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df)

    monkeypatch.setattr(ngram_join, "stored", watched)
    ngram_join.near_duplicates(table(spark, corpus()))
    assert len(plans) == 1 and "lowest" in plans[0] and "Join" not in plans[0]


def test_texts_of_half_equal_documents_are_not_read_again(spark, monkeypatch):
    """Documents that share a long passage, but are too different, are dropped
    before their whole sets are compared."""
    compared, verify = [], ngram_join.verify

    def watched(docs, pairs, percent):
        compared.append(pairs.count())
        return verify(docs, pairs, percent)

    monkeypatch.setattr(ngram_join, "verify", watched)
    shared = " ".join(f"s{i}" for i in range(70))
    texts = [f"{shared} " + " ".join(f"d{k}w{i}" for i in range(30)) for k in range(20)]
    rows = ngram_join.near_duplicates(table(spark, [*texts, f"{texts[0]} end"])).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [*range(20), 0]
    assert compared == [1, 0]


def test_only_the_result_stays_stored(spark):
    before = set(os.listdir(checkpoint_dir(spark)))
    found = ngram_join.near_duplicates(table(spark, ["a b c d e f"] * 3))
    assert len([f for f in set(os.listdir(checkpoint_dir(spark))) - before if f.startswith("table-")]) == 1
    assert found.count() == 3


def test_one_row_of_each_group_stays(spark):
    def words(name, n=40):
        return " ".join(f"{name}{i}" for i in range(n))

    rows = [(None, words("a")), (None, words("b")), (None, words("b")), (None, words("c") + " end"),
            (3, words("c")), (4, words("d")), (4, words("d")), (5, words("e")), (5, words("f")),
            (6, words("e") + " end"), (7, words("g")), (8, words("g"))]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, words("a")), (0, words("b")), (3, words("c")), (4, words("d")), (5, words("f")),
        (6, words("e") + " end"), (7, words("g"))]


def test_prefix_tree_finds_all_similar_sets():
    rng = np.random.default_rng(0)
    base = np.unique(rng.integers(0, 1000, 40))
    sets = [np.unique(np.append(rng.permutation(base)[:rng.integers(25, 41)], rng.integers(0, 1000, k % 6)))
            for k in range(60)] + [np.zeros(0, np.int64)]
    expected = [i for i, s in enumerate(sets)
                if 100 * len(np.intersect1d(s, base)) >= 80 * len(np.union1d(s, base))]
    assert sorted(PrefixTree(sets).similar(base, 80)) == expected


def test_passages_match_plain_removal(spark):
    texts = corpus(3)
    seen, expected = set(), []
    for t in texts:
        words = re.findall(WORDS, t or "")
        stays = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                stays[i:i + 20] = [False] * 20
            seen.add(window)
        expected.append((len(words), stays.count(False), " ".join(w for w, s in zip(words, stays) if s)))
    rows = passages.deduplicate_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in rows] == expected


def test_passages_of_repeated_rows_and_missing_ids(spark):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    repeat = words("r", 30)
    long = f"{words('a', 100)} {repeat} {words('b', 5)}"
    rows = [(None, words("short", 25)), (None, f"{long} {repeat}"), (None, words("c", 40)), (None, None),
            (7, words("d", 50)), (7, words("d", 50)), (7, words("e", 22)), (8, words("d", 50))]
    found = passages.deduplicate_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(i, t or "") for i, t in rows[:1] + [(None, long)] + rows[2:7]] + [(8, "")]
    assert sorted((r.doc_id or 0, r.kept) for r in found.collect()) == sorted((i or 0, t) for i, t in expected)


@pytest.mark.parametrize("pivots, block", [(None, 1024), (400, 1024), (4, 50)])
def test_near_vectors_match_all_pairs(spark, monkeypatch, pivots, block):
    """Vectors of two lengths and one of a third; too few pivots compare all pairs."""
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(1)
    vectors, close = [], np.zeros((0, 0), bool)
    for width, n in ((16, 300), (24, 120)):
        base = rng.standard_normal((n, width))
        near = base[:n // 4] + 0.04 * rng.standard_normal((n // 4, width))
        some = np.concatenate([base, near, base[:10]]).astype(np.float32)
        vectors += some.tolist()
        unit = some.astype(float) / np.linalg.norm(some.astype(float), axis=1, keepdims=True)
        size = len(close)
        close = np.pad(close, (0, len(some)))
        close[size:, size:] = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    odd = [[1.0] * 5, None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = near_vectors.near_vectors(spark.createDataFrame(
        list(enumerate(vectors + odd)), "vec_id long, embedding array<float>"), pivots=pivots).orderBy("vec_id").collect()
    found = np.array([r.n_links for r in rows])
    assert (found[:len(vectors)] <= close.sum(axis=1)).all()
    assert found.sum() >= (1 if pivots == 4 else 0.9) * close.sum()
    assert all(r.n_links == 0 and r.kept for r in rows[len(vectors):])
    assert all(r.kept == (r.component_id == r.vec_id) and r.component_id <= r.vec_id for r in rows)
    if found.sum() == close.sum():
        reach = np.linalg.matrix_power((close | np.eye(len(close), dtype=bool)).astype(float), 8) > 0
        assert [r.component_id for r in rows[:len(vectors)]] == reach.argmax(axis=1).tolist()


def test_pivots_grow_with_the_table():
    assert near_vectors.pivot_count(1000) == near_vectors.PIVOTS
    assert near_vectors.pivot_count(10 ** 9) == 4000


def test_empty_tables(spark):
    assert ngram_join.near_duplicates(table(spark, ["x"]).limit(0)).count() == 0
    assert passages.deduplicate_passages(table(spark, ["x"]).limit(0)).count() == 0
    assert near_vectors.near_vectors(spark.createDataFrame(
        [], "vec_id long, embedding array<float>")).count() == 0
