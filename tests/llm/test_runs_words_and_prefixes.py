"""Periodic runs, spelling variants and prefix tokens over made-up texts, against
plain versions."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken

from wattline.llm import periodic_runs, prefix_tokens, spelling

WORDS = r"[^\x20\x09-\x0D]+"


def table(spark, texts):
    """A table with an extra column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string")


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def looping_text(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        period = rng.choices(rng.choice([["a", "b"], list(map(str, range(30)))]), k=rng.randrange(1, 70))
        words += [period[i % len(period)] for i in range(int(len(period) * rng.uniform(0.5, 7)))]
        words += rng.choices("abcdefgh", k=rng.randrange(30))
    return "  ".join(words)


def test_runs_match_plain_search(spark):
    rng = random.Random(2)
    texts = [looping_text(rng) for _ in range(150)] + [None, "", " \n ", "é", "x " * 9000, "y\x0b" * 5]
    texts += texts[:3]
    for r in periodic_runs.periodic_runs(table(spark, texts)).collect():
        words = re.findall(WORDS, texts[r.doc_id] or "")
        runs = plain_runs(words) if len(words) < 5000 else [(0, 9000, 1)]
        assert [tuple(x) for x in r.runs] == sorted(runs, key=lambda x: (x[0], x[2]))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (r.n_words, r.kept) == (
            len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))


def test_run_summary_names_the_longest(spark):
    texts = ["a b " * 5 + "x " + "c d " * 5, "no run", "z " * 7 + "y"]
    rows = periodic_runs.run_summary(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (2, 0, 10, 2, 5000), (0, None, None, None, None), (1, 0, 7, 1, 7000)]
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,10,2\n11,10,2\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"a b x c d").hexdigest()
    assert rows[1].runs_sha256 == hashlib.sha256(b"").hexdigest()


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(texts):
    counts = Counter(w for t in texts for w in re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("branch_words", [spelling.BRANCH_WORDS, 40])
def test_variants_match_all_pairs(spark, monkeypatch, branch_words):
    """With small branches, words are dealt by several levels and split."""
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    rng = random.Random(4)
    words = ["".join(rng.choices("aetéÉxX", k=rng.randrange(3, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, weights=range(1, 501), k=200)) for _ in range(60)]
    texts += [None, "", "a-b", "ok" * 3000, " ".join(["e" * 70, "e" * 71, "e" * 71] * 4)]
    rows = spelling.spelling_variants(table(spark, texts)).collect()
    assert {tuple(r) for r in rows} == plain_variants(texts)
    assert len(rows) == len(set(rows))


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_prefix_tokens_match_the_library(spark):
    ranks_file = prefix_tokens.read_ranks(ranks_path())
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    parts = ["the", "in", "g", "é", "漢", " ", "  ", "\n", "0", "==", "'s", "aaaa", "̀", "😀", "A"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(400)]
    texts += [None, "", "<|endoftext|>", "ab" * 20_000, " " * 5000]
    rows = prefix_tokens.encode_texts(table(spark, texts), ranks_file).collect()
    assert len(rows) == len(texts)
    assert all(r.ids == library.encode_ordinary(texts[r.doc_id] or "") for r in rows)
    for r in prefix_tokens.token_digests(table(spark, texts), ranks_file).collect():
        text = texts[r.doc_id] or ""
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.n_tokens == len(library.encode_ordinary(text))


def test_edits_change_the_encoding_near_them():
    coder = prefix_tokens.coder_of(prefix_tokens.read_ranks(ranks_path()))
    rng = random.Random(6)
    text, data = prefix_tokens.PrefixEncoding(coder), bytearray()
    for _ in range(40):
        more = "".join(rng.choices("abcdeinorst ", k=50)).encode()
        text.append(more)
        data += more
    for _ in range(60):
        a = rng.randrange(len(data))
        b, new = min(a + rng.randrange(4), len(data)), rng.choice([b"", b"in", b"the "])
        data[a:b] = new
        assert text.replace(a, b, new) <= len(new) + 4 * coder.longest
        assert text.ids() == coder.encode_word(bytes(data))


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    assert periodic_runs.run_summary(empty).count() == 0
    assert spelling.spelling_variants(empty).count() == 0
    assert prefix_tokens.token_digests(empty, prefix_tokens.read_ranks(ranks_path())).count() == 0
