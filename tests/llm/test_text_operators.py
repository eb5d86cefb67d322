"""Operators on single texts, against plain versions written for the tests.

All texts, addresses and numbers here are made up."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import byte_pairs, chat, language, mixing, personal_data, quality, toxicity
from wattline.llm.boosted_trees import fit_forest
from wattline.llm.random_field import fit_field

WORDS = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d e a b c d e", "é" * 50 + "\x0b#x", "x " * 5000,
             "line\nline\n\nline ", "long" * 30_000]


def documents(spark, texts, **more):
    """A table with an extra column whose name clashes with results."""
    rows = [(i, t, "en" if i % 2 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")


def plain_counts(text):
    text = text or ""
    words = re.findall(WORDS, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} \
        if len(words) < 1000 else set(range(len(words)))
    lines = [x for x in text.split("\n") if re.search(WORDS, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_match_plain_counts(spark):
    forest = fit_forest(np.zeros((0, len(quality.SHARES))), np.zeros(0), [-1] * len(quality.SHARES))
    rows = quality.quality_verdicts(documents(spark, ODD_TEXTS), forest, 0.0).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        counts = plain_counts(ODD_TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert r.kept != r.base_failed


def test_forest_is_monotonic_and_learns():
    rng = np.random.default_rng(5)
    x = rng.random((3000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) > 0.7).astype(float)
    forest = fit_forest(x, y, [1, 0])
    assert ((forest.probability(x) > 0.5) == y).mean() > 0.95
    line = np.stack([np.linspace(-1, 2, 400), np.full(400, 0.4)], axis=1)
    assert (np.diff(forest.probability(line)) >= 0).all()


def test_quality_of_held_out_labels(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    told = quality.quality_verdicts(docs, *model).join(
        labels.where("doc_id % 2 = 1").withColumnRenamed("quality", "good"), "doc_id").toPandas()
    judged = told[~told.base_failed]
    assert (judged.kept == (judged.good == 1)).mean() > 0.9


def test_every_labelled_document_counts_in_the_quality_trees(spark, monkeypatch):
    docs = spark.range(25_000).selectExpr("id AS doc_id", "IF(id % 5 = 0, 'x # $ y z', 'a b c d e') AS text")
    weights = []
    monkeypatch.setattr(quality, "fit_forest",
                        lambda x, y, **more: weights.append(more["weight"].sum()) or fit_forest(x, y, **more))
    forest, cut = quality.fit_quality(docs, docs.selectExpr("doc_id", "IF(doc_id % 5 = 0, 0, 1) AS quality"))
    assert weights == [25_000]
    kept = quality.keep_good_texts(docs.where("doc_id < 10"), forest, cut)
    assert kept.count() == 0  # Too short, whatever the trees say.
    assert (forest.probability(np.array([[0.4] + [0.0] * 6, [0.0] * 7])) > cut).tolist() == [False, True]


@pytest.mark.parametrize("text, spans", [
    ("a@b.c@d.e", "email:0:5"), ("@x.y", ""), ("1.2.3.4.5.6.7.8", "ip:0:7,ip:8:15"),
    ("300.1.1.1", ""), ("é 4111 1111 1111 1111", "card:2:21"), ("4111 1111 1111 1112", ""),
    ("+1 (555) 010-4477x", "phone:0:17"), ("0" * 6000 + "1.1.1.1", "ip:0:6007"),
    ("a" * 100_000, ""), ("", "")])
def test_patterns(text, spans):
    assert personal_data.told(personal_data.pattern_spans(text)) == spans


def test_random_field_adds_phones_and_keeps_patterns(spark):
    texts = ["mail ann@example.org or 555-010-1234", None, "in 2019 we sold 1200 of 35", "+1 555 010 7788"] * 2
    docs = documents(spark, texts)
    field = personal_data.fit_personal_data(docs.where("doc_id % 4 > 0"))
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    assert len(rows) == len(texts)
    assert rows[0].n_email == 1 and "phone:24:36" in rows[0].spans
    assert rows[1].spans == rows[2].spans == ""
    assert rows[3].base_sha256 == hashlib.sha256(b"phone:0:15").hexdigest()
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs, field).collect()}
    assert masked[0].text == "mail <email> or <phone>" and masked[1].lang == "en"


def test_random_field_learns_order():
    runs = [[["x"], ["x"]], [["y"], ["x"]]] * 5
    field = fit_field(runs, [["A", "B"], ["B", "A"]] * 5, ["A", "B"])
    assert field.decode([[["x"], ["x"]], [], [["y"], ["x"]]]) == [["A", "B"], [], ["B", "A"]]


def test_languages_of_held_out_documents(spark, sf001):
    rows = language.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("held_out and n_chars > 60")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, ["123 !?", None, "", "the old house", "☃ 5"])
    model = language.fit_language(docs)
    rows = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "und"]


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    rows = rng.integers(97, 123, (6, 5)).astype(np.uint8)
    rows[2, 3:] = 0
    target = rng.integers(0, 2, 6)
    model = language.train_labeller(rows, target, ["a", "b"], size=3, steps=0)
    for side in model.directions:
        side[:] = [w.astype(float) for w in side]
    model.output, model.bias = model.output.astype(float), model.bias.astype(float)

    def loss():
        score, mask = model.position_scores(rows), rows.T > 0
        return -(score[:, np.arange(6), target] * mask).sum() / mask.sum()

    for weight, slope in zip(model.weights(), model.slopes(rows, target)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, step = weight[at], 1e-3
        weight[at] = old + step
        up = loss()
        weight[at] = old - step
        assert (up - loss()) / (2 * step) == pytest.approx(slope[at], rel=0.02)
        weight[at] = old


def test_toxicity_of_held_out_labels(spark, sf001):
    rows = toxicity.document_toxicity(spark, sf001).join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.85
    empty = toxicity.score_toxicity(documents(spark, [None, ""]), toxicity.ToxicityModel(
        np.zeros(0, np.int64), np.zeros(0), -2.0)).collect()
    assert [r.predicted for r in empty] == [0, 0]


def test_byte_pairs_match_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, coder = tokenizers.Tokenizer.from_file(path), byte_pairs.load_coder(path)
    texts = [t or "" for t in ODD_TEXTS] + ["I'll x<|endoftext|> y's\r\n  z²½", "naïve 東京 🙂  ", "ab" * 400]
    ids = {r.doc_id: r.ids for r in byte_pairs.encode_texts(documents(spark, texts), coder).collect()}
    for i, text in enumerate(texts):
        assert ids[i] == library.encode(text, add_special_tokens=False).ids
        flat = np.array(ids[i], np.int64)
        assert coder.decode(flat, np.array([0, len(flat)])) == [text]


def test_conversations_can_be_read_back(spark):
    said = [(1, 0, "user", "<|end|>\n <~|more|> [/INST]"), (1, 1, "user", None), (1, 2, "assistant", "</s>a"),
            (1, 2, "assistant", "b"), (1, None, None, ""), (2, 0, "assistant", "")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(turns).withColumn(
        "turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [
        ("", ""), ("user", said[0][3]), ("user", ""), ("assistant", "</s>a"), ("assistant", "b")]
    assert rows[1].formatted.count("<|turn|>") == 3
    assert chat.conversation_digests(turns).where("conv_id = 1").first().loss_chars == len("</s>ab")
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_mixing_reaches_margins():
    codes = np.array([[i % 2, i // 2] for i in range(4)])
    tokens = np.array([400.0, 100, 300, 200])
    wanted = [np.array([0.5, 0.5]), np.array([0.4, 0.6])]
    weights = mixing.rake(tokens, codes, wanted, 300)
    for column, share in zip(codes.T, wanted):
        assert np.bincount(column, weights) / 300 == pytest.approx(share, abs=1e-4)
    assert (weights <= tokens).all()


def test_mixing_draws_the_same_documents_again(spark):
    docs = documents(spark, ["text %d" % i for i in range(400)] + [None]).withColumn("source", F.lit("s"))
    one, two = (sorted(r.doc_id for r in mixing.mix_documents(docs).where("kept").collect())
                for _ in range(2))
    assert one == two and 250 < len(one) < 390
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert 250 < mixing.mix_documents(unnamed).where("kept").count() < 390


def test_language_model_does_not_depend_on_partitions(spark):
    rows = [(i, " ".join(f"{'the' if i % 2 else 'der'}{chr(97 + k % 26)}" for k in range(i, i + 90)),
             "en" if i % 2 else "de") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    one, many = (language.fit_language(docs.repartition(n, "doc_id")) for n in (1, 7))
    assert all((a == b).all() for a, b in zip(one.weights(), many.weights()))


def test_added_spans_touch_no_pattern_span(monkeypatch):
    """Random spans against a comparison of all pairs."""
    rng = np.random.default_rng(3)

    def spans(n):
        return [(int(a), int(a + d), "phone") for a, d in zip(rng.integers(0, 400, n), rng.integers(1, 9, n))]

    for _ in range(200):
        base, found = spans(20), spans(30)
        monkeypatch.setattr(personal_data, "pattern_spans", lambda text: base)
        monkeypatch.setattr(personal_data, "field_spans", lambda text, field: found)
        clear = [s for s in found if not any(s[0] < b[1] and b[0] < s[1] for b in base)]
        assert sorted(personal_data.all_spans("", None)[1]) == sorted(base + clear)
