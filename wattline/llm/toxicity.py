"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic texts count as examples; every other text is unlabelled,
because a text that nobody flagged may still be toxic.  The classifier is
linear over the presence of words.  Its risk takes the share of toxic texts
(the class prior) out of the unlabelled part, and the estimate for clean texts
is kept from turning negative, which would reward overfitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.texts import bounded_sample, map_texts
from wattline.llm.words import ASCII_LOWER, NOT_LETTER, TextSlice, find_words

BUCKETS = 1 << 20
MAX_POSITIVES = 5_000
MAX_UNLABELLED = 20_000
MAX_WORDS = 256


def word_buckets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(document number, word bucket) of every word of letters, case folded."""
    words = find_words(part, NOT_LETTER, ASCII_LOWER)
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return owner, (words.hashes % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Sorted word buckets with their weights, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, part: TextSlice) -> np.ndarray:
        """Probability that each text of the slice is toxic; each known word
        counts once per text."""
        n = part.last - part.first
        total = np.full(n, self.bias)
        if len(self.buckets):
            owner, bucket = word_buckets(part)
            at = np.minimum(np.searchsorted(self.buckets, bucket), len(self.buckets) - 1)
            known = self.buckets[at] == bucket
            pairs = np.unique(owner[known] * len(self.buckets) + at[known])
            total += np.bincount(pairs // len(self.buckets),
                                 self.weights[pairs % len(self.buckets)], n)
        return 1 / (1 + np.exp(-total))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 600, rate: float = 0.05, l2: float = 1e-4
                            ) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with logistic loss.

    The risk is ``prior * loss(positive, toxic)`` plus the clean part,
    ``loss(unlabelled, clean) - prior * loss(positive, clean)``.  While the
    clean part is below zero, the step undoes it instead of following it.
    """
    width = positive.shape[1]
    w = np.zeros(width + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        fp, fu = positive @ w[:-1] + w[-1], unlabelled @ w[:-1] + w[-1]
        pp, pu = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        clean = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        toxic_slope = np.append(positive.T @ (pp - 1), (pp - 1).sum()) * prior / len(fp)
        clean_slope = (np.append(unlabelled.T @ pu, pu.sum()) / len(fu)
                       - np.append(positive.T @ pp, pp.sum()) * prior / len(fp))
        slope = toxic_slope + clean_slope if clean >= 0 else -clean_slope
        slope[:-1] += l2 * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 max_positives: int = MAX_POSITIVES, max_unlabelled: int = MAX_UNLABELLED,
                 max_words: int = MAX_WORDS) -> ToxicityModel:
    """Fit on bounded samples: ``max_positives`` texts with label 1 and
    ``max_unlabelled`` of all texts, their labels unseen.

    The prior is the share of label 1 among the labelled rows.  The
    ``max_words`` words that stand out most in toxic texts are the features.
    Without positive labels every text gets the prior of an empty table.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    n, toxic = labels.agg(F.count("*"), F.coalesce(F.sum(F.col(label)), F.lit(0))).first()
    prior = (toxic + 1) / (n + 20)
    if not toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))

    def presence(part: TextSlice) -> dict:
        owner, bucket = word_buckets(part)
        pairs = np.unique(owner * BUCKETS + bucket)
        cuts = np.searchsorted(pairs // BUCKETS, np.arange(1, part.last - part.first))
        return {"words": np.split((pairs % BUCKETS).astype(np.int32), cuts)}

    rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    positives = rows.join(bounded_sample(labels.where(F.col(label) == 1).select("doc_id"),
                                         "doc_id", max_positives, seed=1), "doc_id", "left_semi")
    others = rows.join(bounded_sample(rows.select("doc_id"), "doc_id", max_unlabelled, seed=2),
                       "doc_id", "left_semi")
    sets = [map_texts(x, presence, "words array<int>").select("words").toPandas()["words"]
            for x in (positives, others)]
    seen = [np.bincount(np.concatenate([*s, np.zeros(0, np.int32)]).astype(np.int64),
                        minlength=BUCKETS) for s in sets]
    np_, nu = max(len(sets[0]), 1), max(len(sets[1]), 1)
    expected = (seen[1] + 1) / (nu + 2)
    excess = (seen[0] / np_ - expected) / np.sqrt(expected * (1 - expected) / np_)
    buckets = np.sort(np.argsort(-excess, kind="stable")[:max_words])
    buckets = buckets[(excess[buckets] > 5) & (seen[0][buckets] > 2)]
    tables = [np.array([np.isin(buckets, s) for s in part], float).reshape(-1, len(buckets))
              for part in sets]
    if not len(tables[0]) or not len(tables[1]):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    weights, bias = fit_positive_unlabelled(*tables, prior)
    return ToxicityModel(buckets, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every whole
    text.  Null and empty texts get the score of a text without known words."""

    def judge(part: TextSlice) -> dict:
        score = model.score(part)
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return map_texts(docs, judge, "score double, predicted int")


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
