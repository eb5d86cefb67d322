"""Mixing documents to target shares by iterative proportional fitting.

Token counts are summed per cell (one combination of source, language and
topic).  The cells' weights are then scaled, one margin after the other, until
every margin has its target share.  No cell may weigh more than it holds, since
no document is repeated.  A document's chance of being drawn is its cell's
weight over its cell's tokens.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGINS = ("source", "lang", "topic")
MAX_CELLS = 1_000_000
MISSING = "(none)"


def text_tokens(text: Column) -> Column:
    """Tokens of a text, estimated at four characters each (at least one)."""
    return F.ceil((F.coalesce(F.length(text), F.lit(0)) + 1) / 4)


def text_topic(text: Column) -> Column:
    """A coarse topic from what a text says and how long it is."""
    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty")
            .when(text.contains("License") | text.contains("Copyright"), "licence")
            .when(text.contains(" | "), "listing")
            .when(F.length(text) < 600, "note")
            .when(F.length(text) < 6000, "article")
            .otherwise("long read"))


def rake(tokens: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], budget: float,
         rounds: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Weights of the cells whose margins come as close to ``targets`` as the
    available tokens allow.

    ``codes`` holds each cell's value number per margin, ``targets`` the share
    per value.  The weights sum to at most ``budget`` tokens.
    """
    weights = tokens * (budget / max(tokens.sum(), 1))
    for _ in range(rounds):
        before = weights
        for code, target in zip(codes.T, targets):
            have = np.bincount(code, weights, len(target))
            want = target * budget
            scale = np.divide(want, have, out=np.zeros_like(want), where=have > 0)
            weights = np.minimum(weights * scale[code], tokens)
        if np.abs(weights - before).sum() <= tolerance * budget:
            break
    return weights


def smoothed_shares(tokens: np.ndarray, code: np.ndarray, power: float) -> np.ndarray:
    """Target shares that lift small values: natural shares to a power below 1."""
    shares = np.bincount(code, tokens) ** power
    return shares / max(shares.sum(), 1e-300)


def draw_chances(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                 keep_share: float = 0.8, power: float = 0.8) -> DataFrame:
    """Chance of each cell of ``docs`` (with columns ``source``, ``lang``,
    ``topic`` and ``tokens``).

    ``targets`` gives shares per margin and value; margins without an entry aim
    at their natural shares to the ``power``, evened out.  About ``keep_share``
    of all tokens are drawn.  The cells are collected, so their number is
    checked: over ``MAX_CELLS`` raises a ValueError.
    """
    cells = docs.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    found = cells.limit(MAX_CELLS + 1).toPandas().sort_values(list(MARGINS)).reset_index(drop=True)
    if len(found) > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of {', '.join(MARGINS)}")
    tokens = found["tokens"].to_numpy(float)
    codes, shares = [], []
    for margin in MARGINS:
        code, values = pd.factorize(found[margin])
        codes.append(code)
        wanted = (targets or {}).get(margin)
        if wanted is None:
            shares.append(smoothed_shares(tokens, code, power))
        else:
            share = np.array([wanted.get(v, 0.0) for v in values], float)
            shares.append(share / max(share.sum(), 1e-300))
    if len(found):
        weights = rake(tokens, np.stack(codes, axis=1), shares, keep_share * tokens.sum())
        found["chance"] = weights / np.maximum(tokens, 1)
    else:
        found["chance"] = np.zeros(0)
    return docs.sparkSession.createDataFrame(
        found[[*MARGINS, "chance"]], "source string, lang string, topic string, chance double")


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                  keep_share: float = 0.8, power: float = 0.8, seed: int = 0,
                  topic: Column | None = None) -> DataFrame:
    """Each document's margins, tokens, chance and whether it is drawn
    (``kept``); ``row`` holds all its columns.

    The draw depends on ``seed`` and ``doc_id`` alone, or on the text where
    ``doc_id`` is null.  So repeated rows are drawn together and a rerun draws
    the same documents.  Missing margins form a value of their own, ``(none)``.
    """
    text = F.col("text")
    told = docs.select(
        "doc_id", F.struct("*").alias("row"), *(F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c)
                    for c in MARGINS[:2]),
        F.coalesce(text_topic(text) if topic is None else topic, F.lit(MISSING)).alias("topic"),
        text_tokens(text).alias("tokens"),
        F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), text)).alias("draw"))
    chances = draw_chances(told, targets, keep_share, power)
    spot = F.pmod("draw", F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (told.join(chances, list(MARGINS))
            .select("doc_id", *MARGINS, "tokens", "chance", (spot < F.col("chance")).alias("kept"), "row"))


def document_mix(spark, tables_dir: str) -> DataFrame:
    """Chances and draw for every document of a tables folder."""
    return mix_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("row")
