"""Toxic text found from confirmed toxic examples and unlabelled text.

The classifier is linear over which words a text holds.  It is trained by the
non-negative positive-unlabelled risk: with ``p`` the share of toxic text,
unlabelled text stands for clean text once the toxic part it holds, ``p`` times
the loss that toxic examples would have as clean ones, is taken off.  That
difference can't be negative for a real clean part, so steps that would push
it below zero are turned back instead of being fitted.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempolake.llm.texts import fold, lower_words_of, whole_text

_EDGE = b".,;:!?\"'()[]{}"


def word_codes(text: str) -> set[int]:
    """CRC-32 of each distinct lower-case word, without punctuation at its ends, and of its stems.

    Stems are the first five and seven bytes of longer words: they tie together the
    forms and compounds of a word, of which each alone is rare.
    """
    words = {w.strip(_EDGE) for w in set(lower_words_of(text))}
    stems = {w[:5] + b"-" for w in words if len(w) > 5} | {w[:7] + b"-" for w in words if len(w) > 7}
    return set(map(zlib.crc32, words | stems))


@dataclass
class ToxicityModel:
    """Weights by word code; ``bias`` alone decides on texts without a known word."""

    weights: dict[int, float]
    bias: float

    def score(self, text: str) -> float:
        known = self.weights.keys() & word_codes(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[c] for c in sorted(known)), -50, 50))))


def pick_words(toxic: list[np.ndarray], unlabelled: list[np.ndarray], size: int) -> np.ndarray:
    """Codes of up to ``size`` words that toxic texts hold clearly more often than unlabelled ones."""
    if not toxic or not unlabelled:
        return np.array([], np.uint32)
    codes, in_toxic = np.unique(np.concatenate(toxic), return_counts=True)
    every, n = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.searchsorted(every, codes).clip(0, max(0, len(every) - 1))
    in_rest = np.where(every[at] == codes, n[at], 0) if len(every) else np.zeros(len(codes))
    p, q = in_toxic / len(toxic), in_rest / len(unlabelled)
    spread = np.sqrt((p * (1 - p) + 1 / len(toxic)) / len(toxic) + (q * (1 - q) + 1 / len(unlabelled)) / len(unlabelled))
    z = (p - q) / spread
    order = np.lexsort((codes, -z))[:size]
    return np.sort(codes[order][(z[order] > 3) & (in_toxic[order] >= 3)])


def presence(texts: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), len(codes)), np.float32)
    for i, own in enumerate(texts):
        out[i] = np.isin(codes, own)
    return out


def fit_risk(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, pace: float = 0.1) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk of a linear model with logistic loss by Adam steps."""
    x = [np.hstack([m, np.ones((len(m), 1), np.float32)]) for m in (toxic, unlabelled)]
    w = np.zeros(toxic.shape[1] + 1, np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        fp, fu = (np.clip(m @ w, -50, 50) for m in x)
        # logistic loss: -log s(f) for toxic, -log s(-f) for clean
        clean_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        as_clean = (su @ x[1]) / len(fu) - prior * (sp @ x[0]) / len(fp)
        slope = prior * ((sp - 1) @ x[0]) / len(fp) + as_clean if clean_risk >= 0 else -as_clean
        slope = slope + 1e-4 * np.r_[w[:-1], 0]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - pace * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    # the mean score of unlabelled text must be the prior; few examples leave the bias off that
    strength, low, high = x[1][:, :-1] @ w[:-1], -50.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        over = (1 / (1 + np.exp(-np.clip(strength + middle, -50, 50)))).mean() > prior
        low, high = (low, middle) if over else (middle, high)
    return w[:-1], low


def train_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 0, held_out_fold: int = -1, toxic_sample: int = 6_000, text_sample: int = 12_000, words: int = 256
) -> ToxicityModel:
    """Fit on about ``toxic_sample`` confirmed toxic documents and ``text_sample`` other ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).  The
    prior is the share of toxic rows among them.  With ``folds``, documents and
    labels of ``held_out_fold`` take no part.
    """
    if folds:
        docs, labels = (t.where(fold("doc_id", folds) != held_out_fold) for t in (docs, labels))
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("_toxic"))
    n, n_toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("_toxic"), F.lit(0))).first()
    total = docs.count()
    prior = min(max(n_toxic / max(n, 1), 1e-3), 0.5)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    confirmed = known.where((F.col("_toxic") == 1) & (draw < toxic_sample / max(n_toxic, 1))).select("doc_id", "_toxic")
    # about toxic_sample ids at most; every other document is unlabelled here
    texts = docs.select("doc_id", whole_text().alias("_text")).join(F.broadcast(confirmed), "doc_id", "left")
    texts = texts.where(F.col("_toxic").isNotNull() | (draw < text_sample / max(total, 1)))

    def extract(frames):
        for frame in frames:
            codes = [np.fromiter(word_codes(t), np.uint32).tobytes() for t in frame["_text"]]
            yield pd.DataFrame({"toxic": frame["toxic"], "drawn": frame["drawn"], "codes": codes})

    rows = (
        texts.select(F.col("_toxic").isNotNull().alias("toxic"), (draw < text_sample / max(total, 1)).alias("drawn"), "_text")
        .mapInPandas(extract, "toxic boolean, drawn boolean, codes binary")
        .collect()
    )
    toxic = [np.frombuffer(r["codes"], np.uint32) for r in rows if r["toxic"]]
    unlabelled = [np.frombuffer(r["codes"], np.uint32) for r in rows if r["drawn"]]
    codes = pick_words(toxic, unlabelled, words)
    if not len(codes):
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    weights, bias = fit_risk(presence(toxic, codes), presence(unlabelled, codes), prior)
    return ToxicityModel(dict(zip(codes.tolist(), weights.tolist(), strict=True)), bias)


def toxicity(model: ToxicityModel) -> Column:
    """The score of column ``text``, 0 to 1; null and empty texts get that of a text without known words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(whole_text())


def clean(docs: DataFrame, model: ToxicityModel, cut: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``cut``, with the same columns."""
    return docs.where(toxicity(model) < cut)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out_fold: int = 2, cut: float = 0.3) -> DataFrame:
    """Score every document with a model that never saw the held-out fold."""
    model = train_toxicity(docs, labels, folds, held_out_fold)
    held_out = (fold("doc_id", folds) == held_out_fold).alias("held_out")
    return docs.select("doc_id", held_out, toxicity(model).alias("score")).withColumn("predicted", (F.col("score") >= cut).cast("int"))
