"""Text quality by Bradley-Terry ranking.

A document's strength is a linear function of how its text looks: the shares
of its byte values and a few figures on its words and lines.  Weights come from
preference pairs, one good and one bad document each, by logistic loss on the
difference of their features.  The cut between good and bad is a quantile of the
strengths of all labelled documents: the one that equals the share of bad ones.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempolake.llm.texts import fold, whole_text
from tempolake.session import stored

N_FEATURES = 256 + 7


def features(texts: list[str]) -> np.ndarray:
    """One row per text: square roots of byte shares, then word and line figures."""
    out = np.zeros((len(texts), N_FEATURES), np.float32)
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass")
        words = raw.split()
        if not words:
            continue
        n = len(words)
        lines = [x for x in raw.split(b"\n") if x]
        out[i, :256] = np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw))
        letters = sum(map(len, words))
        out[i, 256:] = (
            1,
            np.log1p(n) / 5,
            min(letters / n, 50) / 10,
            len(set(words)) / n,
            len(set(lines)) / len(lines),
            np.log1p(n / len(lines)) / 3,
            sum(len(w) <= 3 for w in words) / n,
        )
    return out


@dataclass
class QualityModel:
    """``score`` is the logistic function of strength, moved so that ``cut`` scores ``cut_score``."""

    weights: np.ndarray
    cut: float
    cut_score: float

    def score(self, strength: Column) -> Column:
        shift = float(np.log(self.cut_score / (1 - self.cut_score)))
        return 1 / (1 + F.exp(-(strength - F.lit(self.cut) + F.lit(shift))))


def fit_pairs(
    good: np.ndarray, bad: np.ndarray, bad_share: float, cut_score: float = 0.3, pairs: int = 20_000, steps: int = 300, seed: int = 7
) -> QualityModel:
    """Learn strengths from ``pairs`` random (good, bad) pairs; without both kinds all strengths are equal."""
    both = np.vstack([good, bad])
    if not len(good) or not len(bad):
        shift = np.log(cut_score / (1 - cut_score))
        certain = 3.0 if len(good) else -3.0 if len(bad) else shift
        return QualityModel(np.zeros(N_FEATURES), shift - certain, cut_score)
    rng = np.random.default_rng(seed)
    scale = both.std(axis=0) + 0.02
    diff = ((good[rng.integers(len(good), size=pairs)] - bad[rng.integers(len(bad), size=pairs)]) / scale).astype(np.float32)
    w, pace = np.zeros(N_FEATURES, np.float32), np.zeros(N_FEATURES, np.float32)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(np.clip(diff @ w, -50, 50)))
        pace = 0.9 * pace + (miss @ diff) / pairs - 1e-3 * w
        w = w + 0.05 * pace
    weights = w / scale
    # each kind counts with its share of the labels, however many rows the sample took of it
    strength = both @ weights
    weight = np.r_[np.full(len(good), (1 - bad_share) / len(good)), np.full(len(bad), bad_share / len(bad))]
    order = np.argsort(strength)
    at = min(np.searchsorted(np.cumsum(weight[order]), bad_share), len(order) - 1)
    return QualityModel(weights, float(strength[order][at]), cut_score)


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, _label``, one row per document.

    ``labels`` has unique ``doc_id`` values or repeats that agree; of repeats that
    differ the smaller label counts, and null labels are left out.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    return usable.groupBy("doc_id").agg(F.min(F.col(label).cast("int")).alias("_label"))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """Texts of up to about ``per_label`` documents of each label, chosen by a hash of their id; and all label counts."""
    known = known_labels(labels, label)
    counts = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    rate = F.lit(0.0)
    for value, n in counts.items():
        rate = F.when(F.col("_label") == value, F.lit(per_label / max(n, 1))).otherwise(rate)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate * (1 << 20))
    # about 2 * per_label ids at most, so sending them to every task is safe at any corpus size
    texts = docs.select("doc_id", whole_text().alias("_text")).join(F.broadcast(drawn), "doc_id")
    return texts, counts


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 8_000, cut_score: float = 0.3) -> QualityModel:
    """Fit on a sample of ``labels`` (``doc_id``, ``quality`` 0 or 1), of about ``per_label`` documents a label."""
    texts, counts = sample_labelled(docs, labels, "quality", per_label)

    def extract(frames):
        for frame in frames:
            x = features(frame["_text"].tolist())
            yield pd.DataFrame({"label": frame["_label"], "x": [row.tobytes() for row in x]})

    rows = texts.select("_label", "_text").mapInPandas(extract, "label int, x binary").collect()
    kinds = [
        np.frombuffer(b"".join(bytes(r["x"]) for r in rows if r["label"] == v), np.float32).reshape(-1, N_FEATURES) for v in (1, 0)
    ]
    return fit_pairs(*kinds, counts.get(0, 0) / max(1, sum(counts.values())), cut_score)


def strengths(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, strength`` of every row; null and empty texts have the strength of a text without words."""

    @F.pandas_udf("double")
    def strength(texts: pd.Series) -> pd.Series:
        parts = [features(texts.iloc[i : i + 1000].tolist()) @ model.weights for i in range(0, len(texts), 1000)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.select("doc_id", strength(whole_text()).alias("strength"))


def with_cut(model: QualityModel, scored: DataFrame, labels: DataFrame) -> QualityModel:
    """The model with its cut taken over all labelled documents in ``scored``; without both labels it stays as it is."""
    known = scored.join(known_labels(labels, "quality"), "doc_id")
    bad = known.agg(F.avg(1 - F.col("_label"))).first()[0]
    if not bad or bad == 1:
        return model
    cut = known.agg(F.percentile_approx("strength", F.lit(bad), F.lit(100_000))).first()[0]
    return replace(model, cut=float(cut))


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """Score every document with a model that never saw labels of the held-out fold."""
    taught = labels.where(fold("doc_id", folds) != held_out_fold)
    model = train_quality(docs, taught)
    scored = stored(strengths(docs, model), "quality-strengths")
    model = with_cut(model, scored, taught)
    out = scored.select("doc_id", (fold("doc_id", folds) == held_out_fold).alias("held_out"), model.score(F.col("strength")).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= model.cut_score).cast("int"))
