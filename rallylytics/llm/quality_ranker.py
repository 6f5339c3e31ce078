"""Rank documents by quality with a model of pairwise preference."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import bound_batches, field, packed, unpacked

PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]


def features(text: str | None) -> np.ndarray:
    """What a text looks like, whatever its language and length: shares of letters, marks, repeats."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    marks = counts[PUNCTUATION] / n
    shares = [counts[65:91].sum() / size, counts[48:58].sum() / size, counts[10] / n, marks.sum(),
              sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(words)) / n]
    sizes = [np.log1p(size) / 10, min(size / n, 50) / 10, float(not words)]
    return np.concatenate([np.sqrt(np.minimum(marks, 1)), np.sqrt(np.minimum(shares, 1)), sizes, np.minimum(shares, 1)])


@dataclass
class QualityModel:
    """A weight for each feature, and the slope and shift that turn a document's strength into a probability."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def strength(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.strength(x) + self.shift, -40, 40)))


def _logistic(x: np.ndarray, y: np.ndarray, decay: float, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a penalty on their squares, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + decay * np.eye(len(w)), x.T @ (p - y) + decay * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(x: np.ndarray, good: np.ndarray, pairs: int = 100_000, decay: float = 10.0, seed: int = 0) -> QualityModel:
    """Learn from preferences: in each pair a document marked good beats one marked bad.

    Bradley and Terry's model gives the better document of a pair the chance
    1 / (1 + exp(-(s1 - s2))); with strengths linear in the features, that is a
    logistic regression without intercept on the differences of features. A second,
    one-dimensional fit on the labels themselves turns strengths into probabilities.
    With labels of one kind only there are no pairs, and every score is their share.
    """
    width = x.shape[1] if x.ndim == 2 else len(features(""))
    if not good.any() or good.all():
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(width), np.zeros(width), np.ones(width), 1.0, 40.0 * (2 * share - 1))
    model = QualityModel(np.zeros(width), x.mean(0), x.std(0) + 1e-3)
    rng, z = np.random.default_rng(seed), np.clip((x - model.mean) / model.scale, -8, 8)
    better, worse = rng.choice(np.flatnonzero(good), pairs), rng.choice(np.flatnonzero(~good), pairs)
    sign = rng.choice([-1.0, 1.0], pairs)
    model.weights = _logistic((z[better] - z[worse]) * sign[:, None], (sign + 1) / 2, decay)
    s = z @ model.weights
    spread = s.std() + 1e-9
    slope, shift = _logistic(np.stack([s / spread, np.ones(len(s))], 1), good.astype(float), 1e-2)
    model.slope, model.shift = float(slope / spread), float(shift)
    return model


def fit_table(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    most_rows: int = 20_000,
) -> QualityModel:
    """``fit`` on the documents of at most about ``most_rows`` labels of each kind (1 good, 0 bad).

    The labels are drawn first, by a hash of the id, so their ids can be sent to where
    the texts lie. Only features, some eighty numbers a row, come to the driver.
    """
    bound_batches(docs.sparkSession)
    rows = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).dropna().distinct()
    sizes = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    share = F.when(F.col("good"), min(1.0, most_rows / sizes.get(True, 1))).otherwise(min(1.0, most_rows / sizes.get(False, 1)))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.join(F.broadcast(drawn), "id").select("good", measure("text").alias("x")).toPandas()
    found = found.iloc[found["x"].map(tuple).argsort(kind="stable")] if len(found) else found
    return fit(np.array(found["x"].tolist()), found["good"].to_numpy(bool))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a reader marks the whole text as good.

    Null and empty texts get a score like any other.
    """
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(sent.value.probability(np.stack([features(t) for t in texts])))

    return unpacked(packed(docs).withColumn("found", score(field(text_col))), {"score": F.col("found")})


def mark_best(scored: DataFrame, share: float, score_col: str = "score", mark: str = "best", accuracy: int = 10_000) -> DataFrame:
    """``scored`` with ``mark``: whether a row is in the best ``share`` by score, to within 1 / ``accuracy``.

    Ties at the limit are all in. A row without a score is not, and has no part in the limit.
    """
    limit = scored.agg(F.percentile_approx(score_col, 1 - share, accuracy)).first()[0]
    return scored.withColumn(mark, F.coalesce(F.col(score_col) >= F.lit(limit).cast("double"), F.lit(False)))
