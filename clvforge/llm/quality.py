"""Text quality by a naive Bayes support vector machine over n-grams.

A text is the set of its hashed byte n-grams and of the n-grams of its
repetition pattern, which says of each word whether it repeats the one before. Each n-gram is scaled by the log
ratio of its share in good and in bad texts, and a linear model with hinge loss
is fitted on the scaled indicators by dual coordinate descent. The margin
becomes a score between 0 and 1 by a logistic curve fitted on texts that the
model has not seen.
"""

from __future__ import annotations

import dataclasses
import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.common import in_fold_zero

#: Lengths of the byte n-grams, and the number of places they are hashed to.
SIZES = (1, 3, 5)
HASHED = 1 << 17
#: Three words in a row have eight repetition patterns.
PLACES = HASHED + 8
#: The model is fitted on at most so many labelled texts; all texts are scored.
SAMPLE = 6_000
LABEL = 0.3


def ngrams(text: str | None, seen: np.ndarray) -> np.ndarray:
    """The places of a text's n-grams, each once. ``seen`` is scratch space of PLACES integers."""
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    parts = []
    for size in SIZES:
        if len(raw) < size:
            continue
        hashed = np.full(len(raw) - size + 1, size, np.uint32)
        for i in range(size):
            hashed = (hashed ^ raw[i : len(raw) - size + 1 + i]) * np.uint32(0x01000193)
        hashed ^= hashed >> np.uint32(15)
        parts.append(hashed % np.uint32(HASHED))
    words = (text or "").split()
    again = np.fromiter(map(operator.eq, words[1:], words), np.uint32, max(0, len(words) - 1))
    if len(again) >= 3:
        parts.append(HASHED + again[2:] * 4 + again[1:-1] * 2 + again[:-2])
    places = np.concatenate(parts or [raw]).astype(np.int32)
    order = np.arange(len(places), dtype=np.int32)
    seen[places] = order  # the last occurrence wins
    return places[seen[places] == order]


@dataclasses.dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, places: np.ndarray) -> float:
        return float(self.weights[places].sum()) / np.sqrt(len(places) + 1) + self.bias

    def scores(self, texts) -> np.ndarray:
        seen = np.zeros(PLACES, np.int32)
        margins = np.array([self.margin(ngrams(t, seen)) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def descend(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model on scaled indicators, by dual coordinate descent."""
    weights, bias = np.zeros(PLACES), 0.0
    dual = np.zeros(len(rows))
    values = [scale[r] / np.sqrt(len(r) + 1) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            places, value = rows[i], values[i]
            gradient = signs[i] * (weights[places] @ value + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[places] += step * value
                bias += step
                dual[i] = new
    return weights * scale, bias


def fit(texts: list[str | None], labels: np.ndarray, cost: float = 1.0, rounds: int = 15) -> QualityModel:
    """Fit on labelled texts (1 good, 0 bad). With one class only, every score is that label's share."""
    labels = np.asarray(labels) == 1
    if labels.all() or not labels.any():
        sure = 0.0 if not len(labels) else 6.0 if labels.all() else -6.0
        return QualityModel(np.zeros(PLACES), 0.0, 0.0, sure)
    seen = np.zeros(PLACES, np.int32)
    rows = [ngrams(t, seen) for t in texts]
    signs = np.where(labels, 1.0, -1.0)

    def train(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        shares = []
        for good in (True, False):
            counts = np.ones(PLACES)
            for i in np.flatnonzero(chosen & (labels == good)):
                counts[rows[i]] += 1
            shares.append(np.log(counts / counts.sum()))
        own = np.flatnonzero(chosen)
        return descend([rows[i] for i in own], signs[own], shares[0] - shares[1], cost, rounds)

    # The logistic curve is fitted on margins of texts left out of the fit.
    margins = np.zeros(len(rows))
    third = np.arange(len(rows)) % 3
    for k in range(3):
        model = QualityModel(*train(third != k), 1, 0)
        for i in np.flatnonzero(third == k):
            margins[i] = model.margin(rows[i])
    slope, shift = logistic(margins, labels)
    return QualityModel(*train(np.ones(len(rows), bool)), slope, shift)


def logistic(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by damped Newton steps."""
    good, bad = labels.sum(), (~labels).sum()
    target = np.where(labels, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones(len(margins))])
    curve = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x @ (target - p) - 1e-3 * curve)
        curve = curve + step / max(1.0, np.abs(step).max())
    return float(curve[0]), float(curve[1])


def fit_on_labels(docs: DataFrame, labels: DataFrame, folds: int = 5, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents outside fold zero, taken by a hash of their id."""
    known = labels.filter(F.col("quality").isNotNull() & ~in_fold_zero("doc_id", folds)).select("doc_id", "quality")
    # The same number of either label, so that the rare one is learned as well.
    chosen = [
        known.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id")).limit(sample // 2) for label in (0, 1)
    ]
    ids = F.broadcast(chosen[0].union(chosen[1]))
    rows = docs.select("doc_id", "text").join(ids, "doc_id").toPandas().sort_values("doc_id")
    share = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    model = fit(rows["text"].tolist(), rows["quality"].to_numpy())
    taken = rows["quality"].value_counts()
    if len(taken) == 2:
        # Scores follow the shares of the labels among all labelled rows, not in the sample.
        prior = np.log(share[1] / share[0]) - np.log(taken[1] / taken[0])
        model = dataclasses.replace(model, shift=model.shift + float(prior))
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``docs`` with score (0 to 1) and predicted; existing columns of these names are replaced.

    A null text counts as empty.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(shared.value.scores(part))

    docs = docs.drop("score", "predicted").withColumn("score", scored("text"))
    return docs.withColumn("predicted", (F.col("score") >= LABEL).cast("int"))
