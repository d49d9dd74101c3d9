"""Document quality by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics: logarithms of its
size and mean word length, and log-odds of the shares of capitals, digits,
symbols, blanks, punctuation, distinct words and distinct lines. Each class of
labelled documents is a normal distribution over these vectors, with its own
covariance shrunk towards the pooled one. A score is the probability of class 1
from the difference of the two log-densities, whose Mahalanobis distances use
inverse Cholesky factors computed once when the model is fitted.

A null text counts as empty, repeated rows are scored alike, and other columns
are left alone. If the labels hold only one class, every score is 1 or 0 by
that class; without any labels it is 1, so that nothing is rejected unseen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = np.arange(ord("A"), ord("Z") + 1)
_LOWER = np.arange(ord("a"), ord("z") + 1)
_DIGITS = np.arange(ord("0"), ord("9") + 1)
_BLANKS = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
_STOPS = np.frombuffer(b".,;:?'\"()-", np.uint8)
_SYMBOLS = np.frombuffer(b"#$%&*|!<>{}[]\\^~=_@+/`", np.uint8)

N_STATISTICS = 10


def _log_odds(part: float, whole: float) -> float:
    share = part / whole if whole else 0.0
    return float(np.log((share + 0.002) / (1.002 - share)))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text."""
    raw = (text or "").encode("utf-8")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    lines = raw.split(b"\n")
    capitals = int(counts[_UPPER].sum())
    letters = capitals + int(counts[_LOWER].sum())
    size = len(raw)
    return [
        float(np.log1p(len(words))),
        float(np.log1p(size / max(1, len(words)))),
        float(np.log1p(len(words) / len(lines))),
        _log_odds(capitals, letters),
        _log_odds(int(counts[_DIGITS].sum()), size),
        _log_odds(int(counts[_SYMBOLS].sum()), size),
        _log_odds(int(counts[_BLANKS].sum()), size),
        _log_odds(int(counts[_STOPS].sum()), size),
        _log_odds(len(set(words)), len(words)),
        _log_odds(len(set(lines)), len(lines)),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors of the covariances and log-density constants.

    ``constant`` is the score of every document if a class has no examples.
    """

    means: np.ndarray | None = None
    whiten: np.ndarray | None = None
    offsets: np.ndarray | None = None
    constant: float = 1.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.means is None:
            return np.full(len(x), self.constant)
        density = [
            self.offsets[c] - 0.5 * np.square((x - self.means[c]) @ self.whiten[c].T).sum(axis=1) for c in (0, 1)
        ]
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _discriminant(rows: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float, ridge: float) -> QualityModel:
    """The model from each class's row count, sum vector and sum of outer products."""
    if len(rows) < 2:
        return QualityModel(constant=float(next(iter(rows), 1)))
    total = sum(n for n, _, _ in rows.values())
    means = np.array([rows[c][1] / rows[c][0] for c in (0, 1)])
    scatter = [rows[c][2] - rows[c][0] * np.outer(means[c], means[c]) for c in (0, 1)]
    pooled = (scatter[0] + scatter[1]) / total
    floor = ridge * np.eye(len(pooled))
    whiten, offsets = [], []
    for c in (0, 1):
        n = rows[c][0]
        covariance = (1 - shrinkage) * scatter[c] / n + shrinkage * pooled + floor
        factor = np.linalg.cholesky(covariance)
        whiten.append(np.linalg.inv(factor))
        offsets.append(np.log(n / total) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whiten), np.array(offsets))


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", shrinkage: float = 0.1, ridge: float = 0.01
) -> QualityModel:
    """Fit on every document that ``labels`` (``doc_id`` and a 0/1 column) marks.

    Only counts, sums and sums of products per class reach the driver, so all
    labelled rows take part at any size. A document labelled more than once
    takes its highest label.
    """

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
    rows = docs.select("doc_id", described("text").alias("x")).join(marks, "doc_id")
    pairs = [(i, j) for i in range(N_STATISTICS) for j in range(i, N_STATISTICS)]
    x = F.col("x")
    sums = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x[i]) for i in range(N_STATISTICS)]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
    )
    classes = {}
    for r in sums.collect():
        products = np.zeros((N_STATISTICS, N_STATISTICS))
        for (i, j), v in zip(pairs, r["products"], strict=True):
            products[i, j] = products[j, i] = v
        classes[r["label"]] = (r["n"], np.array(r["sums"]), products)
    return _discriminant(classes, shrinkage, ridge)


def quality_score(model: QualityModel, text_col: str = "text") -> Column:
    """The probability, 0 to 1, that a text is of class 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.scores(np.array([statistics(t) for t in texts])))

    return score.asNondeterministic()(F.col(text_col))  # else a filter on the score would compute it again
