"""Document quality by a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of a text.  Its covariance
is shrunk towards the pooled one and towards a diagonal, its Cholesky factor is
computed once, and a text's score comes from the difference of the two log
densities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GROUPS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "marks": "!?", "stops": ".,;:",
           "signs": "#$%&*+/<=>@[\\]^_`{|}~", "lines": "\n"}
_MEMBERS = np.array([[chr(b) in g for b in range(256)] for g in _GROUPS.values()], dtype=np.float64).T
STATISTICS = ["length", "word_length", *_GROUPS, "distinct_words", "top_word", "repeated_lines", "long_words"]


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; an empty or null text counts as one without words."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = (text or "").split(), (text or "").split("\n")
    shares = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ _MEMBERS / (len(raw) + 1)
    n, counts = len(words), Counter(words)
    return [np.log1p(len(raw)), np.log1p(len(raw) / (n + 1)), *np.log(shares + 1e-3),
            np.log((len(counts) + 1) / (n + 1)), np.log((max(counts.values(), default=0) + 1) / (n + 2)),
            np.log((len(set(lines)) + 1) / (len(lines) + 1)),
            np.log((len(max(counts, key=len, default="")) + 1))]


def measure(text: Column) -> Column:
    """The statistics of a text column as an array of doubles."""

    @F.pandas_udf("array<double>")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return values(text)


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): log prior, mean, and inverse Cholesky factor of the covariance with its log determinant."""

    log_prior: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        log_density = [p - (((rows - m) @ w.T) ** 2).sum(axis=1) / 2 - d / 2
                       for p, m, w, d in zip(self.log_prior, self.means, self.whiten, self.log_det, strict=True)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit(labelled: DataFrame, values_col: str = "values", label_col: str = "label", pooled: float = 0.5,
        diagonal: float = 0.05) -> Discriminant:
    """Fit on every row with a 0 or 1 in ``label_col``; counts, sums and products are added up by Spark.

    ``pooled`` and ``diagonal`` are the shares of each covariance taken from
    the pooled covariance and from its own diagonal.  A class without rows
    takes the other's Gaussian; without any row the score is one half.
    """
    k = len(STATISTICS)
    x = [F.col(f"`{values_col}`")[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    label = F.col(f"`{label_col}`")
    found = labelled.filter(label.isin(0, 1)).groupBy(label.cast("int").alias("label")).agg(
        F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    count, means, covariances = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for row in found:
        c, n = row[0], row[1]
        count[c], means[c] = n, np.array(row[2:2 + k]) / n
        for (i, j), s in zip(pairs, row[2 + k:], strict=True):
            covariances[c, i, j] = covariances[c, j, i] = s / n - means[c, i] * means[c, j]
    if 0 in count:
        c = int(count.argmax())
        means[:], covariances[:] = means[c], covariances[c]
    both = np.tensordot((count + 1) / (count + 1).sum(), covariances, axes=1)
    whiten, log_det = [], []
    for c in covariances:
        c = (1 - pooled) * c + pooled * both
        c = (1 - diagonal) * c + diagonal * np.diag(np.diag(c)) + 1e-4 * np.eye(k)
        factor = np.linalg.cholesky(c)
        whiten.append(np.linalg.inv(factor))
        log_det.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(np.log((count + 1) / (count + 1).sum()), means, np.array(whiten), np.array(log_det))


def score(values: Column, model: Discriminant) -> Column:
    """Probability that a document with these statistics is of good quality."""

    @F.pandas_udf("double")
    def probability(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_list())) if len(rows) else [], dtype="float64")

    return probability(values)
