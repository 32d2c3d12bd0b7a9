"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Weights are learned with follow-the-regularised-leader updates under L1 and L2
penalties, which leaves most of them at zero, and scores are calibrated with a
temperature fitted on rows set aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14            # hashed n-grams of one to three characters
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code point of every letter, 32 for anything else."""
    out = np.full(0x110000, 32, dtype=np.uint32)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            out[c] = ord(s.lower()[0])
    return out


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of the character n-grams of a whole text; none if it has no letter."""
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype="<u4")]
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    if len(codes) < 3:
        return np.empty(0, dtype=np.int64), np.empty(0)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
    counts = sum(np.bincount(h >> np.uint32(18), minlength=BUCKETS) for h in (one, two, three))
    at = np.flatnonzero(counts)
    return at, counts[at].astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Class names, inverse document frequencies, weights (classes x buckets), biases and temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        at, counts = ngram_counts(text)
        values = np.log1p(counts) * self.idf[at]
        return at, values / max(np.sqrt((values ** 2).sum()), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter or a learned language."""
        at, values = self.features(text or "")
        if not len(at) or not self.languages:
            return UNDETERMINED, 0.0
        p = _softmax((self.weights[:, at] @ values + self.bias) / self.temperature)
        return self.languages[k := int(p.argmax())], float(p[k])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, l1: float, l2: float,
          rate: float, epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after per-coordinate follow-the-regularised-leader updates, one row at a time."""
    z, n = np.zeros((classes, BUCKETS + 1)), np.zeros((classes, BUCKETS + 1))
    penalty = np.full(BUCKETS + 1, l1)
    penalty[-1] = 0.0                                     # the bias

    def weights(at):
        zs, root = z[:, at], np.sqrt(n[:, at])
        return -np.sign(zs) * np.maximum(np.abs(zs) - penalty[at], 0) / ((1 + root) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            w = weights(at)
            p = _softmax(w @ x)
            p[labels[i]] -= 1
            g = p[:, None] * x
            before = n[:, at]
            n[:, at] = after = before + g * g
            z[:, at] += g - (np.sqrt(after) - np.sqrt(before)) / rate * w
    w = weights(np.arange(BUCKETS + 1))
    return w[:, :-1], w[:, -1]


def _document_frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, rows = np.zeros(BUCKETS, dtype=np.int64), 0
    for pdf in frames:
        for text in pdf["text"]:
            total[ngram_counts(text)[0]] += 1
            rows += 1
    at = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": np.append(at, -1), "n": np.append(total[at], rows)})


def _sample_features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        found = [ngram_counts(t) for t in pdf["text"]]
        yield pd.DataFrame({"label": pdf["label"], "at": [a.astype("<u2").tobytes() for a, _ in found],
                            "n": [c.astype("<f4").tobytes() for _, c in found]})


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", max_rows: int = 3000,
          l1: float = 0.05, l2: float = 0.05, rate: float = 0.5, epochs: int = 3) -> LanguageModel:
    """Learn the languages of ``label_col`` from whole texts.

    Document frequencies cover every labelled row.  The weights are fitted on
    about ``max_rows`` different texts in all, as many for each language, chosen
    by a hash of the text; one in five of them sets the temperature.  Rows with a
    null label or text are ignored; without any other, the model knows no
    language.  The languages must be few enough to list on the driver.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").cast("string").alias("label")) \
        .dropna()
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    sizes = {r[0]: r[1] for r in hashed.select("hash", "label").distinct().groupBy("label").count().collect()}
    languages = tuple(sorted(sizes))
    counted = rows.select("text").mapInPandas(_document_frequencies, "bucket int, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas().set_index("bucket")["n"]
    df = np.zeros(BUCKETS)
    at = counted.index.to_numpy()
    df[at[at >= 0]] = counted.to_numpy()[at >= 0]
    idf = np.log((1 + counted.get(-1, 0)) / (1 + df)) + 1
    empty = LanguageModel(languages, idf, np.zeros((len(languages), BUCKETS)), np.zeros(len(languages)), 1.0)
    if len(languages) < 2:
        return empty
    wanted = max_rows / len(languages)
    shares = spark.createDataFrame([(k, min(1.0, wanted / n)) for k, n in sizes.items()], "label string, share double")
    position = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    picked = (hashed.join(F.broadcast(shares), "label").filter(position < F.col("share"))
              .dropDuplicates(["hash", "label"]).select("text", "label")
              .mapInPandas(_sample_features, "label string, at binary, n binary").toPandas()
              .sort_values(["label", "at", "n"]).drop_duplicates().sample(frac=1, random_state=7))
    features = []
    for a, n in zip(picked["at"], picked["n"], strict=True):
        a = np.frombuffer(a, "<u2").astype(np.int64)
        x = np.log1p(np.frombuffer(n, "<f4")) * idf[a]
        features.append((a, x / max(np.sqrt((x ** 2).sum()), 1e-12)))
    labels = np.searchsorted(languages, picked["label"].to_numpy(dtype=str))
    held = np.arange(len(features)) % 5 == 0
    weights, bias = _ftrl([f for f, h in zip(features, held, strict=True) if not h], labels[~held], len(languages),
                          l1, l2, rate, epochs)
    logits = np.array([weights[:, a] @ x + bias for (a, x), h in zip(features, held, strict=True) if h])
    scales = np.geomspace(0.05, 20, 121)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(logits)), labels[held]] + 1e-12).mean() for t in scales] \
        if len(logits) else [0.0]
    return LanguageModel(languages, idf, weights, bias, float(scales[int(np.argmin(losses))]) if len(logits) else 1.0)


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred string, score double>`` for a text column; null or letterless texts give ``und`` and 0."""

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return language(text)
