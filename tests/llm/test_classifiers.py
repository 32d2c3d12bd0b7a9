"""Language identification and quality scores: accuracy on rows that were held out, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm import language_id, quality

SYLLABLES = {"north": ["ska", "vik", "ö", "ing", "dal"], "south": ["ca", "ña", "ero", "il", "ado"],
             "east": ["да", "ров", "ск", "ый", "но"]}


def made_up_text(rnd, language, words):
    return " ".join("".join(rnd.choice(SYLLABLES[language]) for _ in range(rnd.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(4)
    rows = [(i, made_up_text(rnd, k, rnd.randint(3, 80)), k) for i in range(600) for k in [rnd.choice(list(SYLLABLES))]]
    rows += [(1000, None, "north"), (1001, "12 !", "south"), (1002, "ska", None), (1003, "vik dal " * 20000, None)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string").withColumn("label", F.lit(1))
    model = language_id.train(docs.filter("id % 4 <> 2"), max_rows=300)
    assert model.languages == ("east", "north", "south") and (model.weights == 0).mean() > 0.5
    got = {r.id: r for r in docs.select("id", "lang", language_id.identify(F.col("text"), model).alias("p"))
           .select("id", "lang", "p.*").collect()}
    held = [r for i, r in got.items() if i < 1000 and i % 4 == 2]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001)] == [("und", 0.0)] * 2
    assert got[1003].lang_pred == "north"


def test_language_model_without_rows_or_with_one_language(spark):
    docs = spark.createDataFrame([("abc", "north")], "text string, lang string")
    assert language_id.train(docs.limit(0)).predict("abc") == ("und", 0.0)
    assert language_id.train(docs).predict("xyz") == ("north", 1.0)


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(800):
        text, good = made_up_text(rnd, "south", rnd.randint(5, 200)), i % 5 > 0
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(good)))
    rows += [(1000, None, None), (1001, "", 7), (1002, "a " * 50000, None)]
    docs = spark.createDataFrame(rows, "id long, text string, label int") \
        .withColumn("values", quality.measure(F.col("text"))).cache()
    model = quality.fit(docs.filter("id % 3 <> 0"))
    got = docs.select("id", "label", quality.score(F.col("values"), model).alias("score")).collect()
    held = [r for r in got if r.id < 1000 and r.id % 3 == 0]
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    again = quality.fit(docs.filter("label = 1"))                     # one class only, then none
    assert all(r.p > 0.5 for r in docs.select(quality.score(F.col("values"), again).alias("p")).collect())
    assert quality.fit(docs.limit(0)).score(np.zeros((1, len(quality.STATISTICS))))[0] == 0.5


def test_discriminant_is_the_ratio_of_gaussian_densities(spark):
    rnd = np.random.default_rng(1)
    k = len(quality.STATISTICS)
    values = np.concatenate([rnd.normal(size=(60, k)), rnd.normal(size=(90, k)) * 2 + 1])
    labels = [0] * 60 + [1] * 90
    df = spark.createDataFrame([(v.tolist(), c) for v, c in zip(values, labels, strict=True)], "values array<double>, label int")
    model = quality.fit(df, pooled=0.0, diagonal=0.0)
    density = []
    for c, n in ((0, 60), (1, 90)):
        own = values[np.array(labels) == c]
        cov = np.cov(own.T, bias=True) + 1e-4 * np.eye(k)
        d = values - own.mean(axis=0)
        density.append((n + 1) / 152 * np.exp(-np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d) / 2)
                       / np.sqrt(np.linalg.det(cov)))
    assert np.allclose(model.score(values), density[1] / (density[0] + density[1]), atol=1e-8)
