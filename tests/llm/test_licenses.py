"""Licence notices and texts in made-up documents."""

import re

from pyspark.sql import functions as F

from fleetscope.llm import licenses

MIT = next(body for name, body in licenses.NOTICES if name == "MIT" and len(body) > 300)


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(2)
    out = rows.select("n", licenses.licenses(F.col("text")).alias("found")).orderBy("n").collect()
    return [[(m.license, round(m.dice, 3)) for m in r.found] for r in out]


def test_notices_and_texts_are_found(spark):
    wrapped = re.sub(r"((?:\S+ ){9})", r"\1\n # ", MIT)
    got = found(spark, ["Some words.\nReleased under the MIT License.\nMore words of no import here.",
                        "licensed under cc by-nc 4.0\n\n" + MIT, wrapped, "Intro line\n\n" + wrapped + "\n\nOutro line",
                        None, "", "license", "We like the open road and the wide sea under the sky.",
                        "This work is licensed under the GNU General Public License, version 3.", "word " * 50000])
    assert got == [[("MIT", 1.0)], [("CC-BY-NC-4.0", 1.0), ("MIT", 1.0)], [("MIT", 1.0)], [("MIT", 1.0)], [], [], [], [],
                   [("GPL-3.0-only", 1.0)], []]


def test_coefficient_equals_its_definition(spark):
    text = "This work is now licensed under the GNU General Public License, version 3."

    def pairs(t):
        w = re.findall("[a-z0-9]+", t.lower())
        return set(zip(w, w[1:], strict=False))

    best = max((2 * len(pairs(text) & pairs(b)) / (len(pairs(text)) + len(pairs(b))), n) for n, b in licenses.NOTICES)
    assert found(spark, [text]) == [[(best[1], round(best[0], 3))]] and best[0] < 1


def test_notices_are_found_among_other_words(spark):
    gnu = dict(licenses.HEADERS)["GPL-3.0-or-later"]
    got = found(spark, ["Copyright (c) 2024 Jane Doe. Released under the MIT License.",
                        "Copyright 2024 Example Inc. All rights reserved. Licensed under the Apache License, Version 2.0.",
                        "Some words before it and\nmore. Released under\nthe ISC License. And words\nafter it.",
                        "A tool for all. This work is now licensed under the GNU General Public License, version 3. Enjoy it.",
                        "tool.c - a tool. " + gnu + " See the file for more."])
    assert [[name for name, _ in g] for g in got] == [["MIT"], ["Apache-2.0"], ["ISC"], ["GPL-3.0-only"], ["GPL-3.0-or-later"]]


def test_full_texts_are_found(spark):
    texts = licenses.license_texts()
    got = found(spark, ["Some words before it. " + body + " Some words after it." for _, body in texts])
    assert all(dict(g).get(name, 0) > 0.98 for (name, _), g in zip(texts, got, strict=True))
