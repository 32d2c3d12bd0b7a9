"""Encoding, decoding and counting against the public tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["'s", "'", "re", " ", "  ", "\n", "\t", "a", "the", "é", "ß", "1", "23", "!", "<|endoftext|>", "\x1c", "\x85",
         "日本", "😀", "'ll", "'d", "x" * 30, "ab" * 9, "\x00", "ing", "²", "Ⅷ", "़", "\r\n"]


def texts():
    rnd = random.Random(1)
    made = ["".join(rnd.choice(PARTS) for _ in range(rnd.randint(0, 14))) for _ in range(3000)]
    return [*made, "a" * 5000, " " * 5000, "word and " * 20000]


def test_same_as_the_library(spark):
    with open(PATH, encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_file(PATH)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts(), None])], "n int, text string")
    ids = rows.select("n", "text", bpe.encode(F.col("text"), definition, spark).alias("ids"),
                      bpe.count_tokens(F.col("text"), definition, spark).alias("count"))
    for r in ids.withColumn("decoded", bpe.decode(F.col("ids"), definition, spark)).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r["count"] == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_small_cache_gives_the_same(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 3)
    library = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as f:
        own = bpe.BytePairs(f.read())
    for t in texts()[:200]:
        assert np.frombuffer(own.encode(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f, \
            pytest.raises(ValueError):
        bpe.BytePairs(f.read())
