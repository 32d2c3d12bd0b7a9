"""The bucketed sequence helpers equal plain per-key windows, including across empty buckets."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows
from fleetscope.functions import sequence as seq


def _data(spark):
    rnd = random.Random(3)
    data = []
    for k in range(3):
        for i in range(400):
            bucket = i // 37 if k != 1 else (i // 37) * 3  # gaps between buckets for key 1
            data.append((k, i, bucket, rnd.choice([None, rnd.randint(0, 50)])))
    return spark.createDataFrame(data, "k int, i int, b int, v int")


def test_helpers_equal_plain_windows(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("i")
    plain = (df.withColumn("prev_v", F.lag("v").over(w)).withColumn("next_v", F.lead("v").over(w))
             .withColumn("cf", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("rs", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("rx", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))))
    got = seq.previous(df, ["k"], "b", ["i"], ["v"])
    got = seq.following(got, ["k"], "b", ["i"], ["v"])
    got = seq.carry_forward(got, ["k"], "b", ["i"], "v", "cf")
    got = seq.running(got, ["k"], "b", ["i"], "v", "rs")
    got = seq.running(got, ["k"], "b", ["i"], "v", "rx", how="max", inclusive=False)
    cols = ["k", "i", "b", "v", "prev_v", "next_v", "cf", "rs", "rx"]
    assert rows(got.select(*cols).collect()) == rows(plain.select(*cols).collect())


def test_greedy_chain_matches_walk(spark):
    rnd = random.Random(5)
    keys, t = [], 0
    for _ in range(500):
        t += rnd.randint(0, 30)
        keys.append(t)
    df = spark.createDataFrame([(0, i, k) for i, k in enumerate(keys)], "g int, pos long, key long")
    want, last = [], None
    for i, k in enumerate(keys):
        if last is None or k >= last + 60:
            want.append(i)
            last = k
    got = sorted(r.pos for r in seq.greedy_chain(df, ["g"], "pos", "key", 60, 1000).collect())
    assert got == want
