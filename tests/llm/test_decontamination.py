"""Benchmark windows in documents against a search at every position."""

import random
import re

from fleetscope.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(docs, items, width=10):
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            v = words(item_text)
            for a in range(max(len(v) - width, 0) + 1 if v else 0):
                window = v[a:a + width]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        out[i] = (len(w), len(hit), sorted(found))
    return out


def test_hits_equal_brute_force(spark, monkeypatch):
    rnd = random.Random(5)
    vocabulary = ["der", "The", "of", "é", "É", "x9", "rare", "Ünder", "ΟΔΟΣ"]

    def some(n):
        return rnd.choice([" ", "--", "\n"]).join(rnd.choice(vocabulary) for _ in range(n))

    items = [(k, some(n)) for k, n in enumerate([25, 12, 10, 3, 1, 0, 30])] + [(7, None), (8, "é É  x9"), (9, "é é x9")]
    items.append((10, items[0][1]))
    docs = [(k, some(rnd.randint(0, 60)) + " " + rnd.choice(items)[1:][0] + "." + some(5) if k % 3 else some(30))
            for k in range(40) if (items := [i for i in items if i[1] is not None])]
    docs += [(100, None), (101, ""), (102, " ?! "), (103, items[0][1].upper()), (104, "the " * 20000)]
    made = spark.createDataFrame([(i, t, "a", 1) for i, t in docs], "doc_id long, text string, word string, at int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (decontamination.PART_BYTES, 500):              # one pass over the documents, or several
        monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(made, benchmark).collect()}
        assert got == brute_force(docs, items)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 2, "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", "B c")], "item_id string, text string")
    assert [tuple(r) for r in decontamination.contamination(docs, benchmark).collect()] == [(1, 3, 2, ["q"])]
    assert [tuple(r) for r in decontamination.contamination(docs, benchmark.limit(0)).collect()] == [(1, 3, 0, [])]
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0
