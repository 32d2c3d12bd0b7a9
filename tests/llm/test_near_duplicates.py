"""Near-duplicate classes and link counts against all pairs compared one by one."""

import random
import re

import pytest

from fleetscope.llm import near_duplicates
from fleetscope.llm.components import connected_components


def shingle_set(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def brute_force(rows, threshold=0.8):
    sets = {i: shingle_set(t) for i, t in rows}
    links = {i: {j for j in sets if i != j and sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(links[i]))
    return out


def made_up_documents():
    """Made-up texts: families of edited copies, exact copies, and texts without partners."""
    rnd = random.Random(3)
    vocabulary = ["wort%d" % i for i in range(500)] + ["Été", "über", "x1"]
    rows, i = [], 0
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice([3, 30, 120, 400]))]
        for _ in range(rnd.randint(1, 9)):
            words = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2, 6])):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            rows.append((i := i + 1, rnd.choice([" ", ", ", "\n"]).join(words)))
    return rows + [(1000, None), (1001, ""), (1002, "?!"), (1003, "?!"), (1004, "one two"), (1005, "One, TWO"),
                   (1006, "word " * 20000), (1007, "word " * 19000)]


@pytest.mark.parametrize("block", [500, 3])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)       # 3: components are compared in several blocks
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x", i % 7) for i, t in rows], "doc_id long, text string, band string, id long")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text)], "doc_id long, text string")
    got = sorted(near_duplicates.near_duplicates(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(5, 5, 2, 3), (5, 5, 2, 3), (7, 5, 2, 3), (None, None, 0, 1)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_least_matches_keep_pairs_at_the_threshold():
    least = near_duplicates.least_matches(0.8, 1e-4)
    assert least == sorted(least) and all(0 < m < 0.8 * 25 * (k + 1) for k, m in enumerate(least))


def test_components_of_a_path_a_star_and_a_loop(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    edges = spark.createDataFrame([*path, *star, (200, 200), (300, None), (1, 2)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}
