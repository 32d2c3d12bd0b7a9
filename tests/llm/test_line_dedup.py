"""Repeated lines against a plain count over all documents."""

import random
from collections import defaultdict

import pytest

from fleetscope.llm import line_dedup


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def brute_force(rows, min_docs, keep_first):
    places = defaultdict(list)
    for doc, text in sorted({(d, t) for d, t in rows}, key=str if any(d is None for d, _ in rows) else None):
        for at, line in enumerate((text or "").split("\n")):
            places[key(line)].append((doc, at))
    gone = set()
    for k, found in places.items():
        if k and len({d for d, _ in found}) >= min_docs:
            gone |= set(found) - ({min(found)} if keep_first else set())
    return {d: (len(lines := (t or "").split("\n")), "\n".join(x for i, x in enumerate(lines) if (d, i) not in gone))
            for d, t in rows}


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: a line that all share, others that some share, odd white space, and texts without lines."""
    rnd = random.Random(2)
    common = [f"Teil {i}" for i in range(60)]
    out = []
    for d in range(400):
        lines = [rnd.choice(common[:1 + int(rnd.random() ** 3 * 60)]) for _ in range(rnd.randrange(8))]
        lines += [f"only {d}", "Home | About", "", " ", " home | ABOUT\t\r"]
        rnd.shuffle(lines)
        out.append((d, "\n".join(lines)))
    return [*out, (1000, None), (1001, ""), (1002, "\n\n"), (1003, "Été"), (1004, "été"), out[7],
            (1005, "x\n" * 30000)]


@pytest.mark.parametrize("min_docs, keep_first", [(2, True), (10, False)])
@pytest.mark.parametrize("batch", [10000, 7])
def test_kept_text_equals_brute_force(spark, rows, min_docs, keep_first, batch):
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, keep int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)        # 7: lines reach over many batches
    try:
        marked = line_dedup.keep_bitmaps(docs, min_docs=min_docs, keep_first=keep_first)
        got = marked.select("*", line_dedup.kept_text("text", "keep").alias("kept")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_force(rows, min_docs, keep_first)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_lines, r.kept) for r in got} == want
    assert all(r.n_lines - r.n_dropped == (len(r.kept.split("\n")) if r.n_dropped < r.n_lines else 0) for r in got)


def test_rows_without_an_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (None, "a"), (3, "b")], "doc_id long, text string")
    got = line_dedup.keep_bitmaps(docs, keep_first=False).select(line_dedup.kept_text("text", "keep").alias("kept"))
    assert sorted(r.kept for r in got.collect()) == ["", "", "", ""]
    assert line_dedup.keep_bitmaps(docs.limit(0)).count() == 0
