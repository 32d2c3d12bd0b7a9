"""Corpus jobs and stages of corpus preparation on made-up documents."""

import hashlib
import math
import os
import random
import zlib

import pytest

from fleetscope.llm import decontamination, jobs

SCHEMA = "doc_id long, text string"
WORDS = "one two three four five six seven eight nine ten eleven twelve"


def test_documents_without_id_are_compared_like_others(spark):
    rows = [(7, WORDS), (9, WORDS), (None, WORDS), (None, WORDS[::-1]), (None, WORDS[::-1]), (None, None), (None, ""),
            (None, ""), (42, "a text of its own with some more words")]
    got = jobs.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    want = [(7, WORDS), (None, WORDS[::-1]), (None, None), (None, ""), (None, ""), rows[-1]]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_contaminated_documents_without_id_are_dropped(spark, tmp_path):
    spark.createDataFrame([("q1", WORDS)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "so " + WORDS), (2, "clean"), (None, WORDS + " more"), (None, "clean too"), (None, None)]
    got = jobs.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[1], rows[3], rows[4]]))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A made-up corpus: two word lists as languages, neat and messy texts, a copy, a benchmark passage, and nulls."""
    root, rnd = str(tmp_path_factory.mktemp("corpus")), random.Random(5)
    lists = {"xa": ["kalo", "mira", "tensu", "vode", "palin", "oru"], "xb": ["strick", "wumpf", "ghent", "zwolt", "brack"]}
    docs, labels = [], []
    for i in range(240):
        lang = ["xa", "xb"][i % 2]
        words = [rnd.choice(lists[lang]) + rnd.choice(["", "n", "s", "ta"]) for _ in range(rnd.randrange(30, 90))]
        good = i % 3 != 0
        text = " ".join(words).capitalize() + "." if good else "!!! ".join(words[:12]).upper() + " $$$ 123 http"
        docs.append((i, text, lang if i % 5 else None, "made up"))
        labels.append((i, int(good), 0))
    docs += [(300, docs[1][1], "xb", "made up"), (301, docs[2][1] + " " + WORDS + "\nHome", "xa", "made up"), (302, None, None, None),
             (303, "", "xa", None), (304, WORDS + ",", "xb", None), (305, "?! 1", None, None)]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string"),
              "labels": (labels, "doc_id long, quality int, toxic int"),
              "benchmark": ([("q2", WORDS), ("q10", WORDS.upper()), ("q3", None)], "item_id string, text string"),
              "pages": ([(1, "http://a/", "x" * 200), (2, None, "x" * 200), (None, "http://b/", "x" * 200), (None, None, None)],
                        "page_id long, url string, html string"),
              "embeddings": ([(i, [rnd.uniform(-1, 1) for _ in range(5)]) for i in range(250)],
                             "vec_id long, embedding array<double>")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root, docs, tables


def by_id(df):
    return {r[0]: r for r in df.collect()}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_language_and_quality_columns(spark, corpus):
    root, docs, _ = corpus
    found, scored = by_id(jobs.document_languages(spark, root)), by_id(jobs.document_quality(spark, root))
    assert len(found) == len(scored) == len(docs)
    for i, text, _, _ in docs:
        part = zlib.crc32(str(i).encode())
        assert found[i].held_out == (part % 4 == 2) and scored[i].held_out == (part % 5 == 0)
        assert 0 <= found[i].score <= 1 and 0 <= scored[i].score <= 1
        assert scored[i].predicted == int(scored[i].score >= 0.3)
        if i < 240:
            assert found[i].lang_pred == ["xa", "xb"][i % 2]
    assert found[302].lang_pred == found[305].lang_pred == "und"
    assert sum(scored[i].predicted == (i % 3 != 0) for i in range(240)) > 230


def test_leak_line_and_vector_columns(spark, corpus):
    root, docs, tables = corpus
    leaks = by_id(jobs.benchmark_leaks(spark, root))
    assert tuple(leaks[304])[1:] == (12, 12, 2, sha("q10,q2"), True)
    assert tuple(leaks[302])[1:] == (0, 0, 0, sha(""), False)
    lines = by_id(jobs.document_lines(spark, root))
    assert tuple(lines[301])[1:] == (2, 0, sha(docs[241][1])) and tuple(lines[302])[1:] == (1, 0, sha(""))
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in tables["embeddings"][0]}
    near = jobs.nearest_vectors(spark, root).collect()
    want = [(q, k + 1, i, s) for q in (0, 100, 200) for k, (s, i) in enumerate(sorted(
        ((sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q),
        key=lambda x: (-x[0], x[1]))[:10])]
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in near) == want
    assert len(jobs.whitened_vectors(spark, root).collect()) == 4 * 250


def test_archived_pages_without_an_id_come_back(spark, corpus):
    got = sorted(jobs.page_archives(spark, corpus[0]).collect(), key=str)
    assert [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got] == [
        (1, 200, "response", None), (2, 200, "revisit", 1), (None, 0, "response", None), (None, 200, "revisit", 1)]
    assert {r.payload_digest for r in got} == {sha("x" * 200), sha("")}


def test_documents_without_an_id_are_checked_one_by_one(spark):
    docs = spark.createDataFrame([(None, WORDS), (None, WORDS), (None, "clean"), (None, None)], SCHEMA)
    items = spark.createDataFrame([("q", WORDS)], "item_id string, text string")
    got = decontamination.contamination(docs, items).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in got) == [(0, 0, []), (1, 0, []), (12, 12, ["q"]), (12, 12, ["q"])]


def test_without_labels_every_language_stays(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert jobs.keep_known_languages(spark, docs, "").count() == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_tokens_and_the_whole_pipeline(spark, corpus):
    import corpus_pipeline
    from tokenizers import Tokenizer
    root, docs, _ = corpus
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    ids, counts = by_id(jobs.document_tokens(spark, root)), by_id(jobs.document_token_counts(spark, root))
    packed = {}
    for i, text, _, _ in docs:
        want = library.encode(text or "", add_special_tokens=False).ids
        packed[i] = b"".join(x.to_bytes(4, "little") for x in want)
        assert tuple(ids[i])[1:] == (len(want), sha(packed[i]), sha(library.decode(want, skip_special_tokens=False)))
        assert tuple(counts[i])[1:] == (len((text or "").encode()), len(want), len(want) > 512)
    kept = by_id(corpus_pipeline.run(spark, root))
    assert all(bytes(r.token_ids) == packed[i] and r.n_tokens == len(packed[i]) // 4 for i, r in kept.items())
    assert not {300, 301, 302, 303, 304, 305} & set(kept)             # a copy, leaks, and texts without a language
    assert sum(i % 3 != 0 for i in kept) == len(kept) > 150
