"""Archives written and read back: every payload whole, whatever the byte ranges."""

import gzip
import hashlib

import pytest

from fleetscope.llm import warc

LONG = "<p>é" * 60
PAGES = [(1, "http://a/", LONG), (2, "http://b/", LONG), (3, None, None), (4, "http://c/\nd", ""), (5, "http://e/", "short"),
         (6, "http://f/", "short"), (7, "http://g/", "WARC/1.1\r\n\r\n\x1f\u008b\x08" * 50), (8, "http://h/", "x" * 3_000_000),
         (0, "http://i/", LONG)]


@pytest.mark.parametrize("range_bytes", [1 << 26, 97])
def test_round_trip(spark, tmp_path, range_bytes):
    folder = f"file://{tmp_path}/archives"
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    files = warc.write_archives(warc.plan_records(pages, "page_id", "url", "html"), folder).checkpoint()
    got = {int(r.record_id): r for r in warc.read_archives(files, folder, range_bytes).collect()}
    assert len(got) == len(PAGES) == sum(r.records for r in files.collect())
    for i, url, html in PAGES:
        payload, r = (html or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        refers = "0" if html == LONG and i else None
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        assert r.payload is None if refers else bytes(r.payload) == payload
        assert r.target_uri == (url.replace("\n", "%0A") if url else None)


def test_damaged_bytes_are_skipped(spark, tmp_path):
    whole = warc._member("1", "http://a/", b"one", "d", None)
    raw = whole + b"\x1f\x8b\x08 junk" + gzip.compress(b"no record") + whole + whole[:40]
    (tmp_path / "a.warc.gz").write_bytes(raw)
    files = spark.createDataFrame([(str(tmp_path / "a.warc.gz"), len(raw))], "path string, bytes long")
    assert [r.payload for r in warc.read_archives(files, f"file://{tmp_path}", 50).collect()] == [b"one", b"one"]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    files = warc.write_archives(warc.plan_records(pages, "page_id", "url", "html"), f"file://{tmp_path}/e").checkpoint()
    assert warc.read_archives(files, f"file://{tmp_path}/e").count() == 0
