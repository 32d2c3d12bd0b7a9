"""Checkpoint merging and quantiles, statistics, histograms, snapshot loads, unload files, findings."""

import bisect
import math
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows
from fleetscope.operators import checkpoints, findings, statistics
from fleetscope.plans import history_jobs as H
from fleetscope.sources import audit, unload


def test_merge_is_idempotent(spark, sample, tmp_path):
    root, _ = sample
    first = H.checkpoint_history_merge(spark, root, str(tmp_path))
    again = H.checkpoint_history_merge(spark, root, str(tmp_path))
    assert rows(first.collect()) == rows(again.collect())


def test_late_collections_are_merged(spark):
    seen = [(1, 100, 1.0, "2026-03-01 00:00:00"), (1, 100, 9.0, "2026-03-01 01:00:00"), (1, 100, 2.0, "2026-03-01 02:00:00")]
    rows_in = [spark.createDataFrame([r], "instance_id long, clock_time long, cp_time double, collected_at string")
               .withColumn("collected_at", F.col("collected_at").cast("timestamp_ntz")) for r in seen]
    merged = None
    for k in (0, 2, 1, 1):                                     # out of order, and the last one twice
        merged = checkpoints.upsert_merged(merged, rows_in[k])
    r = merged.first()
    assert (r.cp_time, r.times_seen, r.first_seen.hour, r.last_seen.hour) == (9.0, 3, 0, 2)


def test_audit_rerun_adds_nothing(spark, sample, tmp_path):
    root, _ = sample
    lines = spark.read.parquet(f"{root}/audit_trail.parquet")
    audit.incremental_load(spark, lines, str(tmp_path), max_files=1)
    audit.incremental_load(spark, lines, str(tmp_path))
    n = audit.read_loaded(spark, str(tmp_path)).count()
    assert audit.incremental_load(spark, lines, str(tmp_path)) == 0
    assert audit.read_loaded(spark, str(tmp_path)).count() == n


def test_audit_files_are_opened_once(spark, tmp_path):
    # Audit records made up for this test.
    def record(server, n):
        return f"ONLN|2026-03-01 10:00:{n:02}.000|host|{n}|{server}|ann|0|OPDB|crm|{n}||||||||"
    folder, dest = tmp_path / "audit", str(tmp_path / "loaded")
    folder.mkdir()
    for name, count in (("a.1", 3), ("a.2", 2), ("a.10", 4), ("a.11", 1), ("b.c.7", 2), ("b.c.8", 1)):
        lines = ["header", *[record(name.rpartition(".")[0], n) for n in range(count)]]
        (folder / name).write_text("\n".join(lines) + "\n")
    (folder / "notes.txt").write_text("no audit file")

    def loaded():
        return sorted((r.server, r.file_no, r.line_no, r.pid) for r in audit.read_loaded(spark, dest).collect())
    assert loaded() == []
    assert audit.load_new_files(spark, str(folder), dest, max_files=2) == 3
    first = [("a", 1, n + 2, n) for n in range(3)] + [("a", 2, n + 2, n) for n in range(2)] + [
        ("b.c", 7, n + 2, n) for n in range(2)]
    assert loaded() == first
    for name in ("a.1", "a.2", "b.c.7"):                       # reading one of these again would add a record
        (folder / name).write_text("\n" * 50 + record("again", 59))
    (folder / "b.c.9").write_text("")
    assert audit.load_new_files(spark, str(folder), dest) == 2
    assert loaded() == sorted(first + [("a", 10, n + 2, n) for n in range(4)] + [("b.c", 8, 2, 0)])
    assert audit.load_new_files(spark, str(folder), dest) == 0


def test_sampled_histogram_within_dkw_bound(spark, sample):
    root, con = sample
    values = sorted(r[0] for r in con.execute(
        "SELECT memtotal FROM session_snapshots WHERE memtotal IS NOT NULL").fetchall())
    df = spark.read.parquet(f"{root}/session_snapshots.parquet")
    # A fixed seed makes the drawn sample, and so the test, reproducible.
    bins = sorted(statistics.sampled_histogram(df, resolution=5.0, sample_size=400, seed=7).collect())
    total = sum(b.n for b in bins)
    assert abs(total - len(values)) <= len(bins)
    cum = 0
    for b in bins:
        cum += b.n
        rank = bisect.bisect_right(values, b.hi) / len(values)
        assert abs(rank - cum / total) <= 0.05 + 1e-9


def test_quantiles_are_actual_values_near_rank(spark, sample):
    root, con = sample
    groups = {}
    for inst, ct, cp in con.execute("SELECT DISTINCT instance_id, clock_time, cp_time FROM checkpoint_history").fetchall():
        import datetime as dt
        day = dt.datetime.fromtimestamp(ct, dt.UTC).date()
        groups.setdefault((inst, day), []).append(cp)
    for r in H.checkpoint_duration_quantiles(spark, root).collect():
        vals = sorted(groups[(r.instance_id, r.day)])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in vals
            rank = bisect.bisect_right(vals, v) / len(vals)
            lo = bisect.bisect_left(vals, v) / len(vals)
            assert lo - 0.01 <= q <= rank + 0.01 or math.isclose(rank, q, abs_tol=0.01)


def test_unload_round_trip(spark, sample):
    root, _ = sample
    feed = spark.read.parquet(f"{root}/alarm_feed.parquet")
    back = H.unload_import(spark, root)
    assert rows(back.collect()) == rows(feed.collect())


def test_unload_escapes(spark, tmp_path):
    # Made-up text with separators, backslashes and a newline inside fields.
    df = spark.createDataFrame([(1, "a|b", "c\\d"), (2, None, "line1\nline2"), (3, "", "x")],
                               "id long, s string, t string")
    lines = [r.line for r in unload.to_unload_lines(df).orderBy("line").collect()]
    assert lines[0] == "1|a\\|b|c\\\\d|"
    unload.write_unload(df, str(tmp_path / "u"))
    back = unload.read_unload(spark, str(tmp_path / "u"), df.schema)
    assert rows(back.collect()) == rows([(1, "a|b", "c\\d"), (2, None, "line1\nline2"), (3, None, "x")])


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 1000, 1 << 20])
def test_unload_records_come_back_for_any_range(spark, tmp_path, range_bytes):
    # Made-up fields full of separators, backslashes and newlines, as one file that many tasks read.
    rnd = random.Random(8)
    want = [(i, "".join(rnd.choice("\\\\\\|\n\nxé\x01") for _ in range(rnd.randrange(12))) or None, i % 3 == 0)
            for i in range(60 if range_bytes < 64 else 3000)]
    df = spark.createDataFrame(want, "id long, s string, b boolean").coalesce(1)
    unload.write_unload(df, str(tmp_path / "u"))
    back = unload.read_unload(spark, str(tmp_path / "u"), df.schema, range_bytes=range_bytes)
    assert sorted(tuple(r) for r in back.collect()) == want
    if range_bytes == 1000:
        assert back.rdd.getNumPartitions() > 10


def test_unload_without_last_separator_or_newline(spark, tmp_path):
    (tmp_path / "x.unl").write_bytes(b"1|a\n\n2||\n3|b\\\nc|t|more|\n4|d")
    schema = spark.createDataFrame([], "id int, s string, b boolean").schema
    got = [tuple(r) for r in unload.read_unload(spark, str(tmp_path / "x.unl"), schema).collect()]
    assert got == [(1, "a", None), (2, None, None), (3, "b\nc", True), (4, "d", None)]
    (tmp_path / "empty").mkdir()
    assert unload.read_unload(spark, str(tmp_path / "empty"), schema).count() == 0


def test_trace_archive_holds_each_statement_once(spark, sample, tmp_path):
    root, con = sample
    for _ in range(2):                               # a rerun archives nothing twice
        got = H.trace_archive(spark, root, str(tmp_path / "a"))
        assert_same(got, con, H.TRACE_ARCHIVE_SQL)
    assert len(list((tmp_path / "a").glob("day=*"))) == got.select("day").distinct().count()


def test_findings_rerun_replaces_cycle(spark, sample, tmp_path):
    root, _ = sample
    cycle = spark.read.parquet(f"{root}/dbspaces.parquet").agg({"snapshot_ts": "max"}).first()[0]
    once = H.fleet_findings(spark, root, str(tmp_path), str(cycle)).count()
    twice = H.fleet_findings(spark, root, str(tmp_path), str(cycle)).count()
    assert once == twice > 0


def test_in_task_bins_match_sequential_greedy_model(spark):
    import math
    import random

    from fleetscope.operators.histograms import equal_depth_bins

    def model(values, counts, target):
        bins, cur, no = [], [], 1
        for v, c in sorted(zip(values, counts)):
            cur.append((v, c))
            if sum(x[1] for x in cur) >= target:
                bins.append((no, cur[0][0], cur[-1][0], sum(x[1] for x in cur), len(cur)))
                cur, no = [], no + 1
        if cur:
            bins.append((no, cur[0][0], cur[-1][0], sum(x[1] for x in cur), len(cur)))
        return bins

    rng = random.Random(11)
    for resolution in (0.1, 5, 20, 50, 100):
        cases = []
        for _ in range(100):
            values = rng.sample(range(-500, 500), rng.randint(0, 30))
            cases.append((values, [rng.randint(1, 9) for _ in values]))
        rows = [(s, v) for s, (values, counts) in enumerate(cases) for v, c in zip(values, counts) for _ in range(c)]
        got = {}
        for r in equal_depth_bins(spark.createDataFrame(rows, "series int, v long"), ["v"], resolution).collect():
            got.setdefault(r.series, []).append((r.bin_no, r.lo.v, r.hi.v, r.n, r.distinct))
        for s, (values, counts) in enumerate(cases):
            assert sorted(got.get(s, [])) == model(values, counts, math.ceil(sum(counts) * resolution / 100))
