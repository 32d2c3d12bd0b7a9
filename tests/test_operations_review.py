"""Reports for reviewing operations: log volume, sampled statement load, table blockers, incidents."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from compare import assert_same, rows
from fleetscope.functions.labels import LOCK_TYPES
from fleetscope.operators import logs
from fleetscope.plans import log_jobs, snapshot_jobs


def test_log_write_volume_matches_sql(spark, sample):
    root, con = sample
    assert_same(snapshot_jobs.log_write_volume(spark, root), con, logs.LOG_WRITE_VOLUME_SQL)


def test_log_overwritten_between_captures(spark):
    def log(uniqid, filltime, used=512):
        return (uniqid, filltime, used, 2048)
    captures = [(1, "2026-03-01 10:00:00", [log(7, 86000), log(8, 86300), log(9, 0)]),
                (1, "2026-03-01 12:00:00", [log(12, 90000, 1000), log(13, 90500), log(11, 86500)]),
                (1, "2026-03-01 13:00:00", [log(12, 90000, 2048), log(14, 90600), log(0, 5)])]
    df = spark.createDataFrame(captures, "instance_id long, snapshot_ts string, "
                                         "logs array<struct<uniqid long, filltime long, used long, pagesize int>>")
    got = logs.log_write_volume(df).orderBy("day").collect()
    assert [(r.day.day, r.filled, r.unseen, float(r.written_mib), r.ring_s) for r in got] == [
        (1, 2, 0, 2.0, None), (2, 4, 2, 7.0, 200)]


def _shape(text):
    text = re.sub(r"(?<!\w)[0-9][\w.]*", "?", re.sub(r"'(?:[^']|'')*(?:'|$)", "?", text))
    return re.sub(r"[ \t\r\n]+", " ", text).strip(" ").lower()


def test_sampled_statement_load_brute_force(spark, sample):
    root, con = sample
    running = {}
    for *key, blocks in con.execute("SELECT instance_id, snapshot_ts, sid, statements FROM session_states").fetchall():
        main = [(b["block_id"], b["statement"]) for b in blocks if b["is_current"] and b["is_main"]]
        running[tuple(key)] = _shape(min(main)[1]) if main else None
    samples, sessions, snapshots = Counter(), defaultdict(set), set()
    bits = [("mutex", 2), ("lock", 4), ("buffer", 8), ("checkpoint", 16), ("log", 0x1000), ("transaction", 0x40000)]
    for i, ts, sid, name, flags, cond, state, sched in con.execute(
            "SELECT instance_id, snapshot_ts, sid, name, flags, wtcondp, state, sched_flags FROM thread_snapshots").fetchall():
        snapshots.add((i, ts))
        idle = cond != 0 or (state == 7 and sched != 0 and not any(flags & bit for _, bit in bits))
        if sid == 0 or not flags & 0x80000 or name.startswith(("dbWorker", "dbSched")) or idle:
            continue
        key = (running.get((i, ts, sid)), next((s for s, bit in bits if flags & bit), "active"))
        samples[key] += 1
        sessions[key].add((i, sid))
    want = [(*k, n, len(sessions[k]), n / len(snapshots)) for k, n in samples.items()]
    assert rows(snapshot_jobs.sampled_statement_load(spark, root).collect()) == rows(want)


def test_table_blockers_brute_force(spark, sample):
    root, con = sample
    parts = {r[:3]: r[3:] for r in con.execute(
        "SELECT instance_id, snapshot_ts, partnum, lockid, dbsname, tabname FROM partition_snapshots").fetchall()}
    sids = {r[:3]: r[3] for r in con.execute("SELECT instance_id, snapshot_ts, address, sid FROM thread_snapshots").fetchall()}
    held = defaultdict(lambda: [0, 0])
    for i, ts, part, owner, kind in con.execute(
            "SELECT instance_id, snapshot_ts, partnum, owner, type FROM lock_snapshots").fetchall():
        sid, table = sids.get((i, ts, owner)), parts.get((i, ts, part))
        if sid and table and (i, ts, table[0]) in parts:
            held[(i, ts, table[0], sid)][0] += 1
            held[(i, ts, table[0], sid)][1] += "X" in LOCK_TYPES.get(kind, "")
    names = defaultdict(set)
    for (i, ts, part), (main, db, name) in parts.items():
        if part == main:
            names[(i, ts, db, name.lower())].add(part)
    used = set()
    for i, ts, sid, db, blocks in con.execute(
            "SELECT instance_id, snapshot_ts, sid, dbname, statements FROM session_states "
            "JOIN session_snapshots USING (instance_id, snapshot_ts, sid)").fetchall():
        text = next((b["statement"] for b in blocks if b["is_current"] and b["is_main"]), None) or ""
        for word in set(re.findall(r"[^\W\d]\w*", re.sub("'[^']*'", " ", text.lower()))):
            used |= {(i, ts, part, sid) for part in names[(i, ts, db, word)]}
    want = Counter((*k[:2], *parts[k[:3]][1:], k[3], k in used, *held.get(k, (0, 0))) for k in used | set(held))
    assert used - set(held) and set(held) - used
    got = snapshot_jobs.table_access_blockers(spark, root).collect()
    assert Counter((r.instance_id, r.snapshot_ts, r.dbsname, r.tabname, r.sid, r.in_use, r.locks, r.exclusive_locks)
                   for r in got) == want


@pytest.mark.parametrize("gap_s", [600, 7200])
def test_incidents_equal_a_sequential_walk(spark, sample, gap_s):
    root, con = sample
    stamps = {(r.instance_id, r.file, r.line_no): r.event_ts for r in log_jobs.stamped_lines(spark, root).collect()}
    signals = defaultdict(list)
    for i, ts, severity, class_id in con.execute("SELECT DISTINCT ON (event_id) instance_id, ts, severity, class_id "
                                                 "FROM alarm_feed WHERE severity >= 4").fetchall():
        signals[i].append((ts, ts, 0, severity, class_id))
    for r in log_jobs.log_alarm_classification(spark, root).filter("severity >= 4").collect():
        at = stamps.get((r.instance_id, r.file, r.line_no))
        if at:
            signals[r.instance_id].append((at, at, 1, r.severity, r.class_id))
    for r in log_jobs.outage_report(spark, root).collect():
        signals[r.instance_id].append((r.start_ts, r.end_ts, 2, None, None))
    want = []
    for i, found in signals.items():
        incidents = []
        for s in sorted(found, key=lambda s: s[:3]):
            if not incidents or s[0] > max(x[1] for x in incidents[-1]) + dt.timedelta(seconds=gap_s):
                incidents.append([])
            incidents[-1].append(s)
        for group in incidents:
            want.append((i, group[0][0], max(s[1] for s in group), *[sum(s[2] == k for s in group) for k in range(3)],
                         max((s[3] for s in group if s[3] is not None), default=None),
                         sorted({s[4] for s in group if s[4] is not None})))
    got = log_jobs.incident_report(spark, root, gap_s)
    assert rows(got.collect()) == rows(want)
