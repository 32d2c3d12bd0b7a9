"""Message-log jobs: stamping, noise filter, rules, checkpoint alarms and availability intervals."""

import datetime as dt

import pytest

from compare import assert_same
from fleetscope.operators import availability as av
from fleetscope.operators import logrules
from fleetscope.plans import log_jobs as L
from fleetscope.sources import message_log as ml


@pytest.mark.parametrize("job,sql", [
    (L.stamped_lines, ml.INGEST_SQL),
    (L.message_log_ingest, ml.INGEST_SQL),
    (L.message_log_noise_filter, ml.NOISE_FILTER_SQL),
    (L.log_alarm_classification, logrules.CLASSIFICATION_SQL),
    (L.checkpoint_schedule_alarms, logrules.checkpoint_schedule_sql(ml.INGEST_SQL)),
], ids=["stamp", "ingest", "noise", "classification", "checkpoint_schedule"])
def test_matches_sql(spark, sample, job, sql):
    root, con = sample
    assert_same(job(spark, root), con, sql)


def sequential_intervals(lines):
    """The interval state machine, one line at a time per instance."""
    out = []
    kinds = [(av.STARTUP, "S"), (av.ONLINE, "O"), (av.SECONDARY, "C"), (av.STOP, "X"), (av.HEARTBEAT, "H")]
    by_inst = {}
    for r in sorted(lines, key=lambda r: (r[0], r[3], r[1], r[2])):
        by_inst.setdefault(r[0], []).append(r)
    for inst, rows in by_inst.items():
        state, open_iv, last_hb = "unknown", None, None
        for _, _, _, ts, msg in rows:
            kind = next((k for pre, k in kinds if any(msg.startswith(p) for p in pre)), None)
            if kind is None:
                continue
            if kind == "S" and state == "online":
                out.append((inst, "online", open_iv, last_hb))
                open_iv, state = last_hb, "offline"
            elif (kind == "O" and state != "online") or (kind == "C" and state == "offline"):
                if open_iv is not None:
                    out.append((inst, "offline", open_iv, ts))
                open_iv, state = ts, "online"
            elif kind == "X":
                if open_iv is not None:
                    out.append((inst, state, open_iv, ts))
                open_iv, state = ts, "offline"
            last_hb = ts
        if open_iv is not None:
            out.append((inst, state, open_iv, last_hb))
    return sorted(out)


def test_intervals_match_sequential_model(spark, sample):
    root, con = sample
    lines = con.execute(f"SELECT instance_id, file, line_no, event_ts, message FROM ({ml.INGEST_SQL}) "
                        "WHERE event_ts IS NOT NULL").fetchall()
    want = sequential_intervals(lines)
    got = sorted(tuple(r) for r in L.uptime_intervals(spark, root).collect())
    assert got == want


def _iv(spark, rows):
    return spark.createDataFrame(rows, "instance_id long, state string, start_ts timestamp_ntz, end_ts timestamp_ntz")


def test_clip_example(spark):
    d = dt.datetime
    iv = _iv(spark, [(1, "online", d(2026, 1, 1, 12), d(2026, 1, 2, 6))])
    got = av.clip_intervals(iv, dt.date(2026, 1, 2), dt.date(2026, 1, 2)).collect()
    assert [(r.start_ts, r.end_ts) for r in got] == [(d(2026, 1, 2), d(2026, 1, 2, 6))]


def test_availability_example(spark):
    d = dt.datetime
    iv = _iv(spark, [(1, "online", d(2026, 1, 1, 0), d(2026, 1, 1, 6)),
                     (1, "offline", d(2026, 1, 1, 6), d(2026, 1, 1, 8)),
                     (1, "online", d(2026, 1, 1, 8), d(2026, 1, 1, 12))])
    assert str(av.availability(iv).first().uptime_pct) == "83.33333"
    assert str(av.availability(iv, 3600).first().uptime_pct) == "90.90909"


def test_uptime_report_drops_noise_first(spark, sample):
    root, _ = sample
    report = {r.instance_id: r for r in L.uptime_report(spark, root).collect()}
    plain = {r.instance_id: r for r in L.availability_report(spark, root).collect()}
    assert set(report) == set(plain)


def test_intervals_on_random_logs_spanning_days(spark):
    import random
    rnd = random.Random(11)
    # Made-up stamped lines: random state messages and heartbeats for several instances over many days,
    # including crashes (start-up while online), repeated shutdowns and secondary messages.
    messages = ["Server initialization begun", "Server entered On-Line mode", "Secondary server operational",
                "Server shutdown complete", "PANIC: made up", "Checkpoint Completed: duration was 1 seconds.",
                "Some other message"]
    rows = []
    for inst in range(4):
        t = dt.datetime(2026, 3, 1)
        for i in range(400):
            t += dt.timedelta(minutes=rnd.randint(1, 400))
            rows.append((inst, f"f{inst}", i + 1, t, rnd.choice(messages), t))
    df = spark.createDataFrame(rows, "instance_id long, file string, line_no long, event_ts timestamp_ntz, "
                                     "message string, collected_at timestamp_ntz")
    want = sequential_intervals([(r[0], r[1], r[2], r[3], r[4]) for r in rows])
    got = sorted(tuple(r) for r in av.uptime_intervals(df).collect())
    assert got == want


def test_timeline_lists_every_interval_with_its_instance(spark, sample):
    root, con = sample
    from fleetscope.plans import log_jobs
    intervals = log_jobs.uptime_intervals(spark, root).collect()
    servers = dict(con.execute("SELECT instance_id, server FROM fleet_instances").fetchall())
    got = sorted((r.instance_id, r.server, r.state, r.start_ts, r.end_ts, r.elapsed_s)
                 for r in log_jobs.interval_timeline(spark, root).collect())
    want = sorted((i.instance_id, servers.get(i.instance_id), i.state, i.start_ts, i.end_ts,
                   int((i.end_ts - i.start_ts).total_seconds())) for i in intervals)
    assert got == want and want


def test_rules_share_one_normalized_text(spark, sample):
    # Each rule used to normalize the line again, which took most of the time of every job that reads log alarms.
    plan = L.log_alarm_classification(spark, sample[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
