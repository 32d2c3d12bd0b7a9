"""Reports over server, session and trace captures, outages and space notifications."""

import datetime as dt
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from compare import assert_same, rows
from fleetscope.operators import alarms, availability, logs, statements
from fleetscope.plans import alarm_jobs, alert_jobs, log_jobs, snapshot_jobs


def test_alarm_log_state_matches_sql(spark, sample):
    root, con = sample
    assert_same(alarm_jobs.alarm_log_state(spark, root), con, logs.ALARM_LOG_STATE_SQL)


def _epoch(ts):
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds())


def _captures(con, column):
    out = defaultdict(list)
    for instance, ts, entries in con.execute(
            f"SELECT DISTINCT ON (instance_id, snapshot_ts) instance_id, snapshot_ts, {column} FROM server_states").fetchall():
        out[(instance, ts)] = entries
    return out


def test_log_checks_match_brute_force(spark, sample):
    root, con = sample
    captured = _captures(con, "logs")
    space = {(r.instance_id, r.snapshot_ts): r for r in snapshot_jobs.log_space_check(spark, root).collect()}
    switch = {(r.instance_id, r.snapshot_ts): r for r in snapshot_jobs.log_switch_check(spark, root).collect()}
    assert set(space) == set(captured) == set(switch)
    for key, entries in captured.items():
        usable = sum(1 for e in entries if e["is_backed_up"] or not e["is_used"])
        assert (space[key].usable, space[key].usable_pct) == (usable, usable * 100 // len(entries))
        top = max(e["uniqid"] for e in entries)
        filled = [e["filltime"] for e in entries if e["uniqid"] == top - 1 and top > 1]
        current = next(e for e in entries if e["is_current"])
        age = _epoch(key[1]) - filled[0] if filled else None
        free = (current["size"] - current["used"]) * current["pagesize"] / 1024
        assert switch[key].age_s == age
        assert switch[key].should_switch == (age is not None and age >= 180 and (free >= 100 or age > 120))


def test_transactions_match_brute_force(spark, sample):
    root, con = sample
    captured, open_tx = _captures(con, "logs"), _captures(con, "transactions")
    want = Counter((*k, t["address"]) for k, v in open_tx.items() for t in v if t["is_long"])
    assert Counter((r.instance_id, r.snapshot_ts, r.address)
                   for r in snapshot_jobs.long_transactions(spark, root).collect()) == want
    found = defaultdict(set)
    for r in snapshot_jobs.full_log_diagnosis(spark, root).collect():
        found[(r.instance_id, r.snapshot_ts)].add((r.tx_address, r.finding))
    full = {k: v for k, v in captured.items()
            if not any((e["is_backed_up"] or not e["is_used"]) and not e["is_current"] for e in v)}
    assert set(found) == set(full)
    for key, entries in full.items():
        oldest = min((e["uniqid"] for e in entries if e["is_used"] and not e["is_backed_up"]), default=None)
        blamed = {(t["address"], "blocking transaction") for t in open_tx[key] if t["begin_log"] == oldest}
        backed = any(e["is_backed_up"] for e in entries)
        assert found[key] == (blamed or {(None, "unexplained" if backed else "needs backup")})


def test_session_sql_takes_the_running_statement(spark, sample):
    root, con = sample
    want = {(i, t, s): next((x["statement"] for x in stmts if x["is_current"] and x["is_main"]), None)
            for i, t, s, stmts in con.execute("SELECT instance_id, snapshot_ts, sid, statements FROM session_states").fetchall()}
    got = {(r.instance_id, r.snapshot_ts, r.sid): r.current_sql for r in snapshot_jobs.session_sql(spark, root).collect()}
    assert got == want


def test_statement_shapes(spark):
    # Statements made up for this test.
    cases = {"SELECT * FROM t1 WHERE a = 'it''s  5' AND b=12.5e3": "select * from t1 where a = ? and b=?",
             "  update\tT\r\n\n set x = ''  , y=-7 ": "update t set x = ? , y=-?",
             "select 'open  to the end 5": "select ?",
             "select '' from größe2, x_9 where 3dö.x": "select ? from größe2, x_9 where ?",
             "'a''' 'b'": "? ?", "": ""}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", statements.statement_shape(F.col("s")))
    assert dict(map(tuple, df.collect())) == cases


def test_statement_costs_brute_force(spark, sample):
    root, con = sample
    want = defaultdict(lambda: [0, set(), 0.0, 0])
    for instance, db, text, runtime, reads in con.execute(
            "SELECT instance_id, arg_max(dbname, snapshot_ts), arg_max(statement, snapshot_ts), arg_max(runtime, snapshot_ts),"
            " arg_max(bufreads, snapshot_ts) FROM sql_trace GROUP BY instance_id, sql_id").fetchall():
        text = re.sub(r"(?<!\w)[0-9][\w.]*", "?", re.sub(r"'(?:[^']|'')*(?:'|$)", "?", text))
        w = want[(db, re.sub(r"[ \t\r\n]+", " ", text).strip(" ").lower())]
        w[0], w[2], w[3] = w[0] + 1, w[2] + runtime, w[3] + reads
        w[1].add(instance)
    got = snapshot_jobs.statement_costs(spark, root).collect()
    assert rows([(r.dbname, r.shape, r.calls, r.instances, r.runtime_s, r.bufreads) for r in got]) == \
        rows([(*k, w[0], len(w[1]), w[2], w[3]) for k, w in want.items()])


def _at(text):
    return dt.datetime.fromisoformat(f"2026-03-01 {text}")


def test_outage_causes_recovery_and_alarms(spark):
    # A message log and alarms made up for this test: a stop, a crash found at the next start, and a final panic.
    lines = [("08:00:00", "Server entered On-Line mode"), ("09:00:00", "Server shutdown complete"),
             ("09:10:00", "Server initialization begun"), ("09:11:00", "Server entered On-Line mode"),
             ("10:00:00", "Checkpoint Completed"), ("10:30:00", "Server initialization begun"),
             ("10:31:00", "Server entered On-Line mode"), ("11:00:00", "PANIC: made up")]
    log = spark.createDataFrame([(1, "log", n, _at(t), m) for n, (t, m) in enumerate(lines)],
                                "instance_id long, file string, line_no long, event_ts timestamp_ntz, message string")
    feed = spark.createDataFrame([(1, 1, _at("08:00:00"), 3), (2, 1, _at("08:59:59"), 4), (2, 1, _at("08:59:59"), 4),
                                  (3, 1, _at("09:00:00"), 5), (4, 2, _at("08:30:00"), 5)],
                                 "event_id long, instance_id long, ts timestamp_ntz, severity int")
    alert_jobs.checkpoint_root(spark)
    out = availability.outage_report(availability.state_intervals(log), alarms.unique_events(feed))
    assert sorted(tuple(r)[1:] for r in out.collect()) == [
        (_at("09:00:00"), _at("09:11:00"), 660, "stop", True, 2, 4),
        (_at("10:00:00"), _at("10:31:00"), 1860, "crash", True, 1, 5),
        (_at("11:00:00"), _at("11:00:00"), 0, "panic", False, 0, None)]


def test_outages_are_the_offline_intervals(spark, sample):
    root, _ = sample
    want = log_jobs.uptime_intervals(spark, root).filter("state = 'offline'").select("instance_id", "start_ts", "end_ts")
    got = log_jobs.outage_report(spark, root).select("instance_id", "start_ts", "end_ts")
    assert rows(got.collect()) == rows(want.collect())


def test_space_notifications_once(spark, sample, tmp_path):
    root, con = sample
    first = alert_jobs.space_notifications(spark, root, str(tmp_path / "out")).collect()
    assert rows(alert_jobs.space_notifications(spark, root, str(tmp_path / "out")).collect()) == rows(first)
    assert len({tuple(r)[:5] for r in first}) == len(first) > 0
    plain = alert_jobs.space_notifications(spark, root, str(tmp_path / "plain"), limits={})
    want = alert_jobs.space_alerts(spark, root).filter("notify")
    key = ["instance_id", "snapshot_ts", "object", "action", "color"]
    assert rows(plain.filter("channel = 'mail'").select(key).collect()) == rows(want.select(key).collect())
