"""Alarm jobs against SQL, and the suppression clock against a plain sequential model."""

import pandas as pd
import pytest

from compare import assert_same, rows
from fleetscope.operators import alarms
from fleetscope.plans import alarm_jobs as A


def sequential_suppression(events: pd.DataFrame, classes=(6, 21, 24, 901), interval_s=60) -> set:
    """The suppression clock, one event at a time per instance."""
    accepted = set()
    for _, g in events.sort_values(["instance_id", "ts", "event_id"]).groupby("instance_id", sort=False):
        last_class, last_ts = None, None
        for e in g.itertuples():
            drop = (e.class_id in classes and last_class == e.class_id
                    and last_ts + pd.Timedelta(seconds=interval_s) > e.ts)
            if not drop:
                accepted.add(e.event_id)
                last_class, last_ts = e.class_id, e.ts
    return accepted


@pytest.mark.parametrize("job,sql", [
    (A.alarm_enrichment, alarms.ENRICHMENT_SQL),
    (A.alarm_routing, alarms.ROUTING_SQL),
    (A.alarm_storms, alarms.STORMS_SQL),
    (A.alarm_late_arrivals, alarms.LATE_ARRIVALS_SQL),
], ids=["enrichment", "routing", "storms", "late_arrivals"])
def test_matches_sql(spark, sample, job, sql):
    root, con = sample
    assert_same(job(spark, root), con, sql)


def test_suppression_matches_sequential_model(spark, sample):
    root, con = sample
    feed = con.execute("SELECT DISTINCT ON (event_id) event_id, instance_id, ts, class_id FROM alarm_feed").df()
    want = sequential_suppression(feed)
    got = {r.event_id for r in A.alarm_repeat_suppression(spark, root).collect()}
    assert got == want


def test_long_bursts_by_pointer_doubling(spark, sample):
    root, con = sample
    feed = con.execute("SELECT DISTINCT ON (event_id) event_id, instance_id, ts, class_id FROM alarm_feed").df()
    want = sequential_suppression(feed, interval_s=600)
    ev = alarms.unique_events(spark.read.parquet(f"{root}/alarm_feed.parquet"))
    flags = alarms.suppress_repeats(ev.select("event_id", "instance_id", "ts", "class_id", "severity"),
                                    interval_s=600, fold_limit=1)
    assert {r.event_id for r in flags.filter("accepted").collect()} == want


def test_dispatch_routes_accepted_events(spark, sample):
    root, con = sample
    out = A.alarm_dispatch(spark, root)
    accepted = {r.event_id for r in A.alarm_repeat_suppression(spark, root).collect()}
    assert {r.event_id for r in out.select("event_id").distinct().collect()} <= accepted
    assert out.filter("class_id = 44 and severity <> 4").count() == 0
    again = A.alarm_dispatch(spark, root)
    assert rows(out.collect()) == rows(again.collect())


def test_daily_counts_accepted(spark, sample):
    root, con = sample
    got = A.alarm_daily_counts(spark, root)
    total = got.groupBy().sum("n", "accepted").first()
    assert total[0] == con.execute("SELECT count(DISTINCT event_id) FROM alarm_feed").fetchall()[0][0]
    assert total[1] == A.alarm_repeat_suppression(spark, root).count()


def test_distinct_estimates_within_tolerance(spark, sample):
    root, con = sample
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(alarms.DISTINCT_EXACT_SQL).fetchall()}
    got = A.alarm_distinct_classes_approx(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        for est, true in zip((r.classes, r.details), exact[(r.instance_id, r.day)]):
            assert est == true if true < 10 else abs(est - true) <= 0.05 * true


def test_purge_takes_oldest_first(spark, sample):
    root, _ = sample
    out = A.alert_purge(spark, root).collect()
    assert all(r.age_s >= 5 * 86400 for r in out)
    assert max((r.purge_rank for r in out), default=0) <= 500


def test_suppression_on_random_bursts_across_midnight(spark):
    import datetime as dt
    import random
    rnd = random.Random(5)
    # Made-up alarm events: storms of listed classes crossing midnight, mixed with other classes.
    rows, eid = [], 0
    for inst in range(3):
        t = dt.datetime(2026, 3, 1, 23, 50)
        for _ in range(600):
            t += dt.timedelta(seconds=rnd.choice([1, 5, 20, 59, 60, 61, 300]))
            eid += 1
            rows.append((eid, inst, t, rnd.choice([6, 6, 6, 21, 5, 901]), 3))
    df = spark.createDataFrame(rows, "event_id long, instance_id long, ts timestamp_ntz, class_id int, severity int")
    want = sequential_suppression(pd.DataFrame(rows, columns=["event_id", "instance_id", "ts", "class_id", "severity"]))
    for limit in (alarms.FOLD_LIMIT, 3):
        got = {r.event_id for r in alarms.suppress_repeats(df, fold_limit=limit).filter("accepted").collect()}
        assert got == want
