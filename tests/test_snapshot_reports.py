"""Snapshot checks and reports against independently written SQL over the same tables."""

import pytest
from fleetscope.operators import activity, checks, locks
from fleetscope.plans import snapshot_jobs as S


def test_status_code_example(spark):
    df = spark.createDataFrame([(0x80005, 0)], "flags long, wtcondp long")
    assert df.select(activity.thread_status()).first()[0] == "L--P---"


def test_wait_chain_cycle_and_root(spark):
    # Made-up snapshot: thread 1 waits on 2, 2 on 3 (root); 4 and 5 wait on each other.
    ts = "2026-03-01 00:00:00"
    threads = spark.createDataFrame(
        [(1, ts, t, 100 + t, 100 + w if w else 0) for t, w in [(1, 2), (2, 3), (3, 0), (4, 5), (5, 4)]],
        "instance_id long, snapshot_ts string, tid long, address long, lkwait long"
    ).selectExpr("instance_id", "cast(snapshot_ts as timestamp_ntz) snapshot_ts", "tid", "address", "lkwait")
    lks = spark.createDataFrame([(1, ts, 100 + t, 100 + t) for t in (2, 3, 4, 5)],
                                "instance_id long, snapshot_ts string, address long, owner long") \
        .selectExpr("instance_id", "cast(snapshot_ts as timestamp_ntz) snapshot_ts", "address", "owner")
    got = {r.tid: (r.root_tid, r.depth, r.in_cycle) for r in locks.lock_wait_chains(lks, threads).collect()}
    assert got == {1: (3, 2, False), 2: (3, 1, False), 4: (None, 1, True), 5: (None, 1, True)}


@pytest.mark.parametrize("job", [S.lock_wait_chains, S.blocking_report], ids=lambda job: job.__name__)
def test_lock_waits_are_joined_without_broadcasts(spark, sample, job):
    # Tables that grow with the fleet must not pass through the driver, however small they are here.
    plan = job(spark, sample[0])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
