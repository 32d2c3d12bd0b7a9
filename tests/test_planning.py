"""Temporary space, settings, table selection, change tracking, cache sizing and per-database runs."""

import datetime as dt

import pytest

from compare import assert_same, rows
from fleetscope.operators import activity, checks, tables, tempspace
from fleetscope.plans import planning_jobs as P


@pytest.mark.parametrize("job,sql", [
    (P.temp_object_classification, tempspace.TEMP_CLASSIFICATION_SQL),
    (P.sort_file_owners, tempspace.SORT_FILE_OWNERS_SQL),
    (P.extents_check, checks.EXTENTS_CHECK_SQL),
], ids=["temp_classification", "sort_file_owners", "extents"])
def test_matches_sql(spark, sample, job, sql):
    root, con = sample
    assert_same(job(spark, root), con, sql)


def test_detail_subtotals_add_up(spark, sample):
    root, _ = sample
    d = P.temp_space_detail(spark, root)
    frag = d.filter("level = 'fragment'").groupBy("instance_id", "snapshot_ts", "sid").sum("bytes")
    sess = d.filter("level = 'session'").select("instance_id", "snapshot_ts", "sid", "bytes")
    assert rows(frag.collect()) == rows(sess.collect())


def test_overview_counts_every_object(spark, sample):
    root, _ = sample
    ov = P.temp_space_overview(spark, root).groupBy().sum("hash", "sort", "view", "temp", "group").first()
    assert sum(ov) == P.temp_space_attribution(spark, root).count()


def test_threshold_precedence_and_exclusion(spark):
    # Made-up objects and settings.
    objs = spark.createDataFrame([(1, "space", "rootdbs"), (1, "space", "datadbs"), (2, "space", "datadbs")],
                                 "instance_id long, task string, object string")
    settings = spark.createDataFrame([("space", None, "red", "97"), ("space", "datadbs", "red", "99")],
                                     "task string, object string, setting string, value string")
    got = {(r.instance_id, r.object, r.setting): (r.value, r.source)
           for r in checks.resolve_thresholds(objs, settings).collect()}
    assert (1, "rootdbs", "red") not in got
    assert got[(1, "datadbs", "red")] == ("99", "object")
    assert got[(1, "datadbs", "yellow")] == ("90", "default")


def test_table_selection_lists(spark, sample):
    root, _ = sample
    parts = spark.read.parquet(f"{root}/partition_snapshots.parquet")
    every = tables.table_selection(parts)
    names = sorted({r.tabname for r in every.collect()})
    only = tables.table_selection(parts, include=[names[0]])
    assert {r.tabname for r in only.collect()} == {names[0]}
    dropped = tables.table_selection(parts, exclude=[names[0]])
    assert dropped.count() == every.count() - only.count()


def test_stale_force_lists_every_table(spark, sample):
    root, _ = sample
    parts = spark.read.parquet(f"{root}/partition_snapshots.parquet")
    forced = tables.stale_tables(parts, force=True).count()
    assert forced == parts.select("instance_id", "lockid").distinct().count()
    assert tables.stale_tables(parts, stat_change=100).count() <= tables.stale_tables(parts, stat_change=1).count()


COUNTERS = "instance_id long, snapshot_ts timestamp_ntz, partnum long, lockid long, dbsname string, tabname string, " \
           "nrows long, isreads long, iswrites long, isrewrites long, isdeletes long"


def test_table_made_after_the_statistics_run_is_stale(spark):
    # Made-up counters: table 1 stays as it is, table 2 appears on the second day with 40 inserted rows.
    day = [dt.datetime(2026, 3, d) for d in (1, 2, 3)]
    parts = spark.createDataFrame(
        [(1, day[0], 1, 1, "shop", "old", 9, 0, 9, 0, 0), (1, day[1], 1, 1, "shop", "old", 9, 0, 9, 0, 0),
         (1, day[1], 2, 2, "shop", "new", 40, 0, 40, 0, 0), (1, day[2], 2, 2, "shop", "new", 41, 0, 41, 0, 0)], COUNTERS)
    assert [(r.tabname, r.changed_rows, r.rows_counted) for r in tables.stale_tables(parts).collect()] == [("new", 41, 0)]


def test_cache_sizing_counts_tables_of_equal_name(spark):
    # Made-up catalog: two owners have a table of the same name.
    parts = spark.createDataFrame([(1, dt.datetime(2026, 3, 1), i, i, "shop", "orders", 0, 0, 0, 0, 0) for i in (1, 2)], COUNTERS)
    inst = spark.createDataFrame([(1, "a")], "instance_id long, server string")
    assert tables.cache_sizing(parts, inst).first().tables == 2


def test_sampled_sessions_that_wait_for_io(spark):
    # Made-up samples: session 5 waits for I/O in two of three intervals, session 6 never.
    rows_ = [(1, dt.datetime(2026, 3, 1, h), sid, sid, "u", 0x80001, 0, 0, 0, io) for sid, times in
             ((5, (1.0, 2.0, 2.0, 3.5)), (6, (4.0, 4.0, 4.0, 4.0))) for h, io in enumerate(times)]
    threads = spark.createDataFrame(rows_, "instance_id long, snapshot_ts timestamp_ntz, tid long, sid long, username string, "
                                           "flags long, sched_flags long, state long, wtcondp long, iowaittime double")
    assert [(r.sid, r.seen) for r in activity.top_sampled_sessions(threads, "io").collect()] == [(5, 2)]


def test_next_prime(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0,), (30,), (31,), (100,), (20388,), (50000,)], "x long")
    got = [r[0] for r in df.select(tables.next_prime(F.col("x"))).collect()]
    assert got == [31, 31, 37, 101, 20389, 20389]


def test_across_databases_equals_profile(spark, sample):
    root, _ = sample
    parts = spark.read.parquet(f"{root}/partition_snapshots.parquet")
    both = P.across_databases(spark, root).filter("database = 'billing'").drop("database")
    assert rows(both.collect()) == rows(activity.partition_profile(parts, "billing").collect())


def test_session_detail_threads(spark, sample):
    root, con = sample
    got = sum(len(r.threads or []) for r in P.session_detail(spark, root).select("threads").collect())
    want = con.execute("SELECT count(*) FROM thread_snapshots t JOIN session_snapshots s "
                       "USING (instance_id, snapshot_ts, sid) WHERE t.sid <> 0").fetchall()[0][0]
    assert got == want
