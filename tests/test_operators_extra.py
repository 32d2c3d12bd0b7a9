"""Operators whose inputs the sample tables lack, on small made-up tables with odd rows."""

import datetime as dt
import random

from fleetscope.operators import activity, logs, statistics

TS = dt.datetime(2026, 3, 1, 12, 0, 0)
EPOCH_TS = int((TS - dt.datetime(1970, 1, 1)).total_seconds())


def _logs(spark, rows):
    # Made-up logical-log snapshot rows.
    return spark.createDataFrame(
        [(1, TS, *r) for r in rows],
        "instance_id long, snapshot_ts timestamp_ntz, uniqid long, filltime long, size_pages long, used_pages long,"
        " pagesize long, is_used boolean, is_backed_up boolean, is_current boolean, is_new boolean")


def test_log_switch_and_space(spark):
    ll = _logs(spark, [
        (10, EPOCH_TS - 4000, 1000, 1000, 2048, True, True, False, False),
        (11, EPOCH_TS - 200, 1000, 1000, 2048, True, False, False, False),
        (12, 0, 1000, 900, 2048, True, False, True, False),
        (0, 0, 1000, 0, 2048, False, False, False, True),
    ])
    sw = logs.check_log_switch(ll).first()
    assert sw.age_s == 200 and sw.current_free_kb == 200 and sw.should_switch
    sp = logs.check_log_space(ll).first()
    assert (sp.usable, sp.logs, sp.usable_pct, sp.severity) == (2, 4, 50, 4)


def test_full_log_diagnosis_and_long_transactions(spark):
    ll = _logs(spark, [(10, 1, 1, 1, 2048, True, False, False, False),
                       (11, 1, 1, 1, 2048, True, False, True, False)])
    tx = spark.createDataFrame([(1, TS, 500, 900, 0x800, 10), (1, TS, 501, 901, 0, 11)],
                               "instance_id long, snapshot_ts timestamp_ntz, address long, owner long, flags long, logbeg long")
    th = spark.createDataFrame([(1, TS, 900, 7), (1, TS, 901, 8)],
                               "instance_id long, snapshot_ts timestamp_ntz, address long, sid long")
    se = spark.createDataFrame([(1, TS, 7, "appsrv", None, "x")],
                               "instance_id long, snapshot_ts timestamp_ntz, sid long, username string, hostname string, progname string")
    d = logs.diagnose_full_logs(ll, tx, th, se).collect()
    assert [(r.tx_address, r.sid, r.username, r.finding) for r in d] == [(500, 7, "appsrv", "blocking transaction")]
    assert d[0].logs_full
    spare = _logs(spark, [(10, 1, 1, 1, 2048, True, True, False, False), (11, 1, 1, 1, 2048, True, False, True, False)])
    assert logs.diagnose_full_logs(spare, tx, th, se).count() == 0      # not full: nothing to explain
    none = logs.diagnose_full_logs(ll, tx.filter("logbeg = 99"), th, se).first()
    assert (none.finding, none.severity) == ("needs backup", None)
    lt = logs.long_transactions(tx, th, se).collect()
    assert [(r.address, r.sid) for r in lt] == [(500, 7)]


def test_session_sql_prefers_trace(spark):
    st = spark.createDataFrame([(1, TS, 7, "SELECT", "select 1", 1.0, 1, "old"), (1, TS, 8, None, None, None, None, "prev")],
                               "instance_id long, snapshot_ts timestamp_ntz, sid long, stmt_type string, sql_text string,"
                               " estcost double, estrows long, last_sql_text string")
    tr = spark.createDataFrame([(1, TS, 7, 3, "third"), (1, TS, 7, 9, "ninth")],
                               "instance_id long, snapshot_ts timestamp_ntz, sid long, sql_id long, sql_text string")
    got = {r.sid: r.last_sql for r in activity.session_sql(st, tr).collect()}
    assert got == {7: "ninth", 8: "prev"}


def test_listeners_borrow_host_and_default_to_shared_memory(spark):
    li = spark.createDataFrame([(1, "tcp1", "svc", "h1"), (1, "tcp2", "svc", None)],
                               "instance_id long, listener string, service string, host string")
    co = spark.createDataFrame([(1, TS, 7, "u", "tcp2"), (1, TS, 8, "u", None)],
                               "instance_id long, snapshot_ts timestamp_ntz, sid long, username string, listener string")
    got = {r.sid: (r.listener, r.host) for r in activity.session_listeners(co, li).collect()}
    assert got == {7: ("tcp2", "h1"), 8: ("shared memory", None)}


def test_top_cached_partitions_names_unknown(spark):
    bu = spark.createDataFrame([(1, TS, 2048, 10, 5, 1, 4, 0, 1), (1, TS, 2048, 11, 9, 0, 9, 0, 0)],
                               "instance_id long, snapshot_ts timestamp_ntz, pool long, partnum long, total long,"
                               " index_pages long, data_pages long, other_pages long, dirty long")
    pa = spark.createDataFrame([(1, TS, 10, "db", "t")],
                               "instance_id long, snapshot_ts timestamp_ntz, partnum long, dbsname string, tabname string")
    got = [(r.rank, r.object) for r in activity.top_cached_partitions(bu, pa).orderBy("rank").collect()]
    assert got == [(1, "UNKNOWN:11"), (2, "db:t")]


def test_load_job_status_codes(spark):
    se = spark.createDataFrame([(1, TS, 7, "u"), (1, TS, 8, "u"), (1, TS, 9, "u")],
                               "instance_id long, snapshot_ts timestamp_ntz, sid long, username string")
    runs = spark.createDataFrame([(1, 7, 1, 1, "ok"), (1, 7, 2, 0, "done"), (1, 8, 1, 0, "Job 4 not found")],
                                 "instance_id long, sid long, run_id long, code int, output string")
    got = {r.sid: r.code for r in activity.load_job_status(se, runs).collect()}
    assert got == {7: 0, 8: 2, 9: -2}


def test_maintenance_run_order(spark):
    due = spark.createDataFrame([(1, 7, "crm", "a", 100, 20, 20.0), (1, 8, "crm", "b", 0, 5, None), (2, 7, "hr", "c", 10, 9, 90.0)],
                                "instance_id long, partnum long, dbsname string, tabname string, rows_counted long, "
                                "changed_rows long, change_pct double")
    cols = spark.createDataFrame([(i, p, n, f"c{n}") for i, p in ((1, 7), (1, 8), (2, 7), (2, 9)) for n in (1, 2)],
                                 "instance_id long, partnum long, colno int, colname string")
    idx = spark.createDataFrame([(1, 7, "ix", [2, 0])], "instance_id long, partnum long, idxname string, parts array<int>")
    got = statistics.maintenance_run(due, cols, idx).orderBy("instance_id", "step").collect()
    assert [(r.instance_id, r.step, r.tabname, r.mode, r.columns) for r in got] == [
        (1, 1, "b", "LOW", ["*"]), (1, 2, "b", "MEDIUM", ["c1", "c2"]),
        (1, 3, "a", "LOW", ["c2"]), (1, 4, "a", "MEDIUM", ["c1"]), (1, 5, "a", "HIGH", ["c2"]),
        (2, 1, "c", "LOW", ["*"]), (2, 2, "c", "MEDIUM", ["c1", "c2"])]


def test_statistics_plan_modes(spark):
    cols = spark.createDataFrame([(100, 1, "a"), (100, 2, "b"), (100, 3, "c"), (101, 1, "x")],
                                 "tabid long, colno int, colname string")
    idx = spark.createDataFrame([(100, "i1", [2, -3] + [0] * 14), (100, "i2", [-3, 0, 1] + [0] * 13)],
                                "tabid long, idxname string, parts array<int>")
    got = {(r.tabid, r.mode): r.columns for r in statistics.plan_statistics(cols, idx).collect()}
    assert got[(100, "HIGH")] == ["b", "c"] and got[(100, "MEDIUM")] == ["a"]
    assert got[(100, "LOW")] == ["b", "c"] and got[(101, "LOW")] == ["*"]
    quick = {(r.tabid, r.mode): r.columns for r in statistics.plan_statistics(cols, idx, quick_low=True).collect()}
    assert quick[(100, "LOW")] == ["a"]


def test_describe_temp_tables(spark):
    from fleetscope.operators import tempspace
    # Made-up coded catalog rows of one temp table.
    cols = spark.createDataFrame([
        (1, TS, 77, "t1", 1, "id", 2 + 256, 4),
        (1, TS, 77, "t1", 2, "amount", 5, 8 * 256 + 2),
        (1, TS, 77, "t1", 3, "at", 10, 0 * 16 + 10),
        (1, TS, 77, "t1", 4, "note", 13, -65536 + 3 * 256 + 40),
        (1, TS, 77, "t1", 5, "code", 0, 3),
    ], "instance_id long, snapshot_ts timestamp_ntz, partnum long, tabname string, colno int, colname string,"
       " coltype int, collength int")
    idx = spark.createDataFrame([(1, TS, 77, "ix1", 8, [1, -3] + [0] * 14)],
                                "instance_id long, snapshot_ts timestamp_ntz, partnum long, idxname string,"
                                " idxflags int, parts array<int>")
    r = tempspace.describe_temp_tables(cols, idx).first()
    assert r.definition == ("CREATE TEMP TABLE t1 (id INTEGER NOT NULL, amount DECIMAL(8,2), "
                            "at DATETIME YEAR TO SECOND, note VARCHAR(40,3), code CHAR(3))")
    assert r.indexes == ["CREATE UNIQUE INDEX ix1 ON t1 (id, at DESC)"]


def test_plan_temp_objects(spark):
    from fleetscope.operators import tempspace
    roots = spark.createDataFrame([(1, TS, 7, 1)], "instance_id long, snapshot_ts timestamp_ntz, sid long, node_id long")
    # Made-up plan tree: hash join over a view scan and a group over a plain scan.
    nodes = spark.createDataFrame([
        (1, TS, 1, "HASH JOIN", 0, 2, 3, 900), (1, TS, 2, "SCAN", 32 | 64, 0, 0, 901),
        (1, TS, 3, "GROUP", 0, 4, 0, 902), (1, TS, 4, "SCAN", 32, 0, 0, 903)],
        "instance_id long, snapshot_ts timestamp_ntz, node_id long, kind string, flags long, left_id long,"
        " right_id long, partnum long")
    got = sorted((r.node_id, r.object_kind, r.depth) for r in tempspace.plan_temp_objects(roots, nodes).collect())
    assert got == [(1, "HASH JOIN", 0), (2, "VIEW", 1), (3, "GROUP", 1), (4, "OTHER", 2)]


def walk_pending(partitions, headers, versions):
    """Pending pages found by following each chain page by page."""
    pages = {(r.instance_id, r.snapshot_ts, r.pg_partnum, r.pg_pagenum): r for r in headers}
    little = {}
    for r in headers:
        if (r.pg_partnum, r.pg_pagenum) == (0x100001, 1):
            little |= {r.instance_id: s.hexdata.replace(" ", "").startswith("01001000") for s in r.slots if s.slotnum == 1}
    out = set()
    for p in partitions:
        at = (p.instance_id, p.snapshot_ts, (p.partnum >> 20 << 20) + 1)
        page, text, seen = pages.get((*at, p.partnum & 0xFFFFF)), "", set()
        while page and page.pg_next and page.pg_next not in seen:
            seen.add(page.pg_next)
            page = pages.get((*at, page.pg_next))
            for s in sorted(page.slots if page else [], key=lambda s: s.slotoff):
                text += s.hexdata.replace(" ", "") if s.slotnum == 6 else ""
        if p.dbsname == "sysmaster" or p.instance_id not in little:
            continue
        data, size = bytes.fromhex(text), 20 if versions[p.instance_id] < 10 else 24
        order = "little" if little[p.instance_id] else "big"
        for i in range(0, len(data) - size + 1, size):
            n = int.from_bytes(data[i + 4:i + 8], order)
            if n:
                out.add((p.instance_id, p.snapshot_ts, p.partnum, int.from_bytes(data[i:i + 2], order), n))
    return out


PENDING = ["instance_id", "snapshot_ts", "partnum", "version", "pages"]


def test_pending_alters_follow_page_chains(spark):
    from pyspark.sql import Row

    from fleetscope.operators import catalog
    # Made-up pages: partitions of a little-endian server and an old big-endian one, whose chains have 1 to 9 pages,
    # with records that run over page ends, one chain that leads back into itself, and one whose last page is missing.
    rnd = random.Random(6)
    slot = "array<struct<slotnum int, slotoff int, hexdata string>>"
    parts, heads = [], []
    for inst, order, size in ((1, "little", 24), (2, "big", 20)):
        heads.append((inst, TS, 0x100001, 1, 0, [(1, 0, "01001000 ff" if order == "little" else "00100001")]))
        for k in range(1, 13):
            part = 0x300000 + k
            parts.append((inst, TS, part, part, "sysmaster" if k == 12 else "billing", f"t{k}"))
            data = b"".join(v.to_bytes(2, order) + b"\0\0" + rnd.choice([0, v * 7]).to_bytes(4, order) + bytes(size - 8)
                            for v in range(1, 8))
            n = min(k, 9)
            cuts = [0, *sorted(rnd.sample(range(1, len(data)), n - 1)), len(data)]
            for j, (a, b) in enumerate(zip([0, *cuts], cuts, strict=False)):
                piece = [(6, i, data[a:b][i:i + 16].hex(" ", 4)) for i in range(0, b - a, 16)]
                rnd.shuffle(piece)
                after = (j < n) * (1000 * k + j + 1)
                after = {10: 10001, 11: 99}.get(k, 0) if j == n else after
                heads.append((inst, TS, 0x300001, 1000 * k + j if j else k, after, piece or [(5, 0, "00")]))
    partitions = spark.createDataFrame(parts, "instance_id long, snapshot_ts timestamp_ntz, partnum long, lockid long,"
                                              " dbsname string, tabname string")
    headers = spark.createDataFrame(heads, "instance_id long, snapshot_ts timestamp_ntz, pg_partnum long, pg_pagenum long,"
                                           f" pg_next long, slots {slot}")
    inst = spark.createDataFrame([(1, 12), (2, 9)], "instance_id long, major_version int")
    got = [tuple(r) for r in catalog.pending_alters(partitions, headers, inst).select(PENDING).collect()]
    plain = [Row(*[f.name for f in headers.schema])(*r[:5], [Row("slotnum", "slotoff", "hexdata")(*s) for s in r[5]])
             for r in heads]
    assert len(got) == len(set(got))
    assert set(got) == walk_pending(partitions.collect(), plain, {1: 12, 2: 9})
    assert {g[2] & 0xFF for g in got} == set(range(1, 12))


def test_pending_alters_of_captured_pages(spark, sample):
    from fleetscope.plans import snapshot_jobs
    from fleetscope.sources.tables import read_table
    root, _ = sample
    got = [tuple(r) for r in snapshot_jobs.pending_alters(spark, root).select(PENDING).collect()]
    versions = {r.instance_id: r.major_version for r in read_table(spark, root, "fleet_instances").collect()}
    want = walk_pending(read_table(spark, root, "partition_snapshots").collect(),
                        read_table(spark, root, "page_headers").collect(), versions)
    assert len(got) == len(set(got)) and set(got) == want and want


def test_sort_files_by_pool_address_range(spark):
    from fleetscope.operators import tempspace
    # Made-up pools and sort files; one file falls in no pool, one pool spans several buckets.
    pools = spark.createDataFrame([(1, TS, 7, 0x10000000, 0x3000000), (1, TS, 8, 0x20000000, 0x100)],
                                  "instance_id long, snapshot_ts timestamp_ntz, sid long, pool_address long,"
                                  " pool_size long")
    files = spark.createDataFrame([(1, TS, "SORTTEMP_0x12000010", 10), (1, TS, "SORTTEMP_0x20000100", 20),
                                   (1, TS, "SORTTEMP_0x30000000", 30)],
                                  "instance_id long, snapshot_ts timestamp_ntz, name string, bytes long")
    got = sorted((r.sid, r.bytes) for r in tempspace.attribute_sort_files(files, pools).collect())
    assert got == [(7, 10), (8, 20)]


def test_cache_sizing_with_catalogs(spark):
    from fleetscope.operators import tables
    parts = spark.createDataFrame([(1, TS, 1, 1, "db1", "t%d" % i) for i in range(3)],
                                  "instance_id long, snapshot_ts timestamp_ntz, partnum long, lockid long,"
                                  " dbsname string, tabname string")
    inst = spark.createDataFrame([(1, "srv")], "instance_id long, server string")
    # Made-up routine catalog: 200 routines in db1, 50 in a skipped system database.
    routines = spark.createDataFrame([(1, "db1")] * 200 + [(1, "sysmaster")] * 50, "instance_id long, dbsname string")
    r = tables.cache_sizing(parts, inst, routines=routines).first()
    assert (r.dict_buckets, r.routine_buckets, r.routine_pool) == (31, 59, 236)
