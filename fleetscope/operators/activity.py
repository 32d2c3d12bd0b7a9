"""Session and partition activity: status lists, top-N rankings, profiles, deltas.

Rankings are per snapshot: a window partitioned by ``(instance_id,
snapshot_ts)`` holds one snapshot's sessions or partitions, a bounded group.
With a cut-off ``n`` Spark plans a window group limit, so each task keeps
only the top rows of its groups before the window runs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import code_label, epoch_seconds, from_epoch, has_bit, trunc_ratio
from fleetscope.functions.labels import ISOLATION_LEVELS, PARTITION_COUNTERS
from fleetscope.operators.catalog import partition_labels
from fleetscope.sources.tables import SNAPSHOT

USER_THREAD, PRIMARY_THREAD = 0x1, 0x80000

# Seven-position thread status: for each position, (flag bit, letter) tests in
# order; the first match gives the letter, otherwise '-'.  Position 1 first
# tests a non-zero wait condition (letter Y).
STATUS_POSITIONS = [
    [("wtcondp", "Y"), (0x2, "S"), (0x4, "L"), (0x8, "B"), (0x10, "C"), (0x1000, "G"), (0x40000, "T")],
    [],
    [(0x400, "A")],
    [(0x80000, "P")],
    [(0x20, "R"), (0x100, "X")],
    [],
    [(0x200000, "B"), (0x800, "C"), (0x200, "D"), (0x2000, "F"), (0x80, "M")],
]

SESSION_COUNTERS = ["nreads", "nwrites", "lockreqs", "lockwts", "deadlks", "lktouts", "nlocks"]
DELTA_COUNTERS = ["isreads", "iswrites", "bufreads", "pagreads", "seqscans", "lockreqs"]


def thread_status() -> F.Column:
    """The seven-character status code of a thread."""
    letters = []
    for tests in STATUS_POSITIONS:
        expr = None
        for bit, letter in tests:
            cond = (F.col("wtcondp") != 0) if bit == "wtcondp" else has_bit("flags", bit)
            expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
        letters.append(F.lit("-") if expr is None else expr.otherwise(F.lit("-")))
    return F.concat(*letters)


def session_list(threads: DataFrame, sessions: DataFrame) -> DataFrame:
    """User threads with status code, locks, I/O, database and isolation level."""
    t = threads.filter(has_bit("flags", USER_THREAD)).select(
        *SNAPSHOT, "tid", "sid", "username", thread_status().alias("status"), "nlocks", "nreads", "nwrites")
    s = sessions.select(*SNAPSHOT, "sid", "dbname", "isolation")
    return (t.join(s, SNAPSHOT + ["sid"], "left")
            .select(*SNAPSHOT, "tid", "sid", "username", "status", "nlocks", "nreads", "nwrites", "dbname",
                    code_label("isolation", ISOLATION_LEVELS).alias("isolation_label")))


def top_sessions(threads: DataFrame, counter: str = "nreads", n: int | None = 10) -> DataFrame:
    """Sessions ranked per snapshot by a counter summed over their threads."""
    if counter not in SESSION_COUNTERS:
        raise ValueError(f"unknown counter {counter!r}; one of {SESSION_COUNTERS}")
    per = (threads.filter(F.col("sid") != 0).groupBy(*SNAPSHOT, "sid")
           .agg(F.sum(counter).alias("value"), F.min_by("username", "tid").alias("username")))
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col("value").desc(), F.col("sid"))
    out = per.withColumn("rank", F.row_number().over(w))
    if n:
        out = out.filter(F.col("rank") <= n)
    return out.select(*SNAPSHOT, "sid", "username", "value", "rank")


def _touched(partitions: DataFrame) -> F.Column:
    cond = None
    for c in PARTITION_COUNTERS:
        cond = (F.col(c) != 0) if cond is None else cond | (F.col(c) != 0)
    return cond


def top_partitions(partitions: DataFrame, counter: str = "isreads", n: int | None = 20) -> DataFrame:
    """Partitions ranked per snapshot by one of the thirteen counters, with table labels."""
    if counter not in PARTITION_COUNTERS:
        raise ValueError(f"unknown counter {counter!r}; one of {PARTITION_COUNTERS}")
    touched = partitions.filter(_touched(partitions))
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col(counter).desc(), F.col("partnum"))
    ranked = touched.withColumn("value", F.col(counter)).withColumn("rank", F.row_number().over(w))
    if n:
        ranked = ranked.filter(F.col("rank") <= n)
    return partition_labels(partitions, rows=ranked, keep=("value", "rank")) \
        .select(*SNAPSHOT, "partnum", "label", "value", "rank")


THREAD_PROFILE_COLUMNS = ["nlocks", "lockreqs", "lockwts", "deadlks", "lktouts", "nreads", "nwrites",
                          "cpu_time", "iowaittime"]


def thread_profile(threads: DataFrame, sids: Sequence[int] | None = None) -> DataFrame:
    """Per-thread lock, I/O and time counters of the chosen sessions (all user sessions by default)."""
    t = threads.filter(F.col("sid").isin(list(sids))) if sids else threads.filter(F.col("sid") != 0)
    return t.select(*SNAPSHOT, "tid", "sid", "name", *THREAD_PROFILE_COLUMNS)


def profile_all_databases(partitions: DataFrame, system: Sequence[str] = ()) -> DataFrame:
    """:func:`partition_profile` of every database but ``system`` ones, from one scan, tagged by ``database``."""
    p = partitions.filter(~F.col("dbsname").isin(list(system)) & _touched(partitions)).withColumn("database", F.col("dbsname"))
    return partition_labels(partitions, rows=p, keep=[*PARTITION_COUNTERS, "database"]) \
        .select(*SNAPSHOT, "partnum", "label", "content", *PARTITION_COUNTERS, "database")


def partition_profile(partitions: DataFrame, database: str = "billing") -> DataFrame:
    """All thirteen counters of each touched partition of one database, with labels."""
    p = partitions.filter((F.col("dbsname") == database) & _touched(partitions))
    return partition_labels(partitions, rows=p, keep=PARTITION_COUNTERS) \
        .select(*SNAPSHOT, "partnum", "label", "content", *PARTITION_COUNTERS)


def cache_hit_ratios(partitions: DataFrame) -> DataFrame:
    """Buffer read and write hit percentages per snapshot from partition counters."""
    s = partitions.groupBy(*SNAPSHOT).agg(*[F.sum(c).alias(c) for c in
                                             ("bufreads", "pagreads", "bufwrites", "pagwrites")])

    def hit(disk, buf):
        return F.when(F.col(buf) == 0, F.lit(0).cast("decimal(22,2)")).otherwise(
            (F.lit(100) - trunc_ratio(F.col(disk) * 100, F.col(buf), 2)).cast("decimal(22,2)"))
    return s.select(*SNAPSHOT, "bufreads", "pagreads", hit("pagreads", "bufreads").alias("read_hit"),
                    "bufwrites", "pagwrites", hit("pagwrites", "bufwrites").alias("write_hit"))


def partition_counter_deltas(partitions: DataFrame, counters: Sequence[str] = DELTA_COUNTERS) -> DataFrame:
    """Activity between consecutive snapshots of each partition; a decrease is a counter reset.

    The window is keyed by ``(instance_id, partnum)``: one row per snapshot of
    one partition, a small group however large the fleet.
    """
    w = Window.partitionBy("instance_id", "partnum").orderBy("snapshot_ts")
    p = partitions.select("instance_id", "partnum", "snapshot_ts", *counters)
    for c in ["snapshot_ts", *counters]:
        p = p.withColumn(f"_prev_{c}", F.lag(c).over(w))
    out = p.filter(F.col("_prev_snapshot_ts").isNotNull())
    deltas = [F.when(F.col(c) < F.col(f"_prev_{c}"), F.col(c)).otherwise(F.col(c) - F.col(f"_prev_{c}")).alias(c)
              for c in counters]
    return out.select("instance_id", "partnum", "snapshot_ts",
                      (epoch_seconds("snapshot_ts") - epoch_seconds("_prev_snapshot_ts")).alias("elapsed_s"),
                      *deltas)


def wait_profile(threads: DataFrame, sids: Sequence[int] | None = None) -> DataFrame:
    """Per thread and wait reason: waits seen, cumulative and longest wait, plus time per thread name.

    Snapshots sample each thread's current wait; a reason is the thread's wait
    state (see the session-state counts), and a wait's length is the time since
    ``start_wait`` at the last snapshot that caught it.  Per thread and reason:
    the number of waits, their summed and longest lengths.  A second
    set of rows, reason ``total``, sums CPU and I/O wait time per thread name.
    """
    from fleetscope.operators.checks import thread_state
    t = threads.filter(F.col("sid").isin(list(sids))) if sids else threads.filter(F.col("sid") != 0)
    waiting = t.filter(F.col("start_wait") != 0).select(
        "instance_id", "tid", "name", thread_state().alias("reason"), "start_wait",
        (epoch_seconds("snapshot_ts") - F.col("start_wait")).alias("wait_s")) \
        .groupBy("instance_id", "tid", "name", "reason", "start_wait").agg(F.max("wait_s").alias("wait_s"))
    per = waiting.groupBy("instance_id", "tid", "name", "reason").agg(
        F.count(F.lit(1)).alias("waits"), F.sum("wait_s").cast("double").alias("cumulative_s"),
        F.max("wait_s").cast("double").alias("longest_s"))
    totals = t.groupBy("instance_id", "name").agg(
        F.sum(F.col("cpu_time") + F.col("iowaittime")).alias("cumulative_s")).select(
        "instance_id", F.lit(None).cast("bigint").alias("tid"), "name", F.lit("total").alias("reason"),
        F.lit(None).cast("bigint").alias("waits"), "cumulative_s", F.lit(None).cast("double").alias("longest_s"))
    return per.filter(F.col("waits") > 0).unionByName(totals)


SAMPLED_STATES = {
    "running": "^running$", "ready": "^(running|ready)$", "io": "^io$", "buffer": "^buffer$",
    "lock": "^lock$", "mutex": "^mutex$",
}


def top_sampled_sessions(threads: DataFrame, state: str = "ready", min_seen: int = 2,
                         n: int | None = 10) -> DataFrame:
    """Sessions ranked by how often their primary thread was caught in a state across snapshots.

    Each snapshot is one sample.  A primary thread (flag 0x80000) is
    ``running`` when it waits on nothing and is not sleeping, ``ready`` when it
    sleeps on the scheduler, or in the wait state of the session-state counts.
    Where ``io`` is asked for, a thread whose I/O wait time has risen since the
    sample before is in that state.  ``state`` is a preset name or a regular
    expression over these names.  Counts below ``min_seen`` are dropped; the
    rank is per instance by count, then sid.
    """
    from fleetscope.operators.checks import thread_state
    pattern = SAMPLED_STATES.get(state, state)
    st = thread_state()
    name = (F.when(st == "active", F.lit("running")).when(st == "sleeping", F.lit("ready")).otherwise(st))
    if re.search(pattern, "io"):
        before = F.lag("iowaittime").over(Window.partitionBy("instance_id", "sid", "tid").orderBy("snapshot_ts"))
        threads = threads.withColumn("_waited", F.coalesce(F.col("iowaittime") > before, F.lit(False)))
        name = F.when(F.col("_waited"), F.lit("io")).otherwise(name)
    p = threads.filter(has_bit("flags", PRIMARY_THREAD) & (F.col("sid") != 0)).select(
        "instance_id", "sid", "username", name.alias("sampled"))
    per = (p.filter(F.col("sampled").rlike(pattern)).groupBy("instance_id", "sid")
           .agg(F.count(F.lit(1)).alias("seen"), F.min("username").alias("username"))
           .filter(F.col("seen") >= min_seen))
    w = Window.partitionBy("instance_id").orderBy(F.col("seen").desc(), F.col("sid"))
    out = per.withColumn("rank", F.row_number().over(w))
    return out.filter(F.col("rank") <= n) if n else out


_STATUS_SQL = """
(CASE WHEN wtcondp <> 0 THEN 'Y' WHEN (flags & 2) <> 0 THEN 'S' WHEN (flags & 4) <> 0 THEN 'L'
      WHEN (flags & 8) <> 0 THEN 'B' WHEN (flags & 16) <> 0 THEN 'C' WHEN (flags & 4096) <> 0 THEN 'G'
      WHEN (flags & 262144) <> 0 THEN 'T' ELSE '-' END) || '-' ||
(CASE WHEN (flags & 1024) <> 0 THEN 'A' ELSE '-' END) ||
(CASE WHEN (flags & 524288) <> 0 THEN 'P' ELSE '-' END) ||
(CASE WHEN (flags & 32) <> 0 THEN 'R' WHEN (flags & 256) <> 0 THEN 'X' ELSE '-' END) || '-' ||
(CASE WHEN (flags & 2097152) <> 0 THEN 'B' WHEN (flags & 2048) <> 0 THEN 'C' WHEN (flags & 512) <> 0 THEN 'D'
      WHEN (flags & 8192) <> 0 THEN 'F' WHEN (flags & 128) <> 0 THEN 'M' ELSE '-' END)
"""

SESSION_LIST_SQL = f"""
SELECT t.instance_id, t.snapshot_ts, t.tid, t.sid, t.username, {_STATUS_SQL} AS status,
       t.nlocks, t.nreads, t.nwrites, s.dbname,
       CASE s.isolation WHEN 0 THEN 'NL' WHEN 1 THEN 'DR' WHEN 2 THEN 'CR' WHEN 3 THEN 'CS' WHEN 5 THEN 'RR'
            WHEN 7 THEN 'dr' WHEN 8 THEN 'cr' WHEN 9 THEN 'cs' WHEN 11 THEN 'LC' END AS isolation_label
FROM thread_snapshots t LEFT JOIN session_snapshots s USING (instance_id, snapshot_ts, sid)
WHERE (t.flags & 1) <> 0
"""

TOP_SESSIONS_SQL = """
WITH s AS (SELECT instance_id, snapshot_ts, sid, arg_min(username, tid) AS username, sum(nreads) AS value
           FROM thread_snapshots WHERE sid <> 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY instance_id, snapshot_ts ORDER BY value DESC, sid)::INTEGER AS rank
      FROM s)
SELECT * FROM r WHERE rank <= 10
"""

THREAD_PROFILE_SQL = """
SELECT instance_id, snapshot_ts, tid, sid, name, nlocks, lockreqs, lockwts, deadlks, lktouts, nreads, nwrites,
       cpu_time, iowaittime
FROM thread_snapshots WHERE sid <> 0
"""

CACHE_HIT_SQL = """
WITH s AS (SELECT instance_id, snapshot_ts, sum(bufreads) AS bufreads, sum(pagreads) AS pagreads,
                  sum(bufwrites) AS bufwrites, sum(pagwrites) AS pagwrites
           FROM partition_snapshots GROUP BY ALL)
SELECT instance_id, snapshot_ts, bufreads, pagreads,
       CASE WHEN bufreads = 0 THEN 0 ELSE 100 - trunc(CAST(pagreads AS DECIMAL(38,10)) * 100 / bufreads, 2) END AS read_hit,
       bufwrites, pagwrites,
       CASE WHEN bufwrites = 0 THEN 0 ELSE 100 - trunc(CAST(pagwrites AS DECIMAL(38,10)) * 100 / bufwrites, 2) END AS write_hit
FROM s
"""

PARTITION_DELTAS_SQL = """
WITH p AS (SELECT instance_id, partnum, snapshot_ts, isreads, iswrites, bufreads, pagreads, seqscans, lockreqs,
                  lag(snapshot_ts) OVER w AS p_ts, lag(isreads) OVER w AS p_isreads, lag(iswrites) OVER w AS p_iswrites,
                  lag(bufreads) OVER w AS p_bufreads, lag(pagreads) OVER w AS p_pagreads,
                  lag(seqscans) OVER w AS p_seqscans, lag(lockreqs) OVER w AS p_lockreqs
           FROM partition_snapshots WINDOW w AS (PARTITION BY instance_id, partnum ORDER BY snapshot_ts))
SELECT instance_id, partnum, snapshot_ts, (epoch(snapshot_ts) - epoch(p_ts))::BIGINT AS elapsed_s,
       CASE WHEN isreads < p_isreads THEN isreads ELSE isreads - p_isreads END AS isreads,
       CASE WHEN iswrites < p_iswrites THEN iswrites ELSE iswrites - p_iswrites END AS iswrites,
       CASE WHEN bufreads < p_bufreads THEN bufreads ELSE bufreads - p_bufreads END AS bufreads,
       CASE WHEN pagreads < p_pagreads THEN pagreads ELSE pagreads - p_pagreads END AS pagreads,
       CASE WHEN seqscans < p_seqscans THEN seqscans ELSE seqscans - p_seqscans END AS seqscans,
       CASE WHEN lockreqs < p_lockreqs THEN lockreqs ELSE lockreqs - p_lockreqs END AS lockreqs
FROM p WHERE p_ts IS NOT NULL
"""

_TOUCHED_SQL = " OR ".join(f"{c} <> 0" for c in PARTITION_COUNTERS)

TOP_PARTITIONS_SQL = f"""
WITH l AS (""" + """
SELECT p.instance_id, p.snapshot_ts, p.partnum,
       CASE WHEN p.partnum = p.lockid THEN coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname)
            WHEN p.nrows = 0 AND p.nkeys <> 0
              THEN coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname) || '#' || coalesce(p.fragment, '')
            ELSE coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname) || '@' || coalesce(p.fragment, '') END AS label,
       CASE WHEN p.nkeys = 0 THEN 'data' WHEN p.npdata > 0 THEN 'both' ELSE 'index' END AS content
FROM partition_snapshots p
LEFT JOIN partition_snapshots t
  ON t.instance_id = p.instance_id AND t.snapshot_ts = p.snapshot_ts AND t.partnum = p.lockid""" + f"""),
r AS (SELECT instance_id, snapshot_ts, partnum, isreads AS value,
             row_number() OVER (PARTITION BY instance_id, snapshot_ts ORDER BY isreads DESC, partnum)::INTEGER AS rank
      FROM partition_snapshots WHERE {_TOUCHED_SQL})
SELECT r.instance_id, r.snapshot_ts, r.partnum, l.label, r.value, r.rank
FROM r JOIN l USING (instance_id, snapshot_ts, partnum) WHERE rank <= 20
"""

PARTITION_PROFILE_SQL = f"""
WITH l AS (""" + """
SELECT p.instance_id, p.snapshot_ts, p.partnum,
       CASE WHEN p.partnum = p.lockid THEN coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname)
            WHEN p.nrows = 0 AND p.nkeys <> 0
              THEN coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname) || '#' || coalesce(p.fragment, '')
            ELSE coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname) || '@' || coalesce(p.fragment, '') END AS label,
       CASE WHEN p.nkeys = 0 THEN 'data' WHEN p.npdata > 0 THEN 'both' ELSE 'index' END AS content
FROM partition_snapshots p
LEFT JOIN partition_snapshots t
  ON t.instance_id = p.instance_id AND t.snapshot_ts = p.snapshot_ts AND t.partnum = p.lockid""" + f""")
SELECT p.instance_id, p.snapshot_ts, p.partnum, l.label, l.content, {', '.join('p.' + c for c in PARTITION_COUNTERS)}
FROM partition_snapshots p JOIN l USING (instance_id, snapshot_ts, partnum)
WHERE p.dbsname = 'billing' AND ({' OR '.join('p.' + c + ' <> 0' for c in PARTITION_COUNTERS)})
"""


def session_detail(sessions: DataFrame, threads: DataFrame, temp_objects: DataFrame | None = None,
                   session_states: DataFrame | None = None, users: Sequence[str] | None = None) -> DataFrame:
    """One nested row per session: identity, memory, times, threads, temporary tables and statements with counters.

    Child rows are collected per ``(snapshot, sid)`` (one session's threads, a
    small group) and joined to the session row.  When selecting by user,
    threads whose status ends in D or F (finished work) are left out.
    """
    s = sessions.filter(F.col("username").isin(list(users))) if users else sessions
    t = threads.filter(F.col("sid") != 0).withColumn("status", thread_status())
    if users:
        t = t.filter(~F.substring("status", 7, 1).isin("D", "F"))
    kids = t.groupBy(*SNAPSHOT, "sid").agg(F.sort_array(F.collect_list(F.struct(
        "tid", "name", "status", "nlocks", "nreads", "nwrites", "lockreqs", "lockwts", "cpu_time",
        "iowaittime"))).alias("threads"))
    now = epoch_seconds("snapshot_ts")
    out = s.select(*SNAPSHOT, "sid", "username", "hostname", "progname", "pid", "dbname",
                   F.struct("memtotal", "memused").alias("memory"),
                   from_epoch("connected").alias("connected_at"),
                   (now - F.col("connected")).alias("connected_s"),
                   code_label("isolation", ISOLATION_LEVELS).alias("isolation_label"), "lockmode")
    out = out.join(kids, SNAPSHOT + ["sid"], "left")
    if temp_objects is not None:
        temps = (temp_objects.groupBy(*SNAPSHOT, "sid").agg(F.sort_array(F.collect_list(F.struct(
                     "partnum", "tabname", "kind", "nptotal"))).alias("temp_tables")))
        out = out.join(temps, SNAPSHOT + ["sid"], "left")
    if session_states is not None:
        out = out.join(session_states.select(*SNAPSHOT, "sid", "statements"), SNAPSHOT + ["sid"], "left")
    return out


STATEMENT_COUNTERS = ("bufreads", "pagreads", "bufwrites", "pagwrites", "sorts", "disksorts")


def session_sql(statements: DataFrame, sql_trace: DataFrame | None = None,
                sids: Sequence[int] | None = None) -> DataFrame:
    """Per session, the current main statement with its counters, and the last traced statement.

    ``statements`` holds ``(instance_id, snapshot_ts, sid, stmt_type, sql_text,
    estcost, estrows, last_sql_text)``; ``sql_trace`` holds ``(instance_id,
    snapshot_ts, sid, sql_id, sql_text)``.  The traced statement is the one
    with the highest ``sql_id`` (``max_by``, no self join).  Counters of the
    current statement are kept where ``statements`` has them; without a trace
    the session's own last statement is used.
    """
    s = statements.filter(F.col("sid").isin(list(sids))) if sids else statements
    if sql_trace is not None:
        last = sql_trace.groupBy(*SNAPSHOT, "sid").agg(F.max_by("sql_text", "sql_id").alias("traced_sql"),
                                                     F.max("sql_id").alias("traced_sql_id"))
        s = s.join(last, SNAPSHOT + ["sid"], "left")
    else:
        s = s.withColumn("traced_sql", F.lit(None).cast("string")).withColumn("traced_sql_id", F.lit(None).cast("long"))
    return s.select(*SNAPSHOT, "sid", "stmt_type", F.col("sql_text").alias("current_sql"), "estcost", "estrows",
                    *[c for c in STATEMENT_COUNTERS if c in statements.columns], "traced_sql_id", F.coalesce("traced_sql", "last_sql_text").alias("last_sql"))


def session_listeners(connections: DataFrame, listeners: DataFrame, sids: Sequence[int] | None = None,
                      users: Sequence[str] | None = None) -> DataFrame:
    """The listener each session came through; sessions without one came through shared memory.

    ``listeners``: ``(instance_id, listener, service, host)``; a listener
    without a host borrows host and service name from one with the same
    service.  ``connections``: ``(instance_id, snapshot_ts, sid, username,
    listener)``.
    """
    named = listeners.filter(F.col("host").isNotNull()).groupBy("instance_id", "service").agg(
        F.min("host").alias("_host"))
    fixed = (listeners.join(named, ["instance_id", "service"], "left")
             .select("instance_id", "listener", "service", F.coalesce("host", "_host").alias("host")))
    c = connections
    if sids:
        c = c.filter(F.col("sid").isin(list(sids)))
    if users:
        c = c.filter(F.col("username").isin(list(users)))
    j = c.join(fixed, ["instance_id", "listener"], "left")
    return j.select(*SNAPSHOT, "sid", "username", F.coalesce("listener", F.lit("shared memory")).alias("listener"),
                    "service", "host")


def top_cached_partitions(buffer_usage: DataFrame, partitions: DataFrame, n: int | None = None) -> DataFrame:
    """Partitions ranked per snapshot and buffer pool by buffer pages held.

    ``buffer_usage``: ``(instance_id, snapshot_ts, pool, partnum, total,
    index_pages, data_pages, other_pages, dirty)``.  Partitions missing from
    the snapshot are named ``UNKNOWN:<partnum>``.
    """
    w = Window.partitionBy(*SNAPSHOT, "pool").orderBy(F.col("total").desc(), F.col("partnum"))
    ranked = buffer_usage.withColumn("rank", F.row_number().over(w))
    if n:
        ranked = ranked.filter(F.col("rank") <= n)
    names = partitions.select(*SNAPSHOT, "partnum", F.concat_ws(":", "dbsname", "tabname").alias("_name"))
    return (ranked.join(names, SNAPSHOT + ["partnum"], "left")
            .withColumn("object", F.coalesce("_name", F.concat(F.lit("UNKNOWN:"), F.col("partnum").cast("string"))))
            .select(*SNAPSHOT, "pool", "partnum", "object", "total", "index_pages", "data_pages", "other_pages",
                    "dirty", "rank"))


def load_job_status(sessions: DataFrame, load_runs: DataFrame,
                    not_found: str = "(?i)job .* not found") -> DataFrame:
    """The latest load result per session; a not-found message forces code 2, no run gives -2.

    ``load_runs``: ``(instance_id, sid, run_id, code, output)``.
    """
    last = load_runs.groupBy("instance_id", "sid").agg(
        F.max_by(F.struct("run_id", "code", "output"), "run_id").alias("r"))
    j = sessions.select(*SNAPSHOT, "sid", "username").join(last, ["instance_id", "sid"], "left")
    code = (F.when(F.col("r").isNull(), F.lit(-2))
            .when(F.coalesce(F.col("r.output"), F.lit("")).rlike(not_found), F.lit(2))
            .otherwise(F.col("r.code")))
    return j.select(*SNAPSHOT, "sid", "username", F.col("r.run_id").alias("run_id"), code.cast("int").alias("code"))


def _state_case():
    from fleetscope.operators.checks import THREAD_STATE_CASE_SQL
    return THREAD_STATE_CASE_SQL


# Waits per thread and reason over all snapshots, plus CPU and I/O time per thread name.
WAIT_PROFILE_SQL = f"""
WITH t AS (SELECT * FROM thread_snapshots WHERE sid <> 0),
w AS (SELECT instance_id, tid, name, {_state_case()} AS reason,
             max(epoch(snapshot_ts)::BIGINT - start_wait) AS wait_s
      FROM t WHERE start_wait <> 0 GROUP BY instance_id, tid, name, reason, start_wait)
SELECT instance_id, tid, name, reason, count(*) AS waits, sum(wait_s)::DOUBLE AS cumulative_s,
       max(wait_s)::DOUBLE AS longest_s
FROM w GROUP BY instance_id, tid, name, reason
UNION ALL
SELECT instance_id, NULL::BIGINT, name, 'total', NULL::BIGINT, sum(cpu_time + iowaittime), NULL::DOUBLE
FROM t GROUP BY instance_id, name
"""

# The ten sessions per instance whose primary thread was most often seen running or ready (twice or more).
TOP_SAMPLED_SESSIONS_SQL = f"""
WITH s AS (SELECT *, {_state_case()} AS st FROM thread_snapshots WHERE (flags & 524288) <> 0 AND sid <> 0),
p AS (SELECT instance_id, sid, username,
             CASE st WHEN 'active' THEN 'running' WHEN 'sleeping' THEN 'ready' ELSE st END AS sampled FROM s),
per AS (SELECT instance_id, sid, count(*) AS seen, min(username) AS username FROM p
        WHERE regexp_matches(sampled, '^(running|ready)$') GROUP BY instance_id, sid HAVING count(*) >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY seen DESC, sid) AS rank FROM per)
SELECT instance_id, sid, seen, username, rank FROM r WHERE rank <= 10
"""
