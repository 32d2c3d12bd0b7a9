"""Lock analysis over lock, thread and partition snapshots.

Locks point at their owner thread (``owner`` = thread ``address``), their
first waiter (``wtlist``) and their partition (``partnum``).  Every join is an
equi-join that also matches ``(instance_id, snapshot_ts)``, so a snapshot's
rows meet only rows of the same snapshot and the shuffle spreads snapshots
over tasks.  Each side is projected to the few columns it contributes before
it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import code_label, epoch_seconds, from_epoch, has_bit
from fleetscope.functions.labels import ISOLATION_LEVELS, LOCK_TYPES
from fleetscope.sources.tables import SNAPSHOT

HEADER_LOCK = 0x2
IX, X = 3, 2


def lock_type_label() -> F.Column:
    base = code_label("type", LOCK_TYPES, "?")
    return F.when(has_bit("flags", HEADER_LOCK), F.concat(F.lit("HDR+"), base)).otherwise(base)


def _object(keynum: bool = True) -> F.Column:
    obj = F.concat_ws(":", "dbsname", "tabname")
    if keynum:
        obj = F.when(F.col("keynum") != 0, F.concat(obj, F.lit("#"), F.col("keynum").cast("string"))) \
            .otherwise(obj)
    return obj


def _lock_rows(locks: DataFrame, threads: DataFrame, partitions: DataFrame) -> DataFrame:
    """Locks with an owner thread and a partition, plus the optional first waiter."""
    parts = partitions.select(*SNAPSHOT, "partnum", "dbsname", "tabname")
    owners = threads.select(*SNAPSHOT, F.col("address").alias("owner"), F.col("sid").alias("owner_sid"),
                            F.col("username").alias("owner_user"))
    waiters = threads.filter(F.col("address") != 0).select(
        *SNAPSHOT, F.col("address").alias("wtlist"), F.col("sid").alias("waiter_sid"),
        F.col("username").alias("waiter_user"))
    return (locks.select(*SNAPSHOT, "address", "partnum", "row_id", "keynum", "type", "flags", "owner",
                         "wtlist", "grtime")
            .join(owners, SNAPSHOT + ["owner"], "inner")
            .join(parts, SNAPSHOT + ["partnum"], "inner")
            .join(waiters, SNAPSHOT + ["wtlist"], "left"))


def lock_list(locks: DataFrame, threads: DataFrame, partitions: DataFrame) -> DataFrame:
    """Every held lock with owner, first waiter, type, object, row and grant time."""
    j = _lock_rows(locks, threads, partitions)
    return j.select(*SNAPSHOT, "address", lock_type_label().alias("type_label"), _object().alias("object"),
                    "row_id", "owner_sid", "owner_user", "waiter_sid", "waiter_user",
                    from_epoch("grtime").alias("granted"))


def locks_by_owner(locks: DataFrame, threads: DataFrame, partitions: DataFrame, user: str = "appsrv",
                   exclusive: bool = False) -> DataFrame:
    """Locks held by the sessions of one user; with ``exclusive`` only IX and X locks."""
    j = _lock_rows(locks, threads.filter(F.col("username") == user), partitions)
    if exclusive:
        j = j.filter(F.col("type").isin(IX, X))
    key = F.when(F.col("keynum") == 0, F.lit("DATA")).otherwise(F.concat(F.lit("K-"), F.col("keynum")))
    return j.select(*SNAPSHOT, "address", "owner_sid", lock_type_label().alias("type_label"),
                    _object().alias("object"), "row_id", key.alias("key_label"))


def locks_on_table(locks: DataFrame, threads: DataFrame, partitions: DataFrame, dbsname: str = "billing",
                   tabname: str = "invoices", exclusive: bool = False) -> DataFrame:
    """All locks on any partition of one table, with the fragment each lock is on.

    The table's partitions are selected first, so the join carries only them.
    """
    parts = (partitions.filter((F.col("dbsname") == dbsname) & (F.col("tabname") == tabname))
             .select(*SNAPSHOT, "partnum", "fragment"))
    lk = locks.filter(F.col("type") == X) if exclusive else locks
    owners = threads.select(*SNAPSHOT, F.col("address").alias("owner"), F.col("sid").alias("owner_sid"))
    return (lk.select(*SNAPSHOT, "address", "partnum", "type", "row_id", "owner")
            .join(parts, SNAPSHOT + ["partnum"], "inner")
            .join(owners, SNAPSHOT + ["owner"], "inner")
            .select(*SNAPSHOT, "address", "partnum", "fragment", "type", "row_id", "owner_sid"))


def exclusive_lock_tables(locks: DataFrame, partitions: DataFrame) -> DataFrame:
    """Distinct partitions under IX or X locks, with the scope of the lock."""
    parts = partitions.select(*SNAPSHOT, "partnum", "lockid", "dbsname", "tabname")
    lk = locks.filter(F.col("type").isin(IX, X)).select(*SNAPSHOT, "partnum", "type", "row_id")
    scope = (F.when((F.col("type") == IX) & (F.col("row_id") == 0) & (F.col("partnum") == F.col("lockid")), "DDL")
             .when((F.col("type") == X) & (F.col("row_id") == 0), "WHOLE")
             .when(F.col("type") == X, "ROW").otherwise("IX"))
    return (lk.join(parts, SNAPSHOT + ["partnum"], "inner")
            .select(*SNAPSHOT, "partnum", scope.alias("scope"), _object(False).alias("object"))
            .distinct())


def top_lock_holders(locks: DataFrame, threads: DataFrame, n: int | None = None) -> DataFrame:
    """Users and sessions ranked by held locks within each snapshot.

    Locks are counted per owner address first (map-side partial counts), and
    only then joined to the thread rows.
    """
    per_owner = locks.groupBy(*SNAPSHOT, "owner").agg(F.count(F.lit(1)).alias("locks"))
    owners = threads.select(*SNAPSHOT, F.col("address").alias("owner"), "username", "sid")
    per = (per_owner.join(owners, SNAPSHOT + ["owner"], "inner")
           .groupBy(*SNAPSHOT, "username", "sid").agg(F.sum("locks").alias("locks")))
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col("locks").desc(), F.col("username"), F.col("sid"))
    out = per.withColumn("rank", F.row_number().over(w))
    return out.filter(F.col("rank") <= n) if n else out


def lock_waiters(locks: DataFrame, threads: DataFrame, partitions: DataFrame) -> DataFrame:
    """One row per thread waiting on a lock: lock, object, owner, waiter, times held and waited.

    Waiting threads are selected first (``lkwait != 0``), so the joins carry
    only them; one hop only.
    """
    waiting = threads.filter(F.col("lkwait") != 0).select(
        *SNAPSHOT, F.col("tid").alias("waiter_tid"), F.col("sid").alias("waiter_sid"),
        F.col("username").alias("waiter_user"), F.col("lkwait").alias("lock_address"), "start_wait")
    lk = locks.select(*SNAPSHOT, F.col("address").alias("lock_address"), "partnum", "keynum", "owner", "grtime")
    parts = partitions.select(*SNAPSHOT, "partnum", "dbsname", "tabname")
    owners = threads.select(*SNAPSHOT, F.col("address").alias("owner"), F.col("sid").alias("owner_sid"),
                            F.col("username").alias("owner_user"))
    j = (waiting.join(lk, SNAPSHOT + ["lock_address"], "inner")
         .join(parts, SNAPSHOT + ["partnum"], "left")
         .join(owners, SNAPSHOT + ["owner"], "left"))
    now = epoch_seconds("snapshot_ts")
    obj = F.when(F.col("dbsname").isNotNull(), _object())
    return j.select(*SNAPSHOT, "waiter_tid", "waiter_sid", "waiter_user", "lock_address", obj.alias("object"),
                    "owner_sid", "owner_user", (now - F.col("grtime")).alias("held_s"),
                    (now - F.col("start_wait")).alias("waited_s"))


def wait_edges(locks: DataFrame, threads: DataFrame) -> DataFrame:
    """Thread-to-thread wait edges: a waiting thread points at the owner of the awaited lock.

    All sides grow with the fleet, so the joins sort and merge: a side that
    is small as stored can be large once the driver holds it for a broadcast.
    """
    waiting = threads.filter(F.col("lkwait") != 0).select(*SNAPSHOT, "tid", F.col("lkwait").alias("address"))
    lk = locks.select(*SNAPSHOT, "address", "owner")
    owners = threads.select(*SNAPSHOT, F.col("address").alias("owner"), F.col("tid").alias("next_tid"))
    return (waiting.join(lk.hint("merge"), SNAPSHOT + ["address"], "inner")
            .join(owners.hint("merge"), SNAPSHOT + ["owner"], "inner")
            .select(*SNAPSHOT, "tid", "next_tid"))


def lock_wait_chains(locks: DataFrame, threads: DataFrame, max_depth: int | None = None,
                     checkpoint_every: int = 4) -> DataFrame:
    """Each waiting thread's root blocker, the chain depth, and whether the walk meets a cycle.

    A bounded frontier loop of equi-joins: every round advances all unfinished
    walks by one edge at once.  A walk ends at a thread without an edge (the
    root) or at a thread it has already visited (a cycle).  The loop stops at
    the largest snapshot thread count; going past it raises.  Lineage is cut
    with reliable checkpoints in the session's checkpoint folder.  The edges
    are shuffled and sorted once for all rounds; a round moves only the walks.
    """
    from fleetscope.session import checkpoint_root
    spark = threads.sparkSession
    checkpoint_root(spark)
    edges = wait_edges(locks, threads).cache()
    if max_depth is None:
        row = threads.groupBy(*SNAPSHOT).count().agg(F.max("count")).collect()[0][0]
        max_depth = int(row or 0)
    frontier = edges.select(*SNAPSHOT, "tid", F.col("tid").alias("cur"), F.array("tid").alias("seen"))
    at = SNAPSHOT + ["cur"]
    step = (edges.select(*SNAPSHOT, F.col("tid").alias("cur"), F.col("next_tid").alias("nxt"))
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *at).sortWithinPartitions(*at).cache())
    done = []
    rounds = 0
    while True:
        j = frontier.join(step.hint("merge"), at, "left").cache()
        depth = (F.size("seen") - 1).alias("depth")
        ended = (j.filter(F.col("nxt").isNull() | F.array_contains("seen", F.col("nxt")))
                 .select(*SNAPSHOT, "tid",
                         F.when(F.col("nxt").isNull(), F.col("cur")).alias("root_tid"), depth,
                         F.col("nxt").isNotNull().alias("in_cycle")))
        frontier = j.filter(F.col("nxt").isNotNull() & ~F.array_contains("seen", F.col("nxt"))).select(
            *SNAPSHOT, "tid", F.col("nxt").alias("cur"), F.concat("seen", F.array("nxt")).alias("seen"))
        rounds += 1
        if rounds % checkpoint_every == 0:
            frontier = frontier.checkpoint()
            ended = ended.checkpoint()
        done.append(ended)
        if frontier.isEmpty():
            break
        if rounds > max_depth:
            raise RuntimeError(f"wait chains longer than {max_depth} threads")
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select(*SNAPSHOT, "tid", "root_tid", F.col("depth").cast("int"), "in_cycle")


def blocking_report(chains: DataFrame, threads: DataFrame, sessions: DataFrame, statements: DataFrame) -> DataFrame:
    """Who blocks whom: one row per thread at the root of lock waits, with what it runs and how much waits for it.

    ``chains`` are rows of :func:`lock_wait_chains`, of which cycles have no
    root and are left out; ``statements`` holds each session's current
    statement as ``sql_text``.  The joins sort and merge, as in
    :func:`wait_edges`.
    """
    waiters = threads.select(*SNAPSHOT, "tid", "sid", "start_wait")
    blocked = (chains.filter(F.col("root_tid").isNotNull()).join(waiters.hint("merge"), SNAPSHOT + ["tid"])
               .groupBy(*SNAPSHOT, "root_tid").agg(
                   F.count("*").alias("blocked_threads"),
                   F.count_distinct(F.when(F.col("sid") != 0, F.col("sid"))).alias("blocked_sessions"),
                   F.max("depth").alias("max_depth"),
                   F.max(epoch_seconds("snapshot_ts") - F.col("start_wait")).alias("longest_wait_s")))
    roots = threads.select(*SNAPSHOT, F.col("tid").alias("root_tid"), "sid", "username")
    clients = sessions.select(*SNAPSHOT, "sid", "hostname", "progname")
    current = statements.select(*SNAPSHOT, "sid", F.col("sql_text").alias("current_sql"))
    return (blocked.join(roots.hint("merge"), SNAPSHOT + ["root_tid"], "left")
            .join(clients.hint("merge"), SNAPSHOT + ["sid"], "left")
            .join(current.hint("merge"), SNAPSHOT + ["sid"], "left")
            .select(*SNAPSHOT, "root_tid", "sid", "username", "hostname", "progname", "current_sql", "blocked_threads",
                    "blocked_sessions", "max_depth", "longest_wait_s"))


def locks_per_session(threads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Lock counters summed over each session's threads, with its database and isolation level."""
    per = (threads.filter(F.col("sid") != 0).groupBy(*SNAPSHOT, "sid")
           .agg(F.sum("nlocks").alias("held"), F.sum("lockreqs").alias("lockreqs"),
                F.sum("lockwts").alias("lockwts"), F.sum("deadlks").alias("deadlks"),
                F.sum("lktouts").alias("lktouts")))
    ses = sessions.select(*SNAPSHOT, "sid", "dbname", "isolation")
    return (per.join(ses, SNAPSHOT + ["sid"], "left")
            .select(*SNAPSHOT, "sid", "held", "lockreqs", "lockwts", "deadlks", "lktouts", "dbname",
                    code_label("isolation", ISOLATION_LEVELS).alias("isolation_label")))


def locks_per_table(locks: DataFrame, partitions: DataFrame) -> DataFrame:
    """Active locks and lock counters per table, for tables with lock requests.

    Counters are summed per table before anything is joined, so they are
    never multiplied by lock rows.  A lock counts for a table through one of
    two disjoint equi-joins: a row lock on the table's main partition, or a
    whole-partition lock (``row_id = 0``) on any of its partitions.
    """
    p = partitions.select(*SNAPSHOT, "partnum", "lockid", "dbsname", "tabname",
                          "lockreqs", "lockwts", "deadlks", "lktouts")
    counters = p.groupBy(*SNAPSHOT, "lockid").agg(
        *[F.sum(c).alias(c) for c in ("lockreqs", "lockwts", "deadlks", "lktouts")])
    names = p.filter(F.col("partnum") == F.col("lockid")).select(
        *SNAPSHOT, "lockid", F.concat_ws(":", "dbsname", "tabname").alias("object"))
    lk = locks.select(*SNAPSHOT, "partnum", "row_id")
    row_locks = (lk.filter(F.col("row_id") != 0).groupBy(*SNAPSHOT, F.col("partnum").alias("lockid"))
                 .agg(F.count(F.lit(1)).alias("n")))
    whole = (lk.filter(F.col("row_id") == 0).join(p.select(*SNAPSHOT, "partnum", "lockid"),
                                                   SNAPSHOT + ["partnum"], "inner")
             .groupBy(*SNAPSHOT, "lockid").agg(F.count(F.lit(1)).alias("n")))
    held = row_locks.unionByName(whole).groupBy(*SNAPSHOT, "lockid").agg(F.sum("n").alias("locks"))
    return (counters.filter(F.col("lockreqs") > 0)
            .join(held, SNAPSHOT + ["lockid"], "left")
            .join(names, SNAPSHOT + ["lockid"], "left")
            .select(*SNAPSHOT, "lockid", "object", F.coalesce("locks", F.lit(0)).cast("long").alias("locks"),
                    "lockreqs", "lockwts", "deadlks", "lktouts"))


def table_users(threads: DataFrame, locks: DataFrame, partitions: DataFrame, dbsname: str = "billing",
                tabname: str = "invoices", ids_only: bool = False) -> DataFrame:
    """Threads that hold, or wait for, a lock on any partition of one table.

    Two equi-join branches (lock owners; threads whose awaited lock is on the
    table) are unioned and made distinct.  With ``ids_only`` the result is the
    distinct session ids per snapshot.
    """
    parts = (partitions.filter((F.col("dbsname") == dbsname) & (F.col("tabname") == tabname))
             .select(*SNAPSHOT, "partnum"))
    on_table = locks.select(*SNAPSHOT, "address", "partnum", "owner").join(parts, SNAPSHOT + ["partnum"], "left_semi")
    t = threads.select(*SNAPSHOT, "tid", "sid", "username", "address", "lkwait", "nlocks")
    holders = t.join(on_table.select(*SNAPSHOT, F.col("owner").alias("address")).distinct(),
                     SNAPSHOT + ["address"], "left_semi").withColumn("how", F.lit("holds"))
    waiters = t.join(on_table.select(*SNAPSHOT, F.col("address").alias("lkwait")),
                     SNAPSHOT + ["lkwait"], "left_semi").withColumn("how", F.lit("waits"))
    rows = holders.unionByName(waiters).select(*SNAPSHOT, "tid", "sid", "username", "nlocks", "how").distinct()
    if ids_only:
        return rows.filter(F.col("sid") != 0).select(*SNAPSHOT, "sid").distinct()
    return rows


def table_access_blockers(locks: DataFrame, threads: DataFrame, partitions: DataFrame, sessions: DataFrame,
                          statements: DataFrame) -> DataFrame:
    """Sessions that stand in the way of exclusive access to a table, one row per snapshot, table and session.

    A session blocks a table if it holds a lock on any of the table's
    partitions, or if its current statement names the table in the session's
    database (``in_use``).  Tables of one name but different owners cannot be
    told apart in a statement and all count.  ``statements`` holds each
    session's current statement as ``sql_text``.
    """
    table = [*SNAPSHOT, "lockid"]
    parts = partitions.select(*table, "partnum", "dbsname", "owner", "tabname")
    mains = parts.filter(F.col("partnum") == F.col("lockid")).drop("partnum")
    exclusive = F.col("type").isin([code for code, name in LOCK_TYPES.items() if "X" in name])
    held = (locks.select(*SNAPSHOT, "partnum", F.col("owner").alias("address"), "type", "grtime")
            .join(parts.select(*table, "partnum"), SNAPSHOT + ["partnum"])
            .join(threads.select(*SNAPSHOT, "address", "sid"), SNAPSHOT + ["address"]).filter("sid <> 0")
            .groupBy(*table, "sid").agg(F.count("*").alias("locks"), F.count_if(exclusive).alias("exclusive_locks"),
                                        F.min("grtime").alias("locked_since")))
    without_texts = F.regexp_replace(F.lower("sql_text"), "'[^']*'", " ")
    names = F.array_distinct(F.regexp_extract_all(without_texts, F.lit(r"[\p{L}_][\p{L}0-9_]*"), F.lit(0)))
    used = (statements.select(*SNAPSHOT, "sid", F.explode(names).alias("name"))
            .join(sessions.select(*SNAPSHOT, "sid", "dbname"), SNAPSHOT + ["sid"])
            .join(mains.select(*table, F.col("dbsname").alias("dbname"), F.lower("tabname").alias("name")),
                  SNAPSHOT + ["dbname", "name"])
            .select(*table, "sid", F.lit(True).alias("in_use")))
    return (held.join(used, [*table, "sid"], "full").join(mains, table)
            .join(sessions.select(*SNAPSHOT, "sid", "username", "hostname", "progname"), SNAPSHOT + ["sid"], "left")
            .join(statements.select(*SNAPSHOT, "sid", F.col("sql_text").alias("current_sql")), SNAPSHOT + ["sid"], "left")
            .select(*SNAPSHOT, "dbsname", "owner", "tabname", "sid", "username", "hostname", "progname",
                    F.coalesce("in_use", F.lit(False)).alias("in_use"), F.coalesce("locks", F.lit(0)).alias("locks"),
                    F.coalesce("exclusive_locks", F.lit(0)).alias("exclusive_locks"),
                    from_epoch("locked_since").alias("locked_since"), "current_sql"))


_LOCK_TYPE_SQL = """CASE type WHEN 1 THEN 'S' WHEN 2 THEN 'X' WHEN 3 THEN 'IX' WHEN 4 THEN 'IS' WHEN 5 THEN 'SIX'
 WHEN 6 THEN 'U' WHEN 7 THEN 'IU' WHEN 8 THEN 'B' ELSE '?' END"""

LOCK_LIST_SQL = f"""
SELECT l.instance_id, l.snapshot_ts, l.address,
       CASE WHEN (l.flags & 2) <> 0 THEN 'HDR+' ELSE '' END || {_LOCK_TYPE_SQL} AS type_label,
       p.dbsname || ':' || p.tabname || CASE WHEN l.keynum <> 0 THEN '#' || l.keynum ELSE '' END AS object,
       l.row_id, o.sid AS owner_sid, o.username AS owner_user, w.sid AS waiter_sid, w.username AS waiter_user,
       make_timestamp(l.grtime * 1000000)::TIMESTAMP AS granted
FROM lock_snapshots l
JOIN thread_snapshots o ON o.instance_id = l.instance_id AND o.snapshot_ts = l.snapshot_ts AND o.address = l.owner
JOIN partition_snapshots p ON p.instance_id = l.instance_id AND p.snapshot_ts = l.snapshot_ts AND p.partnum = l.partnum
LEFT JOIN thread_snapshots w ON w.instance_id = l.instance_id AND w.snapshot_ts = l.snapshot_ts
     AND w.address = l.wtlist AND l.wtlist <> 0
"""

LOCKS_BY_OWNER_SQL = f"""
SELECT l.instance_id, l.snapshot_ts, l.address, o.sid AS owner_sid,
       CASE WHEN (l.flags & 2) <> 0 THEN 'HDR+' ELSE '' END || {_LOCK_TYPE_SQL} AS type_label,
       p.dbsname || ':' || p.tabname || CASE WHEN l.keynum <> 0 THEN '#' || l.keynum ELSE '' END AS object,
       l.row_id, CASE WHEN l.keynum = 0 THEN 'DATA' ELSE 'K-' || l.keynum END AS key_label
FROM lock_snapshots l
JOIN thread_snapshots o ON o.instance_id = l.instance_id AND o.snapshot_ts = l.snapshot_ts AND o.address = l.owner
JOIN partition_snapshots p ON p.instance_id = l.instance_id AND p.snapshot_ts = l.snapshot_ts AND p.partnum = l.partnum
WHERE o.username = 'appsrv'
"""

LOCKS_ON_TABLE_SQL = """
SELECT l.instance_id, l.snapshot_ts, l.address, l.partnum, p.fragment, l.type, l.row_id, o.sid AS owner_sid
FROM lock_snapshots l
JOIN partition_snapshots p ON p.instance_id = l.instance_id AND p.snapshot_ts = l.snapshot_ts AND p.partnum = l.partnum
JOIN thread_snapshots o ON o.instance_id = l.instance_id AND o.snapshot_ts = l.snapshot_ts AND o.address = l.owner
WHERE p.dbsname = 'billing' AND p.tabname = 'invoices'
"""

EXCLUSIVE_LOCK_TABLES_SQL = """
SELECT DISTINCT l.instance_id, l.snapshot_ts, l.partnum,
       CASE WHEN l.type = 3 AND l.row_id = 0 AND l.partnum = p.lockid THEN 'DDL'
            WHEN l.type = 2 AND l.row_id = 0 THEN 'WHOLE' WHEN l.type = 2 THEN 'ROW' ELSE 'IX' END AS scope,
       p.dbsname || ':' || p.tabname AS object
FROM lock_snapshots l
JOIN partition_snapshots p ON p.instance_id = l.instance_id AND p.snapshot_ts = l.snapshot_ts AND p.partnum = l.partnum
WHERE l.type IN (2, 3)
"""

TOP_LOCK_HOLDERS_SQL = """
WITH c AS (SELECT l.instance_id, l.snapshot_ts, o.username, o.sid, count(*) AS locks
           FROM lock_snapshots l
           JOIN thread_snapshots o ON o.instance_id = l.instance_id AND o.snapshot_ts = l.snapshot_ts
                AND o.address = l.owner
           GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY instance_id, snapshot_ts
                             ORDER BY locks DESC, username COLLATE "C", sid)::INTEGER AS rank
FROM c
"""

LOCK_WAITERS_SQL = """
SELECT t.instance_id, t.snapshot_ts, t.tid AS waiter_tid, t.sid AS waiter_sid, t.username AS waiter_user,
       l.address AS lock_address,
       CASE WHEN p.dbsname IS NOT NULL
            THEN p.dbsname || ':' || p.tabname || CASE WHEN l.keynum <> 0 THEN '#' || l.keynum ELSE '' END END AS object,
       o.sid AS owner_sid, o.username AS owner_user,
       epoch(t.snapshot_ts)::BIGINT - l.grtime AS held_s, epoch(t.snapshot_ts)::BIGINT - t.start_wait AS waited_s
FROM thread_snapshots t
JOIN lock_snapshots l ON l.instance_id = t.instance_id AND l.snapshot_ts = t.snapshot_ts AND l.address = t.lkwait
LEFT JOIN partition_snapshots p ON p.instance_id = l.instance_id AND p.snapshot_ts = l.snapshot_ts
     AND p.partnum = l.partnum
LEFT JOIN thread_snapshots o ON o.instance_id = l.instance_id AND o.snapshot_ts = l.snapshot_ts AND o.address = l.owner
WHERE t.lkwait <> 0
"""

LOCK_WAIT_CHAINS_SQL = """
WITH RECURSIVE e AS (
  SELECT t.instance_id, t.snapshot_ts, t.tid, o.tid AS nxt
  FROM thread_snapshots t
  JOIN lock_snapshots l ON l.instance_id = t.instance_id AND l.snapshot_ts = t.snapshot_ts AND l.address = t.lkwait
  JOIN thread_snapshots o ON o.instance_id = l.instance_id AND o.snapshot_ts = l.snapshot_ts AND o.address = l.owner
  WHERE t.lkwait <> 0),
walk(instance_id, snapshot_ts, tid, cur, seen, stop) AS (
  SELECT DISTINCT instance_id, snapshot_ts, tid, tid, [tid], false FROM e
  UNION ALL
  SELECT w.instance_id, w.snapshot_ts, w.tid, e.nxt, list_append(w.seen, e.nxt), list_contains(w.seen, e.nxt)
  FROM walk w JOIN e ON e.instance_id = w.instance_id AND e.snapshot_ts = w.snapshot_ts AND e.tid = w.cur
  WHERE NOT w.stop),
last AS (SELECT w.* FROM walk w
         LEFT JOIN e ON e.instance_id = w.instance_id AND e.snapshot_ts = w.snapshot_ts AND e.tid = w.cur
         WHERE w.stop OR e.nxt IS NULL)
SELECT instance_id, snapshot_ts, tid, CASE WHEN stop THEN NULL ELSE cur END AS root_tid,
       (CASE WHEN stop THEN len(seen) - 2 ELSE len(seen) - 1 END)::INTEGER AS depth, stop AS in_cycle
FROM last
"""

BLOCKING_REPORT_SQL = f"""
WITH chains AS ({LOCK_WAIT_CHAINS_SQL}),
b AS (SELECT c.instance_id, c.snapshot_ts, c.root_tid, count(*) AS threads,
             count(DISTINCT t.sid) FILTER (t.sid <> 0) AS sessions, max(c.depth) AS depth,
             max(epoch(t.snapshot_ts)::BIGINT - t.start_wait) AS wait_s
      FROM chains c JOIN thread_snapshots t USING (instance_id, snapshot_ts, tid)
      WHERE c.root_tid IS NOT NULL GROUP BY ALL)
SELECT b.instance_id, b.snapshot_ts, b.root_tid, r.sid, r.username, s.hostname, s.progname,
       list_filter(q.statements, lambda x: x.is_current AND x.is_main)[1].statement, b.threads, b.sessions, b.depth,
       b.wait_s
FROM b JOIN thread_snapshots r ON r.instance_id = b.instance_id AND r.snapshot_ts = b.snapshot_ts AND r.tid = b.root_tid
LEFT JOIN session_snapshots s ON s.instance_id = b.instance_id AND s.snapshot_ts = b.snapshot_ts AND s.sid = r.sid
LEFT JOIN session_states q ON q.instance_id = b.instance_id AND q.snapshot_ts = b.snapshot_ts AND q.sid = r.sid
"""

LOCKS_PER_SESSION_SQL = """
WITH t AS (SELECT instance_id, snapshot_ts, sid, sum(nlocks) AS held, sum(lockreqs) AS lockreqs,
                  sum(lockwts) AS lockwts, sum(deadlks) AS deadlks, sum(lktouts) AS lktouts
           FROM thread_snapshots WHERE sid <> 0 GROUP BY ALL)
SELECT t.*, s.dbname,
       CASE s.isolation WHEN 0 THEN 'NL' WHEN 1 THEN 'DR' WHEN 2 THEN 'CR' WHEN 3 THEN 'CS' WHEN 5 THEN 'RR'
            WHEN 7 THEN 'dr' WHEN 8 THEN 'cr' WHEN 9 THEN 'cs' WHEN 11 THEN 'LC' END AS isolation_label
FROM t LEFT JOIN session_snapshots s USING (instance_id, snapshot_ts, sid)
"""

LOCKS_PER_TABLE_SQL = """
WITH c AS (SELECT instance_id, snapshot_ts, lockid, sum(lockreqs) AS lockreqs, sum(lockwts) AS lockwts,
                  sum(deadlks) AS deadlks, sum(lktouts) AS lktouts
           FROM partition_snapshots GROUP BY ALL),
n AS (SELECT DISTINCT l.instance_id, l.snapshot_ts, l.address, p.lockid
      FROM lock_snapshots l JOIN partition_snapshots p
        ON p.instance_id = l.instance_id AND p.snapshot_ts = l.snapshot_ts
       AND ((l.row_id <> 0 AND l.partnum = p.lockid) OR (l.row_id = 0 AND l.partnum = p.partnum))),
k AS (SELECT instance_id, snapshot_ts, lockid, count(*) AS locks FROM n GROUP BY ALL)
SELECT c.instance_id, c.snapshot_ts, c.lockid, t.dbsname || ':' || t.tabname AS object,
       coalesce(k.locks, 0) AS locks, c.lockreqs, c.lockwts, c.deadlks, c.lktouts
FROM c LEFT JOIN k USING (instance_id, snapshot_ts, lockid)
LEFT JOIN partition_snapshots t ON t.instance_id = c.instance_id AND t.snapshot_ts = c.snapshot_ts
     AND t.partnum = c.lockid
WHERE c.lockreqs > 0
"""


def lock_wait_daily(waiters: DataFrame) -> DataFrame:
    """Lock waits per instance, day and object: waiting threads seen, sessions, longest wait and hold.

    Built from the one-hop waiter rows; one aggregation with map-side partial
    counts, so the rows per object and day never meet in one task.
    """
    return waiters.groupBy("instance_id", F.to_date("snapshot_ts").alias("day"),
                           F.coalesce("object", F.lit("?")).alias("object")).agg(
        F.count(F.lit(1)).alias("waits"), F.countDistinct("waiter_sid").alias("sessions"),
        F.max("waited_s").alias("max_waited_s"), F.max("held_s").alias("max_held_s"))


LOCK_WAIT_DAILY_SQL = f"""
WITH w AS ({LOCK_WAITERS_SQL})
SELECT instance_id, snapshot_ts::DATE AS day, coalesce(object, '?') AS object, count(*) AS waits,
       count(DISTINCT waiter_sid) AS sessions, max(waited_s) AS max_waited_s, max(held_s) AS max_held_s
FROM w GROUP BY ALL
"""


# Threads holding or awaiting a lock on any partition of billing:invoices, in SQL.
TABLE_USERS_SQL = """
WITH parts AS (SELECT instance_id, snapshot_ts, partnum FROM partition_snapshots
               WHERE dbsname = 'billing' AND tabname = 'invoices'),
on_table AS (SELECT l.instance_id, l.snapshot_ts, l.address, l.owner FROM lock_snapshots l
             WHERE EXISTS (SELECT 1 FROM parts p WHERE p.instance_id = l.instance_id
                           AND p.snapshot_ts = l.snapshot_ts AND p.partnum = l.partnum)),
t AS (SELECT instance_id, snapshot_ts, tid, sid, username, address, lkwait, nlocks FROM thread_snapshots)
SELECT DISTINCT * FROM (
  SELECT instance_id, snapshot_ts, tid, sid, username, nlocks, 'holds' AS how FROM t
  WHERE EXISTS (SELECT 1 FROM on_table o WHERE o.instance_id = t.instance_id AND o.snapshot_ts = t.snapshot_ts
                AND o.owner = t.address)
  UNION ALL
  SELECT instance_id, snapshot_ts, tid, sid, username, nlocks, 'waits' FROM t
  WHERE EXISTS (SELECT 1 FROM on_table o WHERE o.instance_id = t.instance_id AND o.snapshot_ts = t.snapshot_ts
                AND o.address = t.lkwait))
"""
