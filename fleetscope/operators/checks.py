"""Snapshot health checks: session memory, lock limits, thread states, checkpoints.

Every check returns one row per object examined, healthy ones included with a
null color, because alert tracking needs healthy rows to clear alerts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import color_severity, epoch_seconds, has_bit
from fleetscope.sources.tables import SNAPSHOT

# Wait states of a thread, in the order their tests are applied: the first
# matching test decides.  Each entry is (state, flag bit or None).
WAIT_STATE_FLAGS = [
    ("mutex", 0x2), ("lock", 0x4), ("buffer", 0x8), ("checkpoint", 0x10),
    ("log", 0x1000), ("transaction", 0x40000),
]
THREAD_STATES = ["condition", "mutex", "lock", "buffer", "checkpoint", "log", "transaction",
                 "sleeping", "active"]
# States whose count or share is checked, and the order their rows appear in.
CHECKED_STATES = ["lock", "mutex", "log", "active", "buffer", "transaction"]
SKIPPED_THREAD_PREFIXES = ("dbWorker", "dbSched")


def session_memory_check(sessions: DataFrame, red: int = 15_000_000, yellow: int = 10_000_000,
                         kill: bool = False, kill_limit: int = 100_000_000,
                         exempt: Sequence[str] = ("dbsys",)) -> DataFrame:
    """Color each session by total memory; ``should_kill`` marks sessions to end when enabled."""
    color = F.when(F.col("memtotal") > red, "RED").when(F.col("memtotal") > yellow, "YELLOW")
    kill_it = (F.lit(bool(kill)) & (F.col("memtotal") > kill_limit)
               & ~F.col("username").isin(list(exempt)))
    return sessions.select(*SNAPSHOT, "sid", "username", "memtotal", color.alias("color"),
                           color_severity(color).alias("severity"),
                           F.coalesce(kill_it, F.lit(False)).alias("should_kill"))


def lock_limit_check(threads: DataFrame, limit: int = 1000, exempt: Sequence[str] = ("dbsys",),
                     kill: bool = False) -> DataFrame:
    """One finding per session having a thread that holds more than ``limit`` locks.

    Only threads over the limit leave the scan, so the aggregation sees a
    handful of rows per snapshot.
    """
    over = threads.filter((F.col("sid") != 0) & (F.col("nlocks") > limit))
    per = over.groupBy(*SNAPSHOT, "sid").agg(
        F.max("nlocks").alias("max_locks"),
        F.min_by("username", F.struct(-F.col("nlocks"), F.col("tid"))).alias("username"))
    should = F.lit(bool(kill)) & ~F.coalesce(F.col("username").isin(list(exempt)), F.lit(False))
    return per.select(*SNAPSHOT, "sid", "username", "max_locks", should.alias("should_kill"),
                      F.lit(910).alias("class_id"), F.lit(3).alias("severity"))


def thread_state(flags: str = "flags") -> F.Column:
    """The wait state of a thread: the first matching test wins."""
    expr = F.when(F.col("wtcondp") != 0, F.lit("condition"))
    for state, bit in WAIT_STATE_FLAGS:
        expr = expr.when(has_bit(flags, bit), F.lit(state))
    return (expr.when((F.col("state") == 7) & (F.col("sched_flags") != 0), F.lit("sleeping"))
            .otherwise(F.lit("active")))


def session_state_counts(threads: DataFrame) -> DataFrame:
    """One wide sensor row per snapshot: threads per wait state and their total.

    Conditional counts in one aggregation: a pivot with fixed values, partial
    aggregation on the map side.
    """
    keep = threads
    for p in SKIPPED_THREAD_PREFIXES:
        keep = keep.filter(~F.col("name").startswith(p))
    st = keep.select(*SNAPSHOT, thread_state().alias("st"))
    return st.groupBy(*SNAPSHOT).agg(
        *[F.count_if(F.col("st") == s).alias(s) for s in THREAD_STATES],
        F.count(F.lit(1)).alias("total"))


def session_state_check(counts: DataFrame, max_count: int = 30, max_share: float = 0.9,
                        max_total: int = 3000, min_total: int = 5) -> DataFrame:
    """Per snapshot, which checked states breach their count or share limit, and the total."""
    rows = [F.struct(F.lit(s).alias("state"), F.col(s).alias("n"),
                     (F.col(s) / F.col("total")).alias("share")) for s in CHECKED_STATES]
    rows.append(F.struct(F.lit("total").alias("state"), F.col("total").alias("n"),
                         F.lit(None).cast("double").alias("share")))
    long = counts.select(*SNAPSHOT, "total", F.explode(F.array(*rows)).alias("r"))
    breach = (F.when(F.col("total") < min_total, F.lit(False))
              .when(F.col("r.state") == "total", F.col("r.n") > max_total)
              .otherwise((F.col("r.n") > max_count) | (F.col("r.share") > max_share)))
    return (long.select(*SNAPSHOT, "r.state", F.col("r.n").cast("long").alias("n"), "r.share",
                        breach.alias("breach"))
            .withColumn("severity", F.when(F.col("breach"), F.lit(3))))


def monitoring_runs(dbspaces: DataFrame) -> DataFrame:
    """The monitoring runs of each instance: distinct snapshot times of the space table."""
    return dbspaces.select(*SNAPSHOT).distinct()


def checkpoint_duration_check(checkpoints: DataFrame, runs: DataFrame, red: float = 30,
                              yellow: float = 10) -> DataFrame:
    """Longest checkpoint between the previous run and this one (inclusive), per run.

    A bucketed range join: each run's window ``[previous run, this run]`` is
    spread over the days it covers, checkpoints are matched on
    ``(instance_id, day)`` and then filtered by the exact bounds.  A busy
    instance is thereby split over its days; no window or join is keyed by the
    instance alone over the checkpoint rows.  The first run's window starts at
    the instance's earliest checkpoint.
    """
    ck = checkpoints.select("instance_id", "clock_time", "cp_time").distinct()
    first_ck = ck.groupBy("instance_id").agg(F.min("clock_time").alias("first_ct"))
    w = Window.partitionBy("instance_id").orderBy("snapshot_ts")
    r = (runs.withColumn("hi", epoch_seconds("snapshot_ts"))
         .withColumn("lo", F.lag("hi").over(w))
         .join(first_ck, "instance_id", "left")
         .withColumn("lo", F.coalesce("lo", F.least("first_ct", "hi"))))
    spans = r.select("instance_id", "snapshot_ts", "lo", "hi",
                     F.explode(F.sequence(F.floor(F.col("lo") / 86400),
                                          F.floor(F.col("hi") / 86400))).alias("day_no"))
    matched = (ck.withColumn("day_no", F.floor(F.col("clock_time") / 86400))
               .join(spans, ["instance_id", "day_no"], "inner")
               .filter((F.col("clock_time") >= F.col("lo")) & (F.col("clock_time") <= F.col("hi")))
               .groupBy("instance_id", "snapshot_ts").agg(F.max("cp_time").alias("max_cp")))
    out = runs.join(matched, SNAPSHOT, "left")
    color = F.when(F.col("max_cp") > red, "RED").when(F.col("max_cp") > yellow, "YELLOW")
    return out.select(*SNAPSHOT, "max_cp", color.alias("color"))


CHECKPOINT_DURATION_SQL = """
WITH ck AS (SELECT DISTINCT instance_id, clock_time, cp_time FROM checkpoint_history),
runs AS (SELECT DISTINCT instance_id, snapshot_ts FROM dbspaces),
r AS (SELECT instance_id, snapshot_ts, epoch(snapshot_ts)::BIGINT AS hi,
             lag(epoch(snapshot_ts)::BIGINT) OVER (PARTITION BY instance_id ORDER BY snapshot_ts) AS lo
      FROM runs),
m AS (SELECT r.instance_id, r.snapshot_ts, max(ck.cp_time) AS max_cp
      FROM r JOIN ck ON ck.instance_id = r.instance_id AND ck.clock_time <= r.hi
                    AND (r.lo IS NULL OR ck.clock_time >= r.lo)
      GROUP BY ALL)
SELECT r.instance_id, r.snapshot_ts, m.max_cp,
       CASE WHEN m.max_cp > 30 THEN 'RED' WHEN m.max_cp > 10 THEN 'YELLOW' END AS color
FROM r LEFT JOIN m USING (instance_id, snapshot_ts)
"""

SESSION_MEMORY_SQL = """
SELECT instance_id, snapshot_ts, sid, username, memtotal,
       CASE WHEN memtotal > 15000000 THEN 'RED' WHEN memtotal > 10000000 THEN 'YELLOW' END AS color,
       CASE WHEN memtotal > 15000000 THEN 4 WHEN memtotal > 10000000 THEN 3 END AS severity,
       false AS should_kill
FROM session_snapshots
"""

LOCK_LIMIT_SQL = """
SELECT instance_id, snapshot_ts, sid, arg_min(username, (-nlocks, tid)) AS username, max(nlocks) AS max_locks,
       false AS should_kill, 910 AS class_id, 3 AS severity
FROM thread_snapshots WHERE sid <> 0 AND nlocks > 1000
GROUP BY instance_id, snapshot_ts, sid
"""

# The wait state of a thread (as thread_state), in SQL.
THREAD_STATE_CASE_SQL = """
CASE WHEN wtcondp <> 0 THEN 'condition' WHEN (flags & 2) <> 0 THEN 'mutex' WHEN (flags & 4) <> 0 THEN 'lock'
     WHEN (flags & 8) <> 0 THEN 'buffer' WHEN (flags & 16) <> 0 THEN 'checkpoint'
     WHEN (flags & 4096) <> 0 THEN 'log' WHEN (flags & 262144) <> 0 THEN 'transaction'
     WHEN state = 7 AND sched_flags <> 0 THEN 'sleeping' ELSE 'active' END
"""

SESSION_STATE_COUNTS_SQL = f"""
WITH t AS (SELECT instance_id, snapshot_ts, {THREAD_STATE_CASE_SQL} AS st FROM thread_snapshots
           WHERE NOT starts_with(name, 'dbWorker') AND NOT starts_with(name, 'dbSched'))
SELECT instance_id, snapshot_ts,
       count(*) FILTER (WHERE st = 'condition') AS condition, count(*) FILTER (WHERE st = 'mutex') AS mutex,
       count(*) FILTER (WHERE st = 'lock') AS lock, count(*) FILTER (WHERE st = 'buffer') AS buffer,
       count(*) FILTER (WHERE st = 'checkpoint') AS checkpoint, count(*) FILTER (WHERE st = 'log') AS log,
       count(*) FILTER (WHERE st = 'transaction') AS transaction,
       count(*) FILTER (WHERE st = 'sleeping') AS sleeping, count(*) FILTER (WHERE st = 'active') AS active,
       count(*) AS total
FROM t GROUP BY instance_id, snapshot_ts
"""

SESSION_STATE_CHECK_SQL = f"""
WITH c AS ({SESSION_STATE_COUNTS_SQL}),
u AS (UNPIVOT c ON lock, mutex, log, active, buffer, transaction INTO NAME state VALUE n)
SELECT instance_id, snapshot_ts, state, n, n / total AS share,
       CASE WHEN total < 5 THEN false ELSE n > 30 OR n / total > 0.9 END AS breach,
       CASE WHEN total >= 5 AND (n > 30 OR n / total > 0.9) THEN 3 END AS severity
FROM u
UNION ALL
SELECT instance_id, snapshot_ts, 'total', total, NULL::DOUBLE,
       CASE WHEN total < 5 THEN false ELSE total > 3000 END,
       CASE WHEN total >= 5 AND total > 3000 THEN 3 END
FROM c
"""


def extents_check(partitions: DataFrame, red_extents: int = 150, yellow_extents: int = 80,
                  red_left: int = 20, yellow_left: int = 40,
                  skip_databases: Sequence[str] = ("sysmaster",)) -> DataFrame:
    """Partitions with too many extents, or too few extents left in their header page.

    ``extents`` is the partition's extent count.  Extents left are the header
    page's free bytes div 8; the snapshots carry that only when a
    ``header_free`` column is present, otherwise the left-rules stay silent.
    RED if extents > ``red_extents`` or left < ``red_left``; YELLOW if
    extents > ``yellow_extents`` or left < ``yellow_left``.  Class 912.
    """
    p = partitions.filter(~F.col("dbsname").isin(list(skip_databases)))
    left = (F.floor(F.col("header_free") / 8) if "header_free" in partitions.columns
            else F.lit(None)).cast("long")
    ext = F.col("nextns").cast("long")
    color = (F.when((ext > red_extents) | (left < red_left), "RED")
             .when((ext > yellow_extents) | (left < yellow_left), "YELLOW"))
    obj = F.concat(F.col("dbsname"), F.lit(":"), F.col("tabname"),
                   F.when(F.col("fragment").isNotNull(), F.concat(F.lit("@"), F.col("fragment"))).otherwise(""))
    return p.select(*SNAPSHOT, "partnum", obj.alias("object"), ext.alias("extents"), left.alias("extents_left"),
                    color.alias("color"), color_severity(color).alias("severity"), F.lit(912).alias("class_id"))


# Built-in check settings: (task, setting) -> value.
DEFAULT_SETTINGS = {
    ("space", "red"): "95", ("space", "yellow"): "90", ("space", "exclude"): "rootdbs,plogdbs,llogdbs",
    ("pages", "red"): "14000000", ("pages", "yellow"): "10000000", ("pages", "exclude"): "",
    ("memory", "red"): "15000000", ("memory", "yellow"): "10000000", ("memory", "exclude"): "",
}


def resolve_thresholds(objects: DataFrame, settings: DataFrame | None = None,
                       defaults: dict | None = None) -> DataFrame:
    """Effective setting per object: object override, else task setting, else built-in default.

    ``objects`` holds ``(instance_id, task, object)``; ``settings`` holds
    ``(task, object, setting, value)`` with a null object for task-wide
    values.  An object named in its task's ``exclude`` list (comma-separated,
    exact names) gets no rows.  The built-in defaults have a fixed size and
    are broadcast; the settings table is user data without a size bound, so
    its joins carry no hint and Spark broadcasts them only below
    ``spark.sql.autoBroadcastJoinThreshold`` (a shuffle join otherwise).
    """
    spark = objects.sparkSession
    defaults = defaults or DEFAULT_SETTINGS
    dflt = spark.createDataFrame([(t, s, v) for (t, s), v in defaults.items()], "task string, setting string, dvalue string")
    if settings is None:
        settings = spark.createDataFrame([], "task string, object string, setting string, value string")
    task_wide = settings.filter(F.col("object").isNull()).select("task", "setting", F.col("value").alias("tvalue"))
    per_obj = settings.filter(F.col("object").isNotNull()).select("task", "object", "setting",
                                                                   F.col("value").alias("ovalue"))
    names = dflt.select("task", "setting").unionByName(settings.select("task", "setting")).distinct()
    grid = objects.join(names, "task")
    eff = (grid.join(per_obj, ["task", "object", "setting"], "left")
           .join(task_wide, ["task", "setting"], "left")
           .join(F.broadcast(dflt), ["task", "setting"], "left")
           .withColumn("value", F.coalesce("ovalue", "tvalue", "dvalue"))
           .withColumn("source", F.when(F.col("ovalue").isNotNull(), "object")
                       .when(F.col("tvalue").isNotNull(), "task").when(F.col("dvalue").isNotNull(), "default")))
    excl = (eff.filter(F.col("setting") == "exclude")
            .select("instance_id", "task", "object",
                    F.array_contains(F.split(F.coalesce("value", F.lit("")), ","), F.col("object")).alias("_x")))
    return (eff.filter(F.col("setting") != "exclude").join(excl, ["instance_id", "task", "object"], "left")
            .filter(~F.coalesce("_x", F.lit(False)))
            .select("instance_id", "task", "object", "setting", "value", "source"))


EXTENTS_CHECK_SQL = """
SELECT instance_id, snapshot_ts, partnum, dbsname || ':' || tabname || coalesce('@' || fragment, '') AS object,
       nextns::BIGINT AS extents, NULL::BIGINT AS extents_left,
       CASE WHEN nextns > 150 THEN 'RED' WHEN nextns > 80 THEN 'YELLOW' END AS color,
       CASE WHEN nextns > 150 THEN 4 WHEN nextns > 80 THEN 3 END AS severity, 912 AS class_id
FROM partition_snapshots WHERE dbsname <> 'sysmaster'
"""
