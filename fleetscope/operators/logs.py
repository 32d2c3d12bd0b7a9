"""Logical-log checks: switch decisions, usable log space, full-log diagnosis, long transactions.

Inputs are snapshot tables of the logical logs and of open transactions:

- ``logical_logs``: ``instance_id, snapshot_ts, uniqid, filltime`` (epoch of
  filling, 0 if not filled), ``size_pages, used_pages, pagesize`` and flags
  ``is_used, is_backed_up, is_current, is_new``;
- ``transactions``: ``instance_id, snapshot_ts, address, owner`` (thread
  address), ``flags, logbeg`` (uniqid of the log holding its first record).

Every aggregation is per ``(instance_id, snapshot_ts)``.  Decisions are
columns; switching logs or ending transactions is left to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import sequence as seq
from fleetscope.functions.columns import epoch_seconds, has_bit, round_half_up_ratio
from fleetscope.session import checkpoint_root
from fleetscope.sources.tables import SNAPSHOT, dedup

LONG_TX_FLAG = 0x800
LOG_COMPLETE, LOG_FULL = 23, 20          # alarm classes


def check_log_switch(logical_logs: DataFrame, interval_s: int = 60, min_free_kb: int = 100,
                     min_age_s: int = 180) -> DataFrame:
    """Whether each instance should switch to a new logical log now.

    Age runs from the fill time of log ``max(uniqid) - 1``.  Switch when the
    age is at least ``min_age_s`` and either the current log has at least
    ``min_free_kb`` free or the age exceeds twice the check interval.
    """
    per = logical_logs.groupBy(*SNAPSHOT).agg(
        F.max("uniqid").alias("max_uniqid"),
        F.max_by(F.col("size_pages") - F.col("used_pages"), F.col("is_current").cast("int")).alias("_free_pages"),
        F.max_by("pagesize", F.col("is_current").cast("int")).alias("_pagesize"))
    prev = logical_logs.filter("uniqid > 0").select(*SNAPSHOT, (F.col("uniqid") + 1).alias("max_uniqid"), "filltime")
    j = per.join(prev, SNAPSHOT + ["max_uniqid"], "left")
    age = epoch_seconds("snapshot_ts") - F.col("filltime")
    free_kb = F.col("_free_pages") * F.col("_pagesize") / 1024
    switch = (age >= min_age_s) & ((free_kb >= min_free_kb) | (age > 2 * interval_s))
    return j.select(*SNAPSHOT, "max_uniqid", age.alias("age_s"), F.floor(free_kb).cast("long").alias("current_free_kb"),
                    F.coalesce(switch, F.lit(False)).alias("should_switch"))


def check_log_space(logical_logs: DataFrame, threshold: int = 50) -> DataFrame:
    """Usable share of the logical logs (backed up, free or new) per snapshot; severity 4 at or below the threshold."""
    usable = F.col("is_backed_up") | ~F.col("is_used") | F.col("is_new")
    per = logical_logs.groupBy(*SNAPSHOT).agg(F.count_if(usable).alias("usable"), F.count(F.lit(1)).alias("logs"))
    pct = F.floor(F.col("usable") * 100 / F.col("logs")).cast("int")
    return per.select(*SNAPSHOT, "usable", "logs", pct.alias("usable_pct"),
                      F.when(pct <= threshold, F.lit(4)).alias("severity"))


def long_transactions(transactions: DataFrame, threads: DataFrame, sessions: DataFrame,
                      flag: int = LONG_TX_FLAG) -> DataFrame:
    """Transactions flagged long, with the owning thread's session and user."""
    tx = transactions.filter(has_bit("flags", flag)).select(*SNAPSHOT, "address", "owner", "logbeg")
    owners = threads.select(*SNAPSHOT, F.col("address").alias("owner"), "sid")
    ses = sessions.select(*SNAPSHOT, "sid", "username", "hostname", "progname")
    return tx.join(owners, SNAPSHOT + ["owner"], "left").join(ses, SNAPSHOT + ["sid"], "left")


def diagnose_full_logs(logical_logs: DataFrame, transactions: DataFrame, threads: DataFrame,
                       sessions: DataFrame) -> DataFrame:
    """Why the logical logs are full: transactions that began in the oldest used log, with sessions.

    The oldest used log is the smallest ``uniqid`` among used, not backed-up
    logs.  Without such transactions the finding is ``needs backup`` when no
    log is backed up, else ``unexplained`` at severity 4.  Only snapshots with
    full logs are diagnosed: those where no log besides the current one is
    usable (free, new or backed up).
    """
    usable = (F.col("is_backed_up") | ~F.col("is_used") | F.col("is_new")) & ~F.col("is_current")
    per = logical_logs.groupBy(*SNAPSHOT).agg(
        F.min(F.when(F.col("is_used") & ~F.col("is_backed_up"), F.col("uniqid"))).alias("oldest_used"),
        F.count_if("is_backed_up").alias("backed_up"), (F.count_if(usable) == 0).alias("logs_full"))
    tx = (transactions.select(*SNAPSHOT, F.col("address").alias("tx_address"), "owner", F.col("logbeg").alias("oldest_used"))
          .join(threads.select(*SNAPSHOT, F.col("address").alias("owner"), "sid"), SNAPSHOT + ["owner"], "left")
          .join(sessions.select(*SNAPSHOT, "sid", "username"), SNAPSHOT + ["sid"], "left"))
    j = per.filter("logs_full").join(tx, SNAPSHOT + ["oldest_used"], "left")
    finding = (F.when(F.col("tx_address").isNotNull(), "blocking transaction")
               .when(F.col("backed_up") == 0, "needs backup").otherwise("unexplained"))
    return j.select(*SNAPSHOT, "logs_full", "oldest_used", "tx_address", "sid", "username", finding.alias("finding"),
                    F.when(finding == "unexplained", F.lit(4)).alias("severity"))


def alarm_log_state(events: DataFrame, server_states: DataFrame, threads: DataFrame, threshold: int = 50) -> DataFrame:
    """Log-full and log-complete alarms with a severity and reason from the logs' state when they were raised.

    ``events`` are the alarms, each once.  The state is the instance's latest
    capture at or before the alarm.  A completed log matters only if at most
    ``threshold`` percent of the logs are usable; full logs are blamed on the
    transactions that began in the oldest log in use, else on missing backups.
    """
    raised = events.filter(F.col("class_id").isin(LOG_COMPLETE, LOG_FULL)).select(
        "event_id", "instance_id", "ts", "class_id", "severity")
    states = dedup(server_states.select(*SNAPSHOT, "logs", "transactions"), SNAPSHOT)
    times = states.select("instance_id", F.col("snapshot_ts").alias("ts"), F.col("snapshot_ts").alias("captured"))
    both = times.unionByName(raised, allowMissingColumns=True).withColumns(
        {"day": F.to_date("ts"), "after": F.col("event_id").isNotNull().cast("int")})
    placed = seq.carry_forward(both, ["instance_id"], "day", ["ts", "after", "event_id"], "captured", "capture_ts") \
        .filter("after = 1")

    oldest = F.array_min(F.transform(F.filter("logs", lambda x: x["is_used"] & (x["uniqid"] > 0)), lambda x: x["uniqid"]))
    usable = F.size(F.filter("logs", lambda x: ~x["is_used"] | x["is_backed_up"]))
    facts = states.withColumn("oldest", oldest).select(
        "instance_id", F.col("snapshot_ts").alias("capture_ts"),
        F.floor(usable * 100 / F.size("logs")).cast("int").alias("usable_pct"),
        F.exists("logs", lambda x: x["is_used"] & x["is_backed_up"]).alias("backed_up"),
        F.transform(F.filter("transactions", lambda x: x["begin_log"] == F.col("oldest")), lambda x: x["owner"])
        .alias("owners"))
    sids = (facts.select("instance_id", "capture_ts", F.explode("owners").alias("address"))
            .join(threads.select("instance_id", F.col("snapshot_ts").alias("capture_ts"), "address", "sid"),
                  ["instance_id", "capture_ts", "address"])
            .groupBy("instance_id", "capture_ts").agg(F.sort_array(F.collect_set("sid")).alias("sids")))
    found = placed.join(facts.join(sids, ["instance_id", "capture_ts"], "left"), ["instance_id", "capture_ts"], "left")
    reason = (F.when(F.col("capture_ts").isNull(), "no_capture")
              .when(F.col("class_id") == LOG_COMPLETE, F.when(F.col("usable_pct") <= threshold, "low_space").otherwise("ok"))
              .when(F.size("owners") > 0, "long_transaction")
              .when(~F.col("backed_up"), "needs_backup").otherwise("unexplained"))
    return found.withColumn("reason", reason).select(
        "event_id", "instance_id", "ts", "class_id", "capture_ts", "usable_pct", "reason",
        F.when(F.col("reason").isin("low_space", "unexplained"), 4).otherwise(F.col("severity")).cast("int").alias("severity"),
        F.when(F.col("reason") == "long_transaction", F.coalesce("sids", F.array().cast("array<bigint>")))
        .alias("blamed_sids"))


def log_write_volume(server_states: DataFrame) -> DataFrame:
    """Log written per instance and day of filling, and how fast the ring of logs turned.

    Every filled log counts once, as the latest capture with it has it.
    ``unseen`` counts logs that were overwritten before any capture saw them;
    ``ring_s`` is the day's shortest time in which as many logs were filled as
    the ring has.
    """
    checkpoint_root(server_states.sparkSession)
    entry = F.struct("snapshot_ts", F.col("log.filltime").alias("filltime"), F.size("logs").alias("ring"),
                     (F.col("log.used") * F.col("log.pagesize")).alias("written"))
    filled = (server_states.select(*SNAPSHOT, "logs", F.explode("logs").alias("log"))
              .filter("log.uniqid > 0 AND log.filltime > 0")
              .groupBy("instance_id", F.col("log.uniqid").alias("uniqid")).agg(F.max(entry).alias("e"))
              .select("instance_id", "uniqid", "e.*").withColumn("block", F.floor(F.col("uniqid") / 65536)).checkpoint())
    earlier = filled.select("instance_id", F.col("uniqid").alias("turned"), F.col("filltime").alias("turned_at"))
    logs = (seq.previous(filled, ["instance_id"], "block", ["uniqid"], ["uniqid"], materialize=False)
            .withColumn("turned", F.col("uniqid") - F.col("ring")).join(earlier, ["instance_id", "turned"], "left"))
    day = F.date_from_unix_date(F.floor(F.col("filltime") / 86400).cast("int"))
    return logs.groupBy("instance_id", day.alias("day")).agg(
        F.count("*").alias("filled"), F.sum(F.coalesce(F.col("uniqid") - F.col("prev_uniqid") - 1, F.lit(0))).alias("unseen"),
        round_half_up_ratio(F.sum("written"), F.lit(1048576), 2).alias("written_mib"),
        F.min(F.col("filltime") - F.col("turned_at")).alias("ring_s"))


LOG_WRITE_VOLUME_SQL = """
WITH e AS (SELECT instance_id, snapshot_ts, len(logs) AS k, unnest(logs) AS l FROM server_states),
f AS (SELECT DISTINCT ON (instance_id, l.uniqid) instance_id, l.uniqid AS u, l.filltime AS t, l.used * l.pagesize AS bytes, k
      FROM e WHERE l.uniqid > 0 AND l.filltime > 0 ORDER BY instance_id, l.uniqid, snapshot_ts DESC),
g AS (SELECT *, u - lag(u) OVER (PARTITION BY instance_id ORDER BY u) - 1 AS gap FROM f)
SELECT g.instance_id, CAST(make_timestamp(g.t * 1000000) AS DATE), count(*), sum(coalesce(gap, 0)),
       round(sum(g.bytes)::DECIMAL(30, 4) / 1048576, 2), min(g.t - p.t)
FROM g LEFT JOIN f p ON p.instance_id = g.instance_id AND p.u = g.u - g.k
GROUP BY ALL
"""

ALARM_LOG_STATE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM alarm_feed WHERE class_id IN (20, 23)),
s AS (SELECT DISTINCT ON (instance_id, snapshot_ts) * FROM server_states),
f AS (SELECT instance_id, snapshot_ts, transactions,
             len(list_filter(logs, lambda x: NOT x.is_used OR x.is_backed_up)) * 100 // len(logs) AS pct,
             list_min([x.uniqid FOR x IN logs IF x.is_used AND x.uniqid > 0]) AS oldest,
             len([x FOR x IN logs IF x.is_used AND x.is_backed_up]) AS backed_up FROM s),
t AS (SELECT instance_id, snapshot_ts, oldest, unnest(transactions) AS x FROM f),
b AS (SELECT t.instance_id, t.snapshot_ts, coalesce(list_sort(list(DISTINCT h.sid) FILTER (h.sid IS NOT NULL)), []) AS sids
      FROM t LEFT JOIN thread_snapshots h ON h.instance_id = t.instance_id AND h.snapshot_ts = t.snapshot_ts
                                         AND h.address = t.x.owner
      WHERE t.x.begin_log = t.oldest GROUP BY ALL),
j AS (SELECT e.*, f.snapshot_ts AS capture_ts, f.pct, f.backed_up, b.sids,
             CASE WHEN f.snapshot_ts IS NULL THEN 'no_capture'
                  WHEN class_id = 23 THEN CASE WHEN f.pct <= 50 THEN 'low_space' ELSE 'ok' END
                  WHEN b.sids IS NOT NULL THEN 'long_transaction'
                  WHEN f.backed_up = 0 THEN 'needs_backup' ELSE 'unexplained' END AS reason
      FROM e ASOF LEFT JOIN f ON e.instance_id = f.instance_id AND e.ts >= f.snapshot_ts
      LEFT JOIN b ON b.instance_id = f.instance_id AND b.snapshot_ts = f.snapshot_ts)
SELECT event_id, instance_id, ts, class_id, capture_ts, pct, reason,
       CASE WHEN reason IN ('low_space', 'unexplained') THEN 4 ELSE severity END,
       CASE WHEN reason = 'long_transaction' THEN sids END
FROM j
"""
