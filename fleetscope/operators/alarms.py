"""Alarm events: de-duplication, repeat suppression, enrichment, routing, storms, volumes.

``alarm_feed`` numbers events in arrival order (``event_id``); a re-sent event
repeats its ``event_id`` and counts once.  Per-instance sequences are ordered
by event time with ``event_id`` breaking ties.  No operator here groups all
events of an instance into one task: ordered steps run per ``(instance, day)``
through :mod:`fleetscope.functions.sequence`, and the only per-group fold
(repeat suppression inside one burst) hands very long bursts to an exact
pointer-doubling plan built from joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import sequence as seq
from fleetscope.functions.columns import code_label, epoch_micros, epoch_seconds
from fleetscope.functions.labels import SEVERITY_NAMES, SYSLOG_LEVELS

# Classes whose rapid repeats are suppressed by default, and the default
# minimum gap between two accepted events of one class (seconds).
DEFAULT_SUPPRESSED = (6, 21, 24, 901)
DEFAULT_INTERVAL_S = 60
MAX_INTERVAL_S = 3599
FORCED_EMERGENCY_CLASS = 44

# Notification channels and the lowest severity each one receives.
CHANNEL_MIN_SEVERITY = {"sms": 4, "mail": 3, "syslog": 3, "monitoring": 3}
DEFAULT_SMS_RECIPIENTS = ("oncall-a", "oncall-b")

# Bursts longer than this are suppressed by the join-based plan instead of an
# in-task fold (the fold copies its growing result, so it is kept short).
FOLD_LIMIT = 2_000

EVENT_COLUMNS = ["event_id", "instance_id", "ts", "severity", "class_id", "class_msg", "detail", "see_also"]


def unique_events(alarm_feed: DataFrame) -> DataFrame:
    """One row per ``event_id``: re-sent copies are dropped."""
    return alarm_feed.dropDuplicates(["event_id"])


def _day(col: str = "ts") -> F.Column:
    return F.to_date(col)


def _fold_burst(events: F.Column, interval_us: int) -> F.Column:
    """Event ids a burst accepts: the first, then each at least ``interval_us`` after the last accepted.

    ``events`` is the burst's ``(ts_us, event_id)`` structs in order; the fold
    is a JVM-side ``aggregate`` over that array (no Python worker).
    """
    start = F.struct(F.lit(None).cast("long").alias("last"), F.array().cast("array<long>").alias("keep"))

    def step(acc, x):
        take = acc["last"].isNull() | (acc["last"] + F.lit(interval_us) <= x["ts_us"])
        return F.when(take, F.struct(x["ts_us"].alias("last"),
                                     F.concat(acc["keep"], F.array(x["event_id"])).alias("keep"))).otherwise(acc)
    return F.aggregate(events, start, step, lambda acc: acc["keep"])


def _doubling_accept(big: DataFrame, interval_us: int) -> DataFrame:
    """The greedy suppression clock of very long bursts, by pointer doubling over joins."""
    ev = big.withColumn("_one", F.lit(1)).withColumn("day", _day())
    ev = seq.running(ev, ["burst"], "day", ["ts_us", "event_id"], "_one", "pos") \
        .withColumn("pos", F.col("pos") - 1).select("burst", "event_id", "ts_us", "pos")
    chain = seq.greedy_chain(ev, ["burst"], "pos", "ts_us", interval_us, 86_400_000_000)
    return ev.join(chain, ["burst", "pos"], "left_semi").select("event_id")


def suppress_repeats(events: DataFrame, classes: Sequence[int] = DEFAULT_SUPPRESSED,
                     interval_s: int = DEFAULT_INTERVAL_S, fold_limit: int = FOLD_LIMIT) -> DataFrame:
    """Flag each unique event ``accepted`` or not under the repeat-suppression clock.

    Per instance in ``(ts, event_id)`` order, an event of a listed class is
    dropped when the instance's latest accepted event has the same class and
    lies less than ``interval_s`` before it; dropped events do not move the
    clock.  The first event of each run of one class is always accepted, and
    so is an event following a gap of at least the interval, so runs split
    into independent bursts.  A burst of at most ``fold_limit`` events is
    folded by ``aggregate`` over its sorted events; longer bursts go to the
    pointer-doubling plan, so no burst is walked in one task.
    """
    interval_s = min(int(interval_s), MAX_INTERVAL_S)
    interval_us = interval_s * 1_000_000
    listed = F.col("class_id").isin(list(classes))
    ev = events.withColumn("ts_us", epoch_micros("ts")).withColumn("day", _day())
    order = ["ts_us", "event_id"]
    ev = seq.previous(ev, ["instance_id"], "day", order, ["class_id", "ts_us"])
    starts = (F.col("prev_class_id").isNull() | (F.col("prev_class_id") != F.col("class_id"))
              | (F.col("ts_us") - F.col("prev_ts_us") >= interval_us))
    ev = ev.withColumn("_start", F.when(starts, F.col("event_id")))
    # The input is the previous pass over a checkpoint: cheap to read twice, so no second cut.
    ev = seq.carry_forward(ev, ["instance_id"], "day", order, "_start", "burst", materialize=False)
    ev = ev.drop("prev_class_id", "prev_ts_us", "_start")
    sizes = ev.filter(listed).groupBy("burst").agg(F.count(F.lit(1)).alias("burst_n"))
    ev = ev.join(sizes, "burst", "left")
    direct = ~listed | (F.col("burst_n") == 1)
    folded_in = ev.filter(~direct)
    small = folded_in.filter(F.col("burst_n") <= fold_limit)
    kept_small = (small.groupBy("burst")
                  .agg(F.sort_array(F.collect_list(F.struct("ts_us", "event_id"))).alias("_ev"))
                  .select(F.explode(_fold_burst(F.col("_ev"), interval_us)).alias("event_id")))
    big = folded_in.filter(F.col("burst_n") > fold_limit).select("burst", "event_id", "ts_us", "ts")
    kept = kept_small
    if not sizes.filter(F.col("burst_n") > fold_limit).isEmpty():
        kept = kept.unionByName(_doubling_accept(big, interval_us))
    kept = kept.withColumn("_kept", F.lit(True))
    out = ev.join(kept, "event_id", "left")
    accepted = direct | F.coalesce(F.col("_kept"), F.lit(False))
    return out.withColumn("accepted", accepted).drop("_kept", "burst_n", "ts_us", "day", "burst")


def repeat_suppression(alarm_feed: DataFrame, classes: Sequence[int] = DEFAULT_SUPPRESSED,
                       interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """The accepted events of the repeat-suppression clock."""
    ev = unique_events(alarm_feed).select("event_id", "instance_id", "ts", "class_id", "severity")
    return (suppress_repeats(ev, classes, interval_s).filter("accepted")
            .select("event_id", "instance_id", "ts", "class_id", "severity"))


def enrich(events: DataFrame) -> DataFrame:
    """Severity name, class text and detail text of each event; class 44 is always severity 4."""
    sev = F.when(F.col("class_id") == FORCED_EMERGENCY_CLASS, F.lit(4)).otherwise(F.col("severity"))
    class_text = F.coalesce(F.col("class_msg"), F.concat(F.lit("Unknown class "), F.col("class_id").cast("string")))
    detail = F.when(F.col("detail").isNull() | (F.trim("detail") == ""), F.col("class_text")).otherwise(F.col("detail"))
    return (events.withColumn("severity", sev.cast("int"))
            .withColumn("severity_name", code_label("severity", SEVERITY_NAMES, "UNKNOWN"))
            .withColumn("class_text", class_text)
            .withColumn("detail_text", detail)
            .select("event_id", "instance_id", "ts", "class_id", "severity", "severity_name", "class_text",
                    "detail_text", "see_also"))


def alarm_enrichment(alarm_feed: DataFrame) -> DataFrame:
    return enrich(unique_events(alarm_feed))


def route(events: DataFrame, min_severity: dict[str, int] | None = None,
          class_lists: dict[str, Sequence[int]] | None = None,
          sms_recipients: Sequence[str] | None = DEFAULT_SMS_RECIPIENTS) -> DataFrame:
    """One outbox row per event and channel that must receive it; sms fans out per recipient.

    With ``sms_recipients=None`` there is no fan-out: one row per channel,
    recipient null.

    The channel table is a literal array of a few structs, so routing is a
    generator over each row, not a join.
    """
    min_severity = min_severity or CHANNEL_MIN_SEVERITY
    class_lists = class_lists or {}
    channels = F.array(*[
        F.struct(F.lit(ch).alias("channel"), F.lit(m).alias("min_sev"),
                 F.array(*[F.lit(c) for c in class_lists.get(ch, [])]).cast("array<int>").alias("classes"))
        for ch, m in min_severity.items()])
    ex = events.withColumn("ch", F.explode(channels))
    ex = ex.filter((F.col("severity") >= F.col("ch.min_sev")) | F.array_contains("ch.classes", F.col("class_id")))
    nobody = F.array(F.lit(None).cast("string"))
    recips = (F.when(F.col("ch.channel") == "sms", F.array(*[F.lit(r) for r in sms_recipients])).otherwise(nobody)
              if sms_recipients else nobody)
    ex = ex.withColumn("recipient", F.explode(recips)).withColumn("channel", F.col("ch.channel"))
    syslog = F.when(F.col("channel") == "syslog", code_label("severity", SYSLOG_LEVELS))
    return ex.withColumn("syslog_level", syslog).drop("ch")


def alarm_routing(alarm_feed: DataFrame) -> DataFrame:
    ev = unique_events(alarm_feed).select("event_id", "instance_id", "severity", "class_id")
    return route(ev).select("event_id", "channel", "recipient", "instance_id", "severity", "class_id",
                            "syslog_level")


def alarm_dispatch(alarm_feed: DataFrame) -> DataFrame:
    """Suppress repeats, enrich, then route: the notification outbox."""
    ev = unique_events(alarm_feed)
    flags = suppress_repeats(ev.select("event_id", "instance_id", "ts", "class_id", "severity"))
    accepted = ev.join(flags.filter("accepted").select("event_id"), "event_id", "left_semi")
    routed = route(enrich(accepted))
    return routed.select("event_id", "channel", "recipient", "instance_id", "ts", "severity", "severity_name",
                         "class_id", F.col("detail_text").alias("message"))


def alarm_storms(alarm_feed: DataFrame, gap_s: int = 60, min_size: int = 5) -> DataFrame:
    """Bursts of one class from one instance whose consecutive events are at most ``gap_s`` apart."""
    ev = unique_events(alarm_feed).select("event_id", "instance_id", "class_id", "ts") \
        .withColumn("ts_us", epoch_micros("ts")).withColumn("day", _day())
    keys, order = ["instance_id", "class_id"], ["ts_us", "event_id"]
    ev = seq.previous(ev, keys, "day", order, ["ts_us"])
    start = F.col("prev_ts_us").isNull() | (F.col("ts_us") - F.col("prev_ts_us") > gap_s * 1_000_000)
    ev = seq.carry_forward(ev.withColumn("_start", F.when(start, F.col("event_id"))), keys, "day", order,
                           "_start", "first_event_id")
    bursts = ev.groupBy("instance_id", "class_id", "first_event_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return bursts.filter(F.col("n") >= min_size).select(
        "instance_id", "class_id", "first_event_id", "first_ts", "last_ts", "n")


def alarm_daily_counts(alarm_feed: DataFrame) -> DataFrame:
    """Alarm volume per instance, class and day, with the events suppression accepts."""
    ev = unique_events(alarm_feed).select("event_id", "instance_id", "ts", "class_id", "severity")
    flagged = suppress_repeats(ev)
    return flagged.groupBy("instance_id", "class_id", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("accepted"),
        F.max("severity").alias("max_severity"))


def alarm_late_arrivals(alarm_feed: DataFrame, block: int = 1 << 20) -> DataFrame:
    """How late events arrive per instance: arrival order (``event_id``) against event time.

    The running maximum of earlier event times runs per ``(instance, block of
    event ids)`` with a per-block carry, so a busy instance is not one task.
    """
    ev = unique_events(alarm_feed).select("event_id", "instance_id", "ts") \
        .withColumn("blk", F.floor(F.col("event_id") / block))
    ev = seq.running(ev, ["instance_id"], "blk", ["event_id"], "ts", "prev_max", how="max", inclusive=False)
    lag_s = F.when(F.col("ts") < F.col("prev_max"), F.timestamp_diff("SECOND", F.col("ts"), F.col("prev_max")))
    return ev.groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(lag_s).alias("late"),
        F.coalesce(F.max(lag_s), F.lit(0)).cast("long").alias("max_lag_s"))


def alarm_distinct_classes_approx(alarm_feed: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct classes and details per instance and day, from theta sketches.

    A theta sketch is exact below its nominal size (2^14 entries here) and
    keeps a relative standard error near 0.8 % above it; sketches merge, so
    daily ones roll up to weeks without rescanning.  Re-sent copies cannot
    change a distinct count, so no de-duplication shuffle is needed.
    """
    g = alarm_feed.groupBy("instance_id", _day().alias("day")).agg(
        F.theta_sketch_agg("class_id", lg_nom_entries).alias("c"),
        F.theta_sketch_agg("detail", lg_nom_entries).alias("d"))
    return g.select("instance_id", "day", F.theta_sketch_estimate("c").cast("long").alias("classes"),
                    F.theta_sketch_estimate("d").cast("long").alias("details"))


def alert_purge(alarm_feed: DataFrame, as_of: str | None = None, class_id: int = 23,
                pattern: str = "%log%complete%", min_age_days: int = 5, limit: int = 500) -> DataFrame:
    """Log-completion alerts due for deletion: at least ``min_age_days`` old, oldest first, ``limit`` per instance.

    Alerts are events of ``class_id`` or whose class text matches ``pattern``
    (case-insensitive).  ``as_of`` defaults to the newest event time in the
    feed.  The per-instance window only ranks old alerts and keeps at most
    ``limit`` rows of each instance in every task (window group limit).
    """
    ev = unique_events(alarm_feed)
    alerts = ev.filter((F.col("class_id") == class_id) | F.lower(F.coalesce("class_msg", F.lit(""))).like(pattern))
    if as_of is None:
        as_of = ev.agg(F.max("ts")).first()[0]  # one scalar
    alerts = alerts.withColumn("as_of", F.lit(as_of).cast("timestamp_ntz"))
    old = alerts.filter(F.col("ts") <= F.col("as_of") - F.make_dt_interval(F.lit(min_age_days)))
    w = Window.partitionBy("instance_id").orderBy("ts", "event_id")
    ranked = old.withColumn("purge_rank", F.row_number().over(w)).filter(F.col("purge_rank") <= limit)
    return ranked.select("instance_id", "event_id", "ts", "class_id", "as_of",
                         (epoch_seconds("as_of") - epoch_seconds("ts")).alias("age_s"), "purge_rank")


ENRICHMENT_SQL = """
WITH e AS (SELECT * FROM alarm_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
s AS (SELECT *, CASE WHEN class_id = 44 THEN 4 ELSE severity END AS sev,
             coalesce(class_msg, 'Unknown class ' || class_id) AS class_text FROM e)
SELECT event_id, instance_id, ts, class_id, sev AS severity,
       CASE sev WHEN 1 THEN 'DESCRIPTION' WHEN 2 THEN 'INFORMATION' WHEN 3 THEN 'WARNING' WHEN 4 THEN 'EMERGENCY'
                WHEN 5 THEN 'FATAL' ELSE 'UNKNOWN' END AS severity_name,
       class_text, CASE WHEN detail IS NULL OR trim(detail) = '' THEN class_text ELSE detail END AS detail_text, see_also
FROM s
"""

ROUTING_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, instance_id, severity, class_id FROM alarm_feed),
c(channel, min_sev) AS (VALUES ('sms', 4), ('mail', 3), ('syslog', 3), ('monitoring', 3)),
r AS (SELECT e.*, c.channel FROM e JOIN c ON e.severity >= c.min_sev),
x AS (SELECT r.*, unnest(CASE WHEN channel = 'sms' THEN ['oncall-a', 'oncall-b'] ELSE [NULL::VARCHAR] END) AS recipient
      FROM r)
SELECT event_id, channel, recipient, instance_id, severity, class_id,
       CASE WHEN channel = 'syslog' THEN CASE severity WHEN 0 THEN 'debug' WHEN 1 THEN 'info' WHEN 2 THEN 'notice'
            WHEN 3 THEN 'warning' WHEN 4 THEN 'err' WHEN 5 THEN 'crit' END END AS syslog_level
FROM x
"""

STORMS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, instance_id, class_id, ts FROM alarm_feed),
g AS (SELECT *, lag(ts) OVER (PARTITION BY instance_id, class_id ORDER BY ts, event_id) AS pts FROM e),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR epoch_us(ts) - epoch_us(pts) > 60000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY instance_id, class_id ORDER BY ts, event_id) AS isl FROM g)
SELECT instance_id, class_id, arg_min(event_id, (ts, event_id)) AS first_event_id, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) AS n
FROM s GROUP BY instance_id, class_id, isl HAVING count(*) >= 5
"""

LATE_ARRIVALS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, instance_id, ts FROM alarm_feed),
m AS (SELECT *, max(ts) OVER (PARTITION BY instance_id ORDER BY event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM e)
SELECT instance_id, count(*) AS n, count(*) FILTER (WHERE ts < pm) AS late,
       coalesce(max(CASE WHEN ts < pm THEN date_diff('second', ts, pm) END), 0) AS max_lag_s
FROM m GROUP BY instance_id
"""

DISTINCT_EXACT_SQL = """
SELECT instance_id, ts::DATE AS day, count(DISTINCT class_id) AS classes, count(DISTINCT detail) AS details
FROM alarm_feed GROUP BY ALL
"""
