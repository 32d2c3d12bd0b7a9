"""Availability: online and offline intervals from message logs, clipping, uptime figures.

The interval state machine reduces to ordered window steps.  Once an
instance's first on-line or shutdown message is seen its state is known, and
from then on the state after each state message follows from the message
alone (start-up and shutdown leave it offline, on-line and secondary messages
leave it online).  An interval opens at:

- an on-line message when the prior state is not online,
- a secondary-operational message when the prior state is offline,
- every shutdown or panic message (offline from there),
- a start-up message while online (a crash): offline from the previous heartbeat.

Each interval closes where the next one opens, and the last at the instance's
last heartbeat.  All ordered steps run per ``(instance, day)`` with a carry
across days (:mod:`fleetscope.functions.sequence`), never per instance alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import sequence as seq
from fleetscope.functions.columns import epoch_seconds

# Message prefixes of the state events.
STARTUP = ("Server initialization begun", "Shared memory segments attached", "Fast recovery started")
ONLINE = ("Server entered On-Line mode",)
SECONDARY = ("Secondary server operational",)
PANIC = "PANIC"
STOP = ("Server shutdown complete", PANIC)
HEARTBEAT = ("Checkpoint",)

DEFAULT_WINDOW = (dt.date(2026, 3, 2), dt.date(2026, 3, 27))

ORDER = ["event_ts", "file", "line_no"]


def _starts(col: str, prefixes: Sequence[str]) -> F.Column:
    cond = None
    for p in prefixes:
        c = F.col(col).startswith(p)
        cond = c if cond is None else cond | c
    return cond


def state_intervals(stamped: DataFrame) -> DataFrame:
    """Intervals of every instance from its stamped log lines, each with its cause and the state that follows it.

    ``cause`` is ``stop``, ``panic`` or ``crash`` for offline intervals, else null.
    """
    kind = (F.when(_starts("message", STARTUP), "S").when(_starts("message", ONLINE), "O")
            .when(_starts("message", SECONDARY), "C").when(_starts("message", STOP), "X")
            .when(_starts("message", HEARTBEAT), "H"))
    cause = F.when(F.col("message").startswith(PANIC), "panic").when(kind == "X", "stop").when(kind == "S", "crash")
    # One pattern picks the lines, so that most messages are looked at once and not for every prefix.
    known = F.col("message").rlike(f"^(?:{'|'.join((*STARTUP, *ONLINE, *SECONDARY, *STOP, *HEARTBEAT))})")
    beats = (stamped.filter(F.col("event_ts").isNotNull() & known)
             .select("instance_id", *ORDER, kind.alias("kind"), cause.alias("cause"))
             .withColumn("day", F.to_date("event_ts")))
    keys = ["instance_id"]
    state_kind = F.when(F.col("kind") != "H", F.col("kind"))
    beats = seq.sequence_pass(beats, keys, "day", ORDER, [
        ("hb_event_ts", "lag", "event_ts"),
        ("prev_kind", "last_before", state_kind),
        ("_known", "max_before", F.when(F.col("kind").isin("O", "X"), 1).otherwise(0)),
    ])
    last_beat = beats.groupBy("instance_id").agg(F.max("event_ts").alias("last_beat"))
    prior = (F.when(F.coalesce(F.col("_known"), F.lit(0)) == 0, F.lit("unknown"))
             .when(F.col("prev_kind").isin("O", "C"), F.lit("online")).otherwise(F.lit("offline")))
    states = beats.filter(F.col("kind") != "H").withColumn("prior", prior)
    k = F.col("kind")
    opens = ((k == "X") | ((k == "O") & (F.col("prior") != "online"))
             | ((k == "C") & (F.col("prior") == "offline")) | ((k == "S") & (F.col("prior") == "online")))
    starts = (states.filter(opens)
              .withColumn("state", F.when(k.isin("O", "C"), "online").otherwise("offline"))
              .withColumn("start_ts", F.when(k == "S", F.col("hb_event_ts")).otherwise(F.col("event_ts")))
              .select("instance_id", *ORDER, "day", "state", "start_ts", "cause"))
    starts = seq.following(starts, keys, "day", ORDER, ["start_ts", "state"], prefix="next_")
    return (starts.join(last_beat, "instance_id", "left")
            .select("instance_id", "state", "start_ts",
                    F.coalesce(F.col("next_start_ts"), F.col("last_beat")).alias("end_ts"), "cause", "next_state"))


def uptime_intervals(stamped: DataFrame) -> DataFrame:
    """Online and offline intervals of every instance from its stamped log lines."""
    return state_intervals(stamped).select("instance_id", "state", "start_ts", "end_ts")


def outage_report(intervals: DataFrame, events: DataFrame, lookback_s: int = 3600) -> DataFrame:
    """Every outage with its cause, length and recovery, and the alarms in the ``lookback_s`` seconds before it.

    ``intervals`` are rows of :func:`state_intervals` and ``events`` the
    alarms, each once.  Both meet in time slots of the lookback's length, of
    which an outage touches at most two.
    """
    outages = (intervals.filter(F.col("state") == "offline")
               .select("instance_id", "start_ts", "end_ts", (epoch_seconds("end_ts") - epoch_seconds("start_ts"))
                       .alias("duration_s"), "cause", F.coalesce(F.col("next_state") == "online", F.lit(False))
                       .alias("recovered")).checkpoint())
    slot = F.floor(epoch_seconds("start_ts") / lookback_s)
    since = F.timestamp_add("SECOND", F.lit(-lookback_s), "start_ts")
    before = (outages.select("instance_id", "start_ts", F.explode(F.array(slot - 1, slot)).alias("slot"))
              .join(events.select("instance_id", "ts", "severity", F.floor(epoch_seconds("ts") / lookback_s).alias("slot")),
                    ["instance_id", "slot"])
              .filter((F.col("ts") >= since) & (F.col("ts") < F.col("start_ts")))
              .groupBy("instance_id", "start_ts").agg(F.count("*").alias("alarms"),
                                                      F.max("severity").alias("worst_severity")))
    return outages.join(before, ["instance_id", "start_ts"], "left").select(
        "instance_id", "start_ts", "end_ts", "duration_s", "cause", "recovered",
        F.coalesce("alarms", F.lit(0)).alias("alarms"), "worst_severity")


def clip_intervals(intervals: DataFrame, start: dt.date = DEFAULT_WINDOW[0],
                   stop: dt.date = DEFAULT_WINDOW[1]) -> DataFrame:
    """Intervals cut to the window from ``start`` 00:00:00 to ``stop`` 23:59:59 (whole days)."""
    if start > stop:
        raise ValueError("start must not be after stop")
    lo = F.lit(dt.datetime.combine(start, dt.time(0, 0, 0))).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(stop, dt.time(23, 59, 59))).cast("timestamp_ntz")
    return (intervals.filter((F.col("start_ts") <= hi) & (F.col("end_ts") >= lo))
            .select("instance_id", "state", F.greatest("start_ts", lo).alias("start_ts"),
                    F.least("end_ts", hi).alias("end_ts")))


def availability(intervals: DataFrame, hardware_downtime_s: int = 0) -> DataFrame:
    """Span, online and offline seconds and uptime percentage (truncated to 5 decimals) per instance."""
    secs = epoch_seconds("end_ts") - epoch_seconds("start_ts")
    a = intervals.groupBy("instance_id").agg(
        F.min("start_ts").alias("first_start"), F.max("end_ts").alias("last_end"),
        F.sum(F.when(F.col("state") == "online", secs).otherwise(0)).alias("online_s"),
        F.sum(F.when(F.col("state") == "offline", secs).otherwise(0)).alias("offline_s"))
    span = epoch_seconds("last_end") - epoch_seconds("first_start")
    a = a.withColumn("span_s", span.cast("long"))
    div = F.col("span_s") - F.lit(hardware_downtime_s)
    scaled = F.floor(F.col("online_s").cast("decimal(38,0)") * F.lit(10_000_000) / div.cast("decimal(38,0)"))
    pct = F.when(div > 0, (scaled.cast("decimal(38,0)") / F.lit(100_000)).cast("decimal(9,5)"))
    return a.select("instance_id", "first_start", "last_end", "span_s", F.col("online_s").cast("long"),
                    F.col("offline_s").cast("long"), pct.alias("uptime_pct"))


def interval_timeline(intervals: DataFrame, instances: DataFrame) -> DataFrame:
    """Every interval with the instance's server and host and its elapsed seconds."""
    inst = instances.select("instance_id", "server", "host")
    return (intervals.join(inst, "instance_id", "left")
            .select("instance_id", "server", "host", "state", "start_ts", "end_ts",
                    (epoch_seconds("end_ts") - epoch_seconds("start_ts")).alias("elapsed_s")))


def heartbeat_intervals(history: DataFrame, instances: DataFrame, instance_ids: Sequence[int] | None = None,
                        server: str | None = None, host: str | None = None, group: str | None = None) -> DataFrame:
    """Intervals from a stored history of periodic server-mode records.

    ``history`` holds ``(instance_id, ts, mode)`` rows; modes 2 and 5 are
    online, 0 offline, others leave the state unchanged.  Consecutive records
    of one state form an interval from its first record to the first record
    of the next state (or its own last record).  Instances are chosen by id,
    by server and host, or by group membership (``left_semi``).
    """
    inst = instances
    if instance_ids:
        inst = inst.filter(F.col("instance_id").isin(list(instance_ids)))
    if server:
        inst = inst.filter(F.col("server") == server)
    if host:
        inst = inst.filter(F.lower("host") == host.lower())
    if group:
        inst = inst.filter(F.array_contains(F.coalesce("groups", F.array().cast("array<string>")), group))
    h = history.join(inst.select("instance_id"), "instance_id", "left_semi")
    h = (h.withColumn("state", F.when(F.col("mode").isin(2, 5), "online").when(F.col("mode") == 0, "offline"))
         .filter(F.col("state").isNotNull()).withColumn("day", F.to_date("ts")))
    h = seq.previous(h, ["instance_id"], "day", ["ts"], ["state"])
    firsts = h.filter(F.col("prev_state").isNull() | (F.col("prev_state") != F.col("state")))
    firsts = seq.following(firsts, ["instance_id"], "day", ["ts"], ["ts"], prefix="next_")
    last = h.groupBy("instance_id").agg(F.max("ts").alias("last_ts"))
    return (firsts.join(last, "instance_id")
            .select("instance_id", "state", F.col("ts").alias("start_ts"),
                    F.coalesce("next_ts", "last_ts").alias("end_ts")))
