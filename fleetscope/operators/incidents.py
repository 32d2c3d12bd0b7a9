"""Incidents: severe alarms, severe log messages and outages of an instance that lie close together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import sequence as seq

SEVERE = 4


def incident_report(alarms: DataFrame, log_alarms: DataFrame, outages: DataFrame, gap_s: int = 600,
                    severity: int = SEVERE) -> DataFrame:
    """One row per incident, with its span, what it consists of, its worst severity and its alarm classes.

    ``alarms`` holds each event once, ``log_alarms`` classified log lines with
    their ``event_ts``, ``outages`` spans.  A signal that starts more than
    ``gap_s`` seconds after everything before it has ended opens an incident.
    """
    def signals(rows: DataFrame, kind: str, start: str, end: str, coded: bool, *order: str) -> DataFrame:
        return rows.filter(F.col(start).isNotNull()).select(
            "instance_id", F.lit(kind).alias("kind"), F.col(start).alias("start_ts"), F.col(end).alias("end_ts"),
            *[(F.col(c) if coded else F.lit(None)).cast("int").alias(c) for c in ("severity", "class_id")],
            F.concat_ws(":", *order).alias("tie"))

    severe = F.col("severity") >= severity
    found = (signals(alarms.filter(severe), "alarm", "ts", "ts", True, "event_id")
             .union(signals(log_alarms.filter(severe), "log", "event_ts", "event_ts", True, "file", "line_no"))
             .union(signals(outages, "outage", "start_ts", "end_ts", False)).withColumn("day", F.to_date("start_ts")))
    order = ["start_ts", "kind", "tie"]
    ended = seq.running(found, ["instance_id"], "day", order, "end_ts", "ended", how="max", inclusive=False)
    opens = F.col("ended").isNull() | (F.col("start_ts") > F.timestamp_add("SECOND", F.lit(gap_s), "ended"))
    numbered = seq.running(ended.withColumn("opens", opens.cast("int")), ["instance_id"], "day", order, "opens", "incident")
    return numbered.groupBy("instance_id", "incident").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        *[F.count_if(F.col("kind") == kind).alias(name)
          for kind, name in (("alarm", "alarms"), ("log", "log_alarms"), ("outage", "outages"))],
        F.max("severity").alias("worst_severity"), F.sort_array(F.collect_set("class_id")).alias("class_ids")).drop("incident")
