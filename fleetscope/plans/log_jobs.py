"""Jobs over the server message logs: ingest, noise filter, alarm rules, availability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import availability as av
from fleetscope.operators import alarms, incidents, logrules
from fleetscope.session import new_work_dir
from fleetscope.sources import message_log as ml
from fleetscope.sources.tables import read_table
from fleetscope.sources.unload import write_unload


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "server_log")


def _instances(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fleet_instances")


def stamped_lines(spark: SparkSession, root: str) -> DataFrame:
    return ml.message_log_ingest(_log(spark, root))


def message_log_ingest(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Stamp the raw log, store it partitioned by instance and day, and return the stored lines."""
    path = dest or new_work_dir(spark, "stamped-log")
    ml.write_stamped(stamped_lines(spark, root), path)
    return spark.read.parquet(path).select(F.col("instance_id").cast("bigint"), "file", "line_no", "event_ts",
                                           "message", "collected_at")


def message_log_noise_filter(spark: SparkSession, root: str) -> DataFrame:
    return ml.noise_filter(_log(spark, root))


def log_alarm_classification(spark: SparkSession, root: str) -> DataFrame:
    return logrules.log_alarm_classification(_log(spark, root), _instances(spark, root),
                                             read_table(spark, root, "log_rules"))


def checkpoint_schedule_alarms(spark: SparkSession, root: str) -> DataFrame:
    return logrules.checkpoint_schedule_alarms(stamped_lines(spark, root), _instances(spark, root))


def uptime_intervals(spark: SparkSession, root: str) -> DataFrame:
    return av.uptime_intervals(stamped_lines(spark, root))


def outage_report(spark: SparkSession, root: str) -> DataFrame:
    events = alarms.unique_events(read_table(spark, root, "alarm_feed"))
    return av.outage_report(av.state_intervals(stamped_lines(spark, root)), events)


def incident_report(spark: SparkSession, root: str, gap_s: int = 600) -> DataFrame:
    """Severe alarms, severe log messages and outages grouped into incidents, for on-call review."""
    lines, events = stamped_lines(spark, root), alarms.unique_events(read_table(spark, root, "alarm_feed"))
    severe = log_alarm_classification(spark, root).filter(F.col("severity") >= incidents.SEVERE)
    return incidents.incident_report(
        events, severe.join(lines.select(*ml.LINE_KEY, "event_ts"), ml.LINE_KEY),
        av.outage_report(av.state_intervals(lines), events), gap_s)


def interval_clip(spark: SparkSession, root: str) -> DataFrame:
    return av.clip_intervals(uptime_intervals(spark, root))


def availability_report(spark: SparkSession, root: str) -> DataFrame:
    return av.availability(interval_clip(spark, root))


def interval_timeline(spark: SparkSession, root: str) -> DataFrame:
    return av.interval_timeline(uptime_intervals(spark, root), _instances(spark, root))


def uptime_report(spark: SparkSession, root: str, start: dt.date = av.DEFAULT_WINDOW[0],
                  stop: dt.date = av.DEFAULT_WINDOW[1], hardware_downtime_s: int = 0,
                  dest: str | None = None) -> DataFrame:
    """The whole log-to-availability job for all instances.

    Noise lines are dropped before stamping, the intervals are written as a
    table, and the per-instance report is exported as unload text beside it.
    """
    out = dest or new_work_dir(spark, "uptime")
    lines = ml.drop_noise(ml.unique_lines(_log(spark, root)))
    intervals = av.uptime_intervals(ml.stamp_lines(lines))
    intervals.write.mode("overwrite").parquet(f"{out}/intervals")
    stored = spark.read.parquet(f"{out}/intervals")
    report = (av.availability(av.clip_intervals(stored, start, stop), hardware_downtime_s)
              .join(_instances(spark, root).select("instance_id", "server"), "instance_id", "left")
              .select("instance_id", "server", "span_s", "online_s", "offline_s", "uptime_pct"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    final = spark.read.parquet(f"{out}/report")
    write_unload(final.orderBy("instance_id"), f"{out}/export")
    return final.select("instance_id", "server", "span_s", "online_s", "offline_s",
                        F.col("uptime_pct").cast("decimal(9,5)"))
