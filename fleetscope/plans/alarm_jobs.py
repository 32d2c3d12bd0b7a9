"""Jobs over the alarm feed: suppression, enrichment, routing, dispatch, storms and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import alarms, logs
from fleetscope.session import new_work_dir
from fleetscope.sources.tables import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alarm_feed")


def alarm_repeat_suppression(spark: SparkSession, root: str) -> DataFrame:
    return alarms.repeat_suppression(_feed(spark, root))


def alarm_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return alarms.alarm_enrichment(_feed(spark, root))


def alarm_routing(spark: SparkSession, root: str) -> DataFrame:
    return alarms.alarm_routing(_feed(spark, root))


def write_outbox(outbox: DataFrame, path: str) -> None:
    """Write the outbox table; the same input always writes the same rows (overwrite)."""
    outbox.write.mode("overwrite").partitionBy("channel").parquet(path)


def alarm_dispatch(spark: SparkSession, root: str, outbox_path: str | None = None) -> DataFrame:
    """Suppress, enrich and route the feed, write the outbox table and return it as read back."""
    path = outbox_path or new_work_dir(spark, "alarm-outbox")
    write_outbox(alarms.alarm_dispatch(_feed(spark, root)), path)
    cols = ["event_id", "channel", "recipient", "instance_id", "ts", "severity", "severity_name", "class_id",
            "message"]
    return spark.read.parquet(path).select(*cols)


def alarm_storms(spark: SparkSession, root: str) -> DataFrame:
    return alarms.alarm_storms(_feed(spark, root))


def alarm_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return alarms.alarm_daily_counts(_feed(spark, root))


def alarm_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return alarms.alarm_late_arrivals(_feed(spark, root))


def alarm_distinct_classes_approx(spark: SparkSession, root: str) -> DataFrame:
    return alarms.alarm_distinct_classes_approx(_feed(spark, root))


def alert_purge(spark: SparkSession, root: str) -> DataFrame:
    return alarms.alert_purge(_feed(spark, root))


def alarm_log_state(spark: SparkSession, root: str) -> DataFrame:
    return logs.alarm_log_state(alarms.unique_events(_feed(spark, root)), read_table(spark, root, "server_states"),
                                read_table(spark, root, "thread_snapshots"))
