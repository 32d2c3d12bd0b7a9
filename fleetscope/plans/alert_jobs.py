"""Alert jobs: space, thread-state and checkpoint alert tracking, the alert ledger, backup digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import alarms, alerts, checks, storage
from fleetscope.plans import snapshot_jobs, storage_jobs
from fleetscope.session import checkpoint_root, list_dirs, new_work_dir
from fleetscope.sources.tables import read_table

# Limits in percent for all spaces (under None) and for single ones; what a space lacks comes from the former.
SPACE_LIMITS = {None: {"yellow": 85}, "datadbs01": {"yellow": 60, "red": 75}}
SPACE_ALARM_CLASS = 908


def space_alerts(spark: SparkSession, root: str) -> DataFrame:
    runs = checks.monitoring_runs(read_table(spark, root, "dbspaces"))
    return alerts.level_alerts(storage_jobs.space_check(spark, root), runs).select(*alerts.OUT_COLUMNS)


def session_state_alerts(spark: SparkSession, root: str) -> DataFrame:
    found = snapshot_jobs.session_state_check(spark, root).withColumnRenamed("state", "object")
    return alerts.escalating_alerts(found, found.select("instance_id", "snapshot_ts"))


def checkpoint_alerts(spark: SparkSession, root: str) -> DataFrame:
    found = snapshot_jobs.checkpoint_duration_check(spark, root).withColumn("object", F.lit("checkpoint"))
    return alerts.latched_alerts(found, found.select("instance_id", "snapshot_ts"))


def alert_ledger(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Derive the space alert ledger, replace the stored ledger table with it, and return it."""
    dest = dest or new_work_dir(spark, "alert-ledger")
    alerts.alert_ledger(space_alerts(spark, root)).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def backup_alert_digest(spark: SparkSession, root: str) -> DataFrame:
    spaces = read_table(spark, root, "dbspaces")
    found = storage.backup_check(spaces).withColumn("object", F.concat_ws(":", "object", "rule"))
    runs = checks.monitoring_runs(spaces)
    return alerts.backup_alert_digest(alerts.escalating_alerts(found, runs))


def space_notifications(spark: SparkSession, root: str, dest: str | None = None,
                        limits: dict[str | None, dict[str, float]] | None = None) -> DataFrame:
    """Space monitoring end to end: limits per space, check, alert tracking, one notification per channel.

    The state of every alert replaces ``dest/alerts``.  Notifications not yet
    in the outbox below ``dest/outbox`` are added to it as a run of their own,
    so a repeated run notifies nobody twice.  Returns the whole outbox.
    """
    checkpoint_root(spark)
    dest = dest or new_work_dir(spark, "space-notifications")
    limits = SPACE_LIMITS if limits is None else limits

    def limit(color: str, default: float) -> F.Column:
        own = [F.when(F.col("object") == name, F.lit(float(v[color]))) for name, v in limits.items()
               if name is not None and color in v]
        return F.coalesce(*own, F.lit(float(limits.get(None, {}).get(color, default))))

    spaces = read_table(spark, root, "dbspaces")
    found = storage.space_check(spaces, read_table(spark, root, "dbchunks"), red=limit("red", 95), yellow=limit("yellow", 90))
    steps = alerts.level_alerts(found, checks.monitoring_runs(spaces)).select(*alerts.OUT_COLUMNS).checkpoint()
    alerts.alert_ledger(steps).write.mode("overwrite").parquet(f"{dest}/alerts")
    due = steps.filter("notify").withColumn("class_id", F.lit(SPACE_ALARM_CLASS))
    runs = list_dirs(spark, f"{dest}/outbox")
    if runs:
        sent = spark.read.parquet(*[f"{dest}/outbox/{r}" for r in runs])
        key = ["instance_id", "snapshot_ts", "object"]
        due = due.join(sent.select(*key), key, "left_anti")
    alarms.route(due).select("instance_id", "snapshot_ts", "object", "channel", "recipient", "class_id", "action", "color",
                             "severity").write.mode("overwrite").parquet(f"{dest}/outbox/run-{len(runs):08d}")
    return spark.read.parquet(*[f"{dest}/outbox/{r}" for r in list_dirs(spark, f"{dest}/outbox")])
