"""One findings table from all snapshot health checks of a monitoring cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import color_severity
from fleetscope.operators import checks, storage
from fleetscope.sources.tables import read_table

FINDING_COLUMNS = ["instance_id", "snapshot_ts", "check", "object", "color", "severity"]


def _cycle(df: DataFrame, cycle: str | None) -> DataFrame:
    return df.filter(F.col("snapshot_ts") == F.lit(cycle).cast("timestamp_ntz")) if cycle else df


def fleet_findings(spark: SparkSession, root: str, cycle: str | None = None) -> DataFrame:
    """Space, backup, page, session-memory and checkpoint findings, healthy objects included.

    With ``cycle`` (a snapshot time) every input is filtered to that snapshot
    before anything else, so the filter reaches each Parquet scan.
    """
    spaces = _cycle(read_table(spark, root, "dbspaces"), cycle)
    chunks = _cycle(read_table(spark, root, "dbchunks"), cycle)
    parts = _cycle(read_table(spark, root, "partition_snapshots"), cycle)
    sessions = _cycle(read_table(spark, root, "session_snapshots"), cycle)
    space = storage.space_check(spaces, chunks).select(
        "instance_id", "snapshot_ts", F.lit("space").alias("check"), "object", "color", "severity")
    backup = storage.backup_check(spaces).select(
        "instance_id", "snapshot_ts", F.lit("backup").alias("check"),
        F.concat_ws(":", "object", "rule").alias("object"),
        F.when(F.col("breach"), F.lit("RED")).alias("color"), "severity")
    pages = storage.page_check(parts).select(
        "instance_id", "snapshot_ts", F.lit("pages").alias("check"), F.col("partnum").cast("string").alias("object"),
        "color", "severity")
    memory = checks.session_memory_check(sessions).select(
        "instance_id", "snapshot_ts", F.lit("memory").alias("check"), F.col("sid").cast("string").alias("object"),
        "color", "severity")
    runs = checks.monitoring_runs(read_table(spark, root, "dbspaces"))
    ck = _cycle(checks.checkpoint_duration_check(read_table(spark, root, "checkpoint_history"), runs), cycle)
    ckpt = ck.select("instance_id", "snapshot_ts", F.lit("checkpoint").alias("check"),
                     F.lit("checkpoint").alias("object"), "color", color_severity(F.col("color")).alias("severity"))
    return space.unionByName(backup).unionByName(pages).unionByName(memory).unionByName(ckpt)


def fleet_findings_sql(space_sql: str, backup_sql: str, page_sql: str, memory_sql: str, checkpoint_sql: str) -> str:
    return f"""
SELECT instance_id, snapshot_ts, 'space' AS "check", object, color, severity FROM ({space_sql})
UNION ALL
SELECT instance_id, snapshot_ts, 'backup', object || ':' || rule, CASE WHEN breach THEN 'RED' END, severity
FROM ({backup_sql})
UNION ALL
SELECT instance_id, snapshot_ts, 'pages', partnum::VARCHAR, color, severity FROM ({page_sql})
UNION ALL
SELECT instance_id, snapshot_ts, 'memory', sid::VARCHAR, color, severity FROM ({memory_sql})
UNION ALL
SELECT instance_id, snapshot_ts, 'checkpoint', 'checkpoint', color,
       CASE color WHEN 'RED' THEN 4 WHEN 'YELLOW' THEN 3 END FROM ({checkpoint_sql})
"""


def daily_health(findings: DataFrame) -> DataFrame:
    """Per instance, day and check: the worst color seen and how many findings were red or yellow."""
    rank = F.when(F.col("color") == "RED", 2).when(F.col("color") == "YELLOW", 1).otherwise(0)
    g = findings.groupBy("instance_id", F.to_date("snapshot_ts").alias("day"), "check").agg(
        F.max(rank).alias("_w"), F.count_if(F.col("color") == "RED").alias("red"),
        F.count_if(F.col("color") == "YELLOW").alias("yellow"), F.count(F.lit(1)).alias("checked"))
    return g.select("instance_id", "day", "check",
                    F.when(F.col("_w") == 2, "RED").when(F.col("_w") == 1, "YELLOW").alias("worst"),
                    "red", "yellow", "checked")


def daily_health_sql(findings_sql: str) -> str:
    return f"""
WITH f AS ({findings_sql})
SELECT instance_id, snapshot_ts::DATE AS day, "check",
       CASE WHEN bool_or(color = 'RED') THEN 'RED' WHEN bool_or(color = 'YELLOW') THEN 'YELLOW' END AS worst,
       sum(CASE WHEN color = 'RED' THEN 1 ELSE 0 END)::BIGINT AS red,
       sum(CASE WHEN color = 'YELLOW' THEN 1 ELSE 0 END)::BIGINT AS yellow, count(*) AS checked
FROM f GROUP BY ALL
"""
