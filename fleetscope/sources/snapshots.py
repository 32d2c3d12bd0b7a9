"""Loading snapshot captures: stored copies removed, and a per-snapshot load report."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.sources.tables import SNAPSHOT, write_by_day

SNAPSHOT_TABLES = ["dbspaces", "dbchunks", "partition_snapshots", "session_snapshots", "thread_snapshots",
                   "lock_snapshots"]


def dedup_with_counts(df: DataFrame) -> DataFrame:
    """Distinct rows with ``day`` and ``_copies``, the number of times each row arrived.

    Rows are hash-partitioned by ``(instance_id, day)`` once; the grouping on
    all columns reuses that partitioning, and so does the partitioned write,
    so each task writes whole day folders and there is a single shuffle.
    """
    cols = df.columns
    return (df.withColumn("day", F.to_date("snapshot_ts")).repartition("instance_id", "day")
            .groupBy("instance_id", "day", *[c for c in cols if c != "instance_id"])
            .agg(F.count(F.lit(1)).alias("_copies")))


def load_report(name: str, counted: DataFrame) -> DataFrame:
    """Per snapshot of one table: rows that arrived, rows kept, rows dropped."""
    return counted.groupBy(*SNAPSHOT).agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("kept")) \
        .select(F.lit(name.lower()).alias("table_name"), *SNAPSHOT, "rows", "kept",
                (F.col("rows") - F.col("kept")).alias("dropped"))


def load_snapshot_table(name: str, df: DataFrame, dest: str) -> DataFrame:
    """Write one snapshot table without copies, partitioned by instance and day; return its report rows.

    The distinct rows are persisted once and feed both the table write and the
    report; a rerun overwrites the days it covers.
    """
    counted = dedup_with_counts(df).persist(StorageLevel.MEMORY_AND_DISK)
    write_by_day(counted.drop("_copies"), f"{dest}/{name}")
    return load_report(name, counted)


def snapshot_load_report_sql(tables=SNAPSHOT_TABLES) -> str:
    parts = [f"""SELECT '{t}' AS table_name, a.instance_id, a.snapshot_ts, a.rows, k.kept, a.rows - k.kept AS dropped
FROM (SELECT instance_id, snapshot_ts, count(*) AS rows FROM {t} GROUP BY ALL) a
JOIN (SELECT instance_id, snapshot_ts, count(*) AS kept FROM (SELECT DISTINCT * FROM {t}) GROUP BY ALL) k
  USING (instance_id, snapshot_ts)""" for t in tables]
    return "\nUNION ALL\n".join(parts)
