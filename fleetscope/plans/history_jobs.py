"""Jobs over stored histories: checkpoints, statistics, snapshot loads, unload files, findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import clock_text
from fleetscope.operators import checkpoints, histograms, statistics
from fleetscope.operators.findings import fleet_findings as run_checks
from fleetscope.session import list_dirs, new_work_dir
from fleetscope.sources import snapshots, unload
from fleetscope.sources.tables import read_table

DATABASE = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]


def checkpoint_history_merge(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Upsert the checkpoint collections into the merged table at ``dest`` and return it.

    Each upsert writes a new version folder; the newest one is the table.
    """
    dest = dest or new_work_dir(spark, "checkpoints")
    current = _latest_version(spark, dest)
    target = spark.read.parquet(current) if current else None
    merged = checkpoints.upsert_merged(target, read_table(spark, root, "checkpoint_history"))
    version = f"{dest}/v{_version_no(current) + 1:06d}"
    merged.write.parquet(version)
    return spark.read.parquet(version).select(*checkpoints.MERGED_COLUMNS)


def _version_no(path: str | None) -> int:
    return int(path.rsplit("/v", 1)[1]) if path else 0


def _latest_version(spark: SparkSession, dest: str) -> str | None:
    names = [n for n in list_dirs(spark, dest) if n.startswith("v")]
    return f"{dest}/{names[-1]}" if names else None


def checkpoint_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return checkpoints.duration_quantiles(read_table(spark, root, "checkpoint_history"))


def column_statistics(spark: SparkSession, root: str) -> DataFrame:
    return statistics.column_statistics(read_table(spark, root, "session_snapshots"))


def exact_histogram(spark: SparkSession, root: str) -> DataFrame:
    return statistics.exact_histogram(read_table(spark, root, "session_snapshots"))


def sampled_histogram(spark: SparkSession, root: str) -> DataFrame:
    return statistics.sampled_histogram(read_table(spark, root, "session_snapshots"))


def database_statistics(spark: SparkSession, root: str, resolution: float = 0.5) -> DataFrame:
    """Nulls and distribution of every column of the order database, whatever its type."""
    return histograms.database_statistics({name: read_table(spark, root, name) for name in DATABASE}, resolution)


def snapshot_load_report(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the six snapshot tables without copies and return the load report as written."""
    from concurrent.futures import ThreadPoolExecutor
    dest = dest or new_work_dir(spark, "snapshots")
    # The six tables are independent: their jobs are submitted together and share the cluster.
    with ThreadPoolExecutor(max_workers=len(snapshots.SNAPSHOT_TABLES)) as pool:
        parts = list(pool.map(lambda name: snapshots.load_snapshot_table(name, read_table(spark, root, name), dest),
                              snapshots.SNAPSHOT_TABLES))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    report.write.mode("overwrite").parquet(f"{dest}/_load_report")
    return spark.read.parquet(f"{dest}/_load_report")


def unload_export(spark: SparkSession, root: str, dest: str | None = None, compression: str | None = None) -> DataFrame:
    """Write the alarm feed as unload text and return each row's line beside its event id."""
    dest = dest or new_work_dir(spark, "unload")
    feed = read_table(spark, root, "alarm_feed")
    unload.write_unload(feed, dest, compression=compression)
    return unload.to_unload_lines(feed, keep=("event_id",))


def unload_import(spark: SparkSession, root: str) -> DataFrame:
    """Export the alarm feed as unload text, then load the files back into typed rows."""
    dest = new_work_dir(spark, "unload")
    feed = read_table(spark, root, "alarm_feed")
    unload.write_unload(feed, dest)
    return unload.read_unload(spark, dest, feed.schema)


def trace_archive(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Archive every traced statement once, in one folder of unload text per day, and return the archive as read back.

    Several captures may hold a statement; the latest counts.  A rerun replaces
    the days it writes.  Records that do not come back as written are an error.
    """
    dest = dest or new_work_dir(spark, "traces")
    trace = read_table(spark, root, "sql_trace")
    latest = trace.groupBy("instance_id", "sql_id").agg(F.max_by(F.struct(*trace.columns), "snapshot_ts").alias("t"))
    day = F.date_from_unix_date(F.floor(F.col("finished") / 86400).cast("int"))
    kept = latest.select("t.*")
    (unload.to_unload_lines(kept, keep=("finished",)).select("line", day.alias("day"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").text(dest))
    back = unload.read_unload(spark, dest, trace.schema)
    days = kept.select(day.alias("day")).distinct()

    def digest(rows: DataFrame) -> tuple:
        return unload.to_unload_lines(rows).agg(F.count("*"), F.sum(F.xxhash64("line").cast("decimal(38,0)"))).first()

    if digest(kept) != digest(back.withColumn("day", day).join(days, "day", "left_semi").drop("day")):
        raise RuntimeError(f"the archive in {dest} differs from the traces written")
    return back.select("instance_id", "sql_id", day.alias("day"), "snapshot_ts", "sid", "dbname", "stmt_type", "statement",
                       "finished", "runtime", "bufreads", "pagreads", "bufwrites", "pagwrites", "sorts", "disksorts")


def fleet_findings(spark: SparkSession, root: str, dest: str | None = None, cycle: str | None = None) -> DataFrame:
    """Run the snapshot checks of a monitoring cycle (default: every cycle) and append the findings.

    Findings are written partitioned by day and cycle with dynamic partition
    overwrite, so rerunning a cycle replaces exactly its findings.
    """
    dest = dest or new_work_dir(spark, "findings")
    found = run_checks(spark, root, cycle)
    (found.withColumn("day", F.to_date("snapshot_ts"))
     .withColumn("cycle", F.regexp_replace(clock_text("snapshot_ts"), "[^0-9]", ""))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "cycle").parquet(dest))
    out = spark.read.parquet(dest)
    if cycle:
        out = out.filter(F.col("snapshot_ts") == F.lit(cycle).cast("timestamp_ntz"))
    return out.select("instance_id", "snapshot_ts", "check", "object", "color", "severity")


def daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Worst color per instance, day and check over all snapshot checks (computed, not stored)."""
    from fleetscope.operators.findings import daily_health as summarize
    return summarize(run_checks(spark, root))


TRACE_ARCHIVE_SQL = """
SELECT instance_id, sql_id, CAST(make_timestamp(finished * 1000000) AS DATE) AS day, date_trunc('second', snapshot_ts),
       sid, nullif(dbname, ''), nullif(stmt_type, ''), nullif(statement, ''), finished, runtime, bufreads, pagreads,
       bufwrites, pagwrites, sorts, disksorts
FROM sql_trace QUALIFY row_number() OVER (PARTITION BY instance_id, sql_id ORDER BY snapshot_ts DESC) = 1
"""
