"""Jobs for temporary space, statistics planning, settings, extents and per-database runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import activity, checks, statistics, tables, tempspace
from fleetscope.sources import server_state
from fleetscope.sources.tables import dedup, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def temp_object_classification(spark: SparkSession, root: str) -> DataFrame:
    return tempspace.temp_object_classification(
        server_state.temp_partitions(_t(spark, root, "server_states")),
        server_state.memory_pools(_t(spark, root, "session_states")), _t(spark, root, "session_snapshots"))


def sort_file_owners(spark: SparkSession, root: str) -> DataFrame:
    return tempspace.sort_file_owners(
        server_state.temp_partitions(_t(spark, root, "server_states")),
        server_state.memory_pools(_t(spark, root, "session_states")), _t(spark, root, "session_snapshots"))


def temp_space_attribution(spark: SparkSession, root: str) -> DataFrame:
    return tempspace.temp_space_attribution(temp_object_classification(spark, root), _t(spark, root, "dbspaces"))


def temp_space_overview(spark: SparkSession, root: str) -> DataFrame:
    return tempspace.temp_space_overview(temp_space_attribution(spark, root))


def temp_space_detail(spark: SparkSession, root: str) -> DataFrame:
    return tempspace.temp_space_detail(temp_space_attribution(spark, root))


def extents_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.extents_check(_t(spark, root, "partition_snapshots"))


def threshold_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Effective settings of every checked object: spaces, partitions and session users."""
    spaces = dedup(_t(spark, root, "dbspaces").select("instance_id", F.rtrim("name").alias("object")),
                   ["instance_id", "object"]).withColumn("task", F.lit("space"))
    parts = (_t(spark, root, "partition_snapshots")
             .select("instance_id", F.concat_ws(":", "dbsname", "tabname").alias("object")).distinct()
             .withColumn("task", F.lit("pages")))
    users = (_t(spark, root, "session_snapshots").select("instance_id", F.col("username").alias("object"))
             .distinct().withColumn("task", F.lit("memory")))
    return checks.resolve_thresholds(spaces.unionByName(parts).unionByName(users))


def table_selection(spark: SparkSession, root: str) -> DataFrame:
    return tables.table_selection(_t(spark, root, "partition_snapshots"))


def stale_tables(spark: SparkSession, root: str) -> DataFrame:
    return tables.stale_tables(_t(spark, root, "partition_snapshots"))


def statistics_maintenance(partitions: DataFrame, columns: DataFrame, indexes: DataFrame,
                           stat_change: float = 10.0, **selection) -> DataFrame:
    """Plan the statistics run of the fleet: selected tables that changed enough, with modes and running order.

    ``selection`` holds the lists of :func:`fleetscope.operators.tables.table_selection`.
    """
    chosen = tables.table_selection(partitions, **selection).select("instance_id", "partnum")
    due = tables.stale_tables(partitions, stat_change).withColumnRenamed("lockid", "partnum")
    return statistics.maintenance_run(due.join(chosen, ["instance_id", "partnum"], "left_semi"), columns, indexes)


def cache_sizing(spark: SparkSession, root: str) -> DataFrame:
    return tables.cache_sizing(_t(spark, root, "partition_snapshots"), _t(spark, root, "fleet_instances"))


def across_databases(spark: SparkSession, root: str) -> DataFrame:
    """The partition profile of every non-system database, tagged by database."""
    return activity.profile_all_databases(_t(spark, root, "partition_snapshots"), tables.SYSTEM_DATABASES)


def session_detail(spark: SparkSession, root: str) -> DataFrame:
    return activity.session_detail(_t(spark, root, "session_snapshots"), _t(spark, root, "thread_snapshots"),
                                   temp_object_classification(spark, root), _t(spark, root, "session_states"))
