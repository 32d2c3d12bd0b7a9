"""Checkpoint history: merging repeated ring-buffer collections, duration quantiles.

Each collection reads the server's checkpoint ring buffer, so one checkpoint
(``instance_id``, ``clock_time``) appears in several collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import from_epoch

KEY = ["instance_id", "clock_time"]
MERGED_COLUMNS = ["instance_id", "clock_time", "cp_time", "first_seen", "last_seen", "times_seen"]


def merge_observations(observations: DataFrame) -> DataFrame:
    """One row per checkpoint: longest duration seen, first and last collection, times seen, and all collections.

    A checkpoint stays in the ring buffer for a few collections only, so ``seen_at`` is short.
    """
    return observations.groupBy(*KEY).agg(
        F.max("cp_time").alias("cp_time"), F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"), F.count(F.lit(1)).alias("times_seen"),
        F.collect_set("collected_at").alias("seen_at"))


def upsert_merged(target: DataFrame | None, observations: DataFrame) -> DataFrame:
    """The merged table after adding a batch of observations to ``target``.

    Observations of a collection that is already merged for their checkpoint
    are skipped, so replaying a batch changes nothing, and collections may
    arrive in any order.  Target and batch are combined per key by one
    aggregation over their union (no row-level updates).
    """
    if target is None:
        return merge_observations(observations)
    fresh = (observations.join(target.select(*KEY, "seen_at"), KEY, "left")
             .filter(F.col("seen_at").isNull() | ~F.array_contains("seen_at", F.col("collected_at"))).drop("seen_at"))
    parts = merge_observations(fresh).unionByName(target.select(*MERGED_COLUMNS, "seen_at"))
    return parts.groupBy(*KEY).agg(
        F.max("cp_time").alias("cp_time"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("times_seen").cast("long").alias("times_seen"),
        F.flatten(F.collect_list("seen_at")).alias("seen_at"))


def duration_quantiles(checkpoints: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile checkpoint duration per instance and UTC day.

    ``percentile_approx`` returns actual values whose rank is within
    ``1 / accuracy`` of the target; it is a mergeable sketch, so partial
    aggregation happens before the shuffle.
    """
    ck = checkpoints.select("instance_id", "clock_time", "cp_time").distinct()
    q = ck.groupBy("instance_id", F.to_date(from_epoch("clock_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("cp_time", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return q.select("instance_id", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"))


MERGE_SQL = """
SELECT instance_id, clock_time, max(cp_time) AS cp_time, min(collected_at) AS first_seen,
       max(collected_at) AS last_seen, count(*) AS times_seen
FROM checkpoint_history GROUP BY instance_id, clock_time
"""
