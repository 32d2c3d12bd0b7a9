"""Table-level planning: tables due a statistics run, change tracking, cache sizing, per-database runs.

Tables are the main partitions of the partition snapshots (``partnum =
lockid``); a table's fragments and indexes share its ``lockid``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.sources.tables import SNAPSHOT

SYSTEM_DATABASES = ("sysmaster", "sysutils", "sysuser", "sysadmin", "sysha", "syscdr")
CHANGE_COUNTERS = ("iswrites", "isrewrites", "isdeletes")


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of each instance's newest snapshot (a semi join against a per-instance maximum)."""
    latest = df.groupBy("instance_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return df.join(latest, SNAPSHOT, "left_semi")


def table_selection(partitions: DataFrame, include: Sequence[str | tuple[str, str]] = (),
                    exclude: Sequence[str | tuple[str, str]] = (), databases: Sequence[str] = (),
                    include_system: bool = False) -> DataFrame:
    """Base tables of each instance's newest snapshot, kept or dropped by name or (name, owner).

    System catalogs (names starting ``sys``) and system databases are left
    out unless ``include_system``.  Lists are small literal tables joined with
    ``left_semi`` / ``left_anti``.
    """
    spark = partitions.sparkSession
    t = latest_snapshot(partitions).filter(F.col("partnum") == F.col("lockid"))
    if not include_system:
        t = t.filter(~F.col("tabname").startswith("sys") & ~F.col("dbsname").isin(list(SYSTEM_DATABASES)))
    if databases:
        t = t.filter(F.col("dbsname").isin(list(databases)))

    def lists(items):
        names = [(i,) for i in items if isinstance(i, str)]
        pairs = [tuple(i) for i in items if not isinstance(i, str)]
        return (spark.createDataFrame(names, "tabname string") if names else None,
                spark.createDataFrame(pairs, "tabname string, owner string") if pairs else None)

    if include:
        names, pairs = lists(include)
        kept = None
        for lst, keys in ((names, ["tabname"]), (pairs, ["tabname", "owner"])):
            if lst is not None:
                part = t.join(F.broadcast(lst), keys, "left_semi")
                kept = part if kept is None else kept.unionByName(part)
        t = kept.distinct()
    if exclude:
        names, pairs = lists(exclude)
        for lst, keys in ((names, ["tabname"]), (pairs, ["tabname", "owner"])):
            if lst is not None:
                t = t.join(F.broadcast(lst), keys, "left_anti")
    return t.select(*SNAPSHOT, "dbsname", "owner", "tabname", "partnum", "nrows", "npused")


def stale_tables(partitions: DataFrame, stat_change: float = 10.0, force: bool = False,
                 since: str | None = None) -> DataFrame:
    """Tables whose rows changed by at least ``stat_change`` % since the last statistics run.

    The last run is taken at ``since`` (default: each instance's first
    snapshot).  Changes are the inserts, updates and deletes between
    consecutive snapshots of each partition after it, summed per table.  After a
    restart, which lowers the counters, and for a partition made after the run
    the new value is the change.  The rows counted are the table's rows at the
    run.  ``force`` marks every table due.
    """
    if not 1 <= stat_change <= 100:
        raise ValueError("stat_change must lie in 1..100")
    p = partitions.select(*SNAPSHOT, "partnum", "lockid", "dbsname", "tabname", "nrows", *CHANGE_COUNTERS)
    p = p.withColumn("_chg", sum((F.col(c) for c in CHANGE_COUNTERS[1:]), F.col(CHANGE_COUNTERS[0])))
    if since:
        p = p.filter(F.col("snapshot_ts") >= F.lit(since).cast("timestamp_ntz"))
    first = p.groupBy("instance_id").agg(F.min("snapshot_ts").alias("_run"))
    p = p.join(first, "instance_id")
    w = Window.partitionBy("instance_id", "partnum").orderBy("snapshot_ts")
    prev = F.lag("_chg").over(w)
    delta = F.when(F.col("snapshot_ts") == F.col("_run"), F.lit(0)).when(prev.isNull(), F.col("_chg")).when(F.col("_chg") < prev, F.col("_chg")).otherwise(F.col("_chg") - prev)
    p = p.withColumn("_delta", delta)
    per = p.groupBy("instance_id", "lockid").agg(
        F.sum("_delta").alias("changed_rows"),
        F.sum(F.when(F.col("snapshot_ts") == F.col("_run"), F.col("nrows"))).alias("rows_counted"),
        F.max_by("dbsname", "snapshot_ts").alias("dbsname"),
        F.max_by(F.when(F.col("partnum") == F.col("lockid"), F.col("tabname")), "snapshot_ts").alias("tabname"))
    pct = F.when(F.col("rows_counted") > 0, F.col("changed_rows") * 100.0 / F.col("rows_counted"))
    due = F.lit(True) if force else F.coalesce(pct >= stat_change, F.col("changed_rows") > 0)
    return per.select("instance_id", "lockid", "dbsname", "tabname", F.coalesce("rows_counted", F.lit(0)).alias(
        "rows_counted"), "changed_rows", pct.alias("change_pct"), due.alias("due")).filter("due")


def primes_upto(n: int) -> list[int]:
    """All primes up to ``n`` (sieve of Eratosthenes)."""
    sieve = bytearray([1]) * (n + 1)
    sieve[0:2] = b"\x00\x00"
    for i in range(2, int(n ** 0.5) + 1):
        if sieve[i]:
            sieve[i * i::i] = bytearray(len(sieve[i * i::i]))
    return [i for i, v in enumerate(sieve) if v]


# Hash-bucket counts are primes clamped to this range.
PRIME_MIN, PRIME_MAX = 31, 20389


# Gaps between consecutive primes up to PRIME_MAX are at most 52, so the next prime lies in this window.
PRIME_WINDOW = 64


def next_prime(x: F.Column) -> F.Column:
    """Smallest prime strictly above ``x``, clamped to [31, 20389] (the maximum for a null ``x``).

    Trial division of the next ``PRIME_WINDOW`` integers, as array functions in
    the JVM: a small expression per row instead of a literal list of primes.
    """
    lo = F.greatest(x.cast("long") + 1, F.lit(PRIME_MIN).cast("long"))

    def is_prime(c):
        return F.forall(F.sequence(F.lit(2).cast("long"), F.floor(F.sqrt(c)).cast("long")), lambda d: c % d != 0)

    first = F.array_min(F.filter(F.sequence(lo, lo + PRIME_WINDOW), is_prime))
    return (F.when(x.isNull() | (lo > PRIME_MAX), F.lit(PRIME_MAX))
            .otherwise(F.least(first, F.lit(PRIME_MAX))).cast("int"))


CACHE_SKIPPED_DATABASES = ("sysmaster", "sysha")


def _scaled_per_database(rows: DataFrame, pct: float, name: str) -> DataFrame:
    """Per instance: the sum over databases of floor(count * pct / 100)."""
    per_db = (rows.filter(~F.col("dbsname").isin(list(CACHE_SKIPPED_DATABASES)))
              .groupBy("instance_id", "dbsname").agg(F.count(F.lit(1)).alias("_c")))
    return per_db.groupBy("instance_id").agg(
        F.sum(F.floor(F.col("_c") * F.lit(pct) / 100)).cast("long").alias(name))


def cache_sizing(partitions: DataFrame, instances: DataFrame, pct: float = 100.0,
                 routines: DataFrame | None = None, distributions: DataFrame | None = None) -> DataFrame:
    """Recommended dictionary, routine and distribution cache sizes per instance.

    Dictionary: ``n`` tables (main partitions) of the newest snapshot, scaled
    by ``pct`` and floored; buckets are the next prime above ``n div 10``,
    depth 10.  Routines (``instance_id, dbsname`` per routine) and
    distributions (``instance_id, dbsname, tabid, colno``, distinct pairs
    counted) are scaled per database, summed, and sized as the next prime
    above ``floor(1.1 n / 4)`` buckets with a pool of four times that; system
    databases are skipped.  Without those catalogs their columns are null.
    """
    t = latest_snapshot(partitions).filter(F.col("partnum") == F.col("lockid"))
    n = t.groupBy("instance_id").agg(F.countDistinct("partnum").alias("tables"))
    n = n.withColumn("n", F.floor(F.col("tables") * F.lit(pct) / 100).cast("long"))
    out = (instances.select("instance_id", "server").join(n, "instance_id", "left")
           .select("instance_id", "server", F.coalesce("tables", F.lit(0)).alias("tables"),
                   next_prime(F.floor(F.coalesce("n", F.lit(0)) / 10)).alias("dict_buckets"),
                   F.lit(10).alias("dict_depth")))
    for label, rows in (("routine", routines), ("distribution", distributions)):
        if rows is None:
            out = out.withColumn(f"{label}_buckets", F.lit(None).cast("int")) \
                .withColumn(f"{label}_pool", F.lit(None).cast("int"))
            continue
        if label == "distribution":
            rows = rows.select("instance_id", "dbsname", "tabid", "colno").distinct()
        counts = _scaled_per_database(rows, pct, f"_{label}_n")
        buckets = next_prime(F.floor(F.coalesce(F.col(f"_{label}_n"), F.lit(0)) * 11 / 40))
        out = (out.join(counts, "instance_id", "left").withColumn(f"{label}_buckets", buckets)
               .withColumn(f"{label}_pool", F.col(f"{label}_buckets") * 4).drop(f"_{label}_n"))
    return out
