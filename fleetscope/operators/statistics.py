"""Column statistics and equal-depth histograms computed on Spark tables.

The statistics modes of a database's optimizer, done as table jobs: LOW is
counts, nulls, distinct counts and extremes; HIGH an exact equal-depth
histogram; MEDIUM the same histogram on a sample
(:mod:`fleetscope.operators.histograms`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators import histograms

DEFAULT_COLUMNS = ("username", "hostname", "progname", "memtotal", "dbname", "isolation")


def column_statistics(df: DataFrame, columns: Sequence[str] = DEFAULT_COLUMNS) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of each column, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__nn"), F.countDistinct(c).alias(f"{c}__nd"),
                 F.min(c).cast("string").alias(f"{c}__min"), F.max(c).cast("string").alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"),
                     (F.col("_rows") - F.col(f"{c}__nn")).alias("n_nulls"),
                     F.col(f"{c}__nd").cast("long").alias("n_distinct"),
                     F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
            for c in columns]
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def exact_histogram(df: DataFrame, column: str = "memtotal", resolution: float = 0.5,
                    cells: int = histograms.GRID_CELLS) -> DataFrame:
    """Equal-depth histogram of a column of any type, with bins of ``resolution`` percent of the non-null rows."""
    values, slots, _ = histograms.column_values({"": df.select(column)})
    bins = histograms.equal_depth_bins(values, slots, resolution, cells).filter("bin_no > 0")
    return bins.select("bin_no", F.col("lo")[slots[0]].alias("lo"), F.col("hi")[slots[0]].alias("hi"), "n", "distinct")


def sampled_histogram(df: DataFrame, column: str = "memtotal", resolution: float = 2.5,
                      confidence: float = 0.95, sample_size: int | None = None, seed: int | None = None) -> DataFrame:
    """Equal-depth histogram of a random sample of a column of any type; bin sizes scaled to the full column.

    The sample is sized so that ranks are within ``resolution`` percent with
    ``confidence``, unless ``sample_size`` is given; a column no larger than
    that is taken whole.
    """
    values, slots, _ = histograms.column_values({"": df.select(column)})
    bins = histograms.sampled_bins(values, slots, resolution, confidence, sample_size, seed).filter("bin_no > 0")
    return bins.select("bin_no", F.col("lo")[slots[0]].alias("lo"), F.col("hi")[slots[0]].alias("hi"), "n")


EXACT_HISTOGRAM_SQL = """
WITH RECURSIVE c AS (SELECT memtotal AS v, count(*) AS c FROM session_snapshots WHERE memtotal IS NOT NULL GROUP BY 1),
t AS (SELECT ceil(sum(c) * 0.5 / 100)::BIGINT AS target FROM c),
o AS (SELECT v, c, row_number() OVER (ORDER BY v) AS i FROM c),
walk(i, v, c, bin_no, acc, closed) AS (
  SELECT i, v, c, 1, c, c >= (SELECT target FROM t) FROM o WHERE i = 1
  UNION ALL
  SELECT o.i, o.v, o.c, CASE WHEN w.closed THEN w.bin_no + 1 ELSE w.bin_no END,
         CASE WHEN w.closed THEN o.c ELSE w.acc + o.c END,
         CASE WHEN w.closed THEN o.c ELSE w.acc + o.c END >= (SELECT target FROM t)
  FROM walk w JOIN o ON o.i = w.i + 1)
SELECT bin_no::INTEGER AS bin_no, min(v) AS lo, max(v) AS hi, sum(c)::BIGINT AS n, count(*) AS distinct
FROM walk GROUP BY bin_no
"""

COLUMN_STATISTICS_SQL = """
SELECT 'username' AS column_name, count(*) AS n_rows, count(*) - count(username) AS n_nulls,
       count(DISTINCT username) AS n_distinct, min(username COLLATE "C") AS min_value, max(username COLLATE "C") AS max_value
FROM session_snapshots
UNION ALL SELECT 'hostname', count(*), count(*) - count(hostname), count(DISTINCT hostname),
       min(hostname COLLATE "C"), max(hostname COLLATE "C") FROM session_snapshots
UNION ALL SELECT 'progname', count(*), count(*) - count(progname), count(DISTINCT progname),
       min(progname COLLATE "C"), max(progname COLLATE "C") FROM session_snapshots
UNION ALL SELECT 'memtotal', count(*), count(*) - count(memtotal), count(DISTINCT memtotal),
       min(memtotal)::VARCHAR, max(memtotal)::VARCHAR FROM session_snapshots
UNION ALL SELECT 'dbname', count(*), count(*) - count(dbname), count(DISTINCT dbname),
       min(dbname COLLATE "C"), max(dbname COLLATE "C") FROM session_snapshots
UNION ALL SELECT 'isolation', count(*), count(*) - count(isolation), count(DISTINCT isolation),
       min(isolation)::VARCHAR, max(isolation)::VARCHAR FROM session_snapshots
"""


def plan_statistics(columns: DataFrame, indexes: DataFrame, quick_low: bool = False,
                    table: Sequence[str] = ("tabid",)) -> DataFrame:
    """Distribution modes per table: HIGH, MEDIUM and LOW column lists.

    ``columns``: ``(tabid, colno, colname)``; ``indexes``: ``(tabid, idxname,
    parts)`` with up to 16 column numbers, negative for descending, 0 ending
    the list.  HIGH takes columns that lead an index, MEDIUM the other
    columns, LOW all indexed columns (the whole table when it has no index).
    With ``quick_low``, LOW takes the unindexed columns instead, or the first
    indexed column when every column is indexed.  ``table`` names the columns
    that tell tables apart, if their ids are unique only within an instance or
    database.
    """
    parts = indexes.select(*table, "idxname", F.posexplode("parts").alias("pos", "part")) \
        .filter(F.col("part") != 0) \
        .select(*table, "idxname", "pos", F.abs("part").alias("colno"))
    stop = indexes.select(*table, "idxname", F.array_position("parts", F.lit(0)).alias("_end"))
    parts = parts.join(stop, [*table, "idxname"]).filter((F.col("_end") == 0) | (F.col("pos") < F.col("_end") - 1))
    leading = parts.filter(F.col("pos") == 0).select(*table, "colno").distinct()
    indexed = parts.select(*table, "colno").distinct()
    cols = columns.select(*table, "colno", "colname")
    high = cols.join(leading, [*table, "colno"], "left_semi")
    medium = cols.join(leading, [*table, "colno"], "left_anti")
    in_idx = cols.join(indexed, [*table, "colno"], "left_semi")
    has_index = indexed.select(*table).distinct()
    if quick_low:
        un = cols.join(indexed, [*table, "colno"], "left_anti")
        first = in_idx.groupBy(*table).agg(F.min_by("colname", "colno").alias("colname"))
        low = un.select(*table, "colname").unionByName(
            first.join(un.select(*table).distinct(), [*table], "left_anti"))
    else:
        low = in_idx.select(*table, "colname").unionByName(
            cols.join(has_index, [*table], "left_anti").select(*table, F.lit("*").alias("colname")).distinct())

    def listed(df, mode):
        return df.groupBy(*table).agg(F.sort_array(F.collect_set("colname")).alias("columns")) \
            .withColumn("mode", F.lit(mode))
    return listed(high.select(*table, "colname"), "HIGH").unionByName(
        listed(medium.select(*table, "colname"), "MEDIUM")).unionByName(listed(low, "LOW")) \
        .select(*table, "mode", "columns")


MODE_ORDER = ["LOW", "MEDIUM", "HIGH"]


def maintenance_run(due: DataFrame, columns: DataFrame, indexes: DataFrame) -> DataFrame:
    """The steps of a statistics run over every table that is due, in running order within each instance.

    ``due`` holds ``instance_id, partnum, dbsname, tabname, rows_counted,
    changed_rows, change_pct``; ``columns`` and ``indexes`` are catalogs as in
    :func:`plan_statistics` with tables told apart by ``instance_id, partnum``.
    Tables that changed most relative to their size come first, those never
    counted before all others.  Each table gets its cheap LOW step first and
    the exact HIGH distributions last.
    """
    table = ["instance_id", "partnum"]
    wanted = due.select(*table)
    steps = plan_statistics(columns.join(wanted, table, "left_semi"), indexes.join(wanted, table, "left_semi"), table=table)
    mode = F.array_position(F.array(*map(F.lit, MODE_ORDER)), F.col("mode"))
    # A window over the steps of an instance's tables, not over their rows.
    order = Window.partitionBy("instance_id").orderBy(F.col("change_pct").desc_nulls_first(), F.col("changed_rows").desc(),
                                                      "partnum", mode)
    return due.join(steps, table).withColumn("step", F.row_number().over(order)).select(
        "instance_id", "step", "dbsname", "tabname", "partnum", "mode", "columns", "rows_counted", "changed_rows", "change_pct")
