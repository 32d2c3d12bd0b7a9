"""Audit trails: typed records from raw audit lines, incremental loading, activity counts.

Audit files are named ``<server>.<N>`` with consecutive numbers; the
highest-numbered file of a server is still being written.  A record is
``ONLN|`` followed by 16 fields and a final ``|``; header lines, end markers,
stray and cut-off lines are not records.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import sequence as seq
from fleetscope.functions.columns import clock_time
from fleetscope.session import is_dir, list_dirs, list_files, new_work_dir

NO_TABLE = 4294967295
RECORD_TAG = "ONLN"
FIELDS = ["ts", "host", "pid", "server", "username", "errno", "event", "dbname", "tabid",
          "extra1", "extra2", "extra3", "extra4", "extra5", "extra6", "extra7"]
INTEGER_FIELDS = {"pid", "errno", "tabid"}


def file_number(col: str = "file_name") -> F.Column:
    """The integer after the last '.' of an audit file name."""
    return F.substring_index(F.col(col), ".", -1).try_cast("bigint")


def normalize(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed audit records of tagged 17-field lines; one row per ``(file_name, line_no)``.

    Splitting, typing and null handling are column expressions; the only
    shuffle is the removal of re-sent lines.
    """
    parts = F.split(F.col("record"), r"\|", -1)
    recs = (lines.dropDuplicates(["file_name", "line_no"])
            .withColumn("_p", parts)
            .filter((F.size("_p") == 18) & (F.get("_p", 0) == RECORD_TAG) & (F.get("_p", 17) == "")))
    cols = []
    for i, name in enumerate(FIELDS, start=1):
        raw = F.nullif(F.get("_p", i), F.lit(""))
        if name == "ts":
            val = clock_time(raw, decimals=3)
        elif name in INTEGER_FIELDS:
            val = raw.try_cast("bigint")
            if name == "tabid":
                val = F.nullif(val, F.lit(NO_TABLE))
        else:
            val = raw
        cols.append(val.alias(name))
    return recs.select("file_name", file_number().alias("file_no"), "line_no", *cols, *(keep or []))


def activity_summary(records: DataFrame) -> DataFrame:
    """Audited operations per server, user, event and day, with failures and distinct tables."""
    r = records.filter(F.col("ts").isNotNull())
    return r.groupBy("server", "username", "event", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("errno") != 0).alias("failed"),
        F.countDistinct("tabid").alias("tables"))


LOAD_COLUMNS = ["server", "file_no", "line_no", "ts", "host", "pid", "username", "errno", "event", "dbname",
                "tabid"]


def pending_files(lines: DataFrame, progress: DataFrame | None, max_files: int | None = None) -> DataFrame:
    """``(server, file_no)`` of the files to load: after the last loaded, before the open one.

    Only distinct file names are aggregated, so this is small; a cap keeps the
    lowest numbers first.
    """
    files = lines.select("server", file_number().alias("file_no")).distinct()
    top = files.groupBy("server").agg(F.max("file_no").alias("open_no"))
    cand = files.join(top, "server").filter(F.col("file_no") < F.col("open_no"))
    if progress is not None:
        cand = (cand.join(progress, "server", "left")
                .filter(F.col("last_no").isNull() | (F.col("file_no") > F.col("last_no"))))
    cand = cand.select("server", "file_no")
    if max_files:
        from pyspark.sql import Window
        w = Window.partitionBy("server").orderBy("file_no")
        cand = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_files).drop("_r")
    return cand


def _progress(spark: SparkSession, dest: str) -> DataFrame | None:
    path = f"{dest}/_progress"
    return spark.read.parquet(path).select("server", "last_no") if is_dir(spark, path) else None


def incremental_load(spark: SparkSession, lines: DataFrame, dest: str, max_files: int | None = None) -> int:
    """Load the pending audit files of a table of lines into ``dest`` and record the highest file loaded per server.

    The table is partitioned by ``server`` and ``file_no`` and written with
    dynamic partition overwrite, so a rerun after a failure rewrites the same
    partitions instead of adding rows; progress lives in ``dest/_progress``
    and is replaced only after the data is written.  Returns the number of
    files loaded.
    """
    progress = _progress(spark, dest)
    todo = pending_files(lines, progress, max_files)
    keyed = lines.withColumn("file_no", file_number()).join(todo, ["server", "file_no"], "left_semi")
    return _store(spark, keyed.drop("file_no"), todo, progress, dest)


def load_new_files(spark: SparkSession, folder: str, dest: str, max_files: int | None = None) -> int:
    """Load the audit files in ``folder`` that are new since the last load; works as :func:`incremental_load`.

    Which files are new follows from their names (``<server>.<N>``), so a run
    opens no file but those it loads.  Files with other names are left alone.
    """
    paths = {name: path for name, path in list_files(spark, folder).items() if re.fullmatch(r".+\.[0-9]+", name)}
    listed = spark.createDataFrame([(name.rpartition(".")[0], name) for name in paths], "server string, file_name string")
    progress = _progress(spark, dest)
    todo = pending_files(listed, progress, max_files)
    chosen = listed.withColumn("file_no", file_number()).join(todo, ["server", "file_no"], "left_semi").collect()
    if not chosen:
        return 0
    text = spark.read.text([paths[r.file_name] for r in chosen]).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("record"))
    numbered = seq.running(text, ["file_name"], "block", ["block", "place"], F.lit(1), "line_no")
    lines = numbered.select(F.regexp_extract("file_name", r"^(.+)\.[0-9]+$", 1).alias("server"), "file_name", "line_no", "record")
    return _store(spark, lines, todo, progress, dest)


def _store(spark: SparkSession, lines: DataFrame, todo: DataFrame, progress: DataFrame | None, dest: str) -> int:
    """Write the records of ``lines``, which are those of the files ``todo``, then the new progress."""
    recs = (normalize(lines.withColumnRenamed("server", "file_server"), keep=["file_server"])
            .drop("server").withColumnRenamed("file_server", "server"))
    files = todo.count()
    if files == 0:
        return 0
    (recs.select(*LOAD_COLUMNS).repartition("server", "file_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("server", "file_no").parquet(f"{dest}/records"))
    done = todo.groupBy("server").agg(F.max("file_no").alias("last_no"))
    if progress is not None:
        done = done.unionByName(progress).groupBy("server").agg(F.max("last_no").alias("last_no"))
    staging = new_work_dir(spark, "audit-progress")
    done.write.parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(f"{dest}/_progress")
    return files


LOAD_SCHEMA = ("server string, file_no bigint, line_no bigint, ts timestamp_ntz, host string, pid bigint, "
               "username string, errno bigint, event string, dbname string, tabid bigint")


def read_loaded(spark: SparkSession, dest: str) -> DataFrame:
    """The loaded audit table; empty before the first record is loaded."""
    path = f"{dest}/records"
    if not (is_dir(spark, path) and list_dirs(spark, path, complete_only=False)):
        return spark.createDataFrame([], LOAD_SCHEMA)
    return spark.read.parquet(path).select(
        *[F.col(c).cast("bigint") if c == "file_no" else F.col(c) for c in LOAD_COLUMNS])


NORMALIZE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, record, string_split(record, '|') AS p
           FROM audit_trail),
r AS (SELECT * FROM l WHERE len(p) = 18 AND p[1] = 'ONLN' AND p[18] = '')
SELECT file_name, TRY_CAST(split_part(file_name, '.', -1) AS BIGINT) AS file_no, line_no,
       try_strptime(nullif(p[2], ''), '%Y-%m-%d %H:%M:%S.%g') AS ts, nullif(p[3], '') AS host,
       TRY_CAST(nullif(p[4], '') AS BIGINT) AS pid, nullif(p[5], '') AS server, nullif(p[6], '') AS username,
       TRY_CAST(nullif(p[7], '') AS BIGINT) AS errno, nullif(p[8], '') AS event, nullif(p[9], '') AS dbname,
       nullif(TRY_CAST(nullif(p[10], '') AS BIGINT), 4294967295) AS tabid,
       nullif(p[11], '') AS extra1, nullif(p[12], '') AS extra2, nullif(p[13], '') AS extra3,
       nullif(p[14], '') AS extra4, nullif(p[15], '') AS extra5, nullif(p[16], '') AS extra6,
       nullif(p[17], '') AS extra7
FROM r
"""

ACTIVITY_SQL = f"""
WITH n AS ({NORMALIZE_SQL})
SELECT server, username, event, ts::DATE AS day, count(*) AS n, count(*) FILTER (WHERE errno <> 0) AS failed,
       count(DISTINCT tabid) AS tables
FROM n WHERE ts IS NOT NULL GROUP BY ALL
"""

INCREMENTAL_FIRST_RUN_SQL = f"""
WITH f AS (SELECT DISTINCT server, TRY_CAST(split_part(file_name, '.', -1) AS BIGINT) AS file_no FROM audit_trail),
o AS (SELECT server, max(file_no) AS open_no FROM f GROUP BY server),
n AS ({NORMALIZE_SQL}),
l AS (SELECT DISTINCT file_name, server AS file_server FROM audit_trail)
SELECT l.file_server AS server, n.file_no, n.line_no, n.ts, n.host, n.pid, n.username, n.errno, n.event,
       n.dbname, n.tabid
FROM n JOIN l USING (file_name) JOIN o ON o.server = l.file_server
WHERE n.file_no < o.open_no
"""
