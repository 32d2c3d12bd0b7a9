"""Temporary space: which sessions hold temporary partitions, of what kind, in which spaces.

A capture names the session that owns a temporary partition, except for sort
files, which belong to the session whose memory pool holds the address in
their name.  The space of a partition is ``partnum >> 20``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import has_bit, round_half_up_ratio, trunc_ratio
from fleetscope.sources.tables import SNAPSHOT, dedup

TEMP_TABLE_FLAG = 32
KINDS = ["HASH", "SORT", "VIEW", "TEMP", "GROUP"]
MIB = 1024 * 1024
# A sort file's name ends in its address, 64 bits in hexadecimal.
SORT_DATABASE, SORT_FILE = "SORTTEMP", r"^th_tmprun_0*[0-9A-Fa-f]{1,16}$"


def temp_kind() -> F.Column:
    """Kind of a temporary partition; the first matching rule wins."""
    name = F.col("tabname")
    return (F.when(name.like("th_build%") | name.like("th_probe%"), "HASH")
            .when(name.like("th_tmprun%"), "SORT")
            .when(name.like("\\_temp%"), "VIEW")
            .when(has_bit("flags", TEMP_TABLE_FLAG), "TEMP")
            .otherwise("GROUP"))


def temp_object_classification(temp_partitions: DataFrame, pools: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each temporary partition with its kind and the session that owns it.

    Partitions without a known owner are left out; a sort file on the border
    of two sessions' pools belongs to both.
    """
    sort_files = temp_partitions.filter("sid is null").drop("sid")
    owned = temp_partitions.filter("sid is not null").unionByName(owned_sort_files(sort_files, pools))
    return (owned.join(sessions.select(*SNAPSHOT, "sid", "username"), SNAPSHOT + ["sid"])
            .select(*SNAPSHOT, "sid", "username", "partnum", "dbsname", "tabname", "flags", "nptotal", "pagesize",
                    temp_kind().alias("kind")))


def owned_sort_files(temp_partitions: DataFrame, pools: DataFrame) -> DataFrame:
    """Sort files with the sessions whose memory pools hold their address, once per session."""
    files = temp_partitions.filter((F.col("dbsname") == SORT_DATABASE) & F.col("tabname").rlike(SORT_FILE))
    found = attribute_sort_files(files.withColumn("name", F.col("tabname")), pools)
    return found.dropDuplicates([*SNAPSHOT, "partnum", "sid"]).select(*temp_partitions.columns, "sid")


def sort_file_owners(temp_partitions: DataFrame, pools: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every sort file and session that owns it, with the file's size in MiB."""
    return (owned_sort_files(temp_partitions.drop("sid"), pools)
            .join(sessions.select(*SNAPSHOT, "sid", "username"), SNAPSHOT + ["sid"])
            .select(*SNAPSHOT, "partnum", "sid", "username", "tabname",
                    round_half_up_ratio(F.col("nptotal") * F.col("pagesize"), F.lit(MIB), 2).alias("size_mib")))


def temp_space_attribution(objects: DataFrame, dbspaces: DataFrame) -> DataFrame:
    """Classified temporary partitions with their space and size in bytes."""
    spaces = dedup(dbspaces.select(*SNAPSHOT, "dbsnum", F.rtrim("name").alias("space")), SNAPSHOT + ["dbsnum"])
    return (objects.withColumn("dbsnum", F.shiftright("partnum", 20)).join(spaces, SNAPSHOT + ["dbsnum"], "left")
            .select(*SNAPSHOT, "sid", "username", "partnum", "dbsname", "tabname", "kind",
                    F.coalesce("space", F.concat(F.lit("dbs#"), F.col("dbsnum").cast("string"))).alias("space"),
                    (F.col("nptotal") * F.col("pagesize")).alias("bytes")))


def temp_space_overview(attributed: DataFrame) -> DataFrame:
    """Per session and space: objects by kind, space MiB and session MiB (truncated to 2 decimals).

    ``session_rank`` orders sessions of a snapshot by their temporary space, largest first.
    """
    per = attributed.groupBy(*SNAPSHOT, "sid", "username", "space").agg(
        *[F.count_if(F.col("kind") == k).alias(k.lower()) for k in KINDS],
        F.sum("bytes").alias("space_bytes"))
    ws = Window.partitionBy(*SNAPSHOT, "sid")
    per = per.withColumn("session_bytes", F.sum("space_bytes").over(ws))
    rank_w = Window.partitionBy(*SNAPSHOT).orderBy(F.col("session_bytes").desc(), F.col("sid"))
    ranked = (per.select(*SNAPSHOT, "sid", "session_bytes").distinct()
              .withColumn("session_rank", F.dense_rank().over(rank_w)).drop("session_bytes"))
    return (per.join(ranked, SNAPSHOT + ["sid"])
            .select(*SNAPSHOT, "sid", "username", "space", *[k.lower() for k in KINDS],
                    trunc_ratio(F.col("space_bytes"), F.lit(MIB), 2).alias("space_mib"),
                    trunc_ratio(F.col("session_bytes"), F.lit(MIB), 2).alias("session_mib"), "session_rank"))


def temp_space_detail(attributed: DataFrame) -> DataFrame:
    """Size per fragment with subtotals by (session, space, kind), (session, space), (session, kind), session.

    One ``groupingSets`` aggregation; ``level`` names the subtotal of each row.
    """
    a = attributed.withColumnRenamed("tabname", "fragment_name")
    keys = [*SNAPSHOT, "sid"]
    sets = [
        [*keys, "space", "kind", "fragment_name"],
        [*keys, "space", "kind"],
        [*keys, "space"],
        [*keys, "kind"],
        keys,
    ]
    g = a.groupingSets(sets, *keys, "space", "kind", "fragment_name").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("objects"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "fragment").when(F.col("_gid") == 1, "session+space+kind")
             .when(F.col("_gid") == 3, "session+space").when(F.col("_gid") == 5, "session+kind")
             .otherwise("session"))
    return g.select(*keys, "space", "kind", "fragment_name", level.alias("level"), "bytes",
                    trunc_ratio(F.col("bytes"), F.lit(MIB), 2).alias("mib"), "objects")


_TEMP_OWNERS_SQL = """
WITH c AS (SELECT DISTINCT ON (instance_id, snapshot_ts) * FROM server_states),
t AS (SELECT instance_id, snapshot_ts, unnest(temp_partitions, recursive := true) FROM c),
n AS (SELECT * REPLACE (rtrim(dbsname) AS dbsname, rtrim(tabname) AS tabname) FROM t),
f AS (SELECT * EXCLUDE (sid), ('0x' || tabname[11:])::UBIGINT AS address FROM n
      WHERE dbsname = 'SORTTEMP' AND regexp_full_match(tabname, 'th_tmprun_[0-9a-fA-F]+')),
p AS (SELECT instance_id, snapshot_ts, sid, unnest(pools) AS pool FROM session_states),
o AS (SELECT DISTINCT f.* EXCLUDE (address), p.sid FROM f JOIN p USING (instance_id, snapshot_ts)
      WHERE f.address BETWEEN p.pool.address AND p.pool.address + p.pool.size)
"""

TEMP_CLASSIFICATION_SQL = _TEMP_OWNERS_SQL + """
, a AS (SELECT * FROM n WHERE sid IS NOT NULL UNION ALL BY NAME SELECT * FROM o)
SELECT instance_id, snapshot_ts, sid, s.username, partnum, a.dbsname, tabname, flags, nptotal, pagesize,
       CASE WHEN tabname LIKE 'th_build%' OR tabname LIKE 'th_probe%' THEN 'HASH'
            WHEN tabname LIKE 'th_tmprun%' THEN 'SORT' WHEN tabname LIKE '\\_temp%' ESCAPE '\\' THEN 'VIEW'
            WHEN (flags & 32) <> 0 THEN 'TEMP' ELSE 'GROUP' END
FROM a JOIN session_snapshots s USING (instance_id, snapshot_ts, sid)
"""

SORT_FILE_OWNERS_SQL = _TEMP_OWNERS_SQL + """
SELECT instance_id, snapshot_ts, partnum, sid, s.username, tabname,
       round((nptotal * pagesize)::DECIMAL(38, 10) / 1048576, 2)
FROM o JOIN session_snapshots s USING (instance_id, snapshot_ts, sid)
"""


# Column type codes of the server's catalog and their SQL names.
COLUMN_TYPES = {
    0: "CHAR", 1: "SMALLINT", 2: "INTEGER", 3: "FLOAT", 4: "SMALLFLOAT", 5: "DECIMAL", 6: "SERIAL", 7: "DATE",
    8: "MONEY", 9: "NULL", 10: "DATETIME", 11: "BYTE", 12: "TEXT", 13: "VARCHAR", 14: "INTERVAL", 15: "NCHAR",
    16: "NVARCHAR", 17: "INT8", 18: "SERIAL8", 19: "SET", 20: "MULTISET", 21: "LIST", 22: "ROW", 23: "COLLECTION",
    40: "LVARCHAR", 41: "BLOB", 43: "LVARCHAR", 45: "BOOLEAN", 52: "BIGINT", 53: "BIGSERIAL",
}
# Datetime and interval qualifier units by their code; 11 to 15 are FRACTION(1) to FRACTION(5).
TIME_UNITS = {0: "YEAR", 2: "MONTH", 4: "DAY", 6: "HOUR", 8: "MINUTE", 10: "SECOND"}
NOT_NULL_BIT = 256
UNIQUE_INDEX_FLAG = 8


def _unit(code: F.Column) -> F.Column:
    expr = F.when(code >= 11, F.concat(F.lit("FRACTION("), (code - 10).cast("string"), F.lit(")")))
    for k, v in TIME_UNITS.items():
        expr = expr.when(code == k, F.lit(v))
    return expr


def column_type_text(coltype: F.Column, collength: F.Column) -> F.Column:
    """SQL type text of a coded column type and length, with NOT NULL when bit 256 is set."""
    base = F.pmod(coltype, F.lit(256))
    name = None
    for k, v in COLUMN_TYPES.items():
        name = F.when(base == k, F.lit(v)) if name is None else name.when(base == k, F.lit(v))
    name = name.otherwise(F.concat(F.lit("TYPE"), base.cast("string")))
    ln = F.when(collength < 0, collength + 65536).otherwise(collength)
    prec, scale = F.floor(collength / 256), F.pmod(collength, F.lit(256))
    text = (F.when(base.isin(0, 15), F.concat(name, F.lit("("), collength.cast("string"), F.lit(")")))
            .when(base.isin(5, 8), F.concat(name, F.lit("("), prec.cast("string"),
                                            F.when(scale != 255, F.concat(F.lit(","), scale.cast("string")))
                                            .otherwise(F.lit("")), F.lit(")")))
            .when(base.isin(10, 14), F.concat(name, F.lit(" "), _unit(F.shiftright(collength, 4).bitwiseAND(15)),
                                              F.lit(" TO "), _unit(collength.bitwiseAND(15))))
            .when(base.isin(13, 16, 40), F.concat(name, F.lit("("), F.pmod(ln, F.lit(256)).cast("string"),
                                                  F.when(F.floor(ln / 256) > 0,
                                                         F.concat(F.lit(","), F.floor(ln / 256).cast("string")))
                                                  .otherwise(F.lit("")), F.lit(")")))
            .otherwise(name))
    return F.when(coltype.bitwiseAND(NOT_NULL_BIT) != 0,
                  F.concat(text, F.lit(" NOT NULL"))).otherwise(text)


def describe_temp_tables(columns: DataFrame, indexes: DataFrame) -> DataFrame:
    """One readable definition per temporary table from its coded column and index rows.

    ``columns``: ``(instance_id, snapshot_ts, partnum, tabname, colno, colname,
    coltype, collength)``; ``indexes``: ``(instance_id, snapshot_ts, partnum,
    idxname, idxflags, parts)`` with parts as in the statistics planner.
    Columns are ordered by number with a sorted array of structs; an index's
    parts are resolved to names with one equi-join.
    """
    key = [*SNAPSHOT, "partnum"]
    cols = columns.select(*key, "tabname", "colno", "colname",
                          column_type_text(F.col("coltype"), F.col("collength")).alias("typ"))
    table = cols.groupBy(*key, "tabname").agg(F.sort_array(F.collect_list(F.struct(
        "colno", F.concat_ws(" ", "colname", "typ").alias("d")))).alias("_c"))
    table = table.select(*key, "tabname", F.concat(F.lit("CREATE TEMP TABLE "), F.col("tabname"), F.lit(" ("),
                                                    F.array_join(F.col("_c.d"), ", "), F.lit(")")).alias("definition"))
    parts = (indexes.select(*key, "idxname", "idxflags", F.posexplode("parts").alias("pos", "part"))
             .withColumn("_end", F.min(F.when(F.col("part") == 0, F.col("pos"))).over(
                 Window.partitionBy(*key, "idxname")))
             .filter((F.col("part") != 0) & (F.col("_end").isNull() | (F.col("pos") < F.col("_end"))))
             .withColumn("colno", F.abs("part")))
    named = parts.join(cols.select(*key, "colno", "colname", "tabname"), key + ["colno"], "left")
    idx = named.groupBy(*key, "tabname", "idxname", "idxflags").agg(F.sort_array(F.collect_list(F.struct(
        "pos", F.concat(F.coalesce("colname", F.concat(F.lit("#"), F.col("colno").cast("string"))),
                        F.when(F.col("part") < 0, F.lit(" DESC")).otherwise(F.lit(""))).alias("d")))).alias("_p"))
    idx = idx.select(*key, F.concat(
        F.lit("CREATE "), F.when(F.col("idxflags").bitwiseAND(UNIQUE_INDEX_FLAG) != 0, F.lit("UNIQUE ")).otherwise(""),
        F.lit("INDEX "), F.col("idxname"), F.lit(" ON "), F.col("tabname"), F.lit(" ("),
        F.array_join(F.col("_p.d"), ", "), F.lit(")")).alias("index_definition"))
    idx = idx.groupBy(*key).agg(F.sort_array(F.collect_list("index_definition")).alias("indexes"))
    return table.join(idx, key, "left")


def plan_temp_objects(roots: DataFrame, plan_nodes: DataFrame, max_depth: int = 100) -> DataFrame:
    """Temporary objects created by the nodes of captured query-plan trees, for all sessions at once.

    ``roots``: ``(instance_id, snapshot_ts, sid, node_id)``; ``plan_nodes``:
    ``(instance_id, snapshot_ts, node_id, kind, flags, left_id, right_id,
    partnum)``.  A frontier of ``(session, node)`` advances one tree level per
    round with an equi-join; hash-join and group nodes yield their spill
    partition; a scan with flag 32 yields VIEW when flag 64 is also set, else
    OTHER.  More than ``max_depth`` levels raises.
    """
    from fleetscope.session import checkpoint_root
    checkpoint_root(roots.sparkSession)
    nodes = plan_nodes.select(*SNAPSHOT, "node_id", "kind", "flags", "left_id", "right_id", "partnum")
    frontier = roots.select(*SNAPSHOT, "sid", "node_id", F.lit(0).alias("depth"))
    found = []
    for depth in range(max_depth + 1):
        level = frontier.join(nodes, SNAPSHOT + ["node_id"], "inner").checkpoint()
        obj = (F.when(F.col("kind").isin("HASH JOIN", "GROUP"), F.col("kind"))
               .when((F.col("kind") == "SCAN") & has_bit("flags", 32),
                     F.when(has_bit("flags", 64), "VIEW").otherwise("OTHER")))
        found.append(level.withColumn("object_kind", obj).filter(F.col("object_kind").isNotNull())
                     .select(*SNAPSHOT, "sid", "node_id", "kind", "partnum", "object_kind", "depth"))
        kids = level.select(*SNAPSHOT, "sid", F.explode(F.array("left_id", "right_id")).alias("node_id")) \
            .filter(F.col("node_id").isNotNull() & (F.col("node_id") != 0))
        frontier = kids.withColumn("depth", F.lit(depth + 1))
        if frontier.isEmpty():
            break
    else:
        raise RuntimeError(f"plan trees deeper than {max_depth} levels")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def attribute_sort_files(sort_files: DataFrame, pools: DataFrame, bucket_bits: int = 24) -> DataFrame:
    """Sort files assigned to the session whose memory pool holds the file's address.

    ``sort_files``: ``(instance_id, snapshot_ts, name, ...)`` with a hex
    address as the name's suffix; ``pools``: ``(instance_id, snapshot_ts, sid,
    pool_address, pool_size)``.  A file belongs to the pool with
    ``pool_address <= address <= pool_address + pool_size``.  This is a
    bucketed range join: each pool is spread over the ``2^bucket_bits``-byte
    buckets it covers, files are matched on their bucket, then filtered by the
    exact bounds, so no pair outside a shared bucket is ever formed.
    """
    files = (sort_files.withColumn("address", F.conv(F.regexp_extract("name", r"([0-9a-fA-F]{1,16})$", 1), 16, 10)
                                   .cast("decimal(20,0)"))
             .withColumn("_b", F.floor(F.col("address") / F.lit(2 ** bucket_bits)).cast("long")))
    lo = F.col("pool_address").cast("decimal(20,0)")
    hi = (F.col("pool_address").cast("decimal(20,0)") + F.col("pool_size"))
    spans = pools.select(*SNAPSHOT, "sid", lo.alias("_lo"), hi.alias("_hi"),
                         F.explode(F.sequence(F.floor(lo / F.lit(2 ** bucket_bits)).cast("long"),
                                              F.floor(hi / F.lit(2 ** bucket_bits)).cast("long"))).alias("_b"))
    return (files.join(spans, SNAPSHOT + ["_b"])
            .filter((F.col("address") >= F.col("_lo")) & (F.col("address") <= F.col("_hi")))
            .drop("_b", "_lo", "_hi"))
