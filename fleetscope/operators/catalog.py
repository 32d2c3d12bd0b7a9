"""Partition catalog: table links and labels, table references, scan hot spots.

A partition belongs to the table whose first partition's ``partnum`` equals
its ``lockid``.  All joins stay inside one snapshot ``(instance_id, snapshot_ts)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import round_half_up_ratio
from fleetscope.functions.labels import PARTITION_COUNTERS
from fleetscope.session import checkpoint_root
from fleetscope.sources.tables import SNAPSHOT

MIB = 1024 * 1024


def partition_labels(partitions: DataFrame, rows: DataFrame | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Each partition with its table name, a table/fragment/index label and its content kind.

    One self equi-join on ``(instance_id, snapshot_ts, lockid = partnum)``; the
    table side is projected to three columns before the shuffle.  ``rows``
    (default: all partitions) limits which partitions are labelled, so a
    report labels only the rows it keeps; ``keep`` names their columns to
    carry along.
    """
    p = (partitions if rows is None else rows).select(
        *SNAPSHOT, "partnum", "lockid", "dbsname", "tabname", "fragment", "nrows", "nkeys", "npdata", *keep)
    tables = partitions.select(*SNAPSHOT, F.col("partnum").alias("lockid"),
                               F.concat_ws(":", "dbsname", "tabname").alias("t_name"))
    j = p.join(tables, SNAPSHOT + ["lockid"], "left")
    table_name = F.coalesce(F.col("t_name"), F.concat_ws(":", "dbsname", "tabname"))
    frag = F.coalesce(F.col("fragment"), F.lit(""))
    label = (F.when(F.col("partnum") == F.col("lockid"), F.col("table_name"))
             .when((F.col("nrows") == 0) & (F.col("nkeys") != 0),
                   F.concat(F.col("table_name"), F.lit("#"), frag))
             .otherwise(F.concat(F.col("table_name"), F.lit("@"), frag)))
    content = (F.when(F.col("nkeys") == 0, "data").when(F.col("npdata") > 0, "both")
               .otherwise("index"))
    return (j.withColumn("table_name", table_name)
            .select(*SNAPSHOT, "partnum", "lockid", "table_name", label.alias("label"),
                    content.alias("content"), *keep))


def seqscan_hotspots(partitions: DataFrame, weight: str = "rows", n: int | None = None) -> DataFrame:
    """Sequentially scanned partitions ranked by scans x rows (or x data pages) per snapshot."""
    factor = F.col("nrows") if weight == "rows" else F.col("npdata")
    p = partitions.filter(F.col("seqscans") > 0)
    out = p.select(*SNAPSHOT, "partnum", F.concat_ws(":", "dbsname", "tabname").alias("object"),
                   "seqscans", "nrows",
                   (F.col("seqscans").cast("decimal(38,0)") * factor.cast("decimal(38,0)"))
                   .cast("decimal(38,0)").alias("weight"),
                   round_half_up_ratio(F.col("npdata") * F.col("pagesize"), F.lit(MIB), 2)
                   .alias("data_mib"))
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.col("weight").desc(), F.col("nrows").desc(),
                                              F.col("partnum"))
    out = out.withColumn("rank", F.row_number().over(w))
    return out.filter(F.col("rank") <= n) if n else out


def table_ref_resolution(refs: DataFrame, partitions: DataFrame) -> DataFrame:
    """Resolve free-text table references to partitions and their 8-digit hex ids.

    A reference is ``db:table``, ``db:owner.table``, or a partition number in
    decimal or hex; a number is hex when it has ``0x`` or a letter a-f.  Name
    references match table (main) partitions; numbers match any partition.
    Two equi-joins, unioned: no theta join.
    """
    r = refs.withColumn("ref", F.trim("ref"))
    is_name = F.col("ref").contains(":")
    is_hex = F.lower(F.col("ref")).startswith("0x") | F.col("ref").rlike("[a-fA-F]")
    digits = F.regexp_replace(F.lower(F.col("ref")), "^0x", "")
    number = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).try_cast("bigint")
    names = (r.filter(is_name)
             .withColumn("dbsname", F.substring_index("ref", ":", 1))
             .withColumn("rest", F.substring_index("ref", ":", -1))
             .withColumn("ref_owner", F.when(F.col("rest").contains("."), F.substring_index("rest", ".", 1)))
             .withColumn("tabname", F.substring_index("rest", ".", -1)))
    mains = partitions.filter(F.col("partnum") == F.col("lockid"))
    by_name = (names.join(mains, ["dbsname", "tabname"], "inner")
               .filter(F.col("ref_owner").isNull() | (F.col("ref_owner") == F.col("owner")))
               .select("ref", *SNAPSHOT, "partnum", "dbsname", "tabname", "fragment"))
    nums = r.filter(~is_name).withColumn("partnum", number).filter(F.col("partnum").isNotNull())
    by_num = nums.join(partitions, "partnum", "inner").select(
        "ref", *SNAPSHOT, "partnum", "dbsname", "tabname", "fragment")
    out = by_name.unionByName(by_num)
    return out.withColumn("hex_id", F.concat(F.lit("0x"), F.lpad(F.lower(F.hex("partnum")), 8, "0")))


PARTITION_LABELS_SQL = """
SELECT p.instance_id, p.snapshot_ts, p.partnum, p.lockid,
       coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname) AS table_name,
       CASE WHEN p.partnum = p.lockid THEN coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname)
            WHEN p.nrows = 0 AND p.nkeys <> 0
              THEN coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname) || '#' || coalesce(p.fragment, '')
            ELSE coalesce(t.dbsname || ':' || t.tabname, p.dbsname || ':' || p.tabname) || '@' || coalesce(p.fragment, '') END AS label,
       CASE WHEN p.nkeys = 0 THEN 'data' WHEN p.npdata > 0 THEN 'both' ELSE 'index' END AS content
FROM partition_snapshots p
LEFT JOIN partition_snapshots t
  ON t.instance_id = p.instance_id AND t.snapshot_ts = p.snapshot_ts AND t.partnum = p.lockid
"""

SEQSCAN_HOTSPOTS_SQL = """
SELECT instance_id, snapshot_ts, partnum, dbsname || ':' || tabname AS object, seqscans, nrows,
       CAST(seqscans AS DECIMAL(38,0)) * nrows AS weight,
       round(CAST(npdata * pagesize AS DECIMAL(38,6)) / 1048576, 2) AS data_mib,
       row_number() OVER (PARTITION BY instance_id, snapshot_ts
                          ORDER BY seqscans::HUGEINT * nrows DESC, nrows DESC, partnum) AS rank
FROM partition_snapshots WHERE seqscans > 0
"""

COUNTERS = PARTITION_COUNTERS


ROOT_HEADER_PARTNUM = 0x00100001
LITTLE_ENDIAN_MARK, BIG_ENDIAN_MARK = "01001000", "00100001"
ALTER_SLOT = 6


def _swap_bytes(hexstr: F.Column) -> F.Column:
    """A hex string with its byte order reversed (pairs of digits, not characters)."""
    return F.array_join(F.reverse(F.regexp_extract_all(hexstr, F.lit("(..)"), 1)), "")


def index_usage(partitions: DataFrame) -> DataFrame:
    """Reads and writes of every index over its whole history, with its latest size.

    An index is a partition whose latest snapshot has keys but no rows.  A
    counter that fell since the previous snapshot was reset by a restart and
    counts from zero.
    """
    key = ["instance_id", "partnum"]
    runs = Window.partitionBy(*key).orderBy("snapshot_ts")

    def gain(counter: str) -> F.Column:
        before = F.lag(counter).over(runs)
        return F.when(F.col(counter) < before, F.col(counter)).otherwise(F.col(counter) - before)

    gains = partitions.select(
        *key, "snapshot_ts", gain("isreads").alias("reads"),
        *[gain(c).alias(c) for c in ("iswrites", "isrewrites", "isdeletes")],
        F.struct("snapshot_ts", "dbsname", "tabname", "fragment", "nrows", "nkeys", "nptotal", "pagesize").alias("row"))
    writes = F.coalesce(F.sum(F.col("iswrites") + F.col("isrewrites") + F.col("isdeletes")), F.lit(0))
    g = gains.groupBy(*key).agg(F.max("row").alias("last"), F.coalesce(F.sum("reads"), F.lit(0)).alias("reads"),
                                writes.alias("writes"),
                                F.max(F.when(F.col("reads") > 0, F.col("snapshot_ts"))).alias("last_read"))
    return g.filter("last.nrows = 0 and last.nkeys <> 0").select(
        *key, F.concat("last.dbsname", F.lit(":"), "last.tabname").alias("object"), "last.fragment", "reads", "writes",
        "last_read", round_half_up_ratio(F.col("last.nptotal") * F.col("last.pagesize"), F.lit(1 << 20), 2)
        .alias("size_mib"))


INDEX_USAGE_SQL = """
WITH w AS (SELECT *, lag(isreads) OVER r AS r0, lag(iswrites) OVER r AS w0, lag(isrewrites) OVER r AS u0,
                  lag(isdeletes) OVER r AS d0, row_number() OVER (PARTITION BY instance_id, partnum
                                                                  ORDER BY snapshot_ts DESC) AS latest
           FROM partition_snapshots WINDOW r AS (PARTITION BY instance_id, partnum ORDER BY snapshot_ts)),
g AS (SELECT instance_id, partnum,
             coalesce(sum(isreads - CASE WHEN isreads < r0 THEN 0 ELSE r0 END), 0) AS reads,
             coalesce(sum(iswrites - CASE WHEN iswrites < w0 THEN 0 ELSE w0 END), 0)
             + coalesce(sum(isrewrites - CASE WHEN isrewrites < u0 THEN 0 ELSE u0 END), 0)
             + coalesce(sum(isdeletes - CASE WHEN isdeletes < d0 THEN 0 ELSE d0 END), 0) AS writes,
             max(snapshot_ts) FILTER (isreads > r0 OR (isreads < r0 AND isreads > 0)) AS last_read
      FROM w GROUP BY ALL)
SELECT instance_id, partnum, dbsname || ':' || tabname, fragment, reads, writes, last_read,
       round((nptotal * pagesize)::DECIMAL(38, 10) / 1048576, 2)
FROM w JOIN g USING (instance_id, partnum) WHERE latest = 1 AND nrows = 0 AND nkeys <> 0
"""


def _chain_offsets(pages: DataFrame, page_key: list[str]) -> DataFrame:
    """``(*page_key, page, head, before)`` for every page that others lead to.

    ``pages`` has ``page``, ``next`` (0 ends a chain) and ``size``.  ``head`` is
    the page at the beginning of the chain and ``before`` the size of the pages
    between the two.  Each round doubles the distance that a page knows of, so
    a chain of n pages takes log2(n) rounds.  Of several pages that lead to one,
    that with the smallest number counts; pages in a circle without a head are
    left out.
    """
    ahead = (pages.filter("next <> 0").groupBy(*page_key, F.col("next").alias("page")).agg(F.min("page").alias("head"))
             .join(pages.select(*page_key, "page", "size"), [*page_key, "page"])
             .withColumn("before", F.lit(0).cast("long")).checkpoint())
    found, rounds = None, ahead.count().bit_length() + 1
    for _ in range(rounds):
        further = ahead.select(*page_key, F.col("page").alias("head"), F.col("head").alias("_head"),
                               (F.col("size") + F.col("before")).alias("_more"))
        joined = ahead.join(further, [*page_key, "head"], "left").checkpoint()
        done = joined.filter("_head is null").drop("_head", "_more")
        found = done
        if joined.filter("_head is not null").isEmpty():
            break
        ahead = joined.select(*page_key, "page", F.coalesce("_head", "head").alias("head"), "size",
                              (F.col("before") + F.coalesce("_more", F.lit(0))).alias("before"))
    return ahead.limit(0) if found is None else found


def pending_alters(partitions: DataFrame, page_headers: DataFrame, instances: DataFrame) -> DataFrame:
    """Pages still stored in an old row format, per partition and format version.

    ``page_headers``: ``(instance_id, snapshot_ts, pg_partnum, pg_pagenum,
    pg_next, slots)`` with slots ``(slotnum, slotoff, hexdata)``.  A partition's
    header page links to pages whose slot 6 holds records of 24 bytes (20
    before major version 10): the format version in bytes 1-2 and the number of
    pages in bytes 5-8.  Records run on from page to page; the pieces of a slot
    are put at their place in the chain, and each record is built from the
    pieces it touches.  Records with pages are kept, except in ``sysmaster``.

    The byte order is that of the instance's machine, so any capture of its
    first page tells it (slot 1 begins with ``01001000`` little-endian,
    ``00100001`` big-endian).  An instance that never shows one gives no rows,
    and neither does a record that is cut off.
    """
    checkpoint_root(partitions.sparkSession)
    key, page_key = list(SNAPSHOT), [*SNAPSHOT, "pg_partnum"]
    digits = F.regexp_replace("slot.hexdata", r"\s+", "")
    captured = page_headers.dropDuplicates([*page_key, "pg_pagenum"]).withColumnsRenamed(
        {"pg_pagenum": "page", "pg_next": "next"})
    slots = captured.select(*page_key, "page", F.explode("slots").alias("slot")).select(
        *page_key, "page", F.col("slot.slotnum").alias("slot"), (F.col("slot.slotoff") * 2).alias("at"), digits.alias("hex"))
    mark = F.substring("hex", 1, 8)
    little = (slots.filter((F.col("pg_partnum") == ROOT_HEADER_PARTNUM) & (F.col("page") == 1) & (F.col("slot") == 1)
                           & (F.col("at") == 0) & mark.isin(LITTLE_ENDIAN_MARK, BIG_ENDIAN_MARK))
              .groupBy("instance_id").agg(F.max(mark == LITTLE_ENDIAN_MARK).alias("little")))
    size = F.aggregate(F.filter("slots", lambda s: s["slotnum"] == ALTER_SLOT), F.lit(0), lambda most, s: F.greatest(
        most, (s["slotoff"] * 2 + F.length(F.regexp_replace(s["hexdata"], r"\s+", ""))).cast("int")))
    places = _chain_offsets(captured.select(*page_key, "page", "next", size.cast("long").alias("size")), page_key)
    cand = (partitions.filter(F.col("dbsname") != "sysmaster")
            .select(*key, "partnum", "lockid", "dbsname", "tabname",
                    (F.shiftleft(F.shiftright("partnum", 20), 20) + 1).alias("pg_partnum"),
                    F.col("partnum").bitwiseAND(0xFFFFF).alias("head")).dropDuplicates([*key, "partnum"]))
    pieces = (cand.select(*page_key, "head", "partnum").join(places, [*page_key, "head"])
              .join(slots.filter(F.col("slot") == ALTER_SLOT), [*page_key, "page"])
              .join(instances.select("instance_id", F.when(F.col("major_version") < 10, 40).otherwise(48).alias("width")),
                    "instance_id")
              .select(*key, "partnum", "width", "hex", (F.col("before") + F.col("at")).alias("start"))
              .filter("hex <> ''").withColumn("stop", F.col("start") + F.length("hex"))
              .withColumn("record", F.explode(F.expr("sequence(start div width, (stop - 1) div width)"))))
    part = F.expr("substring(hex, int(greatest(record * width - start, 0)) + 1,"
                  " int(least(stop, (record + 1) * width) - greatest(start, record * width)))")
    recs = (pieces.groupBy(*key, "partnum", "width", "record").agg(F.array_join(F.sort_array(F.collect_list(
                F.struct("start", part.alias("hex")))).getField("hex"), "").alias("rec"))
            .filter("length(rec) = width").join(little, "instance_id"))
    raw_v, raw_n = F.substring("rec", 1, 4), F.substring("rec", 9, 8)
    version = F.conv(F.when(F.col("little"), _swap_bytes(raw_v)).otherwise(raw_v), 16, 10).cast("long")
    pages_n = F.conv(F.when(F.col("little"), _swap_bytes(raw_n)).otherwise(raw_n), 16, 10).cast("long")
    found = (recs.select(*key, "partnum", version.alias("version"), pages_n.alias("pages"))
             .filter(F.col("pages") > 0)
             .join(cand.select(*key, "partnum", "lockid", "dbsname", "tabname"), key + ["partnum"]))
    # The previous row only matters within one table (rows of other tables carry other lock ids),
    # so the window is per table rather than per snapshot.
    w = Window.partitionBy(*key, "dbsname", "tabname").orderBy(F.abs(F.col("lockid") - F.col("partnum")).desc(),
                                                               "partnum", "version")
    kind = (F.when(F.col("partnum") != F.col("lockid"), "Part")
            .when(F.lag("lockid").over(w) == F.col("lockid"), "Part Main").otherwise("Table"))
    return found.withColumn("kind", kind).select(*key, "dbsname", "tabname", "partnum", "lockid", "kind",
                                                 "version", "pages")
