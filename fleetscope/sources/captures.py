"""Archived text captures of the server's status tool, turned into typed rows.

Captures arrive as lines ``(capture, line_no, line)``, one capture per file
or per run of the tool.  Three shapes are handled:

- column captures (buffers, users, locks, thread states, scans, open tables,
  network), where data rows follow a header line and some values come from
  a section line above them;
- session captures, several labelled sections describing one session;
- structure dumps, ``struct <type>`` blocks of ``key = value`` lines.

Section labels, header offsets and block numbers are carried forward per
capture with :func:`fleetscope.functions.sequence.sequence_pass`, so a large
capture is spread over line blocks; each output row is then assembled from
its own lines by grouping on ``(capture, block)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import sequence as seq

LINE_BLOCK = 1 << 16
KEY = ["capture"]
ORDER = ["line_no"]


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Archived capture files as ``(capture, line_no, line)``: one capture per file, lines numbered from 1.

    A capture is one run of the status tool, bounded by the server's own
    views, so each file is read whole and split into numbered lines in the
    JVM; the parsers then spread the lines over blocks.  The capture is named
    by the file's path.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.col("_metadata.file_path").alias("capture"),
                        F.posexplode(F.split("value", "\r?\n")).alias("_pos", "line")) \
        .select("capture", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def _blocked(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_blk", F.floor(F.col("line_no") / LINE_BLOCK))


def _hex_or_dec(col: F.Column) -> F.Column:
    """An integer written in decimal or in hex (with 0x or with a letter a-f)."""
    c = F.lower(F.trim(col))
    is_hex = c.startswith("0x") | c.rlike("[a-f]")
    return F.when(is_hex, F.conv(F.regexp_replace(c, "^0x", ""), 16, 10)).otherwise(c).try_cast("long")


# --- structure dumps ------------------------------------------------------------------------

STRUCT_START = r"^\s*struct\s+(\w+)"
KEY_VALUE = r"^\s*([A-Za-z_][\w.\[\]]*)\s*=\s*(.*?)\s*$"


def parse_struct_captures(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per ``struct`` block: its type, a map of key to values, and chosen fields.

    Quotes around values are removed; a key repeated inside a block keeps all
    its values (the map holds arrays).  ``fields`` become columns holding the
    first value of that key.
    """
    t = _blocked(lines).withColumn("_start", F.when(F.col("line").rlike(STRUCT_START), 1).otherwise(0))
    t = seq.sequence_pass(t, KEY, "_blk", ORDER, [
        ("block", "sum", "_start"),
        ("struct_type", "last", F.when(F.col("_start") == 1, F.regexp_extract("line", STRUCT_START, 1))),
    ])
    kv = (t.filter((F.col("block") > 0) & (F.col("_start") == 0) & F.col("line").rlike(KEY_VALUE))
          .select(*KEY, "block", "struct_type", "line_no",
                  F.regexp_extract("line", KEY_VALUE, 1).alias("k"),
                  F.regexp_replace(F.regexp_extract("line", KEY_VALUE, 2), "\"", "").alias("v")))
    per_key = kv.groupBy(*KEY, "block", "struct_type", "k").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "v"))).alias("_vs"), F.min("line_no").alias("_first"))
    blocks = per_key.groupBy(*KEY, "block", "struct_type").agg(
        F.map_from_entries(F.collect_list(F.struct("k", F.col("_vs.v")))).alias("fields"))
    out = blocks
    for f in fields or []:
        out = out.withColumn(f, F.element_at(F.element_at("fields", F.lit(f)), 1))
    return out


# --- column captures --------------------------------------------------------------------------

# Per kind: the header regex opening a table, the data-row regex with one
# group per field, the field names and types (``hex`` accepts decimal or
# hex), and an optional section regex whose first group is carried to rows.
COLUMN_CAPTURES = {
    "buffers": {
        "section": (r"Buffer pool page size:\s*(\d+)", "pagesize"),
        "header": r"^\s*partnum\s+total",
        "row": r"^\s*(\S+)\s+(\d+)\s+(\d+)\s+(\d+)\s+(\d+)\s+(\d+)\s*$",
        "fields": [("partnum", "hex"), ("total", "long"), ("btree", "long"), ("data", "long"),
                   ("other", "long"), ("dirty", "long")],
    },
    "users": {
        "header": r"^\s*address\s+flags\s+sessid",
        "row": r"^\s*([0-9a-fA-Fx]+)\s+(\S+)\s+(\d+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(\d+)\s+(\d+)\s+(\d+)\s+(\d+)\s*$",
        "fields": [("address", "hex"), ("flags", "string"), ("sid", "long"), ("username", "string"),
                   ("tty", "string"), ("wait", "hex"), ("tout", "long"), ("locks", "long"),
                   ("nreads", "long"), ("nwrites", "long")],
    },
    "locks": {
        "header": r"^\s*address\s+wtlist\s+owner",
        "row": r"^\s*([0-9a-fA-Fx]+)\s+([0-9a-fA-Fx]+)\s+([0-9a-fA-Fx]+)\s+([0-9a-fA-Fx]+)\s+(\S+)\s+([0-9a-fA-Fx]+)\s+([0-9a-fA-Fx]+)\s+(\S+)",
        "fields": [("address", "hex"), ("wtlist", "hex"), ("owner", "hex"), ("lklist", "hex"), ("type", "string"),
                   ("partnum", "hex"), ("rowid", "hex"), ("key", "string")],
    },
    "thread_states": {
        "header": r"^\s*tid\s+tcb\s+rstcb",
        "row": r"^\s*(\d+)\s+([0-9a-fA-Fx]+)\s+([0-9a-fA-Fx]+)\s+(\d+)\s+(.*?)\s*$",
        "fields": [("tid", "long"), ("tcb", "hex"), ("rstcb", "hex"), ("prio", "long"), ("status", "string")],
    },
    "scans": {
        "header": r"^\s*partnum\s+.*seqsc",
        "row": r"^\s*(\S+)\s+(\d+)\s+(\d+)\s*$",
        "fields": [("partnum", "hex"), ("isreads", "long"), ("seqscans", "long")],
    },
    "open_tables": {
        "section": (r"^\s*(address\s+sessid|tblsnum\s+sessid)", "layout"),
        "header": r"^\s*(address|tblsnum)\s+sessid",
        "row": r"^\s*([0-9a-fA-Fx]+)\s+(\d+)\s+([0-9a-fA-Fx]+)\s+(\d+)\s*$",
        "fields": [("first", "hex"), ("sid", "long"), ("second", "hex"), ("opens", "long")],
    },
    "network": {
        "header": r"^\s*sid\s+address\s+listener",
        "row": r"^\s*(\d+)\s+([0-9a-fA-Fx]+)\s+(\S+)\s+(\S+)\s+(\S+)\s*$",
        "fields": [("sid", "long"), ("address", "hex"), ("listener", "string"), ("host", "string"),
                   ("service", "string")],
        "wrapped": True,
    },
}


def parse_status_captures(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of one kind of column capture.

    Rows count only after their table's header line (until a blank line);
    section values (the buffer page size, the open-table layout) are carried
    down to the rows below them.  For ``network`` a row wrapped onto the next
    line is joined with it before matching.  The open-table capture has two
    layouts, told apart by the header: with ``address`` first the table
    number is the second hex column, with ``tblsnum`` first it is the first.
    """
    spec = COLUMN_CAPTURES[kind]
    t = _blocked(lines)
    if spec.get("wrapped"):
        t = seq.sequence_pass(t, KEY, "_blk", ORDER, [("_next", "lead", "line")], materialize=False)
        joined = F.concat_ws(" ", "line", "_next")
        short = ~F.col("line").rlike(spec["row"]) & joined.rlike(spec["row"])
        t = t.withColumn("line", F.when(short, joined).otherwise(F.col("line")))
    ops = [("_in_table", "last", F.when(F.col("line").rlike(spec["header"]), F.lit(True))
            .when(F.trim("line") == "", F.lit(False)))]
    if "section" in spec:
        rx, name = spec["section"]
        ops.append((name, "last", F.when(F.col("line").rlike(rx), F.regexp_extract("line", rx, 1))))
    t = seq.sequence_pass(t, KEY, "_blk", ORDER, ops)
    rows = t.filter(F.coalesce("_in_table", F.lit(False)) & F.col("line").rlike(spec["row"])
                    & ~F.col("line").rlike(spec["header"]))
    cols = []
    for i, (name, typ) in enumerate(spec["fields"], start=1):
        raw = F.regexp_extract("line", spec["row"], i)
        cols.append((_hex_or_dec(raw) if typ == "hex" else raw.try_cast(typ) if typ != "string" else raw).alias(name))
    extra = [spec["section"][1]] if "section" in spec else []
    out = rows.select(*KEY, "line_no", *cols, *extra)
    if kind == "buffers":
        out = out.withColumn("pagesize", F.col("pagesize").cast("long"))
    if kind == "open_tables":
        out = out.select(*KEY, "line_no", "sid", "opens",
                         F.when(F.col("layout").startswith("address"), F.col("second"))
                         .otherwise(F.col("first")).alias("partnum"))
    return out


# --- session captures -------------------------------------------------------------------------

SESSION_SECTIONS = [
    ("identity", r"^id\s+user"),
    ("threads", r"^tid\s+name"),
    ("settings", r"^Sess\s+SQL"),
    ("current_sql", r"^Current SQL statement"),
    ("last_sql", r"^Last parsed SQL statement"),
    ("host_variables", r"^Host variables"),
    ("temp_tables", r"^Temp tables"),
]
SETTING_COLUMNS = [("database", "Current"), ("isolation", "Iso"), ("lock_mode", "Lock"),
                   ("sql_error", "SQL"), ("isam_error", "ISAM"), ("fe_version", "F.E.")]


def parse_session_captures(lines: DataFrame) -> DataFrame:
    """One row per session capture: identity, memory, threads, settings, SQL, host variables, temp tables.

    Each line gets the label of the latest section header above it and its
    offset below that header; a blank line ends a section.  The identity row
    is the line after its header (fields by position: id, user, tty, pid,
    host, threads, total and used memory); the settings row is two lines
    below its header and is cut at the header's column offsets.  Threads,
    host variables and temp tables are collected per capture in line order;
    statements are their lines joined.
    """
    label = None
    for name, rx in SESSION_SECTIONS:
        c = F.col("line").rlike(rx)
        label = F.when(c, F.lit(name)) if label is None else label.when(c, F.lit(name))
    label = label.when(F.trim("line") == "", F.lit("-"))
    t = _blocked(lines).withColumn("_hdr", label)
    t = seq.sequence_pass(t, KEY, "_blk", ORDER, [
        ("section", "last", "_hdr"),
        ("_hdr_line", "last", F.when(F.col("_hdr").isNotNull(), F.col("line_no"))),
        ("_hdr_text", "last", F.when(F.col("_hdr").isNotNull(), F.col("line"))),
    ])
    body = t.filter(F.col("_hdr").isNull() & (F.col("section") != "-")).withColumn(
        "_off", F.col("line_no") - F.col("_hdr_line"))
    words = F.split(F.trim("line"), r"\s+")
    sec = F.col("section")
    ident = F.struct(
        F.get(words, 0).try_cast("long").alias("sid"), F.get(words, 1).alias("username"),
        F.get(words, 2).alias("tty"), F.get(words, 3).try_cast("long").alias("pid"),
        F.substring_index(F.get(words, 4), ".", 1).alias("hostname"), F.get(words, 5).try_cast("int").alias("nthreads"),
        F.get(words, 6).try_cast("long").alias("memtotal"), F.get(words, 7).try_cast("long").alias("memused"))
    thread = F.struct("line_no", F.get(words, 0).try_cast("long").alias("tid"), F.get(words, 1).alias("name"),
                      F.array_join(F.slice(words, 6, 5), " ").alias("status"))
    # Each column word is searched after the previous one, so the second "SQL" is the error column.
    starts, prev = [], "0"
    for _, word in SETTING_COLUMNS:
        prev = f"locate('{word}', _hdr_text, ({prev}) + 1)"
        starts.append(F.expr(prev))
    cut = []
    for i, (name, _) in enumerate(SETTING_COLUMNS):
        nxt = starts[i + 1] if i + 1 < len(starts) else F.length("line") + 1
        cut.append(F.trim(F.col("line").substr(starts[i], nxt - starts[i])).alias(name))

    def lines_of(section):
        return F.sort_array(F.collect_list(F.when(sec == section, F.struct("line_no", F.trim("line").alias("t")))))

    def nonempty(arr):
        return F.when(F.size(arr) > 0, arr)

    # One aggregation per capture gathers every section, so the capture's lines are shuffled once.
    agg = body.groupBy(*KEY).agg(
        F.first(F.when((sec == "identity") & (F.col("_off") == 1), ident), ignorenulls=True).alias("_id"),
        F.sort_array(F.collect_list(F.when(sec == "threads", thread))).alias("_threads"),
        F.first(F.when((sec == "settings") & (F.col("_off") == 2), F.struct(*cut)), ignorenulls=True).alias("_set"),
        *[lines_of(s_).alias(f"_{s_}") for s_ in ("current_sql", "last_sql", "host_variables", "temp_tables")])
    texts = [F.when(F.size(f"_{s_}") > 0, F.array_join(F.col(f"_{s_}.t"), " ")).alias(s_)
             for s_ in ("current_sql", "last_sql")]
    rows = [nonempty(F.col(f"_{s_}.t")).alias(s_) for s_ in ("host_variables", "temp_tables")]
    return agg.filter(F.col("_id").isNotNull()).select(
        *KEY, "_id.*", nonempty(F.col("_threads")).alias("threads"),
        *[F.col(f"_set.{name}").alias(name) for name, _ in SETTING_COLUMNS], *texts, *rows)
