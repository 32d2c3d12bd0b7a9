"""Server message logs: noise filtering and time-stamping of raw lines.

Raw lines arrive as ``(instance_id, file, line_no, line, collected_at)``; a
re-sent line repeats its ``(instance_id, file, line_no)``.  Two line formats
exist: ``MM/DD/YY HH:MM:SS  text``, and ``HH:MM:SS  text`` whose date comes
from the latest earlier ``Www Mmm DD YYYY`` header line of the same file.
Carrying the header date forward is an ordered step per file; it runs per
``(file, block of line numbers)`` with a per-block carry, so a single huge
rotated file is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import sequence as seq
from fleetscope.sources.tables import write_by_day

LINE_KEY = ["instance_id", "file", "line_no"]

# Lines dropped before the availability jobs read the log: periodic
# checkpoint position reports, connection peaks, statistics refreshes and
# blank lines.
DEFAULT_NOISE_PATTERNS = ("Checkpoint loguniq", "Maximum server connections", "statistics refreshed", r"^\s*$")

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

HEADER_RE = rf"^({'|'.join(WEEKDAYS)}) ({'|'.join(MONTHS)}) (\d{{2}}) (\d{{4}})$"
DATED_RE = r"^(\d{2})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})"
TIMED_RE = r"^(\d{2}):(\d{2}):(\d{2})"

LINE_BLOCK = 1 << 20


def unique_lines(server_log: DataFrame) -> DataFrame:
    """One row per ``(instance_id, file, line_no)``: re-sent copies dropped."""
    return server_log.dropDuplicates(LINE_KEY)


def any_match(col: F.Column, patterns: Sequence[str]) -> F.Column:
    """True when any of the Java regular expressions is found in ``col`` (one alternation)."""
    return col.rlike("|".join(f"(?:{p})" for p in patterns))


def drop_noise(lines: DataFrame, patterns: Sequence[str] = DEFAULT_NOISE_PATTERNS) -> DataFrame:
    """Lines that match none of the patterns (found anywhere, case-sensitive, on the raw line)."""
    if not patterns:
        return lines
    return lines.filter(~any_match(F.col("line"), patterns))


def noise_filter(server_log: DataFrame, patterns: Sequence[str] = DEFAULT_NOISE_PATTERNS) -> DataFrame:
    return drop_noise(unique_lines(server_log), patterns).select(*LINE_KEY, "line", "collected_at")


def collapse_ws(col: F.Column) -> F.Column:
    """Each run of white space replaced by one space."""
    return F.regexp_replace(col, r"\s{2,}|[^\S ]", " ")     # single spaces, the most common runs, stay as they are


def _trim_ws(col: F.Column) -> F.Column:
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def stamp_lines(lines: DataFrame, block: int = LINE_BLOCK, dedup: bool = False) -> DataFrame:
    """Event time and normalized message of every time-prefixed line.

    Header lines set the date of later ``HH:MM:SS`` lines of the same file;
    ``MM/DD/YY`` lines carry their own date (year 2000 + YY).  Other lines
    (headers, blank lines, stray text) give no row.  With ``dedup`` re-sent
    copies are dropped on the same hash partitioning, ``(instance, file, line
    block)``, that the date carry uses, so the log is shuffled once.
    """
    if dedup:
        lines = (lines.withColumn("_blk", F.floor(F.col("line_no") / block))
                 .repartition("instance_id", "file", "_blk")
                 .dropDuplicates(["instance_id", "file", "_blk", "line_no"]))
    t = lines.select(*[c for c in lines.columns if c != "line"], _trim_ws(F.col("line")).alias("_t"))
    header_date = F.when(
        F.col("_t").rlike(HEADER_RE),
        F.try_make_timestamp_ntz(
            F.regexp_extract("_t", HEADER_RE, 4).cast("int"),
            F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract("_t", HEADER_RE, 2)).cast("int"),
            F.regexp_extract("_t", HEADER_RE, 3).cast("int"), F.lit(0), F.lit(0), F.lit(0)))
    t = t.withColumn("_hdr", header_date).withColumn("_blk", F.floor(F.col("line_no") / block))
    t = seq.carry_forward(t, ["instance_id", "file"], "_blk", ["line_no"], "_hdr", "_date")
    t = t.withColumn("_dated", F.col("_t").rlike(DATED_RE))
    dated, timed = F.col("_dated"), F.col("_t").rlike(TIMED_RE)

    def part(start: int) -> F.Column:
        return F.substring("_t", start, 2).try_cast("int")

    # Both prefixes have a fixed width, so their parts stand at fixed places.
    dated_ts = F.try_make_timestamp_ntz(part(7) + 2000, part(1), part(4), part(10), part(13), part(16))
    timed_ts = F.try_make_timestamp_ntz(F.year("_date"), F.month("_date"), F.dayofmonth("_date"),
                                        part(1), part(4), part(7))
    event_ts = F.when(dated, dated_ts).otherwise(timed_ts)
    rest = F.expr("substring(_t, if(_dated, 18, 9))")
    return (t.filter(dated | timed)
            .select(*LINE_KEY, event_ts.alias("event_ts"), _trim_ws(collapse_ws(rest)).alias("message"),
                    "collected_at"))


def message_log_ingest(server_log: DataFrame) -> DataFrame:
    return stamp_lines(server_log, dedup=True)


def write_stamped(stamped: DataFrame, path: str) -> None:
    """Store stamped lines partitioned by instance and day; a rerun replaces the days it covers."""
    write_by_day(stamped.withColumn("day", F.to_date("event_ts")).repartition("instance_id", "day"), path)


INGEST_SQL = r"""
WITH l AS (SELECT DISTINCT ON (instance_id, file, line_no) instance_id, file, line_no, line, collected_at,
                  regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM server_log),
h AS (SELECT *, CASE WHEN regexp_matches(t, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{4}$')
                     THEN strptime(substr(t, 5), '%b %d %Y')::DATE END AS hdr FROM l),
c AS (SELECT *, last_value(hdr IGNORE NULLS) OVER (PARTITION BY instance_id, file ORDER BY line_no
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d FROM h),
s AS (SELECT *, regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AS dated,
             regexp_matches(t, '^[0-9]{2}:[0-9]{2}:[0-9]{2}') AS timed FROM c)
SELECT instance_id, file, line_no,
       CASE WHEN dated THEN make_timestamp(2000 + substr(t, 7, 2)::INT, substr(t, 1, 2)::INT, substr(t, 4, 2)::INT,
                                           substr(t, 10, 2)::INT, substr(t, 13, 2)::INT, substr(t, 16, 2)::DOUBLE)
            ELSE make_timestamp(year(d), month(d), day(d), substr(t, 1, 2)::INT, substr(t, 4, 2)::INT,
                                substr(t, 7, 2)::DOUBLE) END AS event_ts,
       trim(regexp_replace(CASE WHEN dated THEN substr(t, 18) ELSE substr(t, 9) END, '\s+', ' ', 'g')) AS message,
       collected_at
FROM s WHERE dated OR timed
"""

NOISE_FILTER_SQL = r"""
SELECT DISTINCT ON (instance_id, file, line_no) instance_id, file, line_no, line, collected_at FROM server_log
WHERE NOT regexp_matches(line, '(?:Checkpoint loguniq)|(?:Maximum server connections)|(?:statistics refreshed)|(?:^\s*$)')
"""
