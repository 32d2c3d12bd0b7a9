"""Alarm rules over message-log lines, and checkpoint-duration alarms from the log.

Rules are ordered configuration rows: a Java regular expression, the major
versions it applies to, and the alarm it raises.  The rule table does not
grow with the data, so it is read once (with a row bound) and compiled into a
single CASE chain evaluated inside each task: classification is a narrow
projection with no join against the rules and no shuffle beyond the line
de-duplication.  The instance table is joined for the version; it is small
and Spark broadcasts it only under its size threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.sources.message_log import LINE_KEY, collapse_ws, unique_lines

MAX_RULES = 10_000
RULE_FIELDS = ["position", "class_id", "severity", "message", "handler", "send"]

# Checkpoint alarm bands: (first hour, last hour, limit in seconds); a band
# whose first hour is after its last wraps past midnight.  The first band
# holding the line's hour applies.
DEFAULT_BANDS = ((9, 22, 10), (23, 8, 15))
CHECKPOINT_RE = r"Checkpoint Completed: duration was (\d+) seconds"


def load_rules(rules: DataFrame) -> list:
    """The rule rows in position order; refuses a rule table beyond ``MAX_RULES`` rows."""
    rows = rules.orderBy("position").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} log rules")
    return rows


def first_matching_rule(rule_rows: list, text: F.Column, version: F.Column) -> F.Column:
    """A struct of the first rule (by position) whose versions hold ``version`` and whose regex is found in ``text``."""
    expr = None
    for r in rule_rows:
        cond = F.array_contains(F.array(*[F.lit(v) for v in r["versions"]]).cast("array<int>"), version) \
            & text.rlike(r["pattern"])
        val = F.struct(*[F.lit(r[f]).cast(t).alias(f) for f, t in
                         zip(RULE_FIELDS, ["int", "int", "int", "string", "string", "boolean"])])
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr if expr is not None else F.lit(None)


def classify_lines(lines: DataFrame, instances: DataFrame, rule_rows: list) -> DataFrame:
    """Each line with the first applicable rule; lines without one give no row."""
    inst = instances.select("instance_id", "major_version")
    # The text is made before the join: made after it, every rule would make it anew.
    j = lines.select(*LINE_KEY, collapse_ws(F.col("line")).alias("_text")).join(inst, "instance_id", "inner")
    rule = first_matching_rule(rule_rows, F.col("_text"), F.col("major_version"))
    return (j.withColumn("_rule", rule).filter(F.col("_rule").isNotNull())
            .select(*LINE_KEY, *[F.col(f"_rule.{f}").alias(f) for f in RULE_FIELDS]))


def log_alarm_classification(server_log: DataFrame, instances: DataFrame, rules: DataFrame) -> DataFrame:
    return classify_lines(unique_lines(server_log), instances, load_rules(rules))


def hour_band_limit(hour: F.Column, bands: Sequence[tuple[int, int, int]] = DEFAULT_BANDS) -> F.Column:
    expr = None
    for lo, hi, limit in bands:
        inside = (hour >= lo) & (hour <= hi) if lo <= hi else (hour >= lo) | (hour <= hi)
        expr = F.when(inside, F.lit(limit)) if expr is None else expr.when(inside, F.lit(limit))
    return expr


def checkpoint_schedule_alarms(stamped: DataFrame, instances: DataFrame,
                               bands: Sequence[tuple[int, int, int]] = DEFAULT_BANDS) -> DataFrame:
    """Checkpoint lines whose duration reaches the instance maximum or its hour band's limit."""
    ck = (stamped.filter(F.col("message").rlike(CHECKPOINT_RE))
          .withColumn("duration_s", F.regexp_extract("message", CHECKPOINT_RE, 1).cast("long")))
    inst = instances.filter(F.col("ckpt_max_s").isNotNull()).select("instance_id", "ckpt_max_s")
    j = ck.join(inst, "instance_id", "inner")
    band = hour_band_limit(F.hour("event_ts"), bands)
    alarm = (F.col("duration_s") >= F.col("ckpt_max_s")) | \
        (F.col("event_ts").isNotNull() & F.coalesce(F.col("duration_s") >= band, F.lit(False)))
    return j.select(*LINE_KEY, "event_ts", "duration_s", alarm.alias("alarm"),
                    F.when(alarm, F.lit(4)).alias("severity"))


CLASSIFICATION_SQL = r"""
WITH l AS (SELECT DISTINCT ON (instance_id, file, line_no) instance_id, file, line_no,
                  regexp_replace(line, '\s+', ' ', 'g') AS t FROM server_log),
m AS (SELECT l.instance_id, l.file, l.line_no, r.position, r.class_id, r.severity, r.message, r.handler, r.send
      FROM l JOIN fleet_instances f USING (instance_id)
      JOIN log_rules r ON list_contains(r.versions, f.major_version) AND regexp_matches(l.t, r.pattern))
SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY instance_id, file, line_no ORDER BY position) = 1
"""


def checkpoint_schedule_sql(ingest_sql: str) -> str:
    """Independent DuckDB statement of the checkpoint alarms over the stamped lines of ``ingest_sql``."""
    return f"""
WITH s AS ({ingest_sql}),
c AS (SELECT s.*, regexp_extract(message, 'Checkpoint Completed: duration was ([0-9]+) seconds', 1)::BIGINT AS d,
             f.ckpt_max_s, hour(event_ts) AS h
      FROM s JOIN fleet_instances f USING (instance_id)
      WHERE f.ckpt_max_s IS NOT NULL
        AND regexp_matches(message, 'Checkpoint Completed: duration was [0-9]+ seconds')),
a AS (SELECT *, d >= ckpt_max_s OR (event_ts IS NOT NULL AND
             d >= CASE WHEN h BETWEEN 9 AND 22 THEN 10 WHEN h >= 23 OR h <= 8 THEN 15 END) AS alarm FROM c)
SELECT instance_id, file, line_no, event_ts, d AS duration_s, coalesce(alarm, false) AS alarm,
       CASE WHEN alarm THEN 4 END AS severity
FROM a
"""
