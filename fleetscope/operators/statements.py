"""Cost of traced statements, grouped by their shape without literals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import has_bit
from fleetscope.operators.checks import SKIPPED_THREAD_PREFIXES, thread_state
from fleetscope.sources.tables import SNAPSHOT

COUNTERS = ["bufreads", "pagreads", "bufwrites", "pagwrites", "sorts", "disksorts"]

# A quoted string (a doubled quote stays inside, an open one runs to the end), and an unsigned number.
_STRING = r"'[^']*+(?:''[^']*+)*+'?"
_NUMBER = r"(?<![\p{L}0-9_])[0-9][\p{L}0-9_.]*+"


def statement_shape(statement: Column) -> Column:
    """The statement in lower case with ``?`` for strings and numbers and single blanks for white space."""
    bare = F.regexp_replace(F.regexp_replace(statement, _STRING, "?"), _NUMBER, "?")
    return F.lower(F.trim(F.regexp_replace(bare, r"[ \t\r\n]+", " ")))


def statement_costs(sql_trace: DataFrame) -> DataFrame:
    """Calls, instances, run time and counters per database and statement shape.

    A trace found in several captures counts once, as its latest capture has it.
    """
    latest = F.max(F.struct("snapshot_ts", "dbname", "statement", "runtime", *COUNTERS)).alias("t")
    traces = sql_trace.groupBy("instance_id", "sql_id").agg(latest).select("instance_id", "t.*")
    return traces.groupBy("dbname", statement_shape(F.col("statement")).alias("shape")).agg(
        F.count("*").alias("calls"), F.count_distinct("instance_id").alias("instances"),
        F.sum("runtime").alias("runtime_s"), F.max("runtime").alias("max_runtime_s"),
        *[F.sum(c).alias(c) for c in COUNTERS])


PRIMARY_THREAD = 0x80000
IDLE_STATES = ["condition", "sleeping"]


def main_statement(statements: str = "statements") -> Column:
    """The text of a session's current main statement: that of the lowest block, if several are marked."""
    blocks = F.filter(statements, lambda s: s["is_current"] & s["is_main"])
    return F.array_min(F.transform(blocks, lambda s: F.struct(s["block_id"], s["statement"])))["statement"]


def sampled_statement_load(threads: DataFrame, session_states: DataFrame) -> DataFrame:
    """Which statements kept sessions busy or waiting, and on what, with every snapshot taken as one sample.

    Counts the primary threads of user sessions that were not idle, by the
    shape of the session's statement (null if it ran none) and by wait state.
    ``avg_active`` is their mean number over all snapshots.
    """
    snapshots = threads.select(*SNAPSHOT).distinct().agg(F.count("*")).scalar()
    busy = (threads.filter((F.col("sid") != 0) & has_bit("flags", PRIMARY_THREAD))
            .filter(~F.greatest(*[F.col("name").startswith(p) for p in SKIPPED_THREAD_PREFIXES]))
            .select(*SNAPSHOT, "sid", thread_state().alias("state")).filter(~F.col("state").isin(IDLE_STATES)))
    running = session_states.select(*SNAPSHOT, "sid", statement_shape(main_statement()).alias("shape"))
    per_session = (busy.join(running, [*SNAPSHOT, "sid"], "left")
                   .groupBy("shape", "state", "instance_id", "sid").agg(F.count("*").alias("samples")))
    return (per_session.groupBy("shape", "state").agg(F.sum("samples").alias("samples"), F.count("*").alias("sessions"))
            .withColumn("avg_active", F.col("samples") / snapshots))
