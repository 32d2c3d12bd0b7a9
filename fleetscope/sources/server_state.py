"""Rows from the nested server and session captures.

A server capture lists the logical logs, open transactions and temporary
partitions of one instance; a session capture lists a session's statement
blocks and memory pools.  Each function gives one row per list entry, with
stored copies of a capture counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.sources.tables import SNAPSHOT, dedup

LONG_TRANSACTION = 0x800


def _entries(captures: DataFrame, column: str, keys: list[str] = SNAPSHOT) -> DataFrame:
    return dedup(captures.select(*keys, column), keys).select(*keys, F.inline(column))


def logical_logs(server_states: DataFrame) -> DataFrame:
    """The logical logs of every capture, as the log checks read them."""
    return _entries(server_states, "logs").select(
        *SNAPSHOT, "uniqid", "filltime", F.col("size").alias("size_pages"), F.col("used").alias("used_pages"), "pagesize",
        "is_used", "is_backed_up", "is_current", F.lit(False).alias("is_new"))


def transactions(server_states: DataFrame) -> DataFrame:
    """The open transactions of every capture, long ones marked in their flags."""
    flags = F.when(F.col("is_long"), F.col("flags").bitwiseOR(F.lit(LONG_TRANSACTION))).otherwise(F.col("flags"))
    return _entries(server_states, "transactions").select(*SNAPSHOT, "address", "owner", flags.alias("flags"),
                                                          F.col("begin_log").alias("logbeg"))


def temp_partitions(server_states: DataFrame) -> DataFrame:
    """The temporary partitions of every capture, names without trailing blanks; ``sid`` is null for sort files."""
    return _entries(server_states, "temp_partitions").withColumns(
        {"dbsname": F.rtrim("dbsname"), "tabname": F.rtrim("tabname")})


def memory_pools(session_states: DataFrame) -> DataFrame:
    """``(instance_id, snapshot_ts, sid, pool_address, pool_size)`` of every session."""
    return _entries(session_states, "pools", [*SNAPSHOT, "sid"]).select(
        *SNAPSHOT, "sid", F.col("address").alias("pool_address"), F.col("size").alias("pool_size"))


def current_statements(session_states: DataFrame) -> DataFrame:
    """Per session the statement being run, with its counters (null if none), and the one it parsed last."""
    main = F.get(F.filter("statements", lambda s: s["is_current"] & s["is_main"]), F.lit(0))
    return session_states.select(*SNAPSHOT, "sid", main.alias("m"), F.col("last_statement").alias("last_sql_text")).select(
        *SNAPSHOT, "sid", "m.stmt_type", F.col("m.statement").alias("sql_text"), F.col("m.est_cost").alias("estcost"),
        F.col("m.est_rows").alias("estrows"), "m.bufreads", "m.pagreads", "m.bufwrites", "m.pagwrites", "m.sorts",
        "m.disksorts", "last_sql_text")
