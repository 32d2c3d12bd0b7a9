"""Jobs over the monitoring snapshots: checks, locks, sessions and partitions.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet dataset per
table, and returns its result DataFrame with the default parameters.  The
partition, session, thread and lock snapshot tables hold no stored copies, so
they are read as they are; the space tables are de-duplicated by their
operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import activity, catalog, checks, locks, logs, statements
from fleetscope.sources import server_state
from fleetscope.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def session_memory_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.session_memory_check(_t(spark, root, "session_snapshots"))


def lock_limit_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.lock_limit_check(_t(spark, root, "thread_snapshots"))


def session_state_counts(spark: SparkSession, root: str) -> DataFrame:
    return checks.session_state_counts(_t(spark, root, "thread_snapshots"))


def session_state_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.session_state_check(session_state_counts(spark, root))


def checkpoint_duration_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.checkpoint_duration_check(_t(spark, root, "checkpoint_history"),
                                            checks.monitoring_runs(_t(spark, root, "dbspaces")))


def lock_list(spark: SparkSession, root: str) -> DataFrame:
    return locks.lock_list(_t(spark, root, "lock_snapshots"), _t(spark, root, "thread_snapshots"),
                           _t(spark, root, "partition_snapshots"))


def locks_by_owner(spark: SparkSession, root: str) -> DataFrame:
    return locks.locks_by_owner(_t(spark, root, "lock_snapshots"), _t(spark, root, "thread_snapshots"),
                                _t(spark, root, "partition_snapshots"))


def locks_on_table(spark: SparkSession, root: str) -> DataFrame:
    return locks.locks_on_table(_t(spark, root, "lock_snapshots"), _t(spark, root, "thread_snapshots"),
                                _t(spark, root, "partition_snapshots"))


def exclusive_lock_tables(spark: SparkSession, root: str) -> DataFrame:
    return locks.exclusive_lock_tables(_t(spark, root, "lock_snapshots"), _t(spark, root, "partition_snapshots"))


def top_lock_holders(spark: SparkSession, root: str) -> DataFrame:
    return locks.top_lock_holders(_t(spark, root, "lock_snapshots"), _t(spark, root, "thread_snapshots"))


def lock_waiters(spark: SparkSession, root: str) -> DataFrame:
    return locks.lock_waiters(_t(spark, root, "lock_snapshots"), _t(spark, root, "thread_snapshots"),
                              _t(spark, root, "partition_snapshots"))


def lock_wait_chains(spark: SparkSession, root: str) -> DataFrame:
    return locks.lock_wait_chains(_t(spark, root, "lock_snapshots"), _t(spark, root, "thread_snapshots"))


def locks_per_session(spark: SparkSession, root: str) -> DataFrame:
    return locks.locks_per_session(_t(spark, root, "thread_snapshots"), _t(spark, root, "session_snapshots"))


def locks_per_table(spark: SparkSession, root: str) -> DataFrame:
    return locks.locks_per_table(_t(spark, root, "lock_snapshots"), _t(spark, root, "partition_snapshots"))


def table_users(spark: SparkSession, root: str) -> DataFrame:
    return locks.table_users(_t(spark, root, "thread_snapshots"), _t(spark, root, "lock_snapshots"),
                             _t(spark, root, "partition_snapshots"))


def partition_labels(spark: SparkSession, root: str) -> DataFrame:
    return catalog.partition_labels(_t(spark, root, "partition_snapshots"))


def seqscan_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return catalog.seqscan_hotspots(_t(spark, root, "partition_snapshots"))


def session_list(spark: SparkSession, root: str) -> DataFrame:
    return activity.session_list(_t(spark, root, "thread_snapshots"), _t(spark, root, "session_snapshots"))


def top_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_sessions(_t(spark, root, "thread_snapshots"))


def top_partitions(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_partitions(_t(spark, root, "partition_snapshots"))


def thread_profile(spark: SparkSession, root: str) -> DataFrame:
    return activity.thread_profile(_t(spark, root, "thread_snapshots"))


def partition_profile(spark: SparkSession, root: str) -> DataFrame:
    return activity.partition_profile(_t(spark, root, "partition_snapshots"))


def cache_hit_ratios(spark: SparkSession, root: str) -> DataFrame:
    return activity.cache_hit_ratios(_t(spark, root, "partition_snapshots"))


def partition_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    return activity.partition_counter_deltas(_t(spark, root, "partition_snapshots"))


def wait_profile(spark: SparkSession, root: str) -> DataFrame:
    return activity.wait_profile(_t(spark, root, "thread_snapshots"))


def top_sampled_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_sampled_sessions(_t(spark, root, "thread_snapshots"))


def lock_wait_daily(spark: SparkSession, root: str) -> DataFrame:
    return locks.lock_wait_daily(lock_waiters(spark, root))


def blocking_report(spark: SparkSession, root: str) -> DataFrame:
    threads = _t(spark, root, "thread_snapshots")
    return locks.blocking_report(locks.lock_wait_chains(_t(spark, root, "lock_snapshots"), threads), threads,
                                 _t(spark, root, "session_snapshots"),
                                 server_state.current_statements(_t(spark, root, "session_states")))


def index_usage(spark: SparkSession, root: str) -> DataFrame:
    return catalog.index_usage(_t(spark, root, "partition_snapshots"))


def session_sql(spark: SparkSession, root: str) -> DataFrame:
    trace = _t(spark, root, "sql_trace").withColumnRenamed("statement", "sql_text")
    return activity.session_sql(server_state.current_statements(_t(spark, root, "session_states")), trace)


def statement_costs(spark: SparkSession, root: str) -> DataFrame:
    return statements.statement_costs(_t(spark, root, "sql_trace"))


def sampled_statement_load(spark: SparkSession, root: str) -> DataFrame:
    return statements.sampled_statement_load(_t(spark, root, "thread_snapshots"), _t(spark, root, "session_states"))


def table_access_blockers(spark: SparkSession, root: str) -> DataFrame:
    return locks.table_access_blockers(*(_t(spark, root, t) for t in (
        "lock_snapshots", "thread_snapshots", "partition_snapshots", "session_snapshots")),
        server_state.current_statements(_t(spark, root, "session_states")))


def log_write_volume(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_write_volume(_t(spark, root, "server_states"))


def log_switch_check(spark: SparkSession, root: str) -> DataFrame:
    return logs.check_log_switch(server_state.logical_logs(_t(spark, root, "server_states")))


def log_space_check(spark: SparkSession, root: str) -> DataFrame:
    return logs.check_log_space(server_state.logical_logs(_t(spark, root, "server_states")))


def long_transactions(spark: SparkSession, root: str) -> DataFrame:
    return logs.long_transactions(server_state.transactions(_t(spark, root, "server_states")),
                                  _t(spark, root, "thread_snapshots"), _t(spark, root, "session_snapshots"))


def full_log_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    states = _t(spark, root, "server_states")
    return logs.diagnose_full_logs(server_state.logical_logs(states), server_state.transactions(states),
                                   _t(spark, root, "thread_snapshots"), _t(spark, root, "session_snapshots"))


def pending_alters(spark: SparkSession, root: str) -> DataFrame:
    """Pages that still wait for an earlier table alter, per partition and row format."""
    return catalog.pending_alters(*(read_table(spark, root, t) for t in (
        "partition_snapshots", "page_headers", "fleet_instances")))
