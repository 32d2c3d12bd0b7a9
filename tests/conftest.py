"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["fleet_instances", "server_log", "audit_trail", "alarm_feed", "checkpoint_history",
          "dbspaces", "dbchunks", "partition_snapshots", "session_snapshots", "thread_snapshots",
          "lock_snapshots", "log_rules", "server_states", "session_states", "sql_trace"]


def data_dir(name: str) -> str:
    """A folder of sample tables below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sample(request):
    """(folder, DuckDB connection with one view per table) for each sample folder."""
    root = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()
