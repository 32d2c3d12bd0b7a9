"""Tables stored in one folder per instance and day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetscope.sources.tables import write_by_day

SCHEMA = "instance_id long, seen timestamp_ntz, name string, share double, flags int"
DAYS = [dt.datetime(2026, 3, 1, 23, 59, 59, 999999), dt.datetime(2026, 3, 2), None]
ROWS = [(i, day, None if n == 2 else f"näme {n}", n / 7, n) for i in (1, 2, 30) for day in DAYS for n in range(5)]


def store(spark, rows, path):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("day", F.to_date("seen"))
    write_by_day(table.repartition(3, "instance_id", "day"), path)


def stored(spark, path):
    back = spark.read.parquet(path)
    assert back.filter(~F.col("day").eqNullSafe(F.to_date("seen"))).isEmpty()
    return sorted(map(tuple, back.select("instance_id", "seen", "name", "share", "flags").collect()), key=repr)


@pytest.mark.parametrize("batch", [2, 10000])
def test_new_table_has_one_file_per_instance_and_day(spark, tmp_path, batch):
    path = str(tmp_path / "fleet" / "table")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        store(spark, ROWS, path)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert stored(spark, path) == sorted(ROWS, key=repr)
    files = [len(names) for folder, _, names in os.walk(path) if "day=" in folder]
    assert files == [1] * 9
    assert os.listdir(tmp_path / "fleet") == ["table"]


def test_rerun_replaces_only_the_days_it_covers(spark, tmp_path):
    path = str(tmp_path / "table")
    store(spark, ROWS, path)
    later = [(2, DAYS[1], "later", 0.5, 9)]
    store(spark, later, path)
    assert stored(spark, path) == sorted([r for r in ROWS if r[:2] != (2, DAYS[1])] + later, key=repr)


def test_failed_write_leaves_nothing(spark, tmp_path):
    table = spark.createDataFrame(ROWS, SCHEMA).withColumn("day", F.to_date("seen"))
    bad = table.withColumn("name", F.when(F.col("instance_id") == 30, F.raise_error(F.lit("unreadable"))).otherwise("x"))
    with pytest.raises(Exception, match="unreadable"):
        write_by_day(bad, str(tmp_path / "table"))
    assert os.listdir(tmp_path) == []
