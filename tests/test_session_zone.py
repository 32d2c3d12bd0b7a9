"""Clock times keep their value in a session zone with daylight saving."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.columns import clock_text, clock_time


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_skipped_hour_survives(new_york):
    df = new_york.createDataFrame([("2026-03-08 02:30:00",), ("2026-03-08",), ("2026-13-08 02:30:00",), (None,)], "s string")
    got = df.select(clock_time(F.col("s")).alias("t")).select("t", clock_text("t")).collect()
    assert [tuple(r) for r in got] == [(dt.datetime(2026, 3, 8, 2, 30), "2026-03-08 02:30:00")] + [(None, None)] * 3
