"""Histograms of columns of every type against a sequential walk."""

import bisect
import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fleetscope.operators import histograms, statistics
from fleetscope.plans import history_jobs


def walk(values, resolution):
    """``(lo, hi, n, distinct)`` of each bin, by walking the distinct values in order."""
    counts = Counter(v for v in values if v is not None)
    target = math.ceil(sum(counts.values()) * resolution / 100)
    bins, current, n = [], [], 0
    for v in sorted(counts):
        current.append(v)
        n += counts[v]
        if n >= target:
            bins.append((current[0], current[-1], n, len(current)))
            current, n = [], 0
    return bins + ([(current[0], current[-1], n, len(current))] if current else [])


def shown(v):
    return v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else str(v) if isinstance(v, dt.date) else v


@pytest.mark.parametrize("cells", [histograms.GRID_CELLS, 64])
def test_every_type_equals_a_sequential_walk(spark, cells):
    start = dt.datetime(2026, 1, 1)
    data = [(i * i % 4001, float(i % 7) if i % 3 else None, Decimal(i % 900) / 100, f"é{i % 1300}" if i % 2 else "Common",
             start + dt.timedelta(microseconds=i * 37 % 2500), start.date() + dt.timedelta(days=i % 40), None)
            for i in range(6000)]
    df = spark.createDataFrame(data, "whole int, real double, exact decimal(9,2), `a text` string, at timestamp_ntz, "
                                     "day date, nothing string")
    found = {}
    for r in histograms.database_statistics({"t": df}, resolution=5, cells=cells).collect():
        found.setdefault(r.column_name, []).append(r)
    assert set(found) == set(df.columns)
    for i, name in enumerate(df.columns):
        column = [row[i] for row in data]
        bins = sorted(found[name], key=lambda r: r.bin_no)
        assert (bins[0].bin_no, bins[0].n, bins[0].distinct_values) == (0, column.count(None), 0)
        if name in ("whole", "real", "exact"):
            got = [(b.lo_num, b.hi_num, b.n, b.distinct_values) for b in bins[1:]]
            want = [(float(lo), float(hi), n, distinct) for lo, hi, n, distinct in walk(column, 5)]
        else:
            got = [(b.lo_text, b.hi_text, b.n, b.distinct_values) for b in bins[1:]]
            want = [(shown(lo), shown(hi), n, distinct) for lo, hi, n, distinct in walk(column, 5)]
        assert got == want, name
        assert [b.bin_no for b in bins] == list(range(len(bins)))


def test_odd_numbers_and_empty_tables(spark):
    odd = spark.sql("SELECT explode(array(double('nan'), double('nan'), 0.0D, -0.0D, null, double('-inf'))) AS x")
    empty = spark.createDataFrame([], "k long, s string")
    got = histograms.database_statistics({"odd": odd, "empty": empty}, resolution=1).orderBy("table_name", "column_name", "bin_no")
    assert [(r.table_name, r.column_name, r.bin_no, str(r.lo_num), r.n, r.distinct_values) for r in got.collect()] == [
        ("empty", "k", 0, "None", 0, 0), ("empty", "s", 0, "None", 0, 0), ("odd", "x", 0, "None", 1, 0),
        ("odd", "x", 1, "-inf", 1, 1), ("odd", "x", 2, "0.0", 2, 1), ("odd", "x", 3, "nan", 2, 1)]


def test_sample_ranks_are_within_the_bound(spark):
    df = spark.range(40000).select((F.col("id") * F.col("id") % 9973).alias("v"),
                                   F.when(F.col("id") % 10 == 0, F.format_string("%05d", "id")).alias("rare"))
    data = df.collect()
    got = histograms.database_statistics({"t": df}, resolution=5, confidence=0.95, seed=3).collect()
    for name in ("v", "rare"):
        values = sorted(r[name] for r in data if r[name] is not None)
        bins = sorted((r for r in got if r.column_name == name), key=lambda r: r.bin_no)
        assert bins[0].n == len(data) - len(values)
        seen = 0
        for b in bins[1:]:
            seen += b.n
            hi = b.hi_text if name == "rare" else b.hi_num
            assert abs(bisect.bisect_right(values, hi) - seen) / len(values) <= 0.05
        assert abs(seen - len(values)) <= len(bins)


def test_text_column_histogram(spark, sample):
    root, con = sample
    df = spark.read.parquet(f"{root}/session_snapshots.parquet")
    want = walk([r[0] for r in con.execute("SELECT hostname FROM session_snapshots").fetchall()], 2)
    assert [tuple(r)[1:] for r in statistics.exact_histogram(df, "hostname", 2).orderBy("bin_no").collect()] == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_database(spark, folder):
    root = data_dir(folder)
    got = history_jobs.database_statistics(spark, root).cache()
    for table in history_jobs.DATABASE:
        df = spark.read.parquet(f"{root}/{table}.parquet")
        sums = got.filter(F.col("table_name") == table).groupBy("column_name").agg(F.sum("n").alias("n")).collect()
        assert {r.column_name: r.n for r in sums} == dict.fromkeys(df.columns, df.count())
