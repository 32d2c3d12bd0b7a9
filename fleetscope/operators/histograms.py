"""Equal-depth histograms of many columns of any type at once.

All columns are read in one scan and counted per distinct value.  The distinct
values are range-partitioned by (column, value) and get prefix sums, so no task
holds a whole column.  A bin closes at the first value where it holds its share
of the rows, which depends on where the bin before it closed.  That chain is
followed on a coarse grid of running totals first: it gives an interval for
every closing point.  Only values inside those intervals are looked at again, on
a finer grid, until the grid tells single values apart.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions import sequence as seq
from fleetscope.session import checkpoint_root

GRID_CELLS = 1 << 20


def _slot(kind: T.DataType) -> str:
    """The type that values of a column are compared in."""
    if isinstance(kind, T.IntegralType):
        return "bigint"
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return "double"
    if isinstance(kind, (T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        return kind.simpleString()
    return "string"


def column_values(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, list[str], list[tuple[str, str]]]:
    """One row per table row and column: ``series`` (the column's number) and its value in the slot of its type.

    Also returns the slots and the ``(table, column)`` of every series.  Texts
    compare by code point; types without an order of their own compare as text.
    """
    series = [(name, field.name, _slot(field.dataType)) for name, df in tables.items() for field in df.schema]
    slots = sorted({kind for _, _, kind in series})
    parts = []
    for name, df in tables.items():
        entries = [F.struct(F.lit(i).alias("series"),
                            *[(F.col(f"`{column}`") if kind == slot else F.lit(None)).cast(slot).alias(slot) for slot in slots])
                   for i, (table, column, kind) in enumerate(series) if table == name]
        if entries:
            parts.append(df.select(F.inline(F.array(*entries))))
    values = parts[0]
    for part in parts[1:]:
        values = values.union(part)
    return values, slots, [(table, column) for table, column, _ in series]


def _present(slots: Sequence[str]) -> Column:
    return F.greatest(*[F.col(f"`{s}`").isNotNull() for s in slots], F.lit(False))


def _follow(edges: pd.DataFrame, total: int, target: int) -> pd.DataFrame:
    """An interval for the running total at which each bin closes, from the first and last total in each grid cell."""
    edges = edges.sort_values("first")
    first, last = edges["first"].to_numpy(), edges["last"].to_numpy()
    low = high = 0
    out = []
    while low < total:
        before = high
        i, j = np.searchsorted(last, [low + target, high + target])
        low = max(low + target, int(first[i])) if i < len(last) else total
        high = total if j == len(last) else int(first[j] if high + target <= first[j] else last[j])
        out.append((len(out) + 1, before, low, high))
    result = pd.DataFrame(out, columns=["bin_no", "before", "low", "high"])
    result.insert(0, "series", edges["series"].iloc[0])
    return result


def _closing_points(ranked: DataFrame, resolution: float, cells: int) -> DataFrame:
    """``(series, bin_no, before, high)``: the running totals between which each bin lies."""
    totals = {r.series: r.total for r in ranked.groupBy("series").agg(F.max("total").alias("total")).collect()}

    def follow(edges: pd.DataFrame) -> pd.DataFrame:
        total = totals[int(edges["series"].iloc[0])]
        return _follow(edges, total, max(1, math.ceil(total * resolution / 100)))

    left = ranked.select("series", "total")
    bits = max(0, math.ceil(math.log2(max(1, *totals.values(), 1) / cells)))
    while True:
        cell = F.shiftright("total", bits).alias("cell")
        edges = left.groupBy("series", cell).agg(F.min("total").alias("first"), F.max("total").alias("last"))
        points = edges.groupBy("series").applyInPandas(
            follow, "series int, bin_no int, before long, low long, high long").checkpoint()
        if bits == 0:
            return points.drop("low")
        near = points.select("series", F.explode(F.sequence(F.shiftright("low", bits), F.shiftright("high", bits)))
                             .alias("cell")).distinct().checkpoint()
        most = near.groupBy("series").count().agg(F.max("count")).first()[0]
        left = left.withColumn("cell", cell).join(near, ["series", "cell"], "left_semi").select("series", "total")
        bits = max(0, min(bits - 1, math.ceil(bits + math.log2(most / cells))))


def equal_depth_bins(values: DataFrame, slots: Sequence[str], resolution: float = 0.5,
                     cells: int = GRID_CELLS) -> DataFrame:
    """Bins of every series: ``series, bin_no, lo, hi`` (values in their slots), ``n`` and ``distinct``.

    Distinct values are taken in ascending order; a bin closes as soon as it
    holds ``resolution`` percent of the non-null rows, and the last may hold
    less.  Nulls, if any, are counted in bin 0.  A task that follows a column's
    bins holds about ``cells`` pairs of numbers, or the square of the number
    of bins, if that is more.
    """
    checkpoint_root(values.sparkSession)
    quoted = [f"`{s}`" for s in slots]
    counts = (values.groupBy("series", *quoted).agg(F.count(F.lit(1)).alias("rows"))
              .repartitionByRange("series", *quoted).withColumn("block", F.spark_partition_id()).checkpoint())
    ranked = seq.sequence_pass(counts.filter(_present(slots)), ["series"], "block", quoted,
                               [("total", "sum", "rows"), ("position", "sum", F.lit(1))], materialize=False).checkpoint()
    # At most 100 / resolution + 1 rows per column.
    points = F.broadcast(_closing_points(ranked, resolution, cells))
    value = F.struct(*quoted)
    ends = ranked.withColumnRenamed("total", "high").join(points, ["series", "high"]).select(
        "series", "bin_no", value.alias("hi"), (F.col("high") - F.col("before")).alias("n"), F.col("position").alias("end"))
    starts = ranked.withColumn("before", F.col("total") - F.col("rows")).join(points, ["series", "before"]).select(
        "series", "bin_no", value.alias("lo"), F.col("position").alias("start"))
    bins = starts.join(ends, ["series", "bin_no"]).select(
        "series", "bin_no", "lo", "hi", "n", (F.col("end") - F.col("start") + 1).cast("long").alias("distinct"))
    nulls = counts.filter(~_present(slots)).select(
        "series", F.lit(0).alias("bin_no"), value.alias("lo"), value.alias("hi"), F.col("rows").alias("n"),
        F.lit(0).cast("long").alias("distinct"))
    return bins.union(nulls)


def sample_size(resolution: float, confidence: float) -> int:
    """Rows at which a sample's ranks are within ``resolution`` percent everywhere with ``confidence``.

    This is the Dvoretzky-Kiefer-Wolfowitz bound.
    """
    if not 0.80 <= confidence <= 0.99:
        raise ValueError("confidence must lie in 0.80..0.99")
    return math.ceil(math.log(2 / (1 - confidence)) / (2 * (resolution / 100) ** 2))


def sampled_bins(values: DataFrame, slots: Sequence[str], resolution: float = 2.5, confidence: float = 0.95,
                 size: int | None = None, seed: int | None = None) -> DataFrame:
    """:func:`equal_depth_bins` of a random sample of every series, with ``n`` scaled to the whole series.

    Each series gets its own share, so that a column of mostly nulls is sampled
    as well as any other; one with no more than ``size`` values is taken whole.
    Nulls are counted, not sampled.  ``distinct`` counts values of the sample.
    """
    need = size or sample_size(resolution, confidence)
    checkpoint_root(values.sparkSession)
    found = values.groupBy("series").agg(F.count_if(_present(slots)).alias("present"),
                                         F.count_if(~_present(slots)).alias("nulls")).checkpoint()
    # The margin of four standard deviations makes it unlikely that the sample falls short.
    share = F.when(F.col("present") <= need, 1.0).otherwise((need + 4 * math.sqrt(need)) / F.col("present"))
    drawn = (values.filter(_present(slots)).join(F.broadcast(found.select("series", share.alias("share"))), "series")
             .filter(F.rand(seed) < F.col("share")).drop("share"))
    bins = equal_depth_bins(drawn, slots, resolution).checkpoint()
    scale = bins.groupBy("series").agg(F.sum("n").alias("drawn")).join(found, "series").select(
        "series", (F.col("present") / F.col("drawn")).alias("scale"))
    scaled = bins.join(F.broadcast(scale), "series").select(
        "series", "bin_no", "lo", "hi", F.round(F.col("n") * F.col("scale")).cast("long").alias("n"), "distinct")
    none = F.lit(None).cast(bins.schema["lo"].dataType)
    return scaled.union(found.filter("nulls > 0").select(
        "series", F.lit(0), none, none, "nulls", F.lit(0).cast("long")))


def _bound(slots: Sequence[str], side: str) -> list[Column]:
    """A bin's bound as a number and as a text; one of them is null."""
    numbers, texts = [F.lit(None).cast("double")], [F.lit(None).cast("string")]
    for slot in slots:
        value = F.col(side)[slot]
        if slot in ("bigint", "double") or slot.startswith("decimal"):
            numbers.append(value.cast("double"))
        elif slot.startswith("timestamp"):
            clock = value.cast("string")
            texts.append(F.concat(F.substring(clock, 1, 19), F.lit("."), F.rpad(F.substring(clock, 21, 6), 6, "0")))
        else:
            texts.append(value.cast("string"))
    return [F.coalesce(*numbers).alias(f"{side}_num"), F.coalesce(*texts).alias(f"{side}_text")]


def database_statistics(tables: Mapping[str, DataFrame], resolution: float = 0.5, confidence: float | None = None,
                        cells: int = GRID_CELLS, seed: int | None = None) -> DataFrame:
    """Nulls and the distribution of every column of every table, in one pass over all of them.

    Bin 0 counts a column's nulls and is always there, for empty tables too.
    With ``confidence`` the bins come from a sample (:func:`sampled_bins`).
    """
    values, slots, series = column_values(tables)
    bins = (equal_depth_bins(values, slots, resolution, cells) if confidence is None
            else sampled_bins(values, slots, resolution, confidence, seed=seed))
    names = values.sparkSession.createDataFrame([(i, t, c) for i, (t, c) in enumerate(series)],
                                                "series int, table_name string, column_name string")
    none = F.lit(None).cast(bins.schema["lo"].dataType)
    zero = F.lit(0).cast("long")
    filled = bins.filter("bin_no > 0").union(
        names.select("series", F.lit(0).alias("bin_no")).join(bins.filter("bin_no = 0"), ["series", "bin_no"], "left")
        .select("series", "bin_no", none, none, F.coalesce("n", zero), zero))
    return filled.join(F.broadcast(names), "series").select(
        "table_name", "column_name", "bin_no", *[c for pair in zip(_bound(slots, "lo"), _bound(slots, "hi")) for c in pair],
        "n", F.col("distinct").alias("distinct_values"))
