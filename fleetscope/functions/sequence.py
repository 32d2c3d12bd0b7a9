"""Ordered-sequence operations that stay parallel when one key holds most rows.

A window partitioned by a key alone (previous row, carried-forward value,
running total) sends every row of that key to one task, and a single busy
instance can hold a third of a table.  These helpers run the window within
``(key, bucket)`` instead, where a bucket is a coarse slice that agrees with
the row order (a day of the event time, a block of line numbers), and repair
the rows at the start of each bucket from a per-bucket summary that holds one
row per key and bucket.  The result equals the plain per-key window for any
such bucketing.

``order`` must be a total order within a key (ties broken by a unique
column), and ``bucket`` must be non-decreasing along it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root

_PRE = Window.unboundedPreceding


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


_FULL = (Window.unboundedPreceding, Window.unboundedFollowing)

# Operations of a sequence pass: how a row's value is computed inside its
# bucket, which per-bucket summary repairs it, and how summaries combine.
OPS = ("lag", "lead", "last", "last_before", "sum", "sum_before", "max", "max_before")


def sequence_pass(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                  ops: Sequence[tuple[str, str, str | Column]], materialize: bool = True) -> DataFrame:
    """Several ordered per-key operations in one pass, exact across buckets.

    ``ops`` holds ``(out_col, op, col)`` with ``op`` one of :data:`OPS`:
    ``lag``/``lead`` (previous / next row's value), ``last`` (latest non-null
    value up to and including the row; ``last_before`` excludes it), and
    running ``sum``/``max`` (``*_before`` excludes the row).

    One window pass runs per ``(keys, bucket)``; one summary row per bucket
    (its edge values, last non-null values and totals) is carried to the
    following or preceding buckets through a window over the small bucket
    table and joined back.  The input is referenced twice (rows and
    summaries), so it is first cut from its lineage with a reliable
    checkpoint unless ``materialize`` is false; chained passes therefore stay
    linear instead of recomputing their inputs.
    """
    keys, order = list(keys), list(order)
    checkpoint_root(df.sparkSession)
    base = df.checkpoint() if materialize else df
    wb = Window.partitionBy(*keys, bucket).orderBy(*order)
    full = wb.rowsBetween(*_FULL)
    desc = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).desc() for c in order])
    out = base.withColumn("_seq_first", F.row_number().over(wb) == 1) \
        .withColumn("_seq_last", F.row_number().over(desc) == 1)
    summaries, fixes = [], []
    for i, (name, op, col) in enumerate(ops):
        if op not in OPS:
            raise ValueError(f"unknown sequence operation {op!r}")
        c = F.col(col) if isinstance(col, str) else col
        s_name = f"_seq_s{i}"
        if op == "lag":
            out = out.withColumn(name, F.lag(c).over(wb))
            summaries.append((s_name, F.last(c).over(full), "lag"))
        elif op == "lead":
            out = out.withColumn(name, F.lead(c).over(wb))
            summaries.append((s_name, F.first(c).over(full), "lead"))
        elif op in ("last", "last_before"):
            end = Window.currentRow if op == "last" else -1
            out = out.withColumn(name, F.last(c, ignorenulls=True).over(wb.rowsBetween(_PRE, end)))
            summaries.append((s_name, F.last(c, ignorenulls=True).over(full), "last"))
        else:
            agg = F.sum if op.startswith("sum") else F.max
            end = Window.currentRow if not op.endswith("_before") else -1
            out = out.withColumn(name, agg(c).over(wb.rowsBetween(_PRE, end)))
            summaries.append((s_name, agg(c).over(full), op.split("_")[0]))
        fixes.append((name, op, s_name))
    per = out.withColumns({n: e for n, e, _ in summaries}).filter(F.col("_seq_last")) \
        .select(*keys, bucket, *[n for n, _, _ in summaries])
    wk = Window.partitionBy(*keys).orderBy(bucket)
    before = wk.rowsBetween(_PRE, -1)
    carries = []
    for n, _, kind in summaries:
        if kind == "lag":
            carries.append(F.lag(n).over(wk).alias(n))
        elif kind == "lead":
            carries.append(F.lead(n).over(wk).alias(n))
        elif kind == "last":
            carries.append(F.last(n, ignorenulls=True).over(before).alias(n))
        elif kind == "sum":
            carries.append(F.sum(n).over(before).alias(n))
        else:
            carries.append(F.max(n).over(before).alias(n))
    carry = per.select(*keys, bucket, *carries)
    out = out.join(carry, [*keys, bucket], "left")
    for name, op, s_name in fixes:
        cur, car = F.col(name), F.col(s_name)
        if op == "lag":
            val = F.when(F.col("_seq_first"), car).otherwise(cur)
        elif op == "lead":
            val = F.when(F.col("_seq_last"), car).otherwise(cur)
        elif op in ("last", "last_before"):
            val = F.coalesce(cur, car)
        elif op.startswith("sum"):
            val = F.when(cur.isNull() & car.isNull(), F.lit(None)).otherwise(
                F.coalesce(cur, F.lit(0)) + F.coalesce(car, F.lit(0)))
        else:
            val = F.greatest(cur, car)
        out = out.withColumn(name, val)
    return out.drop("_seq_first", "_seq_last", *[n for n, _, _ in summaries])


def previous(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
             cols: Sequence[str], prefix: str = "prev_", materialize: bool = True) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` in the previous row of the same key."""
    return sequence_pass(df, keys, bucket, order, [(prefix + c, "lag", c) for c in cols], materialize)


def following(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
              cols: Sequence[str], prefix: str = "next_", materialize: bool = True) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` in the next row of the same key."""
    return sequence_pass(df, keys, bucket, order, [(prefix + c, "lead", c) for c in cols], materialize)


def carry_forward(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                  col: str, out_col: str, materialize: bool = True) -> DataFrame:
    """Add ``out_col``: the latest non-null ``col`` at or before each row of the same key."""
    return sequence_pass(df, keys, bucket, order, [(out_col, "last", col)], materialize)


def running(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
            col: str | Column, out_col: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add ``out_col``: the running ``sum`` or ``max`` of ``col`` over earlier rows of the key.

    With ``inclusive`` the row itself counts; otherwise only rows before it.
    """
    return sequence_pass(df, keys, bucket, order, [(out_col, how if inclusive else f"{how}_before", col)])


def greedy_chain(rows: DataFrame, group: Sequence[str], pos: str, key: str, step: int,
                 bucket_width: int) -> DataFrame:
    """Positions reached from position 0 by ``next(i) = first j with key_j >= key_i + step``.

    ``rows`` holds ``(group..., pos, key)`` with positions ``0..n-1`` per
    group and ``key`` non-decreasing along them.  This is the greedy clock of
    "accept, then skip everything closer than ``step``", computed without
    walking the rows in order: each row's next pointer comes from an as-of
    step over the keys, jump tables ``J_k = next^(2^k)`` are built by
    self-joins, and the chain is expanded from position 0 with the largest
    jump first.  Every step is an equi-join on ``(group, position)``, and the
    number of rounds grows with the logarithm of the group size.  Lineage is
    cut with reliable checkpoints.  Returns ``(group..., pos)``.
    """
    checkpoint_root(rows.sparkSession)
    group = list(group)
    base = rows.select(*group, F.col(pos).alias("_pos"), F.col(key).alias("_key")).checkpoint()
    probes = base.select(*group, (F.col("_key") + step).alias("_key"), F.lit(0).alias("_kind"),
                         F.col("_pos").alias("_ord"), F.lit(None).cast("long").alias("_tpos"),
                         F.col("_pos").alias("_src"))
    points = base.select(*group, "_key", F.lit(1).alias("_kind"), F.col("_pos").alias("_ord"),
                         F.col("_pos").cast("long").alias("_tpos"), F.lit(None).cast("long").alias("_src"))
    u = (probes.unionByName(points)
         .withColumn("_o1", -F.col("_key")).withColumn("_o2", -F.col("_kind")).withColumn("_o3", -F.col("_ord"))
         .withColumn("_nb", -F.floor(F.col("_key") / bucket_width)))
    u = carry_forward(u, group, "_nb", ["_o1", "_o2", "_o3"], "_tpos", "_nxt")
    jump = (u.filter((F.col("_kind") == 0) & F.col("_nxt").isNotNull())
            .select(*group, F.col("_src").alias("_pos"), "_nxt").checkpoint())
    longest = base.groupBy(*group).count().agg(F.max("count")).collect()[0][0] or 0
    levels = [jump]
    while (1 << len(levels)) < longest:
        j = levels[-1]
        a = j.select(*group, "_pos", F.col("_nxt").alias("_mid"))
        b = j.select(*group, F.col("_pos").alias("_mid"), "_nxt")
        levels.append(a.join(b, [*group, "_mid"]).select(*group, "_pos", "_nxt").checkpoint())
    path = base.filter(F.col("_pos") == 0).select(*group, "_pos")
    for j in reversed(levels):
        hop = path.join(j, [*group, "_pos"], "inner").select(*group, F.col("_nxt").alias("_pos"))
        path = path.unionByName(hop).checkpoint()
    return path.select(*group, F.col("_pos").alias(pos))
