"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def assert_same(df, con, sql: str):
    """The Spark DataFrame and the SQL statement give the same multiset of rows."""
    got = rows(df.collect())
    want = rows(con.execute(sql).fetchall())
    only_got = list((got - want).elements())[:5]
    only_want = list((want - got).elements())[:5]
    assert got == want, f"spark {sum(got.values())} rows, sql {sum(want.values())}\n" \
                        f"only spark: {only_got}\nonly sql: {only_want}"
