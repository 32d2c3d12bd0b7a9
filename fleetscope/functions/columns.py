"""Column expressions used across operators: epochs, exact rounding, labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(col: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a timestamp_ntz, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), c)


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), c)


def from_epoch(col: str | Column) -> Column:
    """timestamp_ntz for epoch seconds, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("SECOND", c, F.expr(EPOCH_NTZ))


def clock_text(col: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, as its clock shows it in any session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, 19)


def clock_time(text: Column, decimals: int = 0) -> Column:
    """timestamp_ntz of a ``yyyy-MM-dd HH:mm:ss`` text in any session zone; null for any other text.

    With ``decimals`` the seconds must have as many decimal places.
    """
    fraction = rf"\.[0-9]{{{decimals}}}" if decimals else ""
    return F.when(text.rlike(rf"^[0-9]{{4}}(-[0-9]{{2}}){{2}} [0-9]{{2}}(:[0-9]{{2}}){{2}}{fraction}$"),
                  text.try_cast("timestamp_ntz"))


def round_half_up_ratio(num: Column, den: Column, scale: int, precision: int = 20) -> Column:
    """round(num / den, scale) with halves rounded away from zero, computed exactly.

    ``num`` and ``den`` are integral; ``den`` must be positive (null otherwise).
    Integer arithmetic avoids the double rounding a floating or scaled
    decimal quotient would introduce.
    """
    f = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    mag = F.floor((F.abs(n) * (2 * f) + d) / (d * 2))
    q = F.when(n < 0, -mag).otherwise(mag)
    out = (q.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    )
    return F.when(d > 0, out)


def trunc_ratio(num: Column, den: Column, scale: int, precision: int = 22) -> Column:
    """num / den truncated toward zero at ``scale`` decimals, exactly (den > 0)."""
    f = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    mag = F.floor(F.abs(n) * f / d)
    q = F.when(n < 0, -mag).otherwise(mag)
    return F.when(d > 0, (q.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    ))


def has_bit(col: str | Column, mask: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c.bitwiseAND(F.lit(mask))) != 0


def code_label(col: str | Column, mapping: dict, default=None) -> Column:
    """Map small integer codes to labels with a CASE chain (no join, no UDF)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr.otherwise(F.lit(default))


def color_severity(color: Column, yellow: int = 3, red: int = 4) -> Column:
    return (F.when(color == "RED", F.lit(red)).when(color == "YELLOW", F.lit(yellow))
            .otherwise(F.lit(None).cast("int")))


def object_name(dbsname: str = "dbsname", tabname: str = "tabname") -> Column:
    return F.concat(F.col(dbsname), F.lit(":"), F.col(tabname))
