"""Numeric coercion and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is not a value in these tables: map it to null on entry."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def to_number(c) -> Column:
    """Text or number -> double; unparsable text and NaN become null."""
    return nan_to_null(_col(c).try_cast("double"))


def to_int(c) -> Column:
    """Text -> int, null when the text is not an integer."""
    return _col(c).try_cast("int")


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_col(num), _col(den))


def clip01(c) -> Column:
    """Clip to [0, 1], null stays null."""
    c = _col(c)
    return F.when(c.isNull(), c).otherwise(F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def mean_of(cols) -> Column:
    """Row-wise mean of columns, nulls skipped; null when all are null."""
    cols = [_col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    count = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.try_divide(total, count)


def round_half_up(c, digits: int = 2) -> Column:
    """Half-up rounding (0.125 -> 0.13)."""
    return F.round(_col(c), digits)
