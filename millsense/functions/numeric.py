"""Numeric helpers: NaN handling, safe division, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_double() -> Column:
    """A NULL of type double."""
    return F.lit(None).cast("double")


def nan_to_null(col: Column | str) -> Column:
    """A double column with NaN turned into NULL, so NULL is the only missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), null_double())


def is_missing(col: Column | str) -> Column:
    """True when a numeric value is NULL or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def present(col: Column | str) -> Column:
    """True when a numeric value is neither NULL nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def div_or_zero(num: Column, den: Column) -> Column:
    """Division that gives 0 when the denominator is zero (metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pct(num: Column, den: Column, digits: int | None = None) -> Column:
    """100 x num / den, NULL on a zero denominator, optionally rounded."""
    value = F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
    return value if digits is None else F.round(value, digits)
