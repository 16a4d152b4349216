"""Numeric column helpers: NaN handling, clamping and the two rounding modes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(c) -> Column:
    """Decimal text (or a number) as a double; unparseable text gives null, 'NaN' gives NaN."""
    return col_of(c).try_cast("double")


def nan_to_null(c) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def clamp_non_negative(c) -> Column:
    """Negative values become 0.0; null stays null (unlike ``greatest``)."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def round_half_even(c, places: int) -> Column:
    """Scale, round half to even, unscale: 1.015 to 2 places gives 1.01."""
    scale = float(10 ** places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def round_half_away(c, places: int) -> Column:
    """Decimal rounding half away from zero, as stored history coordinates use."""
    return F.round(col_of(c).cast("decimal(18,10)"), places).cast("double")
