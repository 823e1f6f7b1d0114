"""Numeric expressions: rounding, ratios and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` places, ties to even on the scaled value
    (``rint(x * 10**d) / 10**d``), as a double."""
    scale = float(10**digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def floored_ratio(num: Column, den: Column) -> Column:
    """``num / max(den, 1)`` as a double."""
    return num.cast("double") / F.greatest(den, F.lit(1)).cast("double")


def safe_share(value: Column, total: Column) -> Column:
    """``value / total``, 0.0 when the total is 0 or null."""
    return F.coalesce(F.try_divide(value.cast("double"), total.cast("double")), F.lit(0.0))
