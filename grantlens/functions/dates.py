"""Date parsing for raw extract fields."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The representable range of the nanosecond timestamps the extracts were
# historically validated with; dates outside it count as invalid.
DATE_MIN = _dt.date(1677, 9, 22)
DATE_MAX = _dt.date(2262, 4, 11)


def parse_date(col: Column, lo: _dt.date | None = DATE_MIN, hi: _dt.date | None = DATE_MAX) -> Column:
    """A ``yyyy-M-d`` string as a date; null when the string holds anything
    else, is not a calendar date, or falls outside ``[lo, hi]``."""
    d = F.try_to_date(col, "yyyy-M-d")
    keep = F.lit(True)
    if lo is not None:
        keep = keep & (d >= F.lit(lo))
    if hi is not None:
        keep = keep & (d <= F.lit(hi))
    return F.when(keep, d)
