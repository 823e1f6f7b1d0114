"""Exact order statistics of a whole-number column by counting ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096


def nth_smallest(df: DataFrame, column: str, n: int) -> int | None:
    """The ``n``-th smallest non-null value of ``column`` (1-based, repeats
    counted), or None if there are fewer.

    Nothing is sorted or stored. Values are counted by :data:`RANGES` equal
    ranges, then again within the range that holds the n-th, until that range is
    one value: three narrow scans for values up to 68 billion apart.
    """
    values = df.select(F.col(column).cast("long").alias("v")).where("v is not null")
    low, high, total = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not 1 <= n <= total:
        return None
    while low < high:
        width = -(-(high - low + 1) // RANGES)
        inside = values.where(F.col("v").between(low, high))
        place = F.expr(f"(v - {low}) div {width}").alias("place")
        for place, count in sorted(map(tuple, inside.groupBy(place).count().collect())):
            if n <= count:
                low = low + place * width
                high = min(high, low + width - 1)
                break
            n -= count
    return low


def lower_median(df: DataFrame, column: str) -> int | None:
    """The value in the middle of ``column``'s non-null values, the smaller of
    the two for an even number; None if there are none."""
    total = df.agg(F.count(column)).first()[0]
    return nth_smallest(df, column, (total + 1) // 2)
