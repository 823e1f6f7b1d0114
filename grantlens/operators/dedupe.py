"""First row per key in source order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, for each value of ``keys``, the whole row with the smallest
    ``order`` value (first in source order).

    Planned as one aggregation of ``min_by(column, order)`` per column:
    every map task reduces its rows to one per key before the shuffle, so a
    key holding a large share of all rows costs no more network than any
    other key. The result columns come straight out of the aggregation, so
    a semi join on the keys above it (a lookup of a few keys) is pushed
    below it by the optimizer. Rows with equal ``order`` must be copies of
    each other.
    """
    keys = list(keys)
    rest = [c for c in (columns if columns is not None else df.columns) if c not in keys and c != order]
    picks = [F.min(order).alias(order)] + [F.min_by(c, order).alias(c) for c in rest]
    return df.groupBy(*keys).agg(*picks)
