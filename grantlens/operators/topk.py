"""Ordered limits, positions and top-n-plus-others slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Planned as a distributed
    take-ordered: each partition keeps its own best ``k`` before the merge."""
    return df.orderBy(*order).limit(k)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` (ties are not shared).

    The window has no partition key, so ``df`` must be bounded, e.g. the
    output of :func:`top_k`.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_n_with_others(
    df: DataFrame,
    label: str,
    value: str,
    order: Sequence[Column],
    n: int,
    pool: int | None = None,
    others: str = "Others",
) -> DataFrame:
    """Chart slices: the first ``n`` rows of ``df`` in ``order`` labelled by
    ``label``, plus one ``others`` row summing the rest of the pool (the first
    ``pool`` rows, or all rows) when that sum is above zero.

    Output columns: label, ``value``, pct (100 * value / sum of all slices).
    The pool is limited before any window, so the windows see a bounded
    number of rows; without ``pool`` the input must itself be bounded.
    """
    rows = top_k(df, order, pool) if pool is not None else df
    ranked = with_position(rows, order, "_pos").select(F.col(label).alias("label"), F.col(value), "_pos")
    slices = (
        ranked.withColumn("label", F.when(F.col("_pos") <= n, F.col("label")).otherwise(F.lit(others)))
        .withColumn("_pos", F.when(F.col("_pos") <= n, F.col("_pos")).otherwise(F.lit(n + 1)))
        .groupBy("label", "_pos")
        .agg(F.sum(value).alias(value))
        .filter((F.col("_pos") <= n) | (F.col(value) > 0))
    )
    total = F.sum(value).over(Window.partitionBy())
    return (
        slices.withColumn("pct", F.lit(100.0) * F.col(value).cast("double") / total.cast("double"))
        .orderBy("_pos")
        .drop("_pos")
    )
