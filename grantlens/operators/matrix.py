"""Zero-filled matrices in long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zero_filled_long(
    df: DataFrame,
    row_key: str,
    col_key: str,
    value: str,
    col_values: Sequence[str],
    present_only: bool = True,
) -> DataFrame:
    """Complete the ``row_key`` x ``col_key`` matrix of ``df`` with zeros and
    return it in long form (``row_key``, ``col_key``, ``value``).

    Rows are the ``row_key`` values present in ``df``; columns are the
    values of ``col_values`` that occur in ``df`` at least once (all of them
    when ``present_only`` is false). The pivot is
    given its value list, so the wide schema is fixed and no extra job is run
    to discover it; the matrix itself is one aggregation.
    """
    names = [f"_c{i}" for i in range(len(col_values))]
    wide = (
        df.groupBy(row_key)
        .pivot(col_key, list(col_values))
        .agg(F.sum(value))
        .toDF(row_key, *names)
    )
    long = wide.select(
        row_key,
        F.inline(F.array(*[F.struct(F.lit(v).alias(col_key), F.col(n).alias(value)) for v, n in zip(col_values, names)])),
    )
    if present_only:
        present = F.max(F.col(value).isNotNull().cast("int")).over(Window.partitionBy(col_key))
        long = long.withColumn("_present", present).filter(F.col("_present") == 1)
    return long.select(
        row_key, col_key, F.coalesce(F.col(value), F.lit(0)).cast(df.schema[value].dataType).alias(value)
    )
