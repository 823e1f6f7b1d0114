"""Global row positions without moving all rows into one task.

Each partition counts its rows; the per-partition counts (one row per
partition, a bounded side) get running offsets and are broadcast back, so
only the counts meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.sources.tables import staged


def _positions(tagged: DataFrame, group_order: Sequence[str], name: str) -> DataFrame:
    sizes = tagged.groupBy(*group_order, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    window = Window.orderBy(*group_order, "_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *group_order, "_part", "_first", F.coalesce(F.sum("_n").over(window), F.lit(0)).alias("_before")
    )
    return (
        tagged.join(F.broadcast(offsets), [*group_order, "_part"])
        .withColumn(name, F.col("_before") + (F.col("_rid") - F.col("_first")) + F.lit(1))
        .drop("_part", "_rid", "_first", "_before", *group_order)
    )


def with_sorted_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in ``order`` (range-partitioned
    sort; tied rows get consecutive positions in arbitrary order).

    The sorted rows are written once to the shared work folder with their
    partition: a second sort could draw other partition borders or merge other
    partitions, and counts from one would not fit the rows of the other."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    return _positions(staged(tagged, "positions"), [], name)


def with_scan_position(df: DataFrame, file_col: str, offset_col: str, name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in scan order: files by path,
    each file front to back. ``file_col`` and ``offset_col`` hold the file
    path and the start of the file split a row was read from (the scan's
    ``_metadata.file_path`` and ``_metadata.file_block_start``)."""
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    return _positions(tagged, [file_col, offset_col], name)
