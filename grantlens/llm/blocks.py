"""Bringing groups together for comparison, with large groups cut into blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, sizes: DataFrame, group: list[str], block_rows: int, id_col: str = "id") -> DataFrame:
    """``rows`` with ``block`` and ``key``, brought together and sorted by key.

    ``sizes`` has ``group`` and ``count``. A group with up to ``block_rows``
    rows is one block with one key. Of a larger one, each pair of blocks gets
    a key of its own, for pairs of rows from both, and each block one for the
    pairs inside it. So no task ever holds more than two blocks.
    """
    large = sizes.where(F.col("count") > block_rows)
    large = large.select(*group, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks"))
    blocks = F.coalesce("_blocks", F.lit(1))
    split = rows.join(large, group, "left").withColumn("block", F.pmod(F.xxhash64(id_col), blocks).cast("int"))
    split = split.withColumn("_with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    key = F.xxhash64(*group, F.least("block", "_with"), F.greatest("block", "_with"))
    return split.withColumn("key", key).drop("_blocks", "_with").repartition("key").sortWithinPartitions("key")
