"""Connected components of a table of links, without gathering them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.sources.tables import staged


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id of
    ``links``, which has a pair of ids ``a`` and ``b`` in each row.

    Large-star and small-star steps take turns: the first links the larger
    neighbours of every id to its smallest one, the second the smaller ones.
    The links left are stars around the smallest ids after a number of rounds
    that grows with the logarithm of the input. Each round is written to the
    shared work folder, so no lineage builds up and a lost executor costs one
    round. Links from an id to itself, repeated ones and ones with a null are
    allowed and change nothing.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = staged(ordered.distinct(), "links")
    while not _in_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = staged(small.where("a <> b").distinct(), "links")
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", "id"))


def _in_stars(edges: DataFrame) -> bool:
    """Whether every id is linked to one smaller id, which has none itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    open_ids = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
    return open_ids.isEmpty()


def lowest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the lowest one that it is linked with,
    directly or not."""
    low = np.arange(count)
    while True:
        lower = low.copy()
        np.minimum.at(lower, a, low[b])
        np.minimum.at(lower, b, low[a])
        lower = lower[lower]
        if (lower == low).all():
            return low
        low = lower
