"""Exact top-k search by KD-trees over shards of the vectors.

Each shard's tree splits at medians and keeps the tight bounding box of every
node. For a query, a box bounds the score of all vectors in it; nodes are
visited from the highest bound down until no bound reaches the k-th best score
found so far. A task hands that k-th score on from shard to shard.

Vectors are compared as whole numbers, so scores and ties are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.streams import groups

SHARD_ROWS, LEAF_ROWS, QUERIES_AT_ONCE = 8192, 128, 256
#: Sums of products up to here are exact as doubles.
EXACT = 2.0**53


@dataclass(frozen=True)
class Tree:
    """Node 0 is the root. ``low`` and ``high`` are the boxes; ``first`` and
    ``end`` a node's rows in ``points`` and ``ids``; ``children`` 0 for leaves."""

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: list[int]
    end: list[int]
    children: list[tuple[int, int]]


def build_tree(ids: np.ndarray, points: np.ndarray) -> Tree:
    order = np.arange(len(ids))
    low, high, first, end, children = [], [], [], [], []

    def add(start: int, stop: int) -> int:
        node, own = len(first), points[order[start:stop]]
        low.append(own.min(0))
        high.append(own.max(0))
        first.append(start)
        end.append(stop)
        children.append((0, 0))
        if stop - start > LEAF_ROWS:
            axis, half = int((high[node] - low[node]).argmax()), (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(own[:, axis], half)]
            children[node] = (add(start, start + half), add(start + half, stop))
        return node

    add(0, len(ids))
    return Tree(ids[order], points[order], np.array(low), np.array(high), first, end, children)


def search(tree: Tree, query: np.ndarray, own_id: int, bounds: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
    """Up to ``k`` (score, -id) of the tree, best first, leaving out
    ``own_id`` and scores below ``least``. ``bounds``: the highest possible
    score in each node."""
    best: list[tuple[int, int]] = []  # a heap with the worst on top
    nodes = [(-bounds[0], 0)]
    while nodes and -nodes[0][0] >= least:
        _, node = heapq.heappop(nodes)
        left, right = tree.children[node]
        if left:
            heapq.heappush(nodes, (-bounds[left], left))
            heapq.heappush(nodes, (-bounds[right], right))
            continue
        start = tree.first[node]
        scores = tree.points[start : tree.end[node]] @ query
        for i in np.flatnonzero(scores >= least).tolist():
            found = (int(scores[i]), -int(tree.ids[start + i]))
            if -found[1] == own_id:
                continue
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
            if len(best) == k:
                least = max(least, best[0][0])
    return sorted(best, reverse=True)


def whole_numbers(vector: Column, scale: int) -> Column:
    """The vector with each component x as floor(scale * x); null if the
    vector is null or has a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each
    row of ``queries``, ties to the smaller id: ``query_id``, ``rank`` from 1,
    the id and ``score``.

    Rows with the query's own id are left out. Null ids, null vectors and
    those with null or non-finite components take no part, and neither do
    vectors of another length than the query. Repeated ids are rows of their
    own. Scores must fit 64 bits. Every shard sees every query, so the work
    grows with rows times queries.
    """

    def numbered(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"))
        return rows.where("id is not null and size(vector) > 0")

    points = numbered(vectors)
    shards = max(1, -(-points.count() // SHARD_ROWS))
    first = F.size("vector").cast("long") * shards  # vectors of each length have shards of their own
    shard = first + F.pmod(F.xxhash64("id"), F.lit(shards))
    placed = points.select(shard.alias("shard"), F.lit(0).alias("is_query"), F.lit(0).cast("long").alias("row"), "id", "vector")
    every = F.explode(F.sequence(first, first + shards - 1))
    rows = numbered(queries).withColumn("row", F.monotonically_increasing_id())  # tells queries with the same id apart
    asked = rows.select(every.alias("shard"), F.lit(1).alias("is_query"), "row", "id", "vector")
    both = placed.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "is_query", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, float] = {}  # the k-th score of each query in one of the shards before
        for shard in groups(batches, "shard", 2):
            is_query, ids = shard["is_query"].to_numpy() == 1, shard["id"].to_numpy()
            numbers = shard["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            if is_query.all() or not is_query.any():
                continue
            largest = np.abs(numbers.astype(float)).max()
            if largest**2 * numbers.shape[1] < EXACT:
                numbers = numbers.astype(float)
            tree = build_tree(ids[~is_query], numbers[~is_query])
            asked, asked_ids = numbers[is_query], list(zip(shard["row"].to_numpy()[is_query].tolist(), ids[is_query].tolist(), strict=True))
            for first in range(0, len(asked), QUERIES_AT_ONCE):
                some = asked[first : first + QUERIES_AT_ONCE]
                bounds = np.maximum(some, 0) @ tree.high.T + np.minimum(some, 0) @ tree.low.T
                rows = []
                for query, (row, own_id), bound in zip(some, asked_ids[first : first + QUERIES_AT_ONCE], bounds, strict=True):
                    found = search(tree, query, own_id, bound, k, reached.get(row, -np.inf))
                    if len(found) == k:
                        reached[row] = found[-1][0]
                    rows += [(row, own_id, -other, score) for score, other in found]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 4
                yield pa.RecordBatch.from_arrays(columns, ["row", "query_id", "id", "score"])

    found = both.mapInArrow(run, "row long, query_id long, id long, score long")
    order = Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
