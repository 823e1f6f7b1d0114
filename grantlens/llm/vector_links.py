"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length 1 and projected on random Gaussian directions.
Several quantised projections together name a bucket; there are several
tables of such buckets, and close vectors share one in some table with high
probability. Within a bucket every pair is checked by its exact cosine.

The more vectors there are, the more projections name a bucket and the more
tables there are. So a bucket holds about as many unrelated vectors in a large
table as in a small one, and close vectors are still found.

Equal vectors are hashed once. Buckets of more than ``BLOCK_ROWS`` vectors are
compared block by block in as many tasks as there are pairs of blocks. A pair
that meets in several tables is counted in the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.blocks import in_blocks
from grantlens.llm.components import components, lowest_linked
from grantlens.llm.streams import binary_matrix, groups
from grantlens.sources.tables import staged

#: Two vectors just close enough miss each other in all tables with this
#: probability, closer ones more rarely.
MISSED = 0.002
#: A bucket has about so many unrelated vectors at most, if they are spread evenly.
COMPANY = 128
LEAST_HASHES, WIDTH = 7, 2.0
BLOCK_ROWS = 2000
BUCKETS = "table int, bucket long, id long, label long, copies long, unit binary, buckets binary"


def same_step(cosine: float) -> float:
    """The probability that two unit vectors share a quantised projection."""
    apart = math.sqrt(max(2 - 2 * cosine, 1e-12)) / WIDTH
    return math.erf(1 / (apart * math.sqrt(2))) - math.sqrt(2 / math.pi) * apart * (1 - math.exp(-1 / (2 * apart**2)))


def plan_tables(vectors: int, threshold: float) -> tuple[int, int]:
    """How many tables to use for so many vectors, and how many projections
    name a bucket."""
    hashes = max(LEAST_HASHES, math.ceil(math.log(max(vectors, 1) / COMPANY) / -math.log(same_step(0))))
    found = min(same_step(threshold) ** hashes, 0.99)
    return math.ceil(math.log(MISSED) / math.log(1 - found)), hashes


def hash_units(units: np.ndarray, seed: int, tables: int, hashes: int) -> np.ndarray:
    """A bucket number for each unit vector (rows) in each table (columns)."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((units.shape[1], tables * hashes))
    shifts = random.uniform(0, WIDTH, tables * hashes)
    steps = np.floor((units @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(units), tables, hashes)
    factors = random.integers(1, 2**62, hashes, np.int64) * 2 + 1
    return (steps * factors).sum(2)  # wraps around


def linked_pairs(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of a bucket to link, each pair once."""
    units = binary_matrix(table["unit"], "<f8")
    buckets = binary_matrix(table["buckets"], "<i8")
    labels, blocks = table["label"].to_numpy(), table["block"].to_numpy()
    number = table["table"][0].as_py()
    a, b = np.nonzero(np.triu(units @ units.T >= threshold, 1))
    different = blocks[a] != blocks[b] if blocks.min() != blocks.max() else np.ones(len(a), bool)
    met = (buckets[a, :number] == buckets[b, :number]).any(1)
    keep = different & ~met & (labels[a] == labels[b])
    return a[keep], b[keep]


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    seed: int = 29,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per row of ``vectors``: the id, ``n_links`` (other rows with
    the same label and a cosine of at least ``threshold``), ``component_id``
    (the smallest id reachable by links, its own included) and ``kept``.

    Rows whose id, label or vector is null, and vectors that are zero or hold
    null or non-finite components, link with nothing. Vectors of different
    lengths do not link. Repeated rows link with each other. Other columns are
    not read. Groups of equal vectors and the links found are written to the
    shared work folder.
    """
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), numbers.alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("class_of", F.when(usable, F.struct("label", "vector")))
    classes = staged(
        rows.where("class_of is not null").groupBy("class_of").agg(F.min("id").alias("id"), F.count("id").alias("copies")),
        "vectors",
    )
    found = staged(_compare(classes, threshold, seed), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = classes.join(links, "id", "left").join(joined, "id", "left").select(
        "class_of",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    result = rows.select("id", "class_of").join(known, "class_of", "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _compare(classes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """``id``, ``links`` (copies linked) and ``other`` (a linked id) for each
    vector and each bucket in which it has links."""
    tables, hashes = plan_tables(classes.count(), threshold)

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                lengths = batch["vector"].value_lengths().to_numpy()
                for length in np.unique(lengths):
                    part = batch.filter(pa.array(lengths == length))
                    units = part["vector"].flatten().to_numpy().reshape(-1, length)
                    units = units / np.abs(units).max(1, keepdims=True)  # so that squares stay finite
                    units = np.ascontiguousarray(units / np.sqrt((units**2).sum(1, keepdims=True)))
                    buckets = hash_units(units, seed, tables, hashes)
                    apart = buckets + part["label"].to_numpy()[:, None] * 1_000_003 + length
                    same = [part["id"], part["label"], part["copies"]]
                    wide = [pa.array([x.tobytes() for x in m], pa.binary()) for m in (units, buckets)]
                    for table in range(tables):
                        keys = [pa.array(np.full(len(units), table, np.int32)), pa.array(apart[:, table])]
                        yield pa.RecordBatch.from_arrays([*keys, *same, *wide], [c.split()[0] for c in BUCKETS.split(", ")])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "key", 2):
            a, b = linked_pairs(table, threshold)
            if not len(a):
                continue
            ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            other = ids[lowest_linked(len(ids), a, b)]
            some = links > 0
            columns = [ids[some], links[some].astype(np.int64), other[some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "other"])

    vectors = classes.select("id", "copies", "class_of.label", "class_of.vector")
    rows = vectors.mapInArrow(bucketed, BUCKETS)
    # Large buckets are few. Once written, their size is known, and the planner
    # need not shuffle all vectors to find them.
    large = staged(rows.groupBy("table", "bucket").count().where(F.col("count") > BLOCK_ROWS), "large-buckets")
    return in_blocks(rows, large, ["table", "bucket"], BLOCK_ROWS).mapInArrow(compared, "id long, links long, other long")
