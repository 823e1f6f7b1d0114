"""Groups of near-duplicate documents by SuperMinHash.

1. Every text becomes a set of word shingles and a signature. Texts with equal
   sets form a class, and only one document of each class is looked at further.
2. Signatures are cut into bands; documents that agree in a band share a
   bucket. With 40 bands of 5 ranks, a pair at a similarity of 0.75 shares no
   bucket with a probability of 0.002%.
3. Each document is checked against one other of its buckets, the one that
   most of them name, by their full shingle sets. A group of any size costs one
   check for each document, and buckets within one group are done.
4. The buckets that still hold several groups are compared in full, block by
   block: first by signature, then the documents with a likely partner by their
   full shingle sets, until the groups they belong to have joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.blocks import in_blocks
from grantlens.llm.components import components
from grantlens.llm.shingles import shingle_set, similar
from grantlens.llm.streams import binary_matrix, groups
from grantlens.llm.super_minhash import SLOTS, band_keys, signatures
from grantlens.operators.positions import with_sorted_position
from grantlens.sources.tables import staged

BAND_ROWS = 5
PERCENT = 75
#: Pairs whose signatures agree in a smaller share are not checked in full
#: comparisons: over 6 standard deviations below the similarity asked for.
LEAST_AGREEMENT = 0.55
SHINGLES_AT_ONCE = 60_000
CHECKS_AT_ONCE, BLOCK_ROWS = 500, 500


def _sketches(docs: DataFrame) -> DataFrame:
    """``id``, ``size``, ``low`` and ``high`` (which tell sets apart), ``bands``
    and ``ranks`` (the last 8 bits of each) of every text."""
    names = ["id", "size", "low", "high", "bands", "ranks"]

    def sketch(ids: list[pa.Scalar], sets: list[np.ndarray]) -> pa.RecordBatch:
        found = signatures(sets)
        keys = band_keys(found, BAND_ROWS).view(np.int64)
        bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
        low = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
        high = [int((s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
        columns = [pa.array(c, pa.int64()) for c in (ids, [len(s) for s in sets], low, high)]
        ranks = pa.array([r.tobytes() for r in found.astype(np.uint8)], pa.binary())
        return pa.RecordBatch.from_arrays([*columns, bands, ranks], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                sets.append(shingle_set(text.as_py()))
                held += len(sets[-1])
                if held > SHINGLES_AT_ONCE:
                    yield sketch(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield sketch(ids, sets)

    return docs.mapInArrow(run, "id long, size long, low long, high long, bands array<long>, ranks binary")


def _first_tests(entries: DataFrame) -> DataFrame:
    """For each ``id`` of ``entries`` the ``center`` to check it against: the
    smallest id of most of its buckets, if not its own."""
    centers = entries.groupBy("bucket").agg(F.min("id").alias("center"))
    named = entries.join(centers, "bucket").where("id <> center").groupBy("id", "center").count()
    return named.groupBy("id").agg(F.max_by("center", F.struct("count", -F.col("center"))).alias("center"))


def _checked(tests: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``tests`` (``id``, ``center``) whose texts are similar
    enough, as links ``a``, ``b``. The tests of a center that many name are
    spread over several tasks, each with a copy of its text."""
    sizes = tests.groupBy("center").count()
    parts = sizes.select("center", F.ceil(F.col("count") / CHECKS_AT_ONCE).cast("int").alias("parts"))
    spread = tests.join(parts, "center")
    members = spread.select("id", "center", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(1).alias("role"))
    centers = parts.select(
        F.col("center").alias("id"), "center", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("role")
    )
    key = F.xxhash64("center", "part").alias("key")
    rows = members.unionByName(centers).join(texts, "id").select(key, "center", "role", "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, center = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for name, role, doc_id, text in zip(*(batch.column(i) for i in range(1, 5)), strict=True):
                own = shingle_set(text.as_py())
                if role.as_py() == 0:
                    last, center = name.as_py(), own
                elif name.as_py() == last and similar(own, center, PERCENT):
                    found.append((doc_id.as_py(), last))
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    together = rows.repartition("key").sortWithinPartitions("key", "center", "role")
    return together.mapInArrow(run, "a long, b long")


def _likely(rows: pa.Table, group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of one bucket and, for each, the later rows to check it against:
    of other groups (which may join meanwhile), with enough equal ranks, and
    not met in an earlier band."""
    block = rows["block"].to_numpy()
    ranks, bands = binary_matrix(rows["ranks"], np.uint8), pc.list_flatten(rows["bands"]).to_numpy().reshape(rows.num_rows, -1)
    band = int(np.argmax(bands[0] == rows["bucket"][0].as_py()))
    across = block.min() != block.max()
    for i in range(rows.num_rows - 1):
        later = group[i + 1 :] != group[i]
        if across:
            later &= block[i + 1 :] != block[i]
        others = np.flatnonzero(later) + i + 1
        others = others[(ranks[others] == ranks[i]).sum(1) >= LEAST_AGREEMENT * SLOTS]
        others = others[~(bands[others, :band] == bands[i, :band]).any(1)]
        if len(others):
            yield i, others


def _candidates(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``entries`` (``bucket``, ``id``, ``component``) that have a row to be
    checked against in their bucket."""
    rows = entries.join(classes.select("id", "ranks", "bands"), "id")
    blocks = in_blocks(rows, entries.groupBy("bucket").count(), ["bucket"], BLOCK_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "key", 2):
            some = np.zeros(table.num_rows, bool)
            for i, others in _likely(table, table["component"].to_numpy()):
                some[i] = some[others] = True
            yield from table.select(["bucket", "id", "component"]).filter(pa.array(some)).to_batches()

    return blocks.mapInArrow(run, "bucket long, id long, component long").distinct()


def _compared(entries: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the groups of each bucket of ``entries``.
    All likely pairs are checked, but for those that earlier links joined."""
    rows = entries.join(classes.select("id", "ranks", "bands"), "id").join(texts, "id")
    blocks = in_blocks(rows, entries.groupBy("bucket").count(), ["bucket"], BLOCK_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "key", 2):
            ids, group = table["id"].to_numpy(), table["component"].to_numpy().copy()
            sets = [shingle_set(t.as_py()) for t in table["text"]]
            links = []
            for i, others in _likely(table, group):
                for j in others.tolist():
                    if group[i] != group[j] and similar(sets[i], sets[j], PERCENT):
                        group[group == group[j]] = group[i]
                        links.append((i, j))
            a, b = np.array(links, int).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return blocks.mapInArrow(run, "a long, b long")


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable by links, its own included) and ``kept`` (the
    id is that one).

    A null text has no words, like an empty one; such rows and rows without an
    id link with nothing. Rows with the same id are one document: they share
    its component. Other columns are not read. Sketches, texts that share a
    bucket and links are written to the shared work folder.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    sketches = staged(_sketches(texts), "sketches")
    equal = ["size", "low", "high"]
    with_words = sketches.where("size > 0 and id is not null")
    first = F.min_by(F.struct("bands", "ranks"), "id").alias("first")
    classes = with_words.groupBy(*equal).agg(F.min("id").alias("id"), first)
    classes = staged(classes.select(*equal, "id", "first.*"), "classes")
    entries = classes.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").count().where("count > 1").select("bucket")
    entries = staged(entries.join(shared, "bucket"), "buckets")
    # Every round reads texts, but only of documents that share a bucket.
    texts = staged(texts.join(entries.select("id").distinct(), "id", "left_semi"), "texts")

    same_id = with_words.join(classes.select(*equal, F.col("id").alias("first")), equal).select(
        F.col("id").alias("a"), F.col("first").alias("b")
    )
    repeated = with_words.groupBy("id").count().where("count > 1")
    links = same_id.join(repeated, F.col("a") == F.col("id"), "left_semi").where("a <> b")
    # Ids that occur once reach their class below, without a link of their own.
    links = staged(links.union(_checked(staged(_first_tests(entries), "tests"), texts)), "links")
    joined = components(links)
    entries = staged(_open(entries, joined), "buckets")
    found = staged(_compared(staged(_candidates(entries, classes), "candidates"), classes, texts), "links")
    if not found.isEmpty():
        joined = components(links.union(found))
    groups_of = classes.join(joined, "id", "left").select(*equal, F.coalesce("component", "id").alias("component_id"))
    result = sketches.drop("bands", "ranks").join(groups_of, equal, "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and others) that stay: one of each
    group of near-duplicates, the one with the smallest id.

    Rows are compared by their texts alone: rows that share an id but not a text are
    different documents and all stay, as do texts without words. Rows without an id
    come after all others. Columns of any name and kind are kept as they are.
    """
    whole = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"))
    order = [F.col("doc.doc_id").asc_nulls_last(), F.xxhash64("doc.text")]  # sorting samples these values
    numbered = with_sorted_position(whole, order, "row")
    groups_of = group_documents(numbered.select("row", "doc.text"), id_col="row")
    dropped = groups_of.where("not kept").select("row")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def _open(entries: DataFrame, joined: DataFrame) -> DataFrame:
    """The entries of buckets that hold several groups, with ``component``."""
    known = entries.select("bucket", "id").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return known.join(several.select("bucket"), "bucket")
