"""Packing documents into fixed-length token sequences with little padding.

Documents are tokenized and cut into full sequences and a rest. The rests are
sized in steps of ``grain`` tokens; the histogram of sizes, at most
``sequence / grain`` counts, goes to the column generation of
:mod:`cutting_stock`. The patterns come back as a small table that says which
ranks of each size fill which sequences, and every piece finds its sequence by
its rank. Ranks are counted in many small groups, so no size, however common,
is ranked in one task.

Short pieces would waste much of a step. So a few pieces of one short length
are packed as one item, which nearly fills its steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.cutting_stock import cut_patterns
from grantlens.llm.word_ids import word_ids
from grantlens.sources.tables import staged

SEQUENCE = 2048
RANK_GROUP_ROWS = 50_000
TEXTS_AT_ONCE = 500


def cut_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence: int = SEQUENCE,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut into pieces of at most
    ``sequence`` ids: the id, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (unsigned little-endian 32-bit integers).

    A null or empty text is one piece holding ``end_id`` alone. Rows with a
    null or repeated id are documents of their own. Other columns are not read.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_path).encode
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, tokens in enumerate(encode(batch.column(1).to_pylist())):
                    tokens += end
                    for at in range(0, len(tokens), 4 * sequence):
                        piece = tokens[at : at + 4 * sequence]
                        rows.append(row)
                        starts.append(at // 4)
                        lengths.append(len(piece) // 4)
                        totals.append(len(tokens) // 4)
                        ids.append(piece)
                longs = [pa.array(x, pa.int64()) for x in (starts, lengths, totals)]
                keys = batch.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([keys, *longs, pa.array(ids, pa.binary())], names)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = rows.mapInArrow(run, f"id {kind}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def assign_sequences(pieces: DataFrame, sequence: int = SEQUENCE, grain: int = 16) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``sequence``. Pieces of a sequence lie one after another from offset 0.

    Writes the pieces to the shared work folder once. Drop wide columns (the
    ids) before, unless the result is to carry them.
    """
    columns, capacity = pieces.columns, sequence // grain
    length = F.col("length")
    # Short pieces are counted by their exact lengths, as negative kinds.
    kind = F.when(length <= min(8 * grain, sequence), -length).otherwise(F.ceil(length / grain)).cast("int")
    sized = staged(pieces.withColumn("_kind", kind), "pieces")
    counts = {r["_kind"]: r["count"] for r in sized.groupBy("_kind").count().collect()}  # sequence / grain rows and a few
    groups = max(1, sum(counts.values()) // RANK_GROUP_ROWS)

    keyed = sized.withColumn("_key", F.xxhash64(*columns)).withColumn("_group", F.pmod("_key", F.lit(groups)))
    before = Window.partitionBy("_kind").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups_before = keyed.groupBy("_kind", "_group").count().select(
        "_kind", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("_kind", "_group").orderBy("_key")
    ranked = (
        keyed.withColumn("_in_group", F.row_number().over(inside))
        .join(groups_before, ["_kind", "_group"])
        .withColumn("_rank", F.col("_before") + F.col("_in_group") - 1)
    )

    session, (items, sizes) = pieces.sparkSession, _items(counts, grain, sequence // 4)
    items = session.createDataFrame(items, "_ranked int, _from long, _to long, _per long, _size int, _base long")
    slots = session.createDataFrame(
        _slots(sizes, capacity), "_of int, _first long, _end long, _each long, _sequence long, _slot long"
    )
    item, place = F.col("_item"), F.col("_item") - F.col("_first")
    placed = (
        ranked.join(
            F.broadcast(items),  # at most two rows for each kind
            (F.col("_kind") == F.col("_ranked")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
        )
        .withColumn("_item", F.col("_base") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_per")))
        .join(
            F.broadcast(slots),  # at most a few rows for each pattern and size
            (F.col("_size") == F.col("_of")) & (item >= F.col("_first")) & (item < F.col("_end")),
        )
        .select(
            *columns,
            (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
            (F.col("_slot") + place % F.col("_each")).alias("_place"),
            "_rank",
        )
    )
    # Only pieces of one item share a place, and they differ in rank.
    earlier = Window.partitionBy("sequence_id").orderBy("_place", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("_place", "_rank")


def _items(counts: dict[int, int], grain: int, most: int) -> tuple[list[tuple[int, int, int, int, int, int]], dict[int, int]]:
    """The items to pack, and how many there are of each size in grains.

    For each kind of piece: a span of ranks, how many of them make one item,
    the size of these items and the number of the first among those of that
    size. Several pieces of one short length make one item of up to ``most``
    tokens; the few left over are items of their own, like all longer pieces.
    """
    sizes: dict[int, int] = {}
    items = []

    def add(kind: int, first: int, end: int, per: int, size: int) -> None:
        if end > first:
            items.append((kind, first, end, per, size, sizes.get(size, 0)))
            sizes[size] = sizes.get(size, 0) + (end - first) // per

    for kind, count in sorted(counts.items()):
        if kind > 0:
            add(kind, 0, count, 1, kind)
            continue
        per = _together(-kind, grain, most)
        joined = count - count % per
        add(kind, 0, joined, per, -(per * kind // grain))
        add(kind, joined, count, 1, -(kind // grain))
    return items, sizes


def _together(length: int, grain: int, most: int) -> int:
    """The fewest pieces of one length that waste at most 3% of their steps,
    or those that waste least, within ``most`` tokens."""
    waste = {n: -n * length % grain / (n * length) for n in range(1, max(1, most // length) + 1)}
    return next((n for n, share in waste.items() if share <= 0.03), min(waste, key=waste.__getitem__))


def _slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """For each size of each pattern: the items that it takes, how many of
    them go to one sequence, the first sequence and the first place there."""
    taken, first_sequence, slots = dict.fromkeys(counts, 0), 0, []
    for pattern, bins in cut_patterns(counts, capacity):
        place = 0
        for size, each in pattern.items():
            first = taken[size]
            taken[size] = first + each * bins
            slots.append((size, first, taken[size], each, first_sequence, place))
            place += each
        first_sequence += bins
    return slots


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its token ids and its place in a
    sequence; see :func:`cut_documents` and :func:`assign_sequences`."""
    return assign_sequences(cut_documents(docs, tokenizer_path, sequence), sequence)
