"""Places of ids in ascending order, found by rank queries on bitmaps.

The ids of each group are cut into ranges of 4096. A range's ids are a bitmap, kept
as a short list while there are few. Tasks build the bitmaps of their own rows, which
are then merged; running sums of the ranges' sizes and of the bits up to each word
form a two-level directory. An id's place is what the directory says for its word,
plus the bits before its own. No ids are sorted against each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.sources.tables import staged

RANGE_BITS = 12
WORDS = 2**RANGE_BITS // 64
#: As many ids in a list take the room of a bitmap.
SHORT = 2**RANGE_BITS // 16
#: The range of rows without an id: before all others.
NO_ID = -(2**60)


def pack(ids: np.ndarray) -> bytes:
    """A range's distinct ids (0 to 4095, ascending) as a list or a bitmap."""
    if len(ids) < SHORT:
        return ids.astype("<u2").tobytes()
    bits = np.zeros(2**RANGE_BITS, np.uint8)
    bits[ids] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The words of the bitmap that :func:`pack` made."""
    if len(packed) == WORDS * 8:
        return np.frombuffer(packed, "<u8")
    bits = np.zeros(2**RANGE_BITS, np.uint8)
    bits[np.frombuffer(packed, "<u2")] = 1
    return np.packbits(bits, bitorder="little").view("<u8")


def ranks(words: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How many ids of the bitmap are smaller than each of ``ids``."""
    directory = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
    before = (np.uint64(1) << (ids & 63).astype(np.uint64)) - np.uint64(1)
    return directory[ids >> 6] + np.bitwise_count(words[ids >> 6] & before)


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bitmaps of each batch's own rows, with the further copies of repeated ids."""
    for batch in batches:
        groups = batch.column(0).dictionary_encode()
        group = groups.indices.fill_null(len(groups.dictionary)).to_numpy(zero_copy_only=False)
        low, high = batch.column(2).to_numpy(), batch.column(1).to_numpy()
        order = np.lexsort((low, high, group))
        group, high, low = group[order], high[order], low[order]
        new = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (high[1:] != high[:-1]))) if len(low) else []
        names, packed, copies, sizes = [], [], [], []
        for start, end in zip(new, [*new[1:], len(low)], strict=True):
            ids, times = np.unique(low[start:end], return_counts=True)
            names.append(groups.dictionary[group[start]].as_py() if group[start] < len(groups.dictionary) else None)
            packed.append(pack(ids))
            copies.append([{"low": int(i), "more": int(n - 1)} for i, n in zip(ids, times, strict=True) if n > 1])
            sizes.append(end - start)
        kinds = [batch.schema.field(0).type, pa.int64(), pa.binary(), COPIES, pa.int64()]
        columns = [pa.array(c, k) for c, k in zip([names, high[new] if len(new) else [], packed, copies, sizes], kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["tree", "high", "bits", "copies", "n"])


COPIES = pa.list_(pa.struct([("low", pa.int64()), ("more", pa.int64())]))
INDEX = "high long, bits binary, copies array<struct<low:long,more:long>>, n long"


def _merged(table: pa.Table) -> pa.Table:
    """One row of the index from the partial bitmaps of a range. An id that several
    of them hold is a repeated one."""
    words, more = np.zeros(WORDS, np.uint64), Counter()
    for bits, copies in zip(table["bits"].to_pylist(), table["copies"].to_pylist(), strict=True):
        own = unpack(bits)
        both = np.unpackbits((words & own).view(np.uint8), bitorder="little")
        more.update(np.flatnonzero(both).tolist())
        more.update({c["low"]: c["more"] for c in copies})
        words = words | own
    ids = np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))
    copies = [{"low": i, "more": n} for i, n in sorted(more.items())]
    row = [pa.array(c, k) for c, k in (([pack(ids)], pa.binary()), ([copies], COPIES), ([sum(table["n"].to_pylist())], pa.int64()))]
    return pa.Table.from_arrays([*[table[c].slice(0, 1) for c in ("tree", "high")], *row], ["tree", "high", "bits", "copies", "n"])


def with_places(rows: DataFrame, tie: str) -> DataFrame:
    """``rows`` (``tree``, ``id`` and others) with ``place``, the number of rows of
    the same tree before it in ascending order of ``id``, and ``size``, the tree's
    number of rows.

    Rows without an id come first. Rows that repeat an id follow one another by
    ``tie``. Tasks meet the rows of one range of a tree, so a tree of any size is
    spread over as many tasks as it has ranges.
    """
    high = F.coalesce(F.shiftright("id", RANGE_BITS), F.lit(NO_ID)).alias("high")
    low = F.coalesce(F.col("id").bitwiseAND(2**RANGE_BITS - 1), F.lit(0)).cast("long").alias("low")
    kind = rows.schema["tree"].dataType.simpleString()
    partial = rows.select("tree", high, low).mapInArrow(_partial, f"tree {kind}, {INDEX}")
    index = staged(partial.groupBy("tree", "high").applyInArrow(_merged, f"tree {kind}, {INDEX}"), "id_bitmaps")
    ranges = Window.partitionBy("tree").orderBy("high")
    directory = index.withColumn("before", F.sum("n").over(ranges) - F.col("n")).withColumn("size", F.sum("n").over(Window.partitionBy("tree")))

    names = rows.columns
    own = rows.select("*", high, low, F.lit(None).cast("struct<bits:binary,copies:array<struct<low:long,more:long>>,before:long,size:long>").alias("range"))
    heads = directory.select(
        *[F.col("tree") if c == "tree" else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in names],
        "high",
        F.lit(-1).cast("long").alias("low"),
        F.struct("bits", "copies", "before", "size").alias("range"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, size, more, met = None, 0, 0, {}, Counter()
        for batch in batches:
            low = batch.column(len(names) + 1).to_numpy()
            places, sizes = np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
            starts = np.flatnonzero(low < 0)
            for start, end in zip([0, *(starts + 1)], [*starts, len(low)], strict=True):
                if start:
                    head = batch.column(len(names) + 2)[start - 1].as_py()
                    words, before, size = unpack(head["bits"]), head["before"], head["size"]
                    more, met = {c["low"]: c["more"] for c in head["copies"]}, Counter()
                if start == end:
                    continue
                ids = low[start:end]
                found = ranks(words, ids) + before
                if more:
                    repeated = np.array(sorted(more))
                    found += np.append(0, np.cumsum([more[i] for i in repeated.tolist()]))[np.searchsorted(repeated, ids)]
                    for i in np.flatnonzero(np.isin(ids, repeated)).tolist():
                        found[i] += met[int(ids[i])]
                        met[int(ids[i])] += 1
                places[start:end], sizes[start:end] = found, size
            kept = pa.array(low >= 0)
            columns = [*batch.columns[: len(names)], pa.array(places), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "place", "size"]).filter(kept)

    together = own.unionByName(heads).repartition("tree", "high").sortWithinPartitions("tree", "high", F.col("low") >= 0, tie)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return together.mapInArrow(run, f"{schema}, place long, size long")
