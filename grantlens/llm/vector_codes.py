"""Vector code compression: every vector becomes one byte per part, the number of
the nearest entry in that part's codebook.

Distances are taken over a trie. The distinct parts of a batch, in order, are the
trie's leaves; going through it depth first, the distances of a shared prefix to all
entries are added up once and handed down to all parts that begin with it. At the
leaves the smallest distance wins, and parts count as often as they occur in the
sums that the codebooks are improved by. All numbers are whole, so results are exact
and the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.sources.tables import staged

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Squared distances of components below this fit into 64 bits.
LARGEST = 2**27
#: Below a prefix with so few parts, the rest of each is handled at once.
FEW_PARTS = 32


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the distinct, sorted ``parts`` the row of ``entries`` with the
    smallest squared distance (the first among equals), and that distance."""
    best, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    waiting = [(0, len(parts), 0, np.zeros(len(entries), np.int64))] if len(parts) else []
    while waiting:
        start, end, depth, shared = waiting.pop()
        if end - start <= FEW_PARTS or depth == parts.shape[1]:
            rest, near = parts[start:end, depth:], entries[:, depth:]
            all_distances = shared + (rest**2).sum(1)[:, None] - 2 * (rest @ near.T) + (near**2).sum(1)
            best[start:end] = all_distances.argmin(1)
            distance[start:end] = all_distances.min(1)
            continue
        values = parts[start:end, depth]
        cuts = np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values))
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            waiting.append((start + low, start + high, depth + 1, shared + (values[low] - entries[:, depth]) ** 2))
    return best, distance


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``numbers``: the components times :data:`SCALE`,
    rounded down, of the vectors that take part."""
    values = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST / SCALE), F.lit(False)))
    kept = vectors.where(F.col(vector_col).isNotNull() & usable)
    numbers = F.transform(values, lambda x: F.floor(x * SCALE))
    return kept.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), numbers.alias("numbers"))


def _split(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The ``numbers`` of a batch by row, part and position, filled up with zeros."""
    flat = batch.column(batch.schema.get_field_index("numbers")).flatten().to_numpy()
    rows = flat.reshape(batch.num_rows, -1)
    return np.pad(rows, ((0, 0), (0, PARTS * width - rows.shape[1]))).reshape(batch.num_rows, PARTS, width)


def _improved(numbers: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry replaced by the mean, rounded down, of the
    parts nearest to it. Tasks add up their own parts first."""
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            rows = _split(batch, width)
            for part in range(PARTS if len(rows) else 0):
                distinct, times = np.unique(rows[:, part], axis=0, return_counts=True)
                best, _ = nearest_entries(distinct, codebooks[part])
                np.add.at(sums[part], best, distinct * times[:, None])
                np.add.at(counts[part], best, times)
        part, entry = np.nonzero(counts)
        columns = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    found = numbers.select("numbers").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    new = codebooks.copy()
    for part, entry, n, *total in found.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
        new[part, entry] = np.array(total) // n
    return new


@dataclass(frozen=True)
class VectorCodes:
    """``codes``: a row (``id``, ``label``, ``code``, ``error``) per vector, with
    the code in hexadecimal digits and the squared distance to what it stands for.
    ``codebooks``: the entries by part, number and position."""

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> VectorCodes:
    """Learn codebooks from all ``vectors`` and encode them.

    The codebooks start from the vectors with the smallest ids (null last, equal
    ids by their numbers), so a table of fewer than :data:`ENTRIES` gets fewer
    entries. Left out are vectors that are null, hold null, non-finite or very
    large components (131,072 or more), or differ in length from the first one.
    Labels are passed on. Repeated rows are rows of their own; an empty table gives
    an empty result; other columns are not read. Every pass reads the stored whole
    numbers once and shuffles only sums: no group of equal vectors or labels meets
    in one task.
    """
    numbers = staged(whole_numbers(vectors, id_col, vector_col, label_col), "vector_numbers")
    first = numbers.orderBy(F.col("id").asc_nulls_last(), "numbers").first()
    length = len(first["numbers"]) if first else 0
    numbers = numbers.where(F.size("numbers") == length)
    start = numbers.orderBy(F.col("id").asc_nulls_last(), "numbers").limit(ENTRIES).select("numbers").toArrow()
    width = -(-length // PARTS)
    if not width:
        codes = numbers.limit(0).select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return VectorCodes(codes, np.zeros((PARTS, 0, 0), np.int64))
    codebooks = _split(start.combine_chunks().to_batches()[0], width).swapaxes(0, 1).copy()
    for _ in range(ROUNDS):
        codebooks = _improved(numbers, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _split(batch, width)
            code, error = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
            for part in range(PARTS if len(rows) else 0):
                distinct, which = np.unique(rows[:, part], axis=0, return_inverse=True)
                best, distance = nearest_entries(distinct, codebooks[part])
                code[:, part] = best[which.ravel()]
                error += distance[which.ravel()]
            digits = pa.array([c.tobytes().hex() for c in code], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), digits, pa.array(error)], ["id", "label", "code", "error"])

    kinds = ", ".join(f"{c} {numbers.schema[c].dataType.simpleString()}" for c in ("id", "label"))
    return VectorCodes(numbers.mapInArrow(run, f"{kinds}, code string, error long"), codebooks)
