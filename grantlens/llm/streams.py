"""Groups from a sorted stream of Arrow batches, inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterable[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.Table]:
    """The rows of each run of equal ``key`` (a column of whole numbers
    without nulls), if there are ``least`` of them. Only the current run is held."""
    held: list[pa.RecordBatch] = []

    def complete() -> Iterator[pa.Table]:
        if sum(b.num_rows for b in held) >= least:
            yield pa.Table.from_batches(held)

    last = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        starts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if keys[start] != last:
                yield from complete()
                held, last = [], keys[start]
            if end - start < least and 0 < start and end < len(keys):
                continue  # a whole run that is too short
            held.append(batch.slice(start, end - start))
    yield from complete()


def binary_matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """A column of equally long binaries as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
