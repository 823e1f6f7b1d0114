"""Removing passages that earlier documents have, byte by byte.

Every byte goes that lies in a 50-byte string which also starts in a document
with a smaller id. Entries for all windows (see :mod:`suffix_levels`) are
dealt out by anchor; each task takes its entries in the order of documents and
keeps them in sorted levels, which tell the stretches of a
document that an earlier one has in full. Stretches that share an anchor but
not all their bytes, at the ends of a common passage, are then compared window
by window, if they also share 32 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.suffix_levels import ANCHOR_BITS, WINDOW, Stretches, SuffixLevels, stretches
from grantlens.sources.tables import staged

BATCH_ENTRIES = 100_000
TEXTS_AT_ONCE = 200


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def _longs(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)


def _entries(texts: DataFrame) -> DataFrame:
    """``key``, ``content`` and ``doc`` of every stretch, once for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                keys, contents = [], []
                for text in map(_bytes, batch.column(1)):
                    found = stretches(text)
                    content, places = np.unique(found.content, return_index=True)
                    keys.append(found.key[places])
                    contents.append(content)
                docs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), list(map(len, keys)))
                yield _longs([np.concatenate(keys), np.concatenate(contents), docs], ["key", "content", "doc"])

    return texts.mapInArrow(run, "key long, content long, doc long")


def _found(entries: DataFrame) -> DataFrame:
    """``doc`` and ``hash``, the content of a stretch: ``whole`` if an earlier
    document has all of it, otherwise it is to be compared by windows."""

    def result(rows: np.ndarray, whole: bool) -> pa.RecordBatch:
        columns = [pa.array(rows[:, 2].view(np.int64)), pa.array(rows[:, 1].view(np.int64)), pa.array(np.full(len(rows), whole))]
        return pa.RecordBatch.from_arrays(columns, ["doc", "hash", "whole"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, held, count = SuffixLevels(), [], 0

        def add() -> pa.RecordBatch:
            rows = np.concatenate(held)
            return result(rows[index.add(rows)], True)

        for batch in batches:
            held.append(np.stack([c.to_numpy().view(np.uint64) for c in batch.columns], 1))
            count += batch.num_rows
            if count >= BATCH_ENTRIES:
                yield add()
                held, count = [], 0
        if count:
            yield add()
        yield result(index.ambiguous(), False)

    anchor = F.shiftrightunsigned("key", 64 - ANCHOR_BITS)
    dealt = entries.repartition(anchor).sortWithinPartitions("doc")
    return dealt.mapInArrow(run, "doc long, hash long, whole boolean")


def _with_hashes(texts: DataFrame, found: DataFrame) -> DataFrame:
    """The texts with ``found``: an array of the hashes found for their id, or
    null. All callers join in the same way, so that the texts are shuffled once."""
    by_doc = found.groupBy(F.col("doc").alias("id")).agg(F.collect_list("hash").alias("found"))
    return texts.join(by_doc, "id", "left")


def _among(values: np.ndarray, found: pa.Scalar) -> np.ndarray:
    """Says for each value whether it was found."""
    hashes = np.sort(found.values.to_numpy().view(np.uint64))
    return hashes[np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)] == values


def _hashes(texts: DataFrame, pick: Callable[[Stretches, pa.Scalar], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``hash``, ``check`` and ``doc``: what ``pick`` takes from each text with
    ``found`` hashes, once for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                hashes, checks, docs = ([np.zeros(0, np.int64)] for _ in range(3))
                for doc, text, found in zip(batch["id"].to_pylist(), map(_bytes, batch["text"]), batch["found"], strict=True):
                    if found.is_valid:
                        picked, check = pick(stretches(text), found)
                        picked, places = np.unique(picked, return_index=True)
                        hashes.append(picked.view(np.int64))
                        checks.append(check[places].view(np.int64))
                        docs.append(np.full(len(picked), doc))
                yield _longs([np.concatenate(c) for c in (hashes, checks, docs)], ["hash", "check", "doc"])

    return texts.select("id", "text", "found").mapInArrow(run, "hash long, check long, doc long")


def _cores(own: Stretches, found: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The cores of all windows in the stretches found."""
    cores = own.cores()[np.repeat(_among(own.content, found), own.last - own.first + 1)]
    return cores, np.zeros_like(cores)


def _windows(own: Stretches, found: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The windows that have one of the cores found and lie in one of the
    stretches found, with a part of the core."""
    cores = own.cores()
    some = _among(cores, found) & np.repeat(_among(own.content, found), own.last - own.first + 1)
    return own.windows[some], cores[some] >> np.uint64(32)


def _repeated(hashes: DataFrame, with_first: bool = False) -> DataFrame:
    """``doc`` and ``hash`` where an earlier document has the same hash and
    check; ``with_first``: also for that earlier document.

    Hashes are dealt out one by one, however many stretches share an anchor,
    and a task holds no more than a batch and the last hash before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((0, 3), np.int64)  # the last hash, with the first document that has it
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns], 1)])
            new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))
            firsts, group = rows[new], new.cumsum() - 1
            later = firsts[group, 2] < rows[:, 2]
            found = rows[later]
            if with_first:
                found = np.concatenate([found, firsts[np.unique(group[later])]])
            last = firsts[-1:]
            yield _longs([found[:, 2].copy(), found[:, 0].copy()], ["doc", "hash"])

    together = hashes.repartition("hash").sortWithinPartitions("hash", "check", "doc")
    return together.mapInArrow(run, "doc long, hash long")


def _kept(texts: DataFrame) -> DataFrame:
    """``id``, ``n_bytes``, ``removed`` and ``kept``."""
    kind = "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(first, TEXTS_AT_ONCE)
                sizes, spans, kept = [], [], []
                for text, found in zip(map(_bytes, batch["text"]), batch["found"], strict=True):
                    edges = np.zeros(len(text) + 1, np.int64)
                    if found.is_valid and len(text) >= WINDOW:
                        own = stretches(text)
                        full, starts = _among(own.content, found), np.flatnonzero(_among(own.windows, found))
                        np.add.at(edges, own.first[full], 1)
                        np.add.at(edges, own.last[full] + WINDOW, -1)
                        edges[starts] += 1
                        edges[starts + WINDOW] -= 1
                    gone = edges[:-1].cumsum() > 0
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    sizes.append(len(text))
                    spans.append([{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()])
                    kept.append(text[~gone].tobytes())
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "removed", "kept"])

    return texts.select("id", "text", "found").mapInArrow(run, kind)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8), ``removed``
    (byte spans, the end exclusive) and ``kept`` (the bytes left, joined).

    Strings are judged on the input, never on what is left, and never reach
    across documents. A null text has no bytes. Rows without an id keep all
    their bytes and take none from others; rows with the same id take none
    from each other. Other columns are not read. The findings are written to
    the shared work folder.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    found = staged(_found(_entries(texts.where("id is not null"))), "repeats")
    in_part = found.where("not whole").select("doc", "hash")
    cores = _repeated(_hashes(_with_hashes(texts, in_part), _cores), with_first=True)
    windows = _repeated(_hashes(_with_hashes(texts, cores.union(in_part)), _windows))
    kept = _kept(_with_hashes(texts, found.where("whole").select("doc", "hash").union(windows)))
    return kept.withColumnRenamed("id", id_col)
