"""Search for prior art: the earlier patents whose abstracts are most similar
to those of newly granted ones.

Abstracts become vectors of word weights (occurrences x ln(documents / documents
with the word)), scaled to length 1. The new patents are taken in blocks of a
bounded size, and every task compares its share of all vectors with the whole
block: the most common words by a product of two dense matrices in single
precision, the others by the lists of the new patents that hold them. Pairs that
may be among the best are then summed in double precision. No rows are brought
together by word, so common words cost no task more than rare ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.operators import with_sorted_position
from grantlens.sources.tables import staged

WORD = r"[\p{L}\p{Nd}]+"
BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"
SEARCH_FROM = dt.date(2025, 12, 1)
QUERIES_AT_ONCE = 16_384
#: Similarities held at once in a task: some abstracts x queries.
CELLS = 4_000_000
#: The most common words, which every task looks up by itself; others are joined.
KNOWN_WORDS = 65_536
#: The most common words, which have a column in the dense matrices.
DENSE_WORDS = 512
#: More than the rounding error of a similarity in single precision.
MARGIN = 1e-4


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every pair, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _vectors(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of every row, and all words and weights in turn."""
    words = batch["words"].to_pylist()
    sizes = np.array([len(w) for w in words], np.int64) // 4
    return sizes, np.frombuffer(b"".join(words), np.int32), np.frombuffer(b"".join(batch["weights"].to_pylist()))


def word_vectors(patents: DataFrame) -> DataFrame:
    """``patent_id``, ``grant_date``, ``words`` (32-bit numbers from 0, common
    words first) and ``weights`` (doubles), both as bytes, of the ``patents`` that
    have an abstract and a grant date. A word that all of them hold weighs nothing and is left out, as are
    patents with no other words. ``patents`` has one row per patent."""
    text = F.regexp_replace(F.lower("abstract"), BETWEEN_WORDS, " ").alias("text")
    documents = staged(patents.where("abstract is not null and grant_date is not null").select("patent_id", "grant_date", text), "documents")
    total = documents.count()
    found = F.split("text", " ")
    holding = documents.select(F.explode(F.array_distinct(found)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    weighty = holding.where((F.col("documents") < total) & (F.col("word") != ""))
    numbered = with_sorted_position(weighty, [F.desc("documents"), F.col("word")], "place")
    vocabulary = staged(
        numbered.select("word", (F.col("place") - 1).cast("int").alias("number"), F.ln(F.lit(total) / F.col("documents")).alias("rarity")),
        "vocabulary",
    )
    known = vocabulary.where(F.col("number") < KNOWN_WORDS)
    others = vocabulary.where(F.col("number") >= KNOWN_WORDS)
    table = known.orderBy("number").toArrow()
    names, rarities = table["word"].combine_chunks(), table["rarity"].to_numpy()
    if others.isEmpty():
        rows = documents.select("*", F.array().cast("array<int>").alias("numbers"), F.array().cast("array<double>").alias("rarities"))
    else:
        rare = documents.select("patent_id", F.explode(found).alias("word")).join(F.broadcast(known), "word", "left_anti").join(others, "word")
        listed = rare.groupBy("patent_id").agg(F.collect_list(F.struct("number", "rarity")).alias("rare"))
        rows = documents.join(listed, "patent_id", "left").select(
            *documents.columns, F.col("rare.number").alias("numbers"), F.col("rare.rarity").alias("rarities")
        )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, more = pc.split_pattern(batch["text"], " "), batch["numbers"]
            place = pc.index_in(words.flatten(), names)
            held = place.is_valid().to_numpy(zero_copy_only=False)
            row = np.concatenate([pc.list_parent_indices(words).to_numpy()[held], pc.list_parent_indices(more).to_numpy()])
            common = place.drop_null().to_numpy()
            word = np.concatenate([common, more.flatten().to_numpy()]).astype(np.int64)
            rarity = np.concatenate([rarities[common], batch["rarities"].flatten().to_numpy()])
            _, first, count = np.unique(row << 32 | word, return_index=True, return_counts=True)
            row, word, weight = row[first], word[first].astype(np.int32), count * rarity[first]
            weight /= np.sqrt(np.bincount(row, weight**2, len(batch)))[row]
            ends = np.searchsorted(row, np.arange(len(batch) + 1))
            some = np.flatnonzero(np.diff(ends))
            columns = [batch["patent_id"].take(pa.array(some)), batch["grant_date"].take(pa.array(some))]
            columns += [pa.array([v[ends[i] : ends[i + 1]].tobytes() for i in some], pa.binary()) for v in (word, weight)]
            yield pa.RecordBatch.from_arrays(columns, ["patent_id", "grant_date", "words", "weights"])

    return rows.mapInArrow(weigh, "patent_id string, grant_date date, words binary, weights binary")


class _Block:
    """New patents to compare with: their common words as columns of a matrix,
    and for every other word (from number ``dense``) the patents that hold it."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray, weights: np.ndarray, dense: int):
        self.dense, query = dense, np.repeat(np.arange(len(sizes)), sizes)
        common = words < dense
        self.exact = np.zeros((len(sizes), int(words[common].max(initial=0)) + 1))
        self.exact[query[common], words[common]] = weights[common]
        self.rough = np.ascontiguousarray(self.exact.T, np.float32)
        order = np.argsort(words[~common], kind="stable")
        self.words, self.queries, self.weights = words[~common][order], query[~common][order], weights[~common][order]

    def similarities(self, sizes: np.ndarray, words: np.ndarray, weights: np.ndarray):
        """Rough similarities of some abstracts (rows) to all queries, and a
        function that gives the exact ones of chosen cells (ascending)."""
        row = np.repeat(np.arange(len(sizes)), sizes)
        common = words < self.exact.shape[1]
        own = np.zeros((len(sizes), self.exact.shape[1]))
        own[row[common], words[common]] = weights[common]
        rough = own.astype(np.float32) @ self.rough
        other = words >= self.dense
        start = np.searchsorted(self.words, words[other])
        holders = np.searchsorted(self.words, words[other], "right") - start
        held = _ranges(start, holders)
        cells = np.repeat(row[other], holders) * rough.shape[1] + self.queries[held]
        products = np.repeat(weights[other], holders) * self.weights[held]
        np.add.at(rough.reshape(-1), cells, products.astype(np.float32))

        def exact(chosen: np.ndarray) -> np.ndarray:
            at, query = np.divmod(chosen, rough.shape[1])
            sums = np.concatenate([np.einsum("ij,ij->i", own[at[i : i + 8192]], self.exact[query[i : i + 8192]]) for i in range(0, len(at), 8192)])
            place = np.minimum(np.searchsorted(chosen, cells), len(chosen) - 1)
            met = chosen[place] == cells
            return sums + np.bincount(place[met], products[met], len(chosen))

        return rough, exact


def _best_of_tasks(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The ``k`` best earlier rows of each task's share of ``vectors`` for every
    row of ``queries``: ``patent_id``, ``similar_patent_id``, ``similarity``."""
    sizes, numbers, weights = _vectors(queries)
    asked, days = queries["patent_id"].combine_chunks(), queries["grant_date"].cast(pa.int32()).to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(sizes, numbers, weights, DENSE_WORDS)
        best, found = np.zeros((len(asked), k)), np.full((len(asked), k), None, object)
        for batch in batches:
            lengths, words, weight = _vectors(batch)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            granted, ids = batch["grant_date"].cast(pa.int32()).to_numpy(), np.array(batch["patent_id"].to_pylist(), object)
            step = max(1, CELLS // len(asked))
            for start in range(0, len(ids), step):
                some = slice(start, start + step)
                own = slice(ends[start], ends[min(start + step, len(ids))])
                rough, exact = block.similarities(lengths[some], words[own], weight[own])
                late = np.flatnonzero(granted[some] >= days.min())
                rough[late] = np.where(granted[some][late, None] < days, rough[late], -1)
                maybe = rough > np.maximum(best[:, -1] - MARGIN, 0).astype(np.float32)
                cells = np.flatnonzero(maybe)
                if not len(cells):
                    continue
                many = np.flatnonzero(np.bincount(cells % len(asked)) > k)
                if len(many):
                    several = rough[:, many]
                    maybe[:, many] &= several >= np.partition(several, -k, 0)[-k] - 2 * MARGIN
                    cells = np.flatnonzero(maybe)
                row, query = np.divmod(cells, len(asked))
                score = exact(cells)
                better = score > best[query, -1]
                changed = np.unique(query[better])
                query = np.concatenate([np.repeat(changed, k), query[better]])
                score = np.concatenate([best[changed].ravel(), score[better]])
                name = np.concatenate([found[changed].ravel(), ids[some][row[better]]])
                order = np.lexsort((-score, query))
                place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order, place = order[place < k], place[place < k]
                best[query[order], place], found[query[order], place] = score[order], name[order]
        query, place = np.nonzero(best > 0)
        columns = [asked.take(pa.array(query)), pa.array(found[query, place], pa.string()), pa.array(best[query, place])]
        yield pa.RecordBatch.from_arrays(columns, ["patent_id", "similar_patent_id", "similarity"])

    return vectors.mapInArrow(search, "patent_id string, similar_patent_id string, similarity double")


def prior_art_search(patents: DataFrame, since: dt.date = SEARCH_FROM, k: int = 10) -> DataFrame:
    """For each patent granted on or after ``since`` the ``k`` most similar ones
    with an earlier grant date and a similarity above 0: ``patent_id``,
    ``position``, ``similar_patent_id`` and ``similarity`` (the cosine).

    Every earlier abstract is compared. ``patents`` needs ``patent_id``,
    ``grant_date`` and ``abstract``.
    """
    vectors = staged(word_vectors(patents), "word_vectors")
    queries = staged(with_sorted_position(vectors.where(F.col("grant_date") >= F.lit(since)), [F.col("patent_id")], "place"), "queries")
    found = []
    for first in range(1, queries.count() + 1, QUERIES_AT_ONCE):
        block = queries.where(F.col("place").between(first, first + QUERIES_AT_ONCE - 1)).drop("place").toArrow()
        earlier = vectors.where(F.col("grant_date") < F.lit(max(block["grant_date"].to_pylist())))
        found.append(staged(_best_of_tasks(earlier, block, k), "matches"))
    if not found:
        return queries.select("patent_id", F.col("place").cast("int").alias("position"), F.col("patent_id").alias("similar_patent_id"), F.lit(0.0).alias("similarity"))
    order = Window.partitionBy("patent_id").orderBy(F.desc("similarity"), "similar_patent_id")
    placed = reduce(DataFrame.unionByName, found).withColumn("position", F.row_number().over(order))
    return placed.where(F.col("position") <= k).select("patent_id", "position", "similar_patent_id", "similarity")
