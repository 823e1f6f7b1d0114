"""Near-duplicates, repeated passages and vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens.llm import repeats, vector_links
from grantlens.llm.components import components
from grantlens.llm.near_duplicates import group_documents, keep_one_of_each_group
from grantlens.llm.repeats import remove_repeats
from grantlens.llm.suffix_levels import WINDOW
from grantlens.llm.vector_links import link_vectors
from grantlens.llm.vector_search import top_products


def lowest_reachable(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghij", k=5)) for _ in range(3000)]
    found = []
    for _ in range(12):
        base = pick.choices(words, k=pick.randint(3, 120))
        for _ in range(pick.randint(1, 9)):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            found.append(" ".join(copy))
    passage = " ".join(pick.choices(words, k=30))
    found += [f"{' '.join(pick.choices(words, k=20))} {passage} {i}" for i in range(8)]
    rows = list(enumerate(found + ["", " ", "One TWO", "one two", "a" * 500, "b" + "a" * 400]))
    pick.shuffle(rows)
    return [*rows, (900, None), (None, found[0]), (None, None)]


def test_document_groups(spark, texts):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = lowest_reachable(ids, links)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = [r for r in group_documents(docs).collect() if r["doc_id"] is not None]
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), low[i], low[i] == i) for i in ids
    }
    kept = sorted(r["doc_id"] for r in keep_one_of_each_group(docs.union(docs.where("doc_id = 0"))).collect() if r["doc_id"] is not None)
    assert kept == sorted(i for i in ids if low[i] == i)
    assert group_documents(docs.limit(0)).count() == 0


def test_removed_passages(spark, texts):
    line = "A line of this text that is long enough to be a passage of its own.\n"
    texts = [*texts, (700, "-" * 60), (701, "-" * 1000), (702, f"Once: {line}End"), (703, f"Often: {line * 4}Other end")]
    known, want = set(), {}
    for i, text in sorted((i, (t or "").encode()) for i, t in texts if i is not None):
        own = [text[p : p + WINDOW] for p in range(len(text) - WINDOW + 1)]
        gone = {q for p, s in enumerate(own) if s in known for q in range(p, p + WINDOW)}
        want[i] = bytes(b for q, b in enumerate(text) if q not in gone)
        known.update(own)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = remove_repeats(docs).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got if r["doc_id"] is not None} == want
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"]) for r in got)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_removed_passages_of_rows_with_one_id(spark):
    passage = "A passage that both rows of the same id have, and an earlier one in part."
    rows = [(1, f"{passage[:60]}!"), (2, f"One {passage}"), (2, f"Another {passage}")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(bytes(r["kept"]).decode() for r in got) == sorted(["Another " + passage[60:], "One " + passage[60:], rows[0][1]])


def test_windows_of_a_common_passage_are_spread(spark):
    passage = "".join(random.Random(5).choices("abcdefghij", k=66))
    texts = spark.createDataFrame([(i, f"{i:09}{passage}{i:09}") for i in range(200)], "id long, text string")
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    found = repeats._found(repeats._entries(texts)).where("not whole").select("doc", "hash")
    cores = repeats._repeated(repeats._hashes(repeats._with_hashes(texts, found), repeats._cores), with_first=True)
    windows = repeats._hashes(repeats._with_hashes(texts, cores.union(found)), repeats._windows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = [r["count"] for r in repeats._repeated(windows).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(tasks) >= 199 * 17
    assert max(tasks) < sum(tasks) / 2


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (205, 200), (200, 205)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 205: 200}


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(8)
    found = []
    for _ in range(40):
        center = draw.standard_normal(16)
        found += [(center + draw.standard_normal(16) * 0.05).astype("f4").tolist() for _ in range(draw.integers(1, 6))]
    found += [found[0]] * 5
    rows = [(i, v, i % 2 if i % 9 else 1) for i, v in enumerate(found)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15], [1.0, 2.0], []]
    return [*rows, *[(1000 + i, v, 1) for i, v in enumerate(odd)], (2000, found[0], None), (None, found[0], 1)]


@pytest.mark.parametrize("block_rows", [2000, 4])
def test_vector_links(spark, vectors, monkeypatch, block_rows):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block_rows)
    usable = {i: (np.array(v, float), c) for i, v, c in vectors if i is not None and i < 1000}
    links = [
        (a, b) for a, (v, c) in usable.items() for b, (w, d) in usable.items()
        if a < b and c == d and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93
    ]
    low = lowest_reachable([i for i, _, _ in vectors if i is not None], links)
    got = link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")).collect()
    assert len(got) == len(vectors)
    for row in got:
        if row["vec_id"] is not None:
            assert row["n_links"] == sum(row["vec_id"] in pair for pair in links)
            assert row["component_id"] == low[row["vec_id"]]


@pytest.mark.parametrize("rows", [1_000, 100_000, 10_000_000])
def test_close_vectors_meet_and_others_seldom_do(rows):
    tables, hashes = vector_links.plan_tables(rows, 0.93)
    draw = np.random.default_rng(3)
    units, other = draw.standard_normal((2, 4000, 32))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    other -= (other * units).sum(1, keepdims=True) * units
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    buckets = vector_links.hash_units(np.concatenate([units, 0.93 * units + (1 - 0.93**2) ** 0.5 * other, other]), 29, tables, hashes)
    mine, close, far = buckets.reshape(3, 4000, tables)
    assert (mine == close).any(1).mean() > 0.99
    assert (mine == far).mean() * rows < 2 * vector_links.COMPANY + rows * 1e-5


def test_top_products(spark, vectors):
    whole = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v, _ in vectors if i is not None and (i < 1000 or i == 2000)}
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    got = top_products(df, df.where("vec_id % 10 = 0"), 5).collect()
    for query in [i for i in whole if i % 10 == 0]:
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert own == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_top_products_of_repeated_queries(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<float>")
    queries = spark.createDataFrame([(3, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [-1.0, 0.0])], df.schema)
    got = sorted((r["rank"], r["vec_id"]) for r in top_products(df, queries, 4).collect())
    assert got == sorted([*enumerate([19, 18, 17, 16], 1)] * 2 + [*enumerate([0, 1, 2, 4], 1)])
