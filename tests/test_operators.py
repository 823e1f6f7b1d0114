"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from grantlens.operators import (
    first_per_key,
    salted_join,
    top_n_with_others,
    with_sorted_position,
    zero_filled_long,
)


def test_first_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), i, rnd.choice(["x", None, "y"])) for i in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "k string, line_no long, v string")
    got = {(r["k"], r["line_no"], r["v"]) for r in first_per_key(df, ["k"], "line_no").collect()}
    best = {}
    for k, line, v in rows:
        if k not in best or line < best[k][0]:
            best[k] = (line, v)
    assert got == {(k, line, v) for k, (line, v) in best.items()}


def test_salted_join_equals_plain_join(spark):
    # one key holds most fact rows; a threshold of 5 makes it hot
    facts = [("hot", i) for i in range(40)] + [(f"k{i % 7}", 100 + i) for i in range(20)] + [("nodim", 1)]
    dim = [("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(7)]
    fdf = spark.createDataFrame(facts, "key string, fact long")
    ddf = spark.createDataFrame(dim, "key string, attr string")
    joined = salted_join(fdf, ddf, "key", ["fact"], hot_rows=5, buckets=4)
    got = sorted(tuple(r) for r in joined.select("key", "fact", "attr").collect())
    want = sorted(tuple(r) for r in fdf.join(ddf, "key").select("key", "fact", "attr").collect())
    assert got == want and len(got) == 60


def test_sorted_position_is_a_permutation_in_order(spark):
    values = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    rows = with_sorted_position(df, [F.col("v")], "pos").collect()
    assert sorted((r["pos"], r["v"]) for r in rows) == list(enumerate(sorted(values), 1))


@pytest.mark.parametrize("merge", ["true", "false"])
def test_sorted_position_of_wide_rows_over_many_partitions(spark, merge):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, merge)
    try:
        wide = spark.range(0, 60_000, 1, 16).select(
            F.xxhash64("id").alias("v"), *[F.repeat(F.sha2(F.concat("id", F.lit(i)), 256), 3).alias(f"w{i}") for i in range(4)]
        )
        got = with_sorted_position(wide, [F.col("v")], "pos").select("pos", "v").toPandas().sort_values("pos")
    finally:
        spark.conf.set(key, before)
    assert got["pos"].tolist() == list(range(1, 60_001))
    assert got["v"].is_monotonic_increasing


def test_top_n_with_others_brute_force(spark):
    counts = [("a", 9), ("b", 7), ("c", 7), ("d", 3), ("e", 1), ("f", 0)]
    df = spark.createDataFrame(counts, "name string, n long")
    got = {r["label"]: (r["n"], r["pct"]) for r in
           top_n_with_others(df, "name", "n", [F.desc("n"), F.asc("name")], 2, pool=5).collect()}
    assert {k: v[0] for k, v in got.items()} == {"a": 9, "b": 7, "Others": 11}
    assert abs(got["Others"][1] - 100 * 11 / 27) < 1e-12
    none_left = top_n_with_others(df.filter("n > 5"), "name", "n", [F.desc("n"), F.asc("name")], 3).collect()
    assert [r["label"] for r in none_left] == ["a", "b", "c"]


def test_zero_filled_long_brute_force(spark):
    rows = [("US", "x", 2), ("US", "y", 1), ("JP", "y", 4)]
    df = spark.createDataFrame(rows, "c string, a string, n long")
    got = {tuple(r) for r in zero_filled_long(df, "c", "a", "n", ["x", "y", "z"]).collect()}
    assert got == {("US", "x", 2), ("US", "y", 1), ("JP", "x", 0), ("JP", "y", 4)}
    full = {tuple(r) for r in zero_filled_long(df, "c", "a", "n", ["x", "y", "z"], present_only=False).collect()}
    assert full == got | {("US", "z", 0), ("JP", "z", 0)}
