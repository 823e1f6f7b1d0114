"""Incremental classification counts equal the batch results, across file
batches and across a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import time

from grantlens.plans import clean, technology
from grantlens.sources.schemas import RAW_SCHEMAS
from grantlens.streaming import classification as stream
from tests.rawdata import cpc, inventor, location, raw

# Batches in delivery (line_no) order. P1's second primary row and P3's
# only primary row arrive late; P2 never has one.
BATCHES = [
    [cpc("P1", 0, "H", 1), cpc("P1", 1, "A", 2), cpc("P2", 1, "G", 3), cpc("P4", 0, "G", 4), cpc("P4", 0, "A", 5)],
    [cpc("P1", 0, "G", 6), cpc("P3", 1, "A", 7), cpc("P5", 0, "Z", 8)],
    [cpc("P3", 0, "C", 9), cpc("P4", 0, "B", 10), cpc(None, 0, "H", 11), cpc("P6", 0, None, 12)],
]


def stage(spark, folder, batches, start=0):
    for i, rows in enumerate(batches, start):
        path = os.path.join(folder, f"batch-{i:04d}")
        spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMAS["g_cpc_current"].fieldNames()) for r in rows],
                              RAW_SCHEMAS["g_cpc_current"]).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (time.time() - 1000 + i, time.time() - 1000 + i))
    return os.path.join(folder, "batch-*", "*.parquet")


def batch_share(spark):
    rows = [r for b in BATCHES for r in b]
    return {tuple(r) for r in technology.technology_share(clean.primary_classification(clean.clean_cpc(raw(spark, "g_cpc_current", rows)))).collect()}


def test_technology_share_stream_equals_batch(spark, scratch):
    pattern = stage(spark, os.path.join(scratch, "src"), BATCHES)
    got = {tuple(r) for r in stream.technology_share_stream(spark, pattern, os.path.join(scratch, "work")).collect()}
    assert got == batch_share(spark) == {("Electricity", 1), ("Physics", 1), ("Other", 1), ("Chemistry / Metallurgy", 1)}


def test_state_is_kept_without_python(spark, scratch):
    stage(spark, os.path.join(scratch, "src"), BATCHES)
    firsts = stream.first_primary_rows(stream.read_cpc_stream(spark, os.path.join(scratch, "src", "batch-*", "*.parquet")))
    plan = firsts._jdf.queryExecution().logical().toString()
    assert "Aggregate [patent_id" in plan and "Python" not in plan and "Pandas" not in plan


def test_restart_from_checkpoint(spark, scratch):
    src = os.path.join(scratch, "src")
    work = os.path.join(scratch, "work")
    pattern = stage(spark, src, BATCHES[:1])
    first = {tuple(r) for r in stream.technology_share_stream(spark, pattern, work).collect()}
    assert first == {("Electricity", 1), ("Physics", 1)}
    stage(spark, src, BATCHES[1:], start=1)
    again = {tuple(r) for r in stream.technology_share_stream(spark, pattern, work).collect()}
    assert again == batch_share(spark)
    rerun = {tuple(r) for r in stream.technology_share_stream(spark, pattern, work).collect()}
    assert rerun == again


def test_country_specialisation_stream(spark, scratch):
    inv = raw(spark, "g_inventor_disambiguated", [
        inventor("P1", "I1", 0, 1, loc="L1"), inventor("P1", "I2", 0, 2, loc="L2"),
        inventor("P3", "I1", 0, 3, loc="L1"), inventor("P4", "I3", 1, 4, loc="L1"),
    ])
    loc = raw(spark, "g_location_disambiguated", [location("L1", "US"), location("L2", "JP")])
    pi, people = clean.clean_patent_inventors(inv), clean.clean_inventors(inv, loc)
    pattern = stage(spark, os.path.join(scratch, "src"), BATCHES)
    got = {tuple(r) for r in stream.country_specialisation_stream(spark, pattern, pi, people, os.path.join(scratch, "w")).collect()}
    rows = [r for b in BATCHES for r in b]
    primary = clean.primary_classification(clean.clean_cpc(raw(spark, "g_cpc_current", rows)))
    assert got == {tuple(r) for r in technology.country_specialisation(pi, people, primary).collect()}
    assert got == {("US", "Electricity", 1), ("JP", "Electricity", 1), ("US", "Chemistry / Metallurgy", 1)}


def test_counted_patents_are_not_broadcast(spark):
    firsts = spark.createDataFrame([("P1", "Physics", 1), ("P2", "Physics", 2)], "patent_id string, technology_area string, line_no long")
    leads = spark.createDataFrame([("P1", "US"), ("P1", "JP"), ("P3", "US")], "patent_id string, country string")
    counts = stream.country_counts(firsts, leads)
    assert {tuple(r) for r in counts.collect()} == {("US", "Physics", 1), ("JP", "Physics", 1)}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_unseen_patents(spark):
    earlier = clean.clean_cpc(raw(spark, "g_cpc_current", BATCHES[0]))
    later = clean.clean_cpc(raw(spark, "g_cpc_current", BATCHES[1] + BATCHES[2]))
    got = {tuple(r) for r in stream.unseen_patents(later, earlier).collect()}
    assert got == {("P5", "Other", 8), ("P3", "Chemistry / Metallurgy", 9)}


def test_several_files_per_micro_batch(spark, scratch):
    pattern = stage(spark, os.path.join(scratch, "src"), BATCHES)
    got = {tuple(r) for r in stream.technology_share_stream(spark, pattern, os.path.join(scratch, "w"), 3).collect()}
    assert got == batch_share(spark)


def test_small_files_share_a_micro_batch(spark, scratch):
    pattern = stage(spark, os.path.join(scratch, "src"), BATCHES)
    batches = {}
    for files in (None, 1):
        work = os.path.join(scratch, f"w{files}")
        assert {tuple(r) for r in stream.technology_share_stream(spark, pattern, work, files).collect()} == batch_share(spark)
        commits = os.listdir(os.path.join(work, "checkpoint_technology_share", "commits"))
        batches[files] = len([c for c in commits if c.isdigit()])
    assert batches == {None: 1, 1: len(BATCHES)}
