"""The batch jobs write what they report, replace on rerun and stop on
errors; stored results read back as empty when missing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from grantlens.plans import pipeline, queries
from grantlens.plans.model import CLEAN_TABLES, PatentModel
from grantlens.sources.delimited import read_csv
from grantlens.sources.schemas import CLEAN_SCHEMAS
from grantlens.sources.tables import read_catalog_table


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_full_run_and_rerun(spark, scratch, sf001):
    db = "grantlens_test_full"
    first = counts(pipeline.full_run(spark, sf001, scratch, db))
    assert len(first) == 18
    model = PatentModel(spark, sf001)
    for name in CLEAN_TABLES:
        assert first[name] == model.table(name).count()
        assert spark.table(f"{db}.{name}").count() == first[name]
    assert first["result_q1_top_inventors"] == queries.top_inventors(spark, sf001).count()
    assert first["result_technology_trends"] == queries.technology_trends(spark, sf001).count()
    stored = pipeline.read_result(spark, "result_q1_top_inventors", db)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, queries.top_inventors(spark, sf001).collect()))
    exports = os.path.join(scratch, "exports")
    assert set(os.listdir(exports)) >= {"clean_patents.csv", "top_inventors.csv", "technology_trends.csv", "china_vs_usa.csv"}
    patents_csv = read_csv(spark, os.path.join(exports, "clean_patents.csv"), CLEAN_SCHEMAS["patents"])
    assert patents_csv.count() == first["patents"]
    report_dir = os.path.join(scratch, "report.json")
    doc = json.loads(open(os.path.join(report_dir, [f for f in os.listdir(report_dir) if f.endswith(".json")][0])).read())
    assert doc["total_patents"] == first["patents"]
    assert len(doc["yearly_trends"]) == first["result_q4_yearly_trends"]
    assert set(doc) == {"total_patents", "top_inventors", "top_companies", "top_countries", "yearly_trends",
                        "fastest_accelerating_companies"}
    again = counts(pipeline.full_run(spark, sf001, scratch, db))
    assert again == first


def test_load_append_and_missing_result(spark, scratch, sf001):
    db = "grantlens_test_load"
    pipeline.clean_extracts(spark, sf001, scratch).collect()
    clean_root = os.path.join(scratch, "clean")
    once = counts(pipeline.load_clean_tables(spark, clean_root, scratch, "overwrite", db))
    twice = counts(pipeline.load_clean_tables(spark, clean_root, os.path.join(scratch, "again"), "append", db))
    assert twice == {k: 2 * v for k, v in once.items()}
    empty = read_catalog_table(spark, "result_never_written", CLEAN_SCHEMAS["patents"], db)
    assert empty.count() == 0 and empty.columns == CLEAN_SCHEMAS["patents"].fieldNames()
    missing = pipeline.read_result(spark, "result_q7_ranking", "grantlens_test_empty_db")
    assert missing.count() == 0 and missing.columns[-1] == "pct_of_all"


def test_query_errors_raise(spark):
    with pytest.raises(AnalysisException):
        queries.adhoc_sql(spark, "/nonexistent-folder-for-test", "SELECT 1").collect()


def test_materialize_results_counts(spark, scratch, sf001):
    got = counts(pipeline.materialize_results(spark, sf001, scratch, "grantlens_test_results"))
    assert set(got) == set(pipeline.RESULT_EXPORTS)
    assert got["result_q3_countries"] == queries.top_countries(spark, sf001).count()
    assert got["result_country_tech_specialisation"] == queries.country_specialisation(spark, sf001).count()
    stored = pipeline.read_result(spark, "result_technology_share", "grantlens_test_results")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, queries.technology_share(spark, sf001).collect()))


def test_views_of_ad_hoc_sql_do_not_hide_tables(spark, scratch, sf001):
    pipeline.clean_extracts(spark, sf001, scratch).collect()
    clean_root = os.path.join(scratch, "clean")
    first = counts(pipeline.load_clean_tables(spark, clean_root, scratch))
    top = queries.adhoc_sql(spark, sf001, "SELECT count(*) AS n FROM result_q1_top_inventors").first()["n"]
    assert top == queries.top_inventors(spark, sf001).count()
    assert counts(pipeline.load_clean_tables(spark, clean_root, scratch)) == first
