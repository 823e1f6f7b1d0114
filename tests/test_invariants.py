"""Invariants and plan properties of the queries on real extracts."""

from __future__ import annotations

import contextlib
import io

import pytest

from grantlens.plans import queries

BATCH_QUERIES = [
    "top_inventors", "top_companies", "top_countries", "yearly_trends", "patent_details", "top_inventor_per_country",
    "inventor_rankings", "innovation_velocity", "country_race", "technology_share", "country_specialisation",
    "technology_trends", "integrity_audit", "report_document", "leaderboards", "technology_trends_pivot",
    "country_specialisation_pivot",
]


def plan_text(df) -> str:
    """The formatted physical plan, as printed by explain."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plans_stay_in_the_jvm_without_cross_products(spark, sf01, name):
    plan = plan_text(getattr(queries, name)(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, sf01):
    plan = plan_text(queries.yearly_trends(spark, sf01))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<patent_id:string,patent_date:string,withdrawn:int,line_no:bigint>"]


def test_technology_share_sums_to_primary_rows(spark, sf01):
    total = sum(r["patent_count"] for r in queries.technology_share(spark, sf01).collect())
    assert total == queries.primary_classification(spark, sf01).count()


def test_trends_bounded_by_yearly_counts(spark, sf01):
    yearly = {r["year"]: r["patent_count"] for r in queries.yearly_trends(spark, sf01).collect()}
    per_year = {}
    for r in queries.technology_trends(spark, sf01).collect():
        per_year[r["year"]] = per_year.get(r["year"], 0) + r["patent_count"]
    assert all(per_year[y] <= yearly[y] for y in per_year)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in queries.top_countries(spark, sf01).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [tuple(r) for r in queries.top_countries(spark, sf01).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
