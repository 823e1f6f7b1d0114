"""The nested report equals its parts, section by section."""

from __future__ import annotations

from grantlens.plans import queries


def test_report_document_matches_component_queries(spark, sf01):
    doc = queries.report_document(spark, sf01).first()
    assert doc["total_patents"] == queries.clean_patents(spark, sf01).count()
    inventors = queries.top_inventors(spark, sf01).collect()[:10]
    assert [(r["rank"], r["name"], r["country"], r["patents"]) for r in doc["top_inventors"]] == [
        (i + 1, r["name"], r["country"], r["patent_count"]) for i, r in enumerate(inventors)
    ]
    companies = queries.top_companies(spark, sf01).collect()[:10]
    assert [(r["name"], r["patents"]) for r in doc["top_companies"]] == [(r["name"], r["patent_count"]) for r in companies]
    shares = queries.country_share(spark, sf01).collect()
    assert [tuple(r) for r in doc["top_countries"]] == [tuple(r) for r in shares]
    yearly = queries.yearly_trends(spark, sf01).collect()
    assert [tuple(r) for r in doc["yearly_trends"]] == [tuple(r) for r in yearly]
    velocity = queries.innovation_velocity(spark, sf01).collect()[:10]
    assert [tuple(r) for r in doc["fastest_accelerating_companies"]] == [tuple(r) for r in velocity]
