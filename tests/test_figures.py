"""Report and audit figures of small hand-built tables, as literal rows."""

from __future__ import annotations

from grantlens.plans import analytics, quality, reports


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_integrity_audit_counts_keys_and_rows(spark):
    audit = quality.integrity_audit(
        spark.createDataFrame([("P1",), ("P1",), ("P2",)], "patent_id string"),
        spark.createDataFrame([("I1",)], "inventor_id string"),
        spark.createDataFrame([("C1",)], "company_id string"),
        spark.createDataFrame([("P1", "I1"), ("P1", "I1"), ("P3", "I9"), (None, "I1")], "patent_id string, inventor_id string"),
        spark.createDataFrame([("P2", "C1"), ("P9", "C1"), ("P9", "C2")], "patent_id string, company_id string"),
    )
    assert rows(audit) == [
        ("primary", "patents", "patent_id", 1, 2),
        ("primary", "inventors", "inventor_id", 0, 0),
        ("primary", "companies", "company_id", 0, 0),
        ("primary", "patent_inventors", "patent_id,inventor_id", 1, 2),
        ("primary", "patent_companies", "patent_id,company_id", 0, 0),
        ("foreign", "patent_inventors", "patent_id", 1, 1),
        ("foreign", "patent_inventors", "inventor_id", 1, 1),
        ("foreign", "patent_companies", "patent_id", 1, 2),
        ("foreign", "patent_companies", "company_id", 1, 1),
    ]


def test_dataset_summary_takes_years_of_the_series_only(spark):
    patents = spark.createDataFrame([("P1", 1975), ("P2", 1976), ("P3", 2020), ("P4", None)], "patent_id string, year int")
    assert rows(reports.dataset_summary(patents, spark.range(2), spark.range(1), spark.range(3))) == [(4, 2, 1, 3, 1976, 2020)]


def test_leaderboards_order_ties_by_id(spark):
    boards = reports.leaderboards(
        spark.createDataFrame([("I2", "Bo", 3), ("I1", "Ada", 3)], "inventor_id string, name string, patent_count long"),
        spark.createDataFrame([("C1", "Acme", 2), ("C2", "Zed", 1)], "company_id string, name string, patent_count long"),
        spark.createDataFrame([("US", 4), ("DE", 4)], "country string, patent_count long"),
        spark.createDataFrame([("Zed", 2.0), ("Acme", 2.5)], "name string, velocity_ratio double"),
        n=1,
    )
    assert sorted(rows(boards)) == [
        ("companies", 1, "Acme", 2.0),
        ("countries", 1, "DE", 4.0),
        ("inventors", 1, "Ada", 3.0),
        ("velocity", 1, "Acme", 2.5),
        ("velocity", 2, "Zed", 2.0),
    ]


def test_team_size_counts_an_inventor_once_per_patent(spark):
    patents = spark.createDataFrame([("P1", 2000), ("P2", 2000), ("P3", 2000), ("P4", 1975)], "patent_id string, year int")
    links = [("P1", "I1"), ("P1", "I1"), ("P1", "I2"), ("P2", "I1"), ("P4", "I1")]
    trends = analytics.team_size_trends(patents, spark.createDataFrame(links, "patent_id string, inventor_id string"))
    assert rows(trends) == [(2000, 3, 1.0, 2, 0.3333)]


def test_gender_share_keeps_missing_codes(spark):
    people = [("US", "F"), ("US", "M"), ("US", "M"), ("US", None), (None, "F"), ("DE", "F")]
    shares = analytics.gender_share_by_country(spark.createDataFrame(people, "country string, gender_code string"))
    assert rows(shares) == [("DE", "F", 1, 1.0), ("US", None, 1, 0.25), ("US", "F", 1, 0.25), ("US", "M", 2, 0.5)]


def test_patent_details_may_end_inside_a_patent(spark):
    details = analytics.patent_details(
        spark.createDataFrame([("P2", "Two", 2001), ("P1", "One", 2000)], "patent_id string, title string, year int"),
        spark.createDataFrame([("P1", "I2", 0), ("P1", "I1", 0), ("P1", "I0", 1)], "patent_id string, inventor_id string, inventor_sequence int"),
        spark.createDataFrame([("I1", "Ada", "US"), ("I2", "Bo", "DE")], "inventor_id string, name string, country string"),
        spark.createDataFrame([("P1", "C2", 0), ("P1", "C1", 0)], "patent_id string, company_id string, assignee_sequence int"),
        spark.createDataFrame([("C1", "Acme"), ("C2", "Zed")], "company_id string, name string"),
        n=3,
    )
    assert rows(details) == [
        ("P1", "One", 2000, "Ada", "US", "Acme"),
        ("P1", "One", 2000, "Ada", "US", "Zed"),
        ("P1", "One", 2000, "Bo", "DE", "Acme"),
    ]
