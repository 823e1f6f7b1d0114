"""Cleaning rules on hand-built raw rows."""

from __future__ import annotations

import datetime as dt

from grantlens.plans import clean
from tests.rawdata import assignee, cpc, inventor, location, patent, raw


def test_withdrawn_and_first_row(spark):
    pat = raw(spark, "g_patent", [
        patent("1", 1, withdrawn=1), patent("2", 2, withdrawn=0), patent("3", 3, withdrawn=None),
        patent("4", 4, withdrawn=1, title="old"), patent("4", 9, title="corrected"),
        patent("2", 10, title="late repeat"), patent(None, 11),
    ])
    got = {r["patent_id"]: r["title"] for r in clean.clean_patents(pat).collect()}
    assert got == {"2": "title 2", "3": "title 3", "4": "corrected"}


def test_side_inputs_first_row_and_absent(spark):
    pat = raw(spark, "g_patent", [patent("007", 1), patent("D1", 2, date="2001-02-29")])
    abstract = raw(spark, "g_patent_abstract", [
        {"patent_id": "007", "patent_abstract": "second", "line_no": 5},
        {"patent_id": "007", "patent_abstract": "first", "line_no": 3},
    ])
    app = raw(spark, "g_application", [{"patent_id": "D1", "filing_date": "1999-12-31", "line_no": 1}])
    rows = {r["patent_id"]: r for r in clean.clean_patents(pat, abstract, app).collect()}
    assert rows["007"]["abstract"] == "first" and rows["007"]["filing_date"] is None
    assert rows["D1"]["grant_date"] is None and rows["D1"]["year"] is None
    assert rows["D1"]["filing_date"] == dt.date(1999, 12, 31)
    bare = clean.clean_patents(pat).collect()
    assert len(bare) == 2 and all(r["abstract"] is None and r["filing_date"] is None for r in bare)


def test_inventor_first_row_wins_even_without_location(spark):
    inv = raw(spark, "g_inventor_disambiguated", [
        inventor("1", "I1", 0, 5, loc="L1"),
        inventor("2", "I1", 0, 2, first=None, last=None, loc=None),
        inventor("3", "I2", 0, 3, first="Ada", last=None, loc="L9"),
        inventor("4", None, 0, 4),
    ])
    loc = raw(spark, "g_location_disambiguated", [location("L1", "US"), location("L2", "NA")])
    rows = {r["inventor_id"]: r for r in clean.clean_inventors(inv, loc).collect()}
    assert set(rows) == {"I1", "I2"}
    assert rows["I1"]["name"] is None and rows["I1"]["country"] is None
    assert rows["I2"]["name"] == "Ada" and rows["I2"]["country"] is None


def test_namibia_code_is_missing(spark):
    inv = raw(spark, "g_inventor_disambiguated", [inventor("1", "I1", 0, 1, loc="L2")])
    loc = raw(spark, "g_location_disambiguated", [location("L2", "NA")])
    assert clean.clean_inventors(inv, loc).first()["country"] is None


def test_links_distinct_with_null_sequence(spark):
    inv = raw(spark, "g_inventor_disambiguated", [
        inventor("1", "I1", 0, 1), inventor("1", "I1", 0, 2), inventor("1", "I1", 2, 3),
        inventor("1", "I1", None, 4), inventor("1", "I1", None, 5), inventor("1", None, 1, 6),
        inventor("1", "I2", 0, 7),
    ])
    got = sorted(clean.clean_patent_inventors(inv).collect(), key=lambda r: (r[1], r[2] is None, r[2] or 0))
    assert [(r[1], r[2]) for r in got] == [("I1", 0), ("I1", 2), ("I1", None), ("I2", 0)]


def test_companies_name_rules(spark):
    asg = raw(spark, "g_assignee_disambiguated", [
        assignee("1", "C1", 0, 1, org="Acme Corp "),
        assignee("2", "C2", 0, 2, org=None, disambig_assignee_individual_name_first="Ann",
                 disambig_assignee_individual_name_last="Lee"),
        assignee("3", "C3", 0, 3, org=None),
        assignee("4", "C4", 0, 4, org="Acme Corp ", loc="L404"),
    ])
    loc = raw(spark, "g_location_disambiguated", [location("L1", "DE")])
    rows = {r["company_id"]: r for r in clean.clean_companies(asg, loc).collect()}
    assert rows["C1"]["name"] == "Acme Corp " and rows["C1"]["country"] == "DE"
    assert rows["C2"]["name"] == "Ann Lee"
    assert rows["C3"]["name"] is None
    assert rows["C4"]["name"] == "Acme Corp " and rows["C4"]["country"] is None


def test_cpc_areas_and_primary(spark):
    rows = raw(spark, "g_cpc_current", [
        cpc("1", 0, "Z", 1), cpc("1", 0, "H", 2), cpc("1", 1, "A", 3),
        cpc("2", 1, "G", 4), cpc("3", 0, None, 5), cpc("3", 0, "h", 6),
        cpc("4", 0, "G", 9), cpc("4", 0, "G", 9),
    ])
    cleaned = clean.clean_cpc(rows)
    assert cleaned.count() == 7
    primary = {r["patent_id"]: r["technology_area"] for r in clean.primary_classification(cleaned).collect()}
    assert primary == {"1": "Other", "3": "Other", "4": "Physics"}


def test_date_range_is_a_parameter(spark):
    pat = raw(spark, "g_patent", [patent("1", 1, date="1500-01-01"), patent("2", 2, date="2001-05-01")])
    default = {r["patent_id"]: r["year"] for r in clean.clean_patents(pat).collect()}
    assert default == {"1": None, "2": 2001}
    wide = {r["patent_id"]: r["year"] for r in clean.clean_patents(pat, date_range=(None, None)).collect()}
    assert wide == {"1": 1500, "2": 2001}
