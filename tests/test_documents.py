"""Nested records, dashboard values, rising phrases and converging classes on small
tables with known results. All names and texts are made up for the tests."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from grantlens.plans.insights import dashboard_data
from grantlens.plans.model import PatentModel
from grantlens.plans.records import write_records
from grantlens.plans.terms import emerging_terms, phrases, technology_convergence
from tests.rawdata import assignee, cpc, inventor, location, patent, write_extracts


def extracts(spark, folder):
    return PatentModel(spark, write_extracts(spark, folder, {
        "g_patent": [patent("P1", 1), patent("P2", 2, date="2016-01-01"), patent("P3", 3, withdrawn=1)],
        "g_inventor_disambiguated": [
            inventor("P1", "I2", None, 1), inventor("P1", "I1", 1, 2), inventor("P1", "I1", 0, 3), inventor("P1", "I3", None, 4),
            inventor("P3", "I1", 0, 5), inventor(None, "I1", 0, 6), inventor("P2", "I4", 0, 7, loc=None),
        ],
        "g_assignee_disambiguated": [assignee("P2", "A1", 0, 1, org=" Acme\n")],
        "g_location_disambiguated": [location("L1", "US")],
        "g_cpc_current": [cpc("P1", 1, "G", 1), cpc("P1", 0, "H", 2), cpc("P1", 2, "H", 3), cpc("P3", 0, "H", 4)],
    }))


def test_records_hold_all_that_is_linked(spark, scratch):
    path = os.path.join(scratch, "records")
    for run in range(2):  # the second one replaces the documents of the first
        rows = {r["patent_id"]: r for r in write_records(extracts(spark, os.path.join(scratch, f"raw{run}")), path).collect()}
    assert rows.keys() == {"P1", "P2"}
    assert [(i["inventor_id"], i["country"], i["sequence"]) for i in rows["P1"]["inventors"]] == [("I1", "US", 0), ("I2", "US", None), ("I3", "US", None)]
    assert [tuple(c) for c in rows["P1"]["classifications"]] == [("H01B1/00", 0), ("G01B1/00", 1)]
    assert rows["P1"]["primary_area"] == "Electricity" and rows["P1"]["companies"] == []
    assert [tuple(c) for c in rows["P2"]["companies"]] == [("A1", " Acme\n", "US", 0)] and rows["P2"]["classifications"] == []
    lines = [json.loads(line) for name in os.listdir(path) if name.endswith(".json") for line in open(os.path.join(path, name))]
    assert len(lines) == 2 and all(len(line) == 12 for line in lines)


def test_dashboard_takes_top_n_and_years(spark, scratch):
    rows = dashboard_data(extracts(spark, scratch), n=2, first_year=2010, last_year=2020).collect()
    charts = {(r["chart"], r["position"]): (r["label"], r["series"], r["value"]) for r in rows}
    assert charts["yearly_trends", 1] == ("2016", None, 1) and ("yearly_trends", 2) not in charts
    assert charts["top_inventors", 1] == ("Ada Byron", None, 4) and ("top_inventors", 3) not in charts
    assert charts["country_race", 1] == ("2001", "US", 1)


def test_phrases_are_runs_of_words(spark):
    texts = spark.createDataFrame([("Été--2 x, y",), ("",), (None,), ("one",)], "t string").select(phrases(F.col("t")))
    assert [r[0] for r in texts.collect()] == [["été", "2", "x", "y", "été 2", "2 x", "x y", "été 2 x", "2 x y"], [], [], ["one"]]


def test_rising_terms_count_patents_once(spark):
    rows = [("1", 1990, "new ring", None), ("2", 2001, "old", "ring"), ("3", 2014, None, None), ("4", 2015, "ring ring", "ring"),
            ("5", 2020, "ring", None), ("6", None, "ring", None)]
    got = emerging_terms(spark.createDataFrame(rows, "patent_id string, year int, title string, abstract string"), 2)
    assert [tuple(r) for r in got.collect()] == [("ring", 2, 1, 1990, 2.0)]


def test_lift_compares_with_chance(spark):
    classes = {"1": "ab", "2": "ab", "3": "a", "4": "c", "5": "bc", "6": "abc"}
    years = {"1": 2001, "2": 2002, "3": 2003, "4": 2014, "5": 2015, "6": 1999}
    cpc_rows = spark.createDataFrame([(p, c) for p, own in classes.items() for c in own + own[0]], "patent_id string, cpc_subclass string")
    got = technology_convergence(cpc_rows, spark.createDataFrame(list(years.items()), "patent_id string, year int"))
    assert sorted(map(tuple, got.collect())) == [("a", "b", 2, 0, 2 * 4 / (3 * 2), None), ("b", "c", 0, 1, 0.0, 1.0)]
