"""Waits, boards of a span of years and company advantages on hand-built rows."""

from __future__ import annotations

import datetime

from grantlens.plans.insights import grant_pendency


def test_waits_are_those_of_patents(spark):
    granted = datetime.date(2001, 3, 1)
    waits = [10, 20, 20, 30, -1, None]
    rows = [(str(i), 2001, granted, None if w is None else granted - datetime.timedelta(w)) for i, w in enumerate(waits)]
    patents = spark.createDataFrame(rows, "patent_id string, year int, grant_date date, filing_date date")
    primary = spark.createDataFrame([(str(i), "Physics") for i in range(9)], "patent_id string, technology_area string")
    assert [tuple(r) for r in grant_pendency(patents, primary).collect()] == [(2001, "Physics", 4, 20, 30)]
    assert grant_pendency(patents, primary, lo=2002).isEmpty()
