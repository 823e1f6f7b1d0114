"""Deliveries merged into stored tables, and text extracts whose files differ in
their headers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from grantlens.operators import lower_median, nth_smallest
from grantlens.plans.deliveries import apply_delivery
from grantlens.plans.model import CLEAN_TABLES, PatentModel, StoredModel
from grantlens.plans.pipeline import full_run_from_text
from grantlens.plans.quality import column_profile
from grantlens.sources.text_extracts import read_text_extract
from tests.rawdata import assignee, cpc, inventor, location, patent, write_extracts

FIRST = {
    "g_patent": [patent("P1", 1), patent("P2", 2, withdrawn=1), patent("P3", 3, date="bad"), patent("P6", 4)],
    "g_patent_abstract": [
        {"patent_id": "P1", "patent_abstract": "one", "line_no": 1},
        {"patent_id": "P4", "patent_abstract": "came before its patent", "line_no": 2},
        {"patent_id": "P6", "patent_abstract": "NA", "line_no": 3},
    ],
    "g_application": [{"patent_id": "P1", "filing_date": "unknown", "application_id": "a", "line_no": 1}],
    "g_inventor_disambiguated": [inventor("P1", "I1", 0, 1), inventor("P1", "I2", 1, 2), inventor(None, "I2", None, 3)],
    "g_assignee_disambiguated": [assignee("P1", "A1", 0, 1)],
    "g_location_disambiguated": [location("L1", "US")],
    "g_cpc_current": [cpc("P1", 0, "H", 1), cpc("P1", 1, "G", 2)],
}
SECOND = {
    "g_patent": [patent("P2", 5), patent("P4", 6), patent("P1", 7, title="too late"), patent("P5", 8, withdrawn=1)],
    "g_patent_abstract": [
        {"patent_id": "P3", "patent_abstract": "late, but the first", "line_no": 4},
        {"patent_id": "P1", "patent_abstract": "second", "line_no": 5},
        {"patent_id": "P6", "patent_abstract": "barred by the row without a text", "line_no": 6},
    ],
    "g_application": [
        {"patent_id": "P1", "filing_date": "1999-01-02", "application_id": "b", "line_no": 2},
        {"patent_id": "P3", "filing_date": "1999-01-02", "application_id": "c", "line_no": 3},
    ],
    "g_inventor_disambiguated": [inventor("P2", "I1", 0, 4, first="Other"), inventor("P2", "I3", 1, 5), inventor(None, "I2", None, 6)],
    "g_assignee_disambiguated": [assignee("P2", "A1", 0, 2), assignee("P2", "A2", 1, 3)],
    "g_location_disambiguated": [location("L1", "US")],
    "g_cpc_current": [cpc("P2", 0, "H", 3), cpc("P1", 1, "G", 4)],
}
COUNTS = [
    ("patents", 3, 2, 1, 5),
    ("inventors", 2, 1, 0, 3),
    ("patent_inventors", 3, 2, 0, 5),
    ("companies", 1, 1, 0, 2),
    ("patent_companies", 1, 2, 0, 3),
    ("cpc_classifications", 2, 2, 0, 4),
]


def test_a_delivery_ends_equal_to_a_rebuild_and_can_be_repeated(spark, scratch):
    first = write_extracts(spark, os.path.join(scratch, "first"), FIRST)
    second = write_extracts(spark, os.path.join(scratch, "second"), SECOND)
    both = write_extracts(spark, os.path.join(scratch, "both"), {
        name: rows if name == "g_location_disambiguated" else rows + SECOND[name] for name, rows in FIRST.items()
    })
    store = os.path.join(scratch, "store")
    assert [r["rows_added"] for r in apply_delivery(spark, first, store).collect()] == [c[1] for c in COUNTS]
    assert list(map(tuple, apply_delivery(spark, second, store).collect())) == COUNTS
    repeated = apply_delivery(spark, second, store).collect()
    assert list(map(tuple, repeated)) == [(name, after, 0, 0, after) for name, _, _, _, after in COUNTS]

    stored, rebuilt = StoredModel(spark, store), PatentModel(spark, both)
    for name in CLEAN_TABLES:
        want = rebuilt.table(name)
        got = stored.table(name).select(want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name
    rows = {r["patent_id"]: (r["abstract"], r["filing_date"], r["title"]) for r in stored.patents.collect()}
    assert rows == {
        "P1": ("one", None, "title P1"),
        "P2": (None, None, "title P2"),
        "P3": ("late, but the first", dt.date(1999, 1, 2), "title P3"),
        "P4": ("came before its patent", None, "title P4"),
        "P6": (None, None, "title P6"),
    }


def test_order_statistics_count_ranges(spark):
    values = [5, None, -70_000_000_000, 5, 9, 5_000_000, 7, 8]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    kept = sorted(v for v in values if v is not None)
    assert [nth_smallest(rows, "v", n) for n in range(0, 9)] == [None, *kept, None]
    assert lower_median(rows, "v") == 7
    assert lower_median(rows.where("v < 9 and v > 0"), "v") == 5
    assert lower_median(rows.limit(0), "v") is None


FILES = {
    "a/1.tsv": 'location_id\tpatent_id\tinventor_id\tgender_code\tinventor_sequence\tdisambig_inventor_name_first\tdisambig_inventor_name_last\n'
               'L1\tP1\tI1\tF\t0\t"two\nlines"\tB\nL2\tP2\tI1\t\t1.0\tsecond\tB\n',
    "b/1.tsv": 'extra\tinventor_sequence\tpatent_id\tinventor_id\tdisambig_inventor_name_last\tdisambig_inventor_name_first\tgender_code\tlocation_id\n'
               'x\t0\tP3\tI2\tNA\t"say ""hi"""\tM\tL1\n',
}


def write_texts(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)


def test_text_files_are_read_by_their_own_headers(spark, scratch):
    write_texts(scratch, FILES)
    rows = read_text_extract(spark, scratch, "g_inventor_disambiguated").orderBy("line_no").collect()
    assert [(r["patent_id"], r["inventor_id"], r["inventor_sequence"], r["disambig_inventor_name_first"], r["gender_code"]) for r in rows] == [
        ("P1", "I1", 0, "two\nlines", "F"), ("P2", "I1", 1, "second", None), ("P3", "I2", 0, 'say "hi"', "M"),
    ]
    assert len({r["line_no"] for r in rows}) == 3
    write_texts(scratch, {"c/1.tsv": "patent_id\tinventor_id\nP9\tI9\n"})
    with pytest.raises(ValueError, match="c/1.tsv lacks the columns .*gender_code"):
        read_text_extract(spark, scratch, "g_inventor_disambiguated")


def test_full_run_from_text_stops_at_a_file_without_a_needed_column(spark, scratch):
    write_texts(os.path.join(scratch, "g_patent"), {"1.tsv": "patent_id\tpatent_title\nP1\tT\n"})
    with pytest.raises(ValueError, match="withdrawn"):
        full_run_from_text(spark, scratch, os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out", "clean"))


def test_column_profile_counts_exactly(spark):
    long = "x" * 50
    rows = spark.createDataFrame([("a", 1), ("A", 1), ("a ", None), (None, 2), (long, 2), (long + "y", 2)], "s string, n int")
    got = column_profile([("t", rows), ("none", rows.limit(0))]).collect()
    assert sorted(map(tuple, got)) == [("none", "n", 0, 0, 0), ("none", "s", 0, 0, 0), ("t", "n", 6, 5, 2), ("t", "s", 6, 5, 5)]
