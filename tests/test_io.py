"""File round trips: CSV, tab-separated extracts, JSON report, missing files."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from grantlens.plans.pipeline import clean_extracts
from grantlens.plans.model import PatentModel
from grantlens.sources.delimited import read_csv, read_tsv_extract, write_csv, write_delimited
from grantlens.sources.extracts import read_optional_extract
from grantlens.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from grantlens.sources.tables import write_json_document

# Made-up text with every character class the writers must protect.
NASTY = ["a,b", 'say "hi"', "tab\there", "line\nbreak", "cr\rlf\r\n", "  padded  ", "Zoë 東京 ✓", "", None, "NA"]


def test_csv_round_trip_keeps_text_dates_numbers(spark, scratch):
    schema = CLEAN_SCHEMAS["patents"]
    rows = [
        (f"{i:03d}", text, text, dt.date(2001, 1, 2) if i % 2 else None, dt.date(1999, 12, 31), 1999, "utility", i)
        for i, text in enumerate(NASTY)
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "patents.csv")
    write_csv(df, path)
    back = {r["patent_id"]: r for r in read_csv(spark, path, schema).collect()}
    assert len(back) == len(rows)
    for pid, title, _, filing, grant, year, kind, claims in rows:
        r = back[pid]
        expected = None if title in (None, "", "NA") else title
        assert r["title"] == expected and r["abstract"] == expected
        assert (r["filing_date"], r["grant_date"], r["year"], r["num_claims"]) == (filing, grant, year, claims)
    write_csv(df.limit(1), path)
    assert read_csv(spark, path, schema).count() == 1


def test_tsv_extract_by_header_name_with_positions(spark, scratch):
    schema = RAW_SCHEMAS["g_patent"]
    rows = [
        {"patent_id": "007", "patent_title": NASTY[i % len(NASTY)], "num_claims": i, "withdrawn": i % 2,
         "extra": "x", "patent_type": "utility", "filename": "f.zip", "wipo_kind": "B2", "patent_date": "2001-01-02"}
        for i in range(40)
    ]
    cols = ["extra", "withdrawn", "num_claims", "filename", "wipo_kind", "patent_title", "patent_date", "patent_type", "patent_id"]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               ", ".join(f"{c} {'int' if c in ('num_claims', 'withdrawn') else 'string'}" for c in cols))
    path = os.path.join(scratch, "g_patent.tsv")
    write_delimited(df.repartition(3).sortWithinPartitions("num_claims").coalesce(3), path, "\t")
    back = read_tsv_extract(spark, path, schema).orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == list(range(1, 41))
    assert list(back[0].asDict()) == schema.fieldNames()
    by_claims = {r["num_claims"]: r for r in back}
    for i in range(40):
        text = NASTY[i % len(NASTY)]
        assert by_claims[i]["patent_title"] == (None if text in (None, "", "NA") else text)
        assert by_claims[i]["patent_id"] == "007" and by_claims[i]["withdrawn"] == i % 2


def test_json_report_keeps_null_keys(spark, scratch):
    doc = spark.range(1).select(F.lit(None).cast("bigint").alias("total"),
                                F.array(F.struct(F.lit(None).cast("string").alias("name"))).alias("items"))
    path = os.path.join(scratch, "report.json")
    write_json_document(doc, path)
    part = [f for f in os.listdir(path) if f.endswith(".json")]
    assert len(part) == 1
    obj = json.loads(open(os.path.join(path, part[0])).read())
    assert obj == {"total": None, "items": [{"name": None}]}


def test_missing_extracts(spark, scratch, sf001):
    assert read_optional_extract(spark, scratch, "g_patent_abstract") is None
    folder = os.path.join(scratch, "raw")
    for name in ["g_inventor_disambiguated", "g_location_disambiguated"]:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    counts = {r["table_name"]: r["row_count"] for r in clean_extracts(spark, folder, os.path.join(scratch, "out")).collect()}
    model = PatentModel(spark, sf001)
    assert counts == {"inventors": model.inventors.count(), "patent_inventors": model.patent_inventors.count()}
