"""Builders of tiny raw extracts for tests. All names, ids and text are
made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.sources.extracts import conform
from grantlens.sources.schemas import RAW_SCHEMAS


def raw(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Raw extract ``name`` from dicts (missing keys are null), with
    missing-value tokens applied as the extract readers do."""
    schema = RAW_SCHEMAS[name]
    cols = schema.fieldNames()
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return conform(spark.createDataFrame(data, schema), schema)


def patent(pid, line, date="2001-05-01", withdrawn=0, title=None, **kw):
    return {"patent_id": pid, "line_no": line, "patent_date": date, "withdrawn": withdrawn,
            "patent_title": title or f"title {pid}", "patent_type": "utility", "num_claims": 3, **kw}


def inventor(pid, iid, seq, line, first="Ada", last="Byron", loc="L1", **kw):
    return {"patent_id": pid, "inventor_id": iid, "inventor_sequence": seq, "line_no": line,
            "disambig_inventor_name_first": first, "disambig_inventor_name_last": last,
            "location_id": loc, **kw}


def assignee(pid, aid, seq, line, org="Acme", loc="L1", **kw):
    return {"patent_id": pid, "assignee_id": aid, "assignee_sequence": seq, "line_no": line,
            "disambig_assignee_organization": org, "assignee_type": 2, "location_id": loc, **kw}


def location(lid, country, city="Springfield"):
    return {"location_id": lid, "disambig_country": country, "disambig_city": city}


def cpc(pid, seq, section, line):
    return {"patent_id": pid, "cpc_sequence": seq, "cpc_section": section, "cpc_class": f"{section}01",
            "cpc_subclass": f"{section}01B", "cpc_group": f"{section}01B1/00", "cpc_type": "inventive", "line_no": line}


def write_extracts(spark: SparkSession, folder: str, extracts: dict[str, list[dict]]) -> str:
    """Store extracts given as dicts under ``folder``, as the readers expect them."""
    for name, rows in extracts.items():
        schema = RAW_SCHEMAS[name]
        data = [tuple(r.get(c) for c in schema.names) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
