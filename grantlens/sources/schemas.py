"""Declared schemas of the raw extracts and the clean tables.

Every column is nullable. Raw extracts carry ``line_no``, the 1-based
position of the record in its extract; it is the source order that
first-row-wins rules follow.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L, D, DBL = StringType(), IntegerType(), LongType(), DateType(), DoubleType()

RAW_SCHEMAS: dict[str, StructType] = {
    "g_patent": _schema(
        ("patent_id", S), ("patent_type", S), ("patent_date", S), ("patent_title", S),
        ("wipo_kind", S), ("num_claims", I), ("withdrawn", I), ("filename", S), ("line_no", L),
    ),
    "g_patent_abstract": _schema(("patent_id", S), ("patent_abstract", S), ("line_no", L)),
    "g_application": _schema(
        ("application_id", S), ("patent_id", S), ("filing_date", S), ("series_code", S), ("line_no", L),
    ),
    "g_inventor_disambiguated": _schema(
        ("patent_id", S), ("inventor_sequence", I), ("inventor_id", S),
        ("disambig_inventor_name_first", S), ("disambig_inventor_name_last", S),
        ("gender_code", S), ("location_id", S), ("line_no", L),
    ),
    "g_assignee_disambiguated": _schema(
        ("patent_id", S), ("assignee_sequence", I), ("assignee_id", S),
        ("disambig_assignee_individual_name_first", S), ("disambig_assignee_individual_name_last", S),
        ("disambig_assignee_organization", S), ("assignee_type", I), ("location_id", S), ("line_no", L),
    ),
    "g_location_disambiguated": _schema(
        ("location_id", S), ("disambig_city", S), ("disambig_state", S), ("disambig_country", S),
        ("latitude", DBL), ("longitude", DBL), ("county", S),
    ),
    "g_cpc_current": _schema(
        ("patent_id", S), ("cpc_sequence", I), ("cpc_section", S), ("cpc_class", S),
        ("cpc_subclass", S), ("cpc_group", S), ("cpc_type", S), ("line_no", L),
    ),
}

# The columns that cleaning reads, in any order and among any others.
NEEDED_COLUMNS: dict[str, tuple[str, ...]] = {
    "g_patent": ("patent_id", "patent_type", "patent_date", "patent_title", "num_claims", "withdrawn"),
    "g_patent_abstract": ("patent_id", "patent_abstract"),
    "g_application": ("patent_id", "filing_date"),
    "g_inventor_disambiguated": (
        "patent_id", "inventor_sequence", "inventor_id", "disambig_inventor_name_first",
        "disambig_inventor_name_last", "gender_code", "location_id",
    ),
    "g_assignee_disambiguated": (
        "patent_id", "assignee_sequence", "assignee_id", "disambig_assignee_individual_name_first",
        "disambig_assignee_individual_name_last", "disambig_assignee_organization", "assignee_type", "location_id",
    ),
    "g_location_disambiguated": ("location_id", "disambig_city", "disambig_state", "disambig_country"),
    "g_cpc_current": (
        "patent_id", "cpc_sequence", "cpc_section", "cpc_class", "cpc_subclass", "cpc_group", "cpc_type",
    ),
}

CLEAN_SCHEMAS: dict[str, StructType] = {
    "patents": _schema(
        ("patent_id", S), ("title", S), ("abstract", S), ("filing_date", D), ("grant_date", D),
        ("year", I), ("patent_type", S), ("num_claims", I),
    ),
    "inventors": _schema(
        ("inventor_id", S), ("name", S), ("country", S), ("city", S), ("state", S), ("gender_code", S),
    ),
    "companies": _schema(("company_id", S), ("name", S), ("assignee_type", I), ("country", S)),
    "patent_inventors": _schema(("patent_id", S), ("inventor_id", S), ("inventor_sequence", I)),
    "patent_companies": _schema(("patent_id", S), ("company_id", S), ("assignee_sequence", I)),
    "cpc_classifications": _schema(
        ("patent_id", S), ("cpc_sequence", I), ("cpc_section", S), ("cpc_class", S),
        ("cpc_subclass", S), ("cpc_group", S), ("cpc_type", S), ("technology_area", S), ("line_no", L),
    ),
}

# Stored analysis results, as DDL strings.
RESULT_SCHEMAS: dict[str, str] = {
    "result_q1_top_inventors": "inventor_id string, name string, country string, patent_count bigint",
    "result_q2_top_companies": "company_id string, name string, country string, patent_count bigint",
    "result_q3_countries": "country string, patent_count bigint",
    "result_q4_yearly_trends": "year int, patent_count bigint",
    "result_q5_join": (
        "patent_id string, title string, year int, inventor_name string, inventor_country string, company_name string"
    ),
    "result_q6_cte": (
        "inventor_id string, top_inventor string, country string, inventor_patents bigint, country_total bigint"
    ),
    "result_q7_ranking": (
        "inventor_id string, name string, country string, patent_count bigint, overall_rank bigint, "
        "rank_in_country bigint, pct_of_all double"
    ),
    "result_innovation_velocity": (
        "name string, recent_patents bigint, historical_patents bigint, velocity_ratio double"
    ),
    "result_china_vs_usa": "year int, country string, patent_count bigint",
    "result_technology_share": "technology_area string, patent_count bigint",
    "result_country_tech_specialisation": "country string, technology_area string, patents bigint",
    "result_technology_trends": "year int, technology_area string, patent_count bigint",
}
