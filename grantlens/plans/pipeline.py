"""The batch jobs: cleaning, loading, analysis, classification analysis and
the whole run from raw extracts to reports.

Each job writes its outputs (replacing earlier ones) and returns a small
DataFrame of (table_name, row_count) computed from what was written. Jobs
run their writes when called; an error in any stage propagates, so a
failing stage stops a run before later stages.
"""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from grantlens.plans import analytics, reports, technology
from grantlens.plans.clean import clean_cpc
from grantlens.plans.model import CLEAN_TABLES, PatentModel, StoredModel
from grantlens.plans.quality import column_profile
from grantlens.sources.delimited import write_csv
from grantlens.sources.extracts import EXTRACTS, conform, extract_path
from grantlens.sources.schemas import RAW_SCHEMAS, RESULT_SCHEMAS
from grantlens.sources.tables import (
    append_to_table,
    qualified_name,
    read_catalog_table,
    register_table,
    row_counts,
    save_catalog_table,
    write_json_document,
    write_parquet,
)
from grantlens.sources.text_extracts import read_text_extract

log = logging.getLogger(__name__)

# Clean table -> name of its CSV export.
CLEAN_EXPORTS = {
    "patents": "clean_patents.csv",
    "inventors": "clean_inventors.csv",
    "patent_inventors": "clean_patent_inventors.csv",
    "companies": "clean_companies.csv",
    "patent_companies": "clean_patent_companies.csv",
    "cpc_classifications": "clean_cpc.csv",
}

# Result table -> name of its CSV export.
RESULT_EXPORTS = {
    "result_q1_top_inventors": "top_inventors.csv",
    "result_q2_top_companies": "top_companies.csv",
    "result_q3_countries": "country_trends.csv",
    "result_q4_yearly_trends": "yearly_trends.csv",
    "result_q5_join": "q5_join_result.csv",
    "result_q6_cte": "q6_cte_result.csv",
    "result_q7_ranking": "inventor_rankings.csv",
    "result_innovation_velocity": "innovation_velocity.csv",
    "result_china_vs_usa": "china_vs_usa.csv",
    "result_technology_share": "technology_share.csv",
    "result_country_tech_specialisation": "country_tech_specialisation.csv",
    "result_technology_trends": "technology_trends.csv",
}

ANALYSIS_RESULTS = tuple(list(RESULT_EXPORTS)[:9])
CPC_RESULTS = tuple(list(RESULT_EXPORTS)[9:])


def _main_extract_missing(exc: Exception) -> bool:
    return isinstance(exc, AnalysisException) and ("PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc))


def clean_extracts(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Clean the raw extracts under ``raw_root`` into six Parquet tables under
    ``<out_root>/clean`` with CSV copies under ``<out_root>/exports``.

    A missing main extract skips its table with a logged message; the other
    tables are still written.
    """
    model = PatentModel(spark, raw_root)
    written = []
    for name in CLEAN_TABLES:
        try:
            df = model.table(name)
        except AnalysisException as exc:
            if _main_extract_missing(exc):
                log.warning("skipping clean table %s: its main extract is missing (%s)", name, exc)
                continue
            raise
        stored = write_parquet(df, os.path.join(out_root, "clean", name))
        write_csv(stored, os.path.join(out_root, "exports", CLEAN_EXPORTS[name]))
        written.append((name, stored))
    return row_counts(written)


def load_clean_tables(
    spark: SparkSession, clean_root: str, out_root: str, mode: str = "overwrite", database: str | None = None
) -> DataFrame:
    """Load the six clean tables under ``clean_root`` as catalog tables named
    after them. ``overwrite`` (the default) replaces existing tables by
    registering the stored folders, without copying data; ``append`` adds
    their rows to existing tables (created under ``<out_root>/catalog`` when
    missing)."""
    loaded = []
    for name in CLEAN_TABLES:
        path = os.path.join(clean_root, name)
        if mode == "overwrite":
            table = register_table(spark, name, path, database)
        elif mode == "append":
            table = append_to_table(spark.read.parquet(path), name, os.path.join(out_root, "catalog", name), database)
        else:
            raise ValueError(f"unknown load mode {mode!r}")
        loaded.append((name, table))
    return row_counts(loaded)


def read_result(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Stored result table ``name``; empty, with its declared columns, when
    it has not been written."""
    return read_catalog_table(spark, name, RESULT_SCHEMAS[name], database)


def store_result(df: DataFrame, name: str, out_root: str, database: str | None = None) -> DataFrame:
    """Store one result as catalog table ``name`` and export it as CSV."""
    stored = save_catalog_table(df, name, os.path.join(out_root, "results", name), "overwrite", database)
    write_csv(stored, os.path.join(out_root, "exports", RESULT_EXPORTS[name]))
    return stored


def analysis_results(model: PatentModel) -> dict[str, DataFrame]:
    """The nine results of the analysis job over ``model``."""
    m = model
    return {
        "result_q1_top_inventors": analytics.top_inventors(m.patent_inventors, m.inventors),
        "result_q2_top_companies": analytics.top_companies(m.patent_companies, m.companies),
        "result_q3_countries": analytics.top_countries(
            m.patent_inventors, m.inventors, link_rows=m.inventor_link_rows
        ),
        "result_q4_yearly_trends": analytics.yearly_trends(m.patent_years),
        "result_q5_join": analytics.patent_details(
            m.patent_titles, m.patent_inventors, m.inventors, m.patent_companies, m.companies
        ),
        "result_q6_cte": analytics.top_inventor_per_country(m.patent_inventors, m.inventors),
        "result_q7_ranking": analytics.inventor_rankings(m.patent_inventors, m.inventors),
        "result_innovation_velocity": analytics.innovation_velocity(m.patent_companies, m.patent_years, m.companies),
        "result_china_vs_usa": analytics.country_race(
            m.patent_inventors, m.inventors, m.patent_years, link_rows=m.inventor_link_rows
        ),
    }


def cpc_results(model: PatentModel, primary: DataFrame) -> dict[str, DataFrame]:
    """The three results of the classification job, from one primary table."""
    m = model
    return {
        "result_technology_share": technology.technology_share(primary),
        "result_country_tech_specialisation": technology.country_specialisation(m.patent_inventors, m.inventors, primary),
        "result_technology_trends": technology.technology_trends(primary, m.patent_years),
    }


def analyze_and_report(
    spark: SparkSession, clean_root: str, out_root: str, database: str | None = None
) -> DataFrame:
    """Run the nine analyses over the clean tables, store and export each and
    write the JSON report (``<out_root>/report.json``) from the stored
    results."""
    model = StoredModel(spark, clean_root)
    stored = {name: store_result(df, name, out_root, database) for name, df in analysis_results(model).items()}
    document = reports.report_document(
        spark,
        model.patents,
        stored["result_q1_top_inventors"],
        stored["result_q2_top_companies"],
        reports.country_share(stored["result_q3_countries"]),
        stored["result_q4_yearly_trends"],
        stored["result_innovation_velocity"],
    )
    write_json_document(document, os.path.join(out_root, "report.json"))
    return row_counts(stored.items())


def cpc_analysis(spark: SparkSession, clean_root: str, out_root: str, database: str | None = None) -> DataFrame:
    """Compute primary classifications once (stored under
    ``<out_root>/stage``), then technology share, country specialisation
    and technology trends from them; store and export each."""
    model = StoredModel(spark, clean_root)
    primary = write_parquet(model.primary, os.path.join(out_root, "stage", "primary_classification"))
    stored = {name: store_result(df, name, out_root, database) for name, df in cpc_results(model, primary).items()}
    return row_counts(stored.items())


def materialize_results(spark: SparkSession, raw_root: str, out_root: str, database: str | None = None) -> DataFrame:
    """Clean the raw extracts once, then store all twelve results."""
    clean_extracts(spark, raw_root, out_root).collect()
    model = StoredModel(spark, os.path.join(out_root, "clean"))
    primary = write_parquet(model.primary, os.path.join(out_root, "stage", "primary_classification"))
    results = {**analysis_results(model), **cpc_results(model, primary)}
    stored = {name: store_result(df, name, out_root, database) for name, df in results.items()}
    return row_counts(stored.items())


def _run_all(
    spark: SparkSession, raw_root: str, out_root: str, database: str | None
) -> list[tuple[str, DataFrame]]:
    """Every stage in turn; the clean and result tables that were written."""
    clean_counts = clean_extracts(spark, raw_root, out_root).collect()
    clean_root = os.path.join(out_root, "clean")
    load_clean_tables(spark, clean_root, out_root, "overwrite", database).collect()
    analyze_and_report(spark, clean_root, out_root, database).collect()
    cpc_analysis(spark, clean_root, out_root, database).collect()
    clean = [(r["table_name"], spark.read.parquet(os.path.join(clean_root, r["table_name"]))) for r in clean_counts]
    return clean + [(name, spark.table(qualified_name(spark, name, database))) for name in RESULT_EXPORTS]


def full_run(spark: SparkSession, raw_root: str, out_root: str, database: str | None = None) -> DataFrame:
    """Raw extracts to clean tables, catalog tables, results, exports and the
    report, stage by stage. Returns one row per written clean and result
    table."""
    return row_counts(_run_all(spark, raw_root, out_root, database))


def import_text_extracts(spark: SparkSession, text_root: str, out_root: str) -> str:
    """Store the tab-separated extracts ``<text_root>/<extract>/`` as Parquet
    under ``<out_root>/raw``, in the layout the other jobs read, and return that
    folder. Text is parsed once, however often the later stages read an extract.

    An extract without a folder is skipped with a logged message, as cleaning
    does; a file that lacks a needed column is an error.
    """
    raw_root = os.path.join(out_root, "raw")
    for name in EXTRACTS:
        try:
            rows = read_text_extract(spark, os.path.join(text_root, name), name)
        except AnalysisException as exc:
            if not _main_extract_missing(exc):
                raise
            log.warning("skipping text extract %s: %s", name, exc)
            continue
        write_parquet(rows, extract_path(raw_root, name))
    return raw_root


def full_run_from_text(
    spark: SparkSession, text_root: str, out_root: str, database: str | None = None
) -> DataFrame:
    """:func:`full_run` over tab-separated extracts. Returns a profile of every
    column of every written table (see :func:`column_profile`)."""
    return column_profile(_run_all(spark, import_text_extracts(spark, text_root, out_root), out_root, database))


def append_batches(batches, name: str, path: str, database: str | None = None) -> DataFrame:
    """Clean each raw classification batch and append it, in order, to the
    catalog table ``name`` (created with data under ``path``); returns the
    table after the last batch."""
    table = None
    for i, raw in enumerate(batches):
        cleaned = clean_cpc(conform(raw, RAW_SCHEMAS["g_cpc_current"]))
        if i == 0:
            table = save_catalog_table(cleaned, name, path, "overwrite", database)
        else:
            table = append_to_table(cleaned, name, path, database)
    return table
