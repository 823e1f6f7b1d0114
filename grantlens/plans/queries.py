"""Queries over a folder of raw extracts.

Each function takes a SparkSession and the folder holding the raw extracts
(``<name>.parquet`` per extract) and returns a lazy DataFrame: the clean
model is built on the fly and only the parts a query needs are computed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from grantlens.plans import analytics, insights, network, owners, pipeline, places, prior_art, records, rejects, reports, technology, terms
from grantlens.plans.adhoc import run_sql
from grantlens.plans.model import CLEAN_TABLES, PatentModel, StoredModel
from grantlens.plans.quality import integrity_audit as _integrity_audit
from grantlens.sources.delimited import read_csv, write_csv
from grantlens.sources.schemas import CLEAN_SCHEMAS
from grantlens.sources.tables import new_work_dir, staged


def _m(spark: SparkSession, raw_root: str) -> PatentModel:
    return PatentModel(spark, raw_root)


# -- cleaning -----------------------------------------------------------------

def clean_patents(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean patents with their abstract and filing date."""
    return _m(spark, raw_root).patents


def clean_inventors(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per inventor with name and place."""
    return _m(spark, raw_root).inventors


def clean_patent_inventors(spark: SparkSession, raw_root: str) -> DataFrame:
    """The patent-inventor link table."""
    return _m(spark, raw_root).patent_inventors


def clean_companies(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per assignee with name, type and country."""
    return _m(spark, raw_root).companies


def clean_patent_companies(spark: SparkSession, raw_root: str) -> DataFrame:
    """The patent-company link table."""
    return _m(spark, raw_root).patent_companies


def clean_cpc(spark: SparkSession, raw_root: str) -> DataFrame:
    """The clean classification table."""
    return _m(spark, raw_root).cpc_classifications


def primary_classification(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each patent's primary classification."""
    return _m(spark, raw_root).primary.select("patent_id", "cpc_section", "cpc_group", "technology_area", "line_no")


def integrity_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Key violations of the clean tables. Each table feeds several checks,
    so each is computed once and staged as a written table first."""
    m = _m(spark, raw_root)
    tables = [m.patent_years.select("patent_id"), m.inventors.select("inventor_id"), m.companies.select("company_id"),
              m.patent_inventors, m.patent_companies]
    return _integrity_audit(*[staged(t) for t in tables])


def cleaning_rejects(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw rows that cleaning drops or cannot fully use, with the reasons."""
    return rejects.cleaning_rejects(_m(spark, raw_root))


# -- analytical queries ---------------------------------------------------------

def top_inventors(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.top_inventors(m.patent_inventors, m.inventors)


def top_inventors_sql(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.top_inventors_sql(m.patent_inventors, m.inventors)


def top_companies(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.top_companies(m.patent_companies, m.companies)


def top_companies_sql(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.top_companies_sql(m.patent_companies, m.companies)


def top_countries(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.top_countries(m.patent_inventors, m.inventors, link_rows=m.inventor_link_rows)


def yearly_trends(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.yearly_trends(_m(spark, raw_root).patent_years)


def patent_details(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.patent_details(m.patent_titles, m.patent_inventors, m.inventors, m.patent_companies, m.companies)


def top_inventor_per_country(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.top_inventor_per_country(m.patent_inventors, m.inventors)


def top_inventor_per_country_sql(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.top_inventor_per_country_sql(m.patent_inventors, m.inventors)


def inventor_rankings(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.inventor_rankings(m.patent_inventors, m.inventors)


def inventor_rankings_sql(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.inventor_rankings_sql(m.patent_inventors, m.inventors)


def innovation_velocity(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.innovation_velocity(m.patent_companies, m.patent_years, m.companies)


def country_race(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.country_race(m.patent_inventors, m.inventors, m.patent_years, link_rows=m.inventor_link_rows)


def team_size_trends(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.team_size_trends(m.patent_years, m.patent_inventors)


def assignee_type_trends(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return analytics.assignee_type_trends(m.patent_years, m.patent_companies, m.companies)


def gender_share_by_country(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.gender_share_by_country(_m(spark, raw_root).inventors)


def race_crossover(spark: SparkSession, raw_root: str) -> DataFrame:
    return analytics.race_crossover(country_race(spark, raw_root))


def consolidated_owners(spark: SparkSession, raw_root: str) -> DataFrame:
    """Organisations merged under all the ways their names are written, with
    the mapping from company to owner written as a table."""
    return owners.consolidate_owners(spark, raw_root, new_work_dir(spark, "consolidated_owners"))


def inventor_place_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Where each inventor lived in which years, by the places on patents."""
    m = _m(spark, raw_root)
    return places.inventor_place_history(m.raw("g_inventor_disambiguated"), m.patent_years, m.location)


def co_inventor_influence(spark: SparkSession, raw_root: str) -> DataFrame:
    """Inventors scored by their standing in the network of joint patents."""
    m = _m(spark, raw_root)
    return network.co_inventor_influence(m.patent_inventors, m.inventors)


def prior_art_search(spark: SparkSession, raw_root: str) -> DataFrame:
    """The ten earlier patents most similar to each newly granted one."""
    return prior_art.prior_art_search(_m(spark, raw_root).patents)


# -- classification analyses ------------------------------------------------------

def technology_share(spark: SparkSession, raw_root: str) -> DataFrame:
    return technology.technology_share(_m(spark, raw_root).primary)


def country_specialisation(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return technology.country_specialisation(m.patent_inventors, m.inventors, m.primary)


def technology_trends(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return technology.technology_trends(m.primary, m.patent_years)


def cpc_subclass_growth(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return technology.subclass_growth(m.primary, m.patent_years)


def grant_pendency(spark: SparkSession, raw_root: str) -> DataFrame:
    """Median and 90th percentile of the days from filing to grant."""
    m = _m(spark, raw_root)
    return insights.grant_pendency(m.patents, m.primary)


def emerging_terms(spark: SparkSession, raw_root: str) -> DataFrame:
    """Words and phrases whose use in patents has grown since 2015."""
    return terms.emerging_terms(_m(spark, raw_root).patents)


def technology_convergence(spark: SparkSession, raw_root: str) -> DataFrame:
    """CPC subclasses that share patents more often than by chance."""
    m = _m(spark, raw_root)
    return terms.technology_convergence(m.cpc_classifications, m.patent_years)


def patent_records(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every patent as one nested JSON document."""
    return records.write_records(_m(spark, raw_root), new_work_dir(spark, "patent_records"))


# -- report datasets ----------------------------------------------------------------

def dataset_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    return reports.dataset_summary(m.patent_years, m.inventors, m.companies, m.cpc_classifications)


def country_share(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.country_share(top_countries(spark, raw_root))


def country_share_with_others(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.country_share_with_others(top_countries(spark, raw_root), n=10, pool=30)


def dashboard_country_share(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.country_share_with_others(top_countries(spark, raw_root), n=10, pool=15)


def technology_share_with_others(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.technology_share_with_others(technology_share(spark, raw_root))


def yearly_trends_window(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.yearly_trends_window(yearly_trends(spark, raw_root))


def technology_trends_pivot(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.technology_trends_pivot(technology_trends(spark, raw_root))


def country_specialisation_pivot(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.country_specialisation_pivot(country_specialisation(spark, raw_root))


def recent_years(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.recent_years(yearly_trends(spark, raw_root))


def race_recent(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.race_recent(country_race(spark, raw_root))


def race_latest(spark: SparkSession, raw_root: str) -> DataFrame:
    return reports.race_latest(country_race(spark, raw_root))


def _shared(m: PatentModel, with_years: bool) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
    """Clean tables that a composite report reads several times, each
    computed once and staged as a written table."""
    years = staged(m.patent_years, "patent_years") if with_years else m.patent_years
    return (years,) + tuple(
        staged(t, name) for name, t in (("inventors", m.inventors), ("patent_inventors", m.patent_inventors),
                                        ("companies", m.companies), ("patent_companies", m.patent_companies))
    )


def leaderboards(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    years, people, links, owners, owner_links = _shared(m, with_years=False)
    return reports.leaderboards(
        analytics.top_inventors(links, people),
        analytics.top_companies(owner_links, owners),
        analytics.top_countries(links, people, link_rows=m.inventor_link_rows),
        analytics.innovation_velocity(owner_links, years, owners),
    )


def report_document(spark: SparkSession, raw_root: str) -> DataFrame:
    m = _m(spark, raw_root)
    years, people, links, owners, owner_links = _shared(m, with_years=True)
    return reports.report_document(
        spark,
        years,
        analytics.top_inventors(links, people),
        analytics.top_companies(owner_links, owners),
        reports.country_share(analytics.top_countries(links, people, link_rows=m.inventor_link_rows)),
        analytics.yearly_trends(years),
        analytics.innovation_velocity(owner_links, years, owners),
    )


# -- jobs that write tables -----------------------------------------------------------
#
# These run their writes when called, under a fresh folder of the session's
# shared work folder (spark.checkpoint.dir), and return row counts computed
# from what was written.

def clean_extracts(spark: SparkSession, raw_root: str) -> DataFrame:
    """The cleaning job: six clean tables written, rows per table."""
    return pipeline.clean_extracts(spark, raw_root, new_work_dir(spark, "clean_extracts"))


def load_clean_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean, then load the six clean tables as catalog tables."""
    out = new_work_dir(spark, "load_clean_tables")
    pipeline.clean_extracts(spark, raw_root, out).collect()
    return pipeline.load_clean_tables(spark, os.path.join(out, "clean"), out)


def analyze_and_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean, then run the analysis job with its exports and JSON report."""
    out = new_work_dir(spark, "analyze_and_report")
    pipeline.clean_extracts(spark, raw_root, out).collect()
    return pipeline.analyze_and_report(spark, os.path.join(out, "clean"), out)


def cpc_analysis(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean, then run the classification job."""
    out = new_work_dir(spark, "cpc_analysis")
    pipeline.clean_extracts(spark, raw_root, out).collect()
    return pipeline.cpc_analysis(spark, os.path.join(out, "clean"), out)


def materialize_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Store all twelve results as catalog tables."""
    return pipeline.materialize_results(spark, raw_root, new_work_dir(spark, "materialize_results"))


def full_run(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw extracts to clean tables, catalog tables, results and reports."""
    return pipeline.full_run(spark, raw_root, new_work_dir(spark, "full_run"))


# Example of user-written SQL over the registered clean tables: link rows
# and distinct patents per inventor country and grant decade.
ADHOC_EXAMPLE_SQL = """
SELECT i.country, CAST(floor(p.year / 10) * 10 AS INT) AS decade,
       count(*) AS links, count(DISTINCT pi.patent_id) AS patents
FROM patent_inventors pi
JOIN inventors i ON i.inventor_id = pi.inventor_id
JOIN patents p ON p.patent_id = pi.patent_id
WHERE i.country IS NOT NULL AND p.year IS NOT NULL
GROUP BY i.country, CAST(floor(p.year / 10) * 10 AS INT)
"""


def adhoc_sql(spark: SparkSession, raw_root: str, sql: str = ADHOC_EXAMPLE_SQL) -> DataFrame:
    """Run ``sql`` over the clean tables and the twelve ``result_...`` tables,
    registered as views by their names. Results are set up only if ``sql``
    names one."""
    m = _m(spark, raw_root)
    tables = {name: m.table(name) for name in CLEAN_TABLES}
    if any(name in sql for name in pipeline.RESULT_EXPORTS):
        tables |= pipeline.analysis_results(m) | pipeline.cpc_results(m, m.primary)
    return run_sql(spark, sql, tables)


def company_technology_advantage(spark: SparkSession, raw_root: str) -> DataFrame:
    """What each company specialises in: its share of patents per technology
    area against the area's share among all patents (above 1: specialised).
    The world counts come from the stored technology share."""
    m = _m(spark, raw_root)
    primary = staged(m.primary, "primary_classification")
    world = staged(technology.technology_share(primary), "result_technology_share")
    tables = {"patent_companies": m.patent_companies, "companies": m.companies,
              "primary_classification": primary, "result_technology_share": world}
    return run_sql(spark, insights.COMPANY_ADVANTAGE_SQL, tables)


def period_report(
    spark: SparkSession, raw_root: str, n: int = 15, first_year: int = 2000, last_year: int = 2025
) -> DataFrame:
    """Clean, then report the leading names of a span of grant years from the
    stored tables. Over tables that are stored already, use
    :func:`grantlens.plans.insights.period_report`."""
    out = new_work_dir(spark, "period_report")
    pipeline.clean_extracts(spark, raw_root, out).collect()
    return insights.period_report(StoredModel(spark, os.path.join(out, "clean")), n, first_year, last_year)


def dashboard_data(
    spark: SparkSession, raw_root: str, n: int = 15, first_year: int = 2000, last_year: int = 2025
) -> DataFrame:
    """Clean, then supply every chart of the dashboard from the stored tables. Over
    tables that are stored already, use
    :func:`grantlens.plans.insights.dashboard_data`."""
    out = new_work_dir(spark, "dashboard_data")
    pipeline.clean_extracts(spark, raw_root, out).collect()
    return insights.dashboard_data(StoredModel(spark, os.path.join(out, "clean")), n, first_year, last_year)


def csv_round_trip(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean patents written as headered CSV and read back with declared
    types."""
    path = new_work_dir(spark, "csv_round_trip")
    write_csv(clean_patents(spark, raw_root), path)
    return read_csv(spark, path, CLEAN_SCHEMAS["patents"])
