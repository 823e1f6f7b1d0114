"""Analyses for examiners and owners: waits from filing to grant, what
companies specialise in, and leading names of any span of years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.plans import analytics, reports, technology
from grantlens.plans.model import PatentModel
from grantlens.plans.technology import technology_share
from grantlens.sources.tables import staged


def grant_pendency(patents: DataFrame, primary: DataFrame, lo: int = 1976, hi: int = 2025) -> DataFrame:
    """Days from filing to grant per grant year and primary technology area:
    the median and the 90th percentile, each an actual wait of some patent.
    Patents without a filing date, or filed after their grant, are left out.

    Waits are counted per (year, area, days) first. The windows then run over
    those counts, of which an area has at most one per day of waiting, however
    many patents it has.
    """
    waits = patents.filter(F.col("year").between(lo, hi)).select(
        "patent_id", "year", F.date_diff("grant_date", "filing_date").alias("days")
    )
    counts = (
        waits.filter(F.col("days") >= 0)
        .join(primary.select("patent_id", "technology_area"), "patent_id")
        .groupBy("year", "technology_area", "days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy("year", "technology_area")
    placed = counts.withColumn("up_to", F.sum("n").over(group.orderBy("days"))).withColumn("all", F.sum("n").over(group))
    return placed.groupBy("year", "technology_area").agg(
        F.sum("n").cast("bigint").alias("patent_count"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("all"), F.col("days"))).alias("median_days"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("all") * 9, F.col("days"))).alias("p90_days"),
    )


# Each company's share of patents per technology area, against the area's share
# among all patents. Over the clean tables, primary_classification and
# result_technology_share.
COMPANY_ADVANTAGE_SQL = """
WITH owned AS (SELECT DISTINCT company_id, patent_id FROM patent_companies),
per_area AS (
  SELECT o.company_id, p.technology_area, count(*) AS patents
  FROM owned o JOIN primary_classification p ON p.patent_id = o.patent_id
  GROUP BY o.company_id, p.technology_area
),
shares AS (
  SELECT *, patents / CAST(sum(patents) OVER (PARTITION BY company_id) AS DOUBLE) AS company_share FROM per_area
),
world AS (
  SELECT technology_area, patent_count / CAST((SELECT sum(patent_count) FROM result_technology_share) AS DOUBLE) AS share
  FROM result_technology_share
)
SELECT s.company_id, c.name, s.technology_area, s.patents, s.company_share, s.company_share / w.share AS advantage
FROM shares s
JOIN world w ON w.technology_area = s.technology_area
JOIN companies c ON c.company_id = s.company_id
"""


def period_report(model: PatentModel, n: int = 15, first_year: int = 2000, last_year: int = 2025) -> DataFrame:
    """The ``n`` leading inventors, companies, countries and technology areas
    among patents granted from ``first_year`` to ``last_year``: ``board``,
    ``position``, ``id``, ``label`` (a name, or the id) and ``patent_count``.

    Each board counts as the one over all years does: links for inventors and
    companies, distinct patents for countries and areas.
    """
    granted = model.patent_years.filter(F.col("year").between(first_year, last_year)).select("patent_id")
    links = model.patent_inventors.join(granted, "patent_id")
    owned = model.patent_companies.join(granted, "patent_id")
    areas = technology_share(model.primary.join(granted, "patent_id")).limit(n)
    boards = [
        ("inventors", "inventor_id", "name", analytics.top_inventors(links, model.inventors, n)),
        ("companies", "company_id", "name", analytics.top_companies(owned, model.companies, n)),
        ("countries", "country", "country", analytics.top_countries(links, model.inventors, n)),
        ("technology_areas", "technology_area", "technology_area", areas),
    ]
    rows = [
        df.select(F.lit(board).alias("board"), F.col(key).alias("id"), F.col(label).alias("label"), "patent_count")
        for board, key, label, df in boards
    ]
    # The window runs over n rows a board.
    order = Window.partitionBy("board").orderBy(F.desc("patent_count"), F.asc("id"))
    placed = reduce(DataFrame.unionByName, rows).withColumn("position", F.row_number().over(order))
    return placed.select("board", "position", "id", "label", "patent_count")


def dashboard_data(model: PatentModel, n: int = 15, first_year: int = 2000, last_year: int = 2025) -> DataFrame:
    """Every plotted value of the dashboard: ``chart``, ``position``, ``label``,
    ``series`` and ``value``.

    ``n`` limits the boards and the pool of countries; the years cut the yearly series
    and the technology trends, whose areas are chosen before. Give a
    :class:`~grantlens.plans.model.StoredModel` to answer from stored tables.
    """
    years, links, people = model.patent_years, model.patent_inventors, model.inventors
    primary = staged(model.primary, "primary_classification")
    trends = technology.technology_trends(primary, years)
    countries = analytics.top_countries(links, people, n)
    by_value, others = -F.col("value"), F.when(F.col("label") == "Others", 1).otherwise(0)

    def chart(name: str, df: DataFrame, label: str, series: str | None, value: str, *order: Column) -> DataFrame:
        rows = df.select("*", F.lit(name).alias("chart"), F.col(label).cast("string").alias("_label"), F.col(value).cast("double").alias("value"))
        rows = rows.withColumn("series", F.col(series) if series else F.lit(None).cast("string"))
        keys = [F.col(c) for c in ("inventor_id", "company_id") if c in df.columns] or [F.col("_label")]
        rows = rows.select("chart", F.col("_label").alias("label"), "series", "value", keys[0].alias("key"))
        place = [k.cast("double") for k in order] + [F.lit(0.0)] * (2 - len(order))
        return rows.select("*", place[0].alias("first"), place[1].alias("second"))

    charts = [
        chart("yearly_trends", reports.yearly_trends_window(analytics.yearly_trends(years), first_year, last_year), "year", None, "patent_count"),
        chart("country_race", analytics.country_race(links, people, years), "year", "country", "patent_count"),
        chart("top_inventors", analytics.top_inventors(links, people, n), "name", None, "patent_count", by_value),
        chart("top_companies", analytics.top_companies(model.patent_companies, model.companies, n), "name", None, "patent_count", by_value),
        chart("innovation_velocity", analytics.innovation_velocity(model.patent_companies, years, model.companies, n=n), "name", None, "velocity_ratio", by_value),
        chart("dashboard_country_share", reports.country_share_with_others(countries, 10, n), "label", None, "patent_count", others, by_value),
        chart("technology_share_with_others", reports.technology_share_with_others(technology_share(primary)), "label", None, "patent_count", others, by_value),
        chart("technology_trends_pivot", reports.technology_trends_pivot(trends, lo=first_year, hi=last_year), "year", "technology_area", "patent_count"),
        chart(
            "country_specialisation_pivot",
            reports.country_specialisation_pivot(technology.country_specialisation(links, people, primary)),
            "country", "technology_area", "patents",
        ),
    ]
    # A chart has a few hundred values at most.
    order = Window.partitionBy("chart").orderBy("first", "second", "key", "series")
    placed = reduce(DataFrame.unionByName, charts).withColumn("position", F.row_number().over(order))
    return placed.select("chart", "position", "label", "series", "value")
