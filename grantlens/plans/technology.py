"""Classification analyses: technology share, country specialisation,
technology trends and subclass growth, all over each patent's primary
classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions import floored_ratio, round_half_even
from grantlens.operators import salted_join, top_k

# Inventor countries compared in the specialisation matrix.
MAJOR_COUNTRIES = ("US", "CN", "JP", "KR", "DE", "GB", "FR", "TW")


def technology_share(primary: DataFrame) -> DataFrame:
    """Patents per primary technology area, largest first (ties: area)."""
    return (
        primary.groupBy("technology_area")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .orderBy(F.desc("patent_count"), F.asc("technology_area"))
    )


def lead_countries(patent_inventors: DataFrame, inventors: DataFrame, countries=MAJOR_COUNTRIES) -> DataFrame:
    """(patent_id, country) of every lead-inventor link (sequence 0) whose
    inventor lives in ``countries``; one row per lead inventor. A prolific
    lead inventor is spread over several tasks (salted join)."""
    places = inventors.select("inventor_id", "country").filter(F.col("country").isin(*countries))
    leads = patent_inventors.filter(F.col("inventor_sequence") == 0).select("patent_id", "inventor_id")
    return salted_join(leads, places, "inventor_id", ["patent_id"]).select("patent_id", "country")


def country_specialisation(
    patent_inventors: DataFrame, inventors: DataFrame, primary: DataFrame, countries=MAJOR_COUNTRIES
) -> DataFrame:
    """Patents per (lead inventor country, primary technology area); a patent
    with two lead inventors counts once per lead inventor.

    Lead links meet the primary areas first (both keyed by patent), and are
    counted per (inventor, area) before the inventor countries are joined:
    a prolific inventor is then a handful of rows, not a hot join key.
    """
    places = inventors.select("inventor_id", "country").filter(F.col("country").isin(*countries))
    per_inventor = (
        patent_inventors.filter(F.col("inventor_sequence") == 0)
        .select("patent_id", "inventor_id")
        .join(primary.select("patent_id", "technology_area"), "patent_id")
        .groupBy("inventor_id", "technology_area")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_inventor.join(places, "inventor_id")
        .groupBy("country", "technology_area")
        .agg(F.sum("n").cast("bigint").alias("patents"))
        .orderBy("country", "technology_area")
    )


def technology_trends(primary: DataFrame, patents: DataFrame, lo: int = 1976, hi: int = 2025) -> DataFrame:
    """Patents per grant year in ``[lo, hi]`` and primary technology area;
    withdrawn and unknown patents drop out in the join."""
    years = patents.select("patent_id", "year").filter(F.col("year").between(lo, hi))
    return (
        primary.select("patent_id", "technology_area")
        .join(years, "patent_id")
        .groupBy("year", "technology_area")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .orderBy("year", "technology_area")
    )


def subclass_growth(
    primary: DataFrame,
    patents: DataFrame,
    base_from: int = 2005,
    base_to: int = 2014,
    recent_from: int = 2015,
    recent_to: int = 2024,
    min_recent: int = 5,
    n: int = 20,
) -> DataFrame:
    """CPC subclasses (of each patent's primary classification) whose patent
    count grew fastest from ``[base_from, base_to]`` to ``[recent_from,
    recent_to]`` (two ten-year periods by default, so counts compare
    directly): recent / max(base, 1), 2 places (ties to even), for
    subclasses with at least ``min_recent`` recent patents; the ``n``
    highest (ties: subclass). Withdrawn and undated patents drop out in the
    join to patents.

    Both inputs are unique on patent_id, so the join has no hot key; the
    per-subclass counts are partial aggregates before the shuffle.
    """
    lo, hi = min(base_from, recent_from), max(base_to, recent_to)
    years = patents.select("patent_id", "year").filter(F.col("year").between(lo, hi))
    counts = (
        primary.select("patent_id", "cpc_subclass")
        .filter(F.col("cpc_subclass").isNotNull())
        .join(years, "patent_id")
        .groupBy("cpc_subclass")
        .agg(
            F.count_if(F.col("year").between(recent_from, recent_to)).alias("recent_patents"),
            F.count_if(F.col("year").between(base_from, base_to)).alias("base_patents"),
        )
        .filter(F.col("recent_patents") >= min_recent)
        .withColumn("growth_ratio", round_half_even(floored_ratio(F.col("recent_patents"), F.col("base_patents")), 2))
    )
    return top_k(counts, [F.desc("growth_ratio"), F.asc("cpc_subclass")], n).select(
        "cpc_subclass",
        F.col("recent_patents").cast("bigint").alias("recent_patents"),
        F.col("base_patents").cast("bigint").alias("base_patents"),
        "growth_ratio",
    )
