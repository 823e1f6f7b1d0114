"""Report datasets: the headline figures, chart slices, matrices, the nested
JSON document and the short boards of the text report.

All inputs here are already small (limited query results or per-year and
per-area series), so windows without a partition key only ever see a
bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.functions import AREA_LABELS, round_half_even, safe_share, short_label
from grantlens.operators import top_k, top_n_with_others, with_position, zero_filled_long
from grantlens.plans.analytics import RACE_COUNTRIES


def dataset_summary(
    patents: DataFrame, inventors: DataFrame, companies: DataFrame, cpc: DataFrame, lo: int = 1976, hi: int = 2025
) -> DataFrame:
    """One row of headline figures, each table aggregated once as a scalar
    subquery; the first and last year are those of the yearly series
    (years within ``[lo, hi]``), null when it is empty."""
    spark = patents.sparkSession

    def count(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    in_range = F.when(F.col("year").between(lo, hi), F.col("year"))
    figures = patents.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"), F.min(in_range).alias("first"), F.max(in_range).alias("last")
        ).alias("f")
    ).scalar()
    return spark.range(1).select(
        figures.getField("n").alias("total_patents"),
        count(inventors).alias("total_inventors"),
        count(companies).alias("total_companies"),
        count(cpc).alias("total_cpc_records"),
        figures.getField("first").cast("int").alias("first_year"),
        figures.getField("last").cast("int").alias("last_year"),
    )


def country_share(top_countries: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` countries of ``top_countries`` with their share of the
    whole (limited) pool, 4 places, ties to even."""
    pool_total = F.sum("patent_count").over(Window.partitionBy())
    shared = top_countries.withColumn("share", round_half_even(safe_share(F.col("patent_count"), pool_total), 4))
    return top_k(shared, [F.desc("patent_count"), F.asc("country")], n).select("country", "patent_count", "share")


def country_share_with_others(top_countries: DataFrame, n: int = 10, pool: int = 30) -> DataFrame:
    """Country pie: ``n`` countries plus 'Others' for the rest of the pool."""
    return top_n_with_others(
        top_countries, "country", "patent_count", [F.desc("patent_count"), F.asc("country")], n, pool
    )


def technology_share_with_others(technology_share: DataFrame, n: int = 8) -> DataFrame:
    """Technology pie: ``n`` areas plus 'Others' for all remaining areas."""
    return top_n_with_others(
        technology_share, "technology_area", "patent_count", [F.desc("patent_count"), F.asc("technology_area")], n
    )


def yearly_trends_window(yearly: DataFrame, lo: int = 2000, hi: int = 2025) -> DataFrame:
    """The yearly series cut to ``[lo, hi]``."""
    return yearly.filter(F.col("year").between(lo, hi)).orderBy("year")


def technology_trends_pivot(trends: DataFrame, k: int = 6, lo: int = 2000, hi: int = 2025) -> DataFrame:
    """Year x area matrix, zero-filled, in long form: the ``k`` areas with the
    largest totals over all years of ``trends`` (chosen before the year cut),
    for every year in ``[lo, hi]`` that has any row."""
    chosen = top_k(
        trends.groupBy("technology_area").agg(F.sum("patent_count").alias("t")),
        [F.desc("t"), F.asc("technology_area")],
        k,
    ).select("technology_area")
    years = trends.filter(F.col("year").between(lo, hi))
    # Every year in range with any row gets a row per chosen area, even when
    # only unchosen areas have patents in it, so the matrix is filled over
    # all areas first and then narrowed to the chosen ones.
    matrix = zero_filled_long(years, "year", "technology_area", "patent_count", AREA_LABELS, present_only=False)
    full = matrix.join(F.broadcast(chosen), "technology_area", "left_semi").select(
        "year", "technology_area", F.col("patent_count").cast("bigint").alias("patent_count")
    )
    return full.orderBy("year", "technology_area")


def country_specialisation_pivot(specialisation: DataFrame) -> DataFrame:
    """Country x area matrix of ``country_specialisation``, zero-filled, in
    long form, over the countries and areas that occur in it."""
    return zero_filled_long(specialisation, "country", "technology_area", "patents", AREA_LABELS).orderBy(
        "country", "technology_area"
    )


def recent_years(yearly: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` years of the yearly series, newest first."""
    return top_k(yearly, [F.desc("year")], n)


def race_recent(race: DataFrame, n: int = 4) -> DataFrame:
    """The newest ``n`` rows of the race series (ties: country)."""
    return top_k(race, [F.desc("year"), F.asc("country")], n)


def race_latest(race: DataFrame, countries=RACE_COUNTRIES) -> DataFrame:
    """Each race country's own latest year and count; a country without rows
    gets a null year and a zero count."""
    spark = race.sparkSession
    latest = race.groupBy("country").agg(F.max_by(F.struct("year", "patent_count"), "year").alias("l"))
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in countries])).alias("country"))
    return (
        F.broadcast(latest)
        .join(wanted, "country", "right")
        .select(
            "country",
            F.col("l.year").alias("latest_year"),
            F.coalesce(F.col("l.patent_count"), F.lit(0)).cast("bigint").alias("patent_count"),
        )
    )


def _board(df: DataFrame, board: str, label, value, order, n: int) -> DataFrame:
    rows = top_k(df, order, n)
    return with_position(rows, order).select(
        F.lit(board).alias("board"),
        F.col("position").cast("int").alias("position"),
        label.alias("label"),
        value.cast("double").alias("value"),
    )


def leaderboards(
    top_inventors: DataFrame, top_companies: DataFrame, top_countries: DataFrame, velocity: DataFrame, n: int = 10
) -> DataFrame:
    """Short ranked boards: first ``n`` inventors, companies and countries and
    the first five accelerating company names."""
    return (
        _board(top_inventors, "inventors", short_label(F.col("name"), 35), F.col("patent_count"),
               [F.desc("patent_count"), F.asc("inventor_id")], n)
        .unionByName(_board(top_companies, "companies", short_label(F.col("name"), 40), F.col("patent_count"),
                            [F.desc("patent_count"), F.asc("company_id")], n))
        .unionByName(_board(top_countries, "countries", F.col("country"), F.col("patent_count"),
                            [F.desc("patent_count"), F.asc("country")], n))
        .unionByName(_board(velocity, "velocity", short_label(F.col("name"), 40), F.col("velocity_ratio"),
                            [F.desc("velocity_ratio"), F.asc("name")], 5))
    )


def _records(df: DataFrame, order, fields) -> DataFrame:
    """One row holding ``df``'s rows, in ``order``, as an array of structs."""
    positioned = with_position(df, order, "_pos")
    collected = positioned.agg(F.sort_array(F.collect_list(F.struct("_pos", *fields))).alias("a"))
    return collected.select(F.transform("a", lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias("a"))


def report_document(
    spark: SparkSession,
    total_patents: DataFrame,
    top_inventors: DataFrame,
    top_companies: DataFrame,
    country_share_rows: DataFrame,
    yearly: DataFrame,
    velocity: DataFrame,
    n: int = 10,
) -> DataFrame:
    """The nested report as one row of scalar and array columns."""
    inv = top_k(top_inventors, [F.desc("patent_count"), F.asc("inventor_id")], n).select(
        F.col("name"), F.col("country"), F.col("patent_count").alias("patents"), "inventor_id", "patent_count"
    )
    inv_arr = _records(inv, [F.desc("patent_count"), F.asc("inventor_id")], ["name", "country", "patents"])
    co = top_k(top_companies, [F.desc("patent_count"), F.asc("company_id")], n).select(
        "name", "country", F.col("patent_count").alias("patents"), "company_id", "patent_count"
    )
    co_arr = _records(co, [F.desc("patent_count"), F.asc("company_id")], ["name", "country", "patents"])
    countries = country_share_rows.select("country", F.col("patent_count").alias("patents"), "share")
    ct_arr = _records(countries, [F.desc("patents"), F.asc("country")], ["country", "patents", "share"])
    yr = yearly.select("year", F.col("patent_count").alias("patents"))
    yr_arr = _records(yr, [F.asc("year")], ["year", "patents"])
    vel = top_k(velocity, [F.desc("velocity_ratio"), F.asc("name")], n)
    vel_arr = _records(
        vel, [F.desc("velocity_ratio"), F.asc("name")],
        ["name", "recent_patents", "historical_patents", "velocity_ratio"],
    )

    def ranked(arr: DataFrame) -> DataFrame:
        return arr.select(
            F.transform(
                "a",
                lambda r, i: F.struct(
                    (i + 1).cast("bigint").alias("rank"), r["name"].alias("name"),
                    r["country"].alias("country"), r["patents"].alias("patents"),
                ),
            ).alias("a")
        )

    return spark.range(1).select(
        total_patents.agg(F.count(F.lit(1))).scalar().alias("total_patents"),
        ranked(inv_arr).scalar().alias("top_inventors"),
        ranked(co_arr).scalar().alias("top_companies"),
        ct_arr.scalar().alias("top_countries"),
        yr_arr.scalar().alias("yearly_trends"),
        vel_arr.scalar().alias("fastest_accelerating_companies"),
    )
