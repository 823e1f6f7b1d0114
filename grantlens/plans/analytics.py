"""Analytical queries over the clean model: leading inventors, companies and
countries, yearly trends, patent details, per-country winners, rankings,
company growth and the two-country race.

Two flavours exist for four of the queries. The default one leaves out
entities with a missing name or country; the ``*_sql`` flavour keeps them,
as a plain SQL GROUP BY over an outer join would.

Scale notes: per-entity counts are aggregated before any join (map-side
partial aggregation absorbs hot keys), entity tables are joined on their
unique key, and every "top n" is a distributed take-ordered. Where a rank or
a total is needed, the top rows are taken first and ranked among
themselves; the total comes from a separate one-row aggregate used as a
scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions import floored_ratio, round_half_even
from grantlens.operators import salted_join, top_k
from grantlens.sources.tables import staged

# Countries compared in the race series, leader first.
RACE_COUNTRIES = ("US", "CN")


def link_counts(links: DataFrame, key: str) -> DataFrame:
    """Link rows per ``key`` as ``patent_count`` (bigint)."""
    return links.groupBy(key).agg(F.count(F.lit(1)).alias("patent_count"))


def inventor_counts(patent_inventors: DataFrame, inventors: DataFrame, require_name: bool = True) -> DataFrame:
    """Per-inventor link counts with name and country; inventors with a null
    country (and, when ``require_name``, a null name) are left out."""
    people = inventors.filter(F.col("country").isNotNull())
    if require_name:
        people = people.filter(F.col("name").isNotNull())
    counts = link_counts(patent_inventors, "inventor_id")
    return counts.join(people.select("inventor_id", "name", "country"), "inventor_id")


def top_inventors(patent_inventors: DataFrame, inventors: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` inventors with the most patent links (ties: smaller id);
    inventors lacking a name or a country are left out."""
    counts = inventor_counts(patent_inventors, inventors)
    return top_k(counts, [F.desc("patent_count"), F.asc("inventor_id")], n).select(
        "inventor_id", "name", "country", "patent_count"
    )


def top_inventors_sql(patent_inventors: DataFrame, inventors: DataFrame, n: int = 20) -> DataFrame:
    """As :func:`top_inventors`, keeping inventors with no name or country."""
    counts = link_counts(patent_inventors, "inventor_id").join(
        inventors.select("inventor_id", "name", "country"), "inventor_id", "left"
    )
    return top_k(counts, [F.desc("patent_count"), F.asc("inventor_id")], n).select(
        "inventor_id", "name", "country", "patent_count"
    )


def _top_companies(patent_companies: DataFrame, companies: DataFrame, n: int, require_country: bool) -> DataFrame:
    owners = companies.filter(F.col("name").isNotNull())
    if require_country:
        owners = owners.filter(F.col("country").isNotNull())
    counts = link_counts(patent_companies, "company_id").join(
        owners.select("company_id", "name", "country"), "company_id"
    )
    return top_k(counts, [F.desc("patent_count"), F.asc("company_id")], n).select(
        "company_id", "name", "country", "patent_count"
    )


def top_companies(patent_companies: DataFrame, companies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` assignees with the most patent links, kept apart by id;
    assignees lacking a name or a country are left out."""
    return _top_companies(patent_companies, companies, n, require_country=True)


def top_companies_sql(patent_companies: DataFrame, companies: DataFrame, n: int = 20) -> DataFrame:
    """As :func:`top_companies`, but only a missing name excludes."""
    return _top_companies(patent_companies, companies, n, require_country=False)


def country_patents(
    patent_inventors: DataFrame, inventors: DataFrame, link_rows: DataFrame | None = None
) -> DataFrame:
    """Distinct (country, patent_id) pairs: a patent belongs to every country
    among its inventors. Empty or missing countries are dropped. Inventors
    with a very large number of links are spread over several tasks (salted
    join), so one prolific inventor does not load a single task.
    ``link_rows`` (inventor_id of the raw link rows, before their dedupe) is
    a cheaper source for finding such inventors; by default the links are
    counted."""
    places = inventors.select("inventor_id", "country").filter(
        F.col("country").isNotNull() & (F.col("country") != "")
    )
    links = patent_inventors.filter(F.col("patent_id").isNotNull()).select("patent_id", "inventor_id")
    return (
        salted_join(links, places, "inventor_id", ["patent_id"], hot_source=link_rows)
        .select("country", "patent_id")
        .distinct()
    )


def top_countries(
    patent_inventors: DataFrame, inventors: DataFrame, n: int = 30, link_rows: DataFrame | None = None
) -> DataFrame:
    """The ``n`` inventor countries with the most distinct patents (ties:
    country ascending). Distinct pairs are shuffled on (country, patent), so
    a dominant country does not land in one task."""
    per_country = country_patents(patent_inventors, inventors, link_rows).groupBy("country").agg(
        F.count(F.lit(1)).alias("patent_count")
    )
    return top_k(per_country, [F.desc("patent_count"), F.asc("country")], n)


def yearly_trends(patents: DataFrame, lo: int = 1976, hi: int = 2025) -> DataFrame:
    """Patents per grant year within ``[lo, hi]``, oldest first; empty years
    are absent."""
    return (
        patents.filter(F.col("year").between(lo, hi))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .orderBy("year")
    )


def patent_details(
    patents: DataFrame,
    patent_inventors: DataFrame,
    inventors: DataFrame,
    patent_companies: DataFrame,
    companies: DataFrame,
    n: int = 1000,
) -> DataFrame:
    """Each patent with each of its lead inventors and lead companies (a
    missing side gives nulls), sorted by patent, inventor and company id,
    first ``n`` rows.

    Every patent yields at least one row, so the first ``n`` rows come from
    the ``n`` smallest patent ids, and the lead links they use are a prefix
    of at most ``n`` links in (patent, inventor) and (patent, company)
    order. Those three bounded prefixes are taken first; the joins then run
    on at most ``n`` rows per side instead of the whole tables.
    """
    # used three times below, so computed once; titles are read for these only
    head_ids = F.broadcast(staged(top_k(patents.select("patent_id"), [F.asc("patent_id")], n), "patent_head"))
    head = patents.select("patent_id", "title", "year").join(head_ids, "patent_id", "left_semi")
    # each prefix is read twice below (entity lookup and left join)
    lead_inv = staged(top_k(
        patent_inventors.filter(F.col("inventor_sequence") == 0)
        .select("patent_id", "inventor_id")
        .join(head_ids, "patent_id", "left_semi"),
        [F.asc("patent_id"), F.asc("inventor_id")],
        n,
    ), "lead_inventor_links")
    lead_co = staged(top_k(
        patent_companies.filter(F.col("assignee_sequence") == 0)
        .select("patent_id", "company_id")
        .join(head_ids, "patent_id", "left_semi"),
        [F.asc("patent_id"), F.asc("company_id")],
        n,
    ), "lead_company_links")
    # Only the entities named by the bounded link prefixes are looked up, by
    # a semi join against the broadcast prefix; links whose entity is missing
    # are kept by a left join between the small sides.
    found_inv = inventors.join(F.broadcast(lead_inv.select("inventor_id")), "inventor_id", "left_semi").select(
        "inventor_id", F.col("name").alias("inventor_name"), F.col("country").alias("inventor_country")
    )
    inv = lead_inv.join(F.broadcast(found_inv), "inventor_id", "left")
    found_co = companies.join(F.broadcast(lead_co.select("company_id")), "company_id", "left_semi").select(
        "company_id", F.col("name").alias("company_name")
    )
    co = lead_co.join(F.broadcast(found_co), "company_id", "left")
    rows = F.broadcast(head).join(F.broadcast(inv), "patent_id", "left").join(F.broadcast(co), "patent_id", "left")
    return top_k(
        rows,
        [F.asc_nulls_first("patent_id"), F.asc_nulls_first("inventor_id"), F.asc_nulls_first("company_id")],
        n,
    ).select("patent_id", "title", "year", "inventor_name", "inventor_country", "company_name")


def top_inventor_per_country(patent_inventors: DataFrame, inventors: DataFrame, n: int = 20) -> DataFrame:
    """For the ``n`` countries with the largest link totals (ties: country),
    the single top inventor (ties: smaller id) and the country's total.
    Totals and winners come from one aggregation by country with partial
    aggregation, so a dominant country costs one row per map task."""
    counts = inventor_counts(patent_inventors, inventors)
    per_country = counts.groupBy("country").agg(
        F.sum("patent_count").alias("country_total"),
        F.min(F.struct(F.negative("patent_count").alias("neg"), "inventor_id", "name", "patent_count")).alias("w"),
    )
    return top_k(per_country, [F.desc("country_total"), F.asc("country")], n).select(
        F.col("w.inventor_id").alias("inventor_id"),
        F.col("w.name").alias("top_inventor"),
        "country",
        F.col("w.patent_count").alias("inventor_patents"),
        "country_total",
    )


def top_inventor_per_country_sql(patent_inventors: DataFrame, inventors: DataFrame, n: int = 20) -> DataFrame:
    """SQL flavour: nameless inventors count, every inventor tied at the
    country's maximum is a row, and the limit counts rows. Only the ``n``
    leading countries can contribute, so they are chosen first (a bounded,
    broadcast side) before the per-inventor counts are matched."""
    # read twice: for the country totals and to match the winners
    counts = staged(inventor_counts(patent_inventors, inventors, require_name=False), "inventor_counts")
    per_country = counts.groupBy("country").agg(
        F.sum("patent_count").alias("country_total"), F.max("patent_count").alias("best")
    )
    leaders = top_k(per_country, [F.desc("country_total"), F.asc("country")], n).select(
        F.col("country").alias("lead_country"), "country_total", "best"
    )
    winners = counts.join(
        F.broadcast(leaders),
        (F.col("country") == F.col("lead_country")) & (F.col("patent_count") == F.col("best")),
    ).select(
        "country", "country_total", F.col("name").alias("top_inventor"), F.col("patent_count").alias("inventor_patents")
    )
    return top_k(
        winners, [F.desc("country_total"), F.asc("country"), F.asc_nulls_first("top_inventor")], n
    )


def _rankings(counts: DataFrame, n: int, pct_name: str, pct) -> DataFrame:
    counts = staged(counts, "inventor_counts")  # read twice: for the total and the top rows
    total = counts.agg(F.sum("patent_count")).scalar()
    best = top_k(counts, [F.desc("patent_count"), F.asc("inventor_id")], n)
    # Every inventor with a higher count than a chosen one is chosen too, so
    # ranks among the chosen rows equal ranks among all inventors.
    ranked = best.withColumn(
        "overall_rank", F.rank().over(Window.orderBy(F.desc("patent_count"))).cast("bigint")
    ).withColumn(
        "rank_in_country",
        F.rank().over(Window.partitionBy("country").orderBy(F.desc("patent_count"))).cast("bigint"),
    )
    return ranked.select(
        "inventor_id", "name", "country", "patent_count", "overall_rank", "rank_in_country",
        pct(F.col("patent_count"), total).alias(pct_name),
    ).orderBy("overall_rank", "inventor_id")


def inventor_rankings(patent_inventors: DataFrame, inventors: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` best-ranked inventors with overall rank, rank within their
    country and percent of all counted links (4 places, ties to even)."""
    counts = inventor_counts(patent_inventors, inventors)
    return _rankings(
        counts, n, "pct_of_all",
        lambda c, t: round_half_even(c.cast("double") / t.cast("double") * F.lit(100.0), 4),
    )


def inventor_rankings_sql(patent_inventors: DataFrame, inventors: DataFrame, n: int = 50) -> DataFrame:
    """SQL flavour: nameless inventors are ranked and counted in the total;
    ``pct_of_total`` is rounded half away from zero."""
    counts = inventor_counts(patent_inventors, inventors, require_name=False)
    return _rankings(
        counts, n, "pct_of_total",
        lambda c, t: F.round(F.lit(100.0) * c.cast("double") / t.cast("double"), 4),
    )


def innovation_velocity(
    patent_companies: DataFrame,
    patents: DataFrame,
    companies: DataFrame,
    recent_from: int = 2015,
    base_from: int = 2000,
    base_to: int = 2014,
    min_recent: int = 50,
    n: int = 20,
) -> DataFrame:
    """Company names whose links since ``recent_from`` grew fastest against
    ``[base_from, base_to]``: recent / max(baseline, 1), 2 places (ties to
    even), for names with at least ``min_recent`` recent links; the ``n``
    highest (ties: name). Companies sharing an exact name are merged.

    Links are counted per company id first (partial aggregation absorbs a
    dominant company), and only the per-company counts meet the company
    names.
    """
    dated = patent_companies.select("patent_id", "company_id").join(
        patents.select("patent_id", "year").filter(F.col("year").isNotNull()), "patent_id"
    )
    per_company = dated.groupBy("company_id").agg(
        F.count_if(F.col("year") >= recent_from).alias("recent"),
        F.count_if(F.col("year").between(base_from, base_to)).alias("historical"),
    )
    per_name = (
        per_company.join(companies.select("company_id", "name").filter(F.col("name").isNotNull()), "company_id")
        .groupBy("name")
        .agg(F.sum("recent").alias("recent_patents"), F.sum("historical").alias("historical_patents"))
        .filter(F.col("recent_patents") >= min_recent)
        .withColumn(
            "velocity_ratio",
            round_half_even(floored_ratio(F.col("recent_patents"), F.col("historical_patents")), 2),
        )
    )
    return top_k(per_name, [F.desc("velocity_ratio"), F.asc("name")], n).select(
        "name",
        F.col("recent_patents").cast("bigint").alias("recent_patents"),
        F.col("historical_patents").cast("bigint").alias("historical_patents"),
        "velocity_ratio",
    )


def country_race(
    patent_inventors: DataFrame,
    inventors: DataFrame,
    patents: DataFrame,
    countries=RACE_COUNTRIES,
    since: int = 1990,
    link_rows: DataFrame | None = None,
) -> DataFrame:
    """Distinct patents per grant year (from ``since``, no upper bound) and
    inventor country, for ``countries``; ordered by year, then country.
    ``link_rows`` as in :func:`country_patents`."""
    places = inventors.select("inventor_id", "country").filter(F.col("country").isin(*countries))
    years = patents.select("patent_id", "year").filter(F.col("year") >= since)
    # Dated links first (patent_id is unique in patents), then countries,
    # with hot inventors spread over several tasks.
    dated = patent_inventors.select("patent_id", "inventor_id").join(years, "patent_id")
    return (
        salted_join(dated, places, "inventor_id", ["patent_id"], hot_source=link_rows)
        .select("year", "country", "patent_id")
        .distinct()
        .groupBy("year", "country")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .orderBy("year", "country")
    )


def race_crossover(race: DataFrame, leader: str = RACE_COUNTRIES[0], challenger: str = RACE_COUNTRIES[1]) -> DataFrame:
    """The earliest year present for both countries in which the challenger
    reached or passed the leader; no row when there is none. The two series
    are aligned by one conditional aggregation by year, not a self-join."""
    by_year = race.groupBy("year").agg(
        F.max(F.when(F.col("country") == leader, F.col("patent_count"))).alias("leader"),
        F.max(F.when(F.col("country") == challenger, F.col("patent_count"))).alias("challenger"),
    )
    hit = by_year.filter(
        F.col("leader").isNotNull() & F.col("challenger").isNotNull() & (F.col("challenger") >= F.col("leader"))
    )
    return top_k(hit, [F.asc("year")], 1).select(
        "year", F.col("leader").alias(f"{leader.lower()}_patents"), F.col("challenger").alias(f"{challenger.lower()}_patents")
    )


def team_size_trends(patents: DataFrame, patent_inventors: DataFrame, lo: int = 1976, hi: int = 2025) -> DataFrame:
    """Inventor team sizes per grant year in ``[lo, hi]``: patents, mean and
    largest number of distinct inventors per patent (a patent without
    inventor links counts as 0), and the share of single-inventor patents
    (both 4 places, ties to even). Team sizes are aggregated per patent
    before the join to patents, which is unique on patent_id."""
    sizes = (
        patent_inventors.select("patent_id", "inventor_id")
        .distinct()
        .groupBy("patent_id")
        .agg(F.count(F.lit(1)).alias("team"))
    )
    dated = patents.select("patent_id", "year").filter(F.col("year").between(lo, hi))
    per_patent = dated.join(sizes, "patent_id", "left").withColumn("team", F.coalesce("team", F.lit(0)))
    return (
        per_patent.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("patents"),
            F.sum("team").alias("_members"),
            F.max("team").cast("bigint").alias("max_team_size"),
            F.count_if(F.col("team") == 1).alias("_solo"),
        )
        .select(
            "year",
            "patents",
            round_half_even(F.col("_members") / F.col("patents"), 4).alias("mean_team_size"),
            "max_team_size",
            round_half_even(F.col("_solo") / F.col("patents"), 4).alias("solo_share"),
        )
        .orderBy("year")
    )


def assignee_type_trends(
    patents: DataFrame, patent_companies: DataFrame, companies: DataFrame, lo: int = 1976, hi: int = 2025
) -> DataFrame:
    """Distinct patents per grant year in ``[lo, hi]`` and assignee type
    (2 US company, 3 foreign company, 4 US person, 5 foreign person, 6-7
    government), over all assignees of a patent; a patent counts once for
    each type among its owners. Unknown types are left out.

    Every link meets its company's type, so a company owning a large share
    of all patents is spread over several tasks (salted join)."""
    types = companies.select("company_id", "assignee_type").filter(F.col("assignee_type").isNotNull())
    dated = patents.select("patent_id", "year").filter(F.col("year").between(lo, hi))
    typed = (
        salted_join(patent_companies.select("patent_id", "company_id"), types, "company_id", ["patent_id"])
        .select("patent_id", "assignee_type")
        .distinct()
    )
    return (
        typed.join(dated, "patent_id")
        .groupBy("year", "assignee_type")
        .agg(F.count(F.lit(1)).alias("patent_count"))
        .orderBy("year", "assignee_type")
    )


def gender_share_by_country(inventors: DataFrame) -> DataFrame:
    """Inventors per country and gender code (a missing code is its own
    group), with the share of the country's inventors (4 places, ties to
    even). Countries that are missing are left out. One aggregation by
    (country, gender) with partial aggregation, then country totals from that
    small result."""
    per_gender = (
        inventors.filter(F.col("country").isNotNull())
        .groupBy("country", "gender_code")
        .agg(F.count(F.lit(1)).alias("inventors"))
    )
    totals = per_gender.groupBy("country").agg(F.sum("inventors").alias("_total"))
    return (
        per_gender.join(totals, "country")
        .select(
            "country",
            "gender_code",
            "inventors",
            round_half_even(F.col("inventors") / F.col("_total"), 4).alias("share"),
        )
        .orderBy("country", F.asc_nulls_first("gender_code"))
    )
