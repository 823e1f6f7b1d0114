"""Cleaning jobs: raw extracts to the clean relational model.

Every function takes raw extract DataFrames as returned by
:mod:`grantlens.sources.extracts` (declared schema, missing-value tokens
already null) and returns one clean table. Source order is ``line_no``:
wherever a key has several raw rows, the first row in the extract wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions import assignee_name, full_name, parse_date, technology_area
from grantlens.functions.dates import DATE_MAX, DATE_MIN
from grantlens.operators import first_per_key


def _first_value(side: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """``value`` of the first row (smallest line_no) of each ``key``."""
    rows = side.select(key, value, "line_no").filter(F.col(key).isNotNull())
    return first_per_key(rows, [key], "line_no").select(key, F.col(value).alias(alias))


PATENT_ATTRIBUTES = {"title": "patent_title", "patent_type": "patent_type", "num_claims": "num_claims"}


def patent_core(patent: DataFrame, attributes=tuple(PATENT_ATTRIBUTES), date_range=(DATE_MIN, DATE_MAX)) -> DataFrame:
    """One row per patent that is not withdrawn, from its first remaining
    raw row: patent_id, the chosen ``attributes`` (title, patent_type,
    num_claims), grant_date and year.

    A null ``withdrawn`` flag counts as not withdrawn. The withdrawn filter
    runs before the first-row choice, so a withdrawn first delivery gives way
    to a later correction. Only the chosen attributes travel through the
    first-row aggregation, so year-only queries never shuffle titles.
    Dates outside ``date_range`` (either end may be None) are invalid.
    """
    raw_cols = [PATENT_ATTRIBUTES[a] for a in attributes]
    kept = patent.filter(F.col("patent_id").isNotNull() & ~F.col("withdrawn").eqNullSafe(1))
    first = first_per_key(kept.select("patent_id", "patent_date", *raw_cols, "line_no"), ["patent_id"], "line_no")
    grant = parse_date(F.col("patent_date"), *date_range)
    return first.select(
        "patent_id",
        *[F.col(PATENT_ATTRIBUTES[a]).alias(a) for a in attributes],
        grant.alias("grant_date"),
        F.year(grant).alias("year"),
    )


def clean_patents(
    patent: DataFrame,
    abstract: DataFrame | None = None,
    application: DataFrame | None = None,
    date_range=(DATE_MIN, DATE_MAX),
) -> DataFrame:
    """The clean ``patents`` table.

    ``abstract`` and ``application`` are optional side inputs; each patent
    takes the value of its first side row, and an absent side input gives an
    all-null column instead of an error. Both sides are reduced to one row
    per patent before the left joins, so the joins never multiply rows and
    reuse the patent_id partitioning of the reduction.
    """
    core = patent_core(patent, date_range=date_range)
    if abstract is not None:
        core = core.join(_first_value(abstract, "patent_id", "patent_abstract", "abstract"), "patent_id", "left")
    else:
        core = core.withColumn("abstract", F.lit(None).cast("string"))
    if application is not None:
        filing = _first_value(application, "patent_id", "filing_date", "_filing_raw")
        core = core.join(filing, "patent_id", "left").withColumn(
            "filing_date", parse_date(F.col("_filing_raw"), *date_range)
        )
    else:
        core = core.withColumn("filing_date", F.lit(None).cast("date"))
    return core.select(
        "patent_id", "title", "abstract", "filing_date", "grant_date", "year", "patent_type", "num_claims"
    )


def _places(location: DataFrame | None) -> DataFrame | None:
    if location is None:
        return None
    # The location table is a fixed reference table. It is not hinted: the
    # planner broadcasts it when its size estimate from the file statistics
    # is under spark.sql.autoBroadcastJoinThreshold, and falls back to a
    # sort-merge join (or an adaptive broadcast at run time) beyond that.
    return location.select(
        "location_id",
        F.col("disambig_city").alias("city"),
        F.col("disambig_state").alias("state"),
        F.col("disambig_country").alias("country"),
    )


def _with_place(df: DataFrame, places: DataFrame | None, columns=("city", "state", "country")) -> DataFrame:
    if places is None:
        for c in columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
        return df.drop("location_id")
    return df.join(places.select("location_id", *columns), "location_id", "left").drop("location_id")


def clean_inventors(inventor: DataFrame, location: DataFrame | None = None) -> DataFrame:
    """The clean ``inventors`` table: one row per inventor from its first raw
    row, even when that row lacks a name part or a location that later rows
    have. The name is formed on the raw rows, so the first-row aggregation
    is the last step before the place lookup."""
    named = inventor.filter(F.col("inventor_id").isNotNull()).select(
        "inventor_id",
        full_name(F.col("disambig_inventor_name_first"), F.col("disambig_inventor_name_last")).alias("name"),
        "gender_code",
        "location_id",
        "line_no",
    )
    first = first_per_key(named, ["inventor_id"], "line_no")
    placed = _with_place(first.drop("line_no"), _places(location))
    return placed.select("inventor_id", "name", "country", "city", "state", "gender_code")


def clean_patent_inventors(inventor: DataFrame) -> DataFrame:
    """The patent-inventor link table: distinct (patent, inventor, sequence)
    triples with a non-null inventor. A null sequence is a value of its own."""
    return (
        inventor.filter(F.col("inventor_id").isNotNull())
        .select("patent_id", "inventor_id", "inventor_sequence")
        .distinct()
    )


def clean_companies(assignee: DataFrame, location: DataFrame | None = None) -> DataFrame:
    """The clean ``companies`` table: one row per assignee id from its first
    raw row. The name is the organisation exactly as given, else the
    person's name; ids sharing a name stay separate rows."""
    named = assignee.filter(F.col("assignee_id").isNotNull()).select(
        F.col("assignee_id").alias("company_id"),
        assignee_name(
            F.col("disambig_assignee_organization"),
            F.col("disambig_assignee_individual_name_first"),
            F.col("disambig_assignee_individual_name_last"),
        ).alias("name"),
        "assignee_type",
        "location_id",
        "line_no",
    )
    first = first_per_key(named, ["company_id"], "line_no")
    placed = _with_place(first.drop("line_no"), _places(location), ("country",))
    return placed.select("company_id", "name", "assignee_type", "country")


def clean_patent_companies(assignee: DataFrame) -> DataFrame:
    """The patent-company link table: distinct (patent, company, sequence)
    triples with a non-null assignee id."""
    return (
        assignee.filter(F.col("assignee_id").isNotNull())
        .select("patent_id", F.col("assignee_id").alias("company_id"), "assignee_sequence")
        .distinct()
    )


def clean_cpc(cpc: DataFrame) -> DataFrame:
    """The clean classification table: every row with a patent and a
    section, with its technology area and source order; no deduplication,
    so this is a narrow (shuffle-free) transformation."""
    return cpc.filter(F.col("patent_id").isNotNull() & F.col("cpc_section").isNotNull()).select(
        "patent_id", "cpc_sequence", "cpc_section", "cpc_class", "cpc_subclass", "cpc_group", "cpc_type",
        technology_area(F.col("cpc_section")).alias("technology_area"),
        "line_no",
    )


def primary_classification(cpc_clean: DataFrame) -> DataFrame:
    """Each patent's primary classification: its sequence-0 row with the
    smallest line_no. Patents without a sequence-0 row are absent. The
    subclass is carried for the subclass growth analysis."""
    primary = cpc_clean.filter(F.col("cpc_sequence") == 0).select(
        "patent_id", "cpc_section", "cpc_subclass", "cpc_group", "technology_area", "line_no"
    )
    return first_per_key(primary, ["patent_id"], "line_no").select(
        "patent_id", "cpc_section", "cpc_subclass", "cpc_group", "technology_area", "line_no"
    )
