"""Raw rows that cleaning drops or cannot fully use, each with its reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions import parse_date, technology_area
from grantlens.functions.cpc import OTHER_AREA
from grantlens.plans.model import PatentModel
from grantlens.sources.tables import staged


def _reasons(rows: DataFrame, table: str, reasons: dict[str, Column]) -> DataFrame:
    """``table_name``, ``line_no`` and ``reason`` for every condition of
    ``reasons`` that holds for a row."""
    held = F.array_compact(F.array(*[F.when(condition, F.lit(reason)) for reason, condition in reasons.items()]))
    return rows.select(F.lit(table).alias("table_name"), "line_no", F.explode(held).alias("reason"))


def _bad_date(column: str) -> Column:
    return F.col(column).isNotNull() & parse_date(F.col(column)).isNull()


def _patent_rejects(patent: DataFrame, kept: DataFrame) -> DataFrame:
    """``kept``: ``patent_id`` and ``kept_line``, the row that a patent is taken from."""
    withdrawn = F.col("withdrawn").eqNullSafe(1)
    usable = F.col("patent_id").isNotNull() & ~withdrawn
    return _reasons(
        patent.join(kept, "patent_id", "left"),
        "g_patent",
        {
            "missing_id": F.col("patent_id").isNull(),
            "withdrawn": withdrawn,
            "superseded": usable & (F.col("line_no") != F.col("kept_line")),
            "bad_date": _bad_date("patent_date"),
        },
    )


def cleaning_rejects(model: PatentModel) -> DataFrame:
    """One row per raw row and reason: ``table_name`` (the extract), ``line_no``
    and ``reason``.

    ``missing_id``, ``withdrawn`` and ``superseded`` rows are dropped;
    ``bad_date``, ``unknown_location`` and ``unknown_section`` name a value that
    is lost; ``unknown_patent`` rows speak of a patent that is not in the clean
    table. Extracts that may be absent are skipped. Each extract is read once,
    next to the ids of the kept patents, which are stored for all of them.
    """
    patent = model.raw("g_patent", ["patent_id", "patent_date", "withdrawn", "line_no"])
    usable = patent.where(F.col("patent_id").isNotNull() & ~F.col("withdrawn").eqNullSafe(1))
    kept = staged(usable.groupBy("patent_id").agg(F.min("line_no").alias("kept_line")), "kept_patents")
    places = model.location
    found = [_patent_rejects(patent, kept)]

    def add(name: str, key: str | None, more: dict[str, Column], optional: bool = False) -> None:
        rows = model.optional_raw(name) if optional else model.raw(name)
        if rows is None:
            return
        reasons = {"unknown_patent": F.col("patent_id").isNotNull() & F.col("kept_line").isNull(), **more}
        if key:
            reasons["missing_id"] = F.col(key).isNull()
        if "location_id" in rows.columns and places is not None:
            rows = rows.join(places.select("location_id", F.lit(True).alias("placed")), "location_id", "left")
            reasons["unknown_location"] = F.col("location_id").isNotNull() & F.col("placed").isNull()
        found.append(_reasons(rows.join(kept, "patent_id", "left"), name, reasons))

    add("g_patent_abstract", None, {}, optional=True)
    add("g_application", None, {"bad_date": _bad_date("filing_date")}, optional=True)
    add("g_inventor_disambiguated", "inventor_id", {})
    add("g_assignee_disambiguated", "assignee_id", {})
    section = F.col("cpc_section")
    add(
        "g_cpc_current",
        None,
        {
            "missing_id": F.col("patent_id").isNull() | section.isNull(),
            "unknown_section": section.isNotNull() & (technology_area(section) == OTHER_AREA),
        },
    )
    return reduce(DataFrame.unionByName, found)
