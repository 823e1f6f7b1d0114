"""Where inventors lived when: the location tables have no dates, but every
patent names the places of its inventors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def yearly_places(inventor: DataFrame, patent_years: DataFrame, location: DataFrame) -> DataFrame:
    """``inventor_id``, ``year`` and ``location_id``: the known location on most
    of the inventor's patents of that year, the smallest id among equals."""
    named = inventor.where("inventor_id is not null").select("inventor_id", "patent_id", "location_id")
    known = named.join(location.select("location_id"), "location_id", "left_semi")
    dated = known.join(patent_years.where("year is not null").select("patent_id", "year"), "patent_id")
    patents = dated.distinct().groupBy("inventor_id", "year", "location_id").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(-F.col("n"), F.col("location_id").alias("location_id")))
    return patents.groupBy("inventor_id", "year").agg(first["location_id"].alias("location_id"))


def inventor_place_history(inventor: DataFrame, patent_years: DataFrame, location: DataFrame) -> DataFrame:
    """One row per stay: ``inventor_id``, ``stay`` (1 is the oldest), the
    ``location_id`` with ``city``, ``state`` and ``country``, ``first_year`` and
    ``last_year``.

    A stay is a run of years with the same place; years without patents do not
    end it. Returning to a place starts another stay. The windows hold one row
    per inventor and year, so the most prolific inventor has a few dozen.
    """
    by_year = Window.partitionBy("inventor_id").orderBy("year")
    moved = ~F.col("location_id").eqNullSafe(F.lag("location_id").over(by_year))
    runs = yearly_places(inventor, patent_years, location).withColumn("moved", moved.cast("int"))
    stays = runs.withColumn("stay", F.sum("moved").over(by_year).cast("int")).groupBy("inventor_id", "stay", "location_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    places = location.select(
        "location_id",
        F.col("disambig_city").alias("city"),
        F.col("disambig_state").alias("state"),
        F.col("disambig_country").alias("country"),
    )
    return stays.join(places, "location_id").select(
        "inventor_id", "stay", "location_id", "city", "state", "country", "first_year", "last_year"
    )
