"""Owners behind assignee ids: organisations whose names differ only in case,
white space and punctuation are one owner."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import first_per_key, salted_join
from grantlens.plans.model import PatentModel
from grantlens.sources.tables import write_parquet


def match_name(name: Column) -> Column:
    """``name`` in lower case with its letters, marks and decimal digits only, so
    that accents tell names apart."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]", "")


def organisations(assignee: DataFrame) -> DataFrame:
    """``company_id`` and ``name`` of the assignees whose first raw row names an
    organisation. Persons are left out, since different people share names."""
    rows = assignee.where("assignee_id is not null").select(
        F.col("assignee_id").alias("company_id"), F.col("disambig_assignee_organization").alias("name"), "line_no"
    )
    return first_per_key(rows, ["company_id"], "line_no").where("name is not null").select("company_id", "name")


def owner_mapping(companies: DataFrame) -> DataFrame:
    """``company_id``, ``name`` and ``owner_id``, the smallest id among the
    companies with the same match name. A name without letters and digits matches
    no other."""
    named = companies.withColumn("match", match_name(F.col("name")))
    # An id of its own cannot equal a match name, which holds no punctuation.
    named = named.withColumn("match", F.when(F.col("match") == "", F.concat(F.lit("#"), "company_id")).otherwise(F.col("match")))
    owners = named.groupBy("match").agg(F.min("company_id").alias("owner_id"))
    return salted_join(named, owners, "match", ["company_id"]).select("company_id", "name", "owner_id")


def owner_patents(mapping: DataFrame, patent_companies: DataFrame) -> DataFrame:
    """One row per owner: ``owner_id``, ``name`` (of that id), ``company_count``
    and ``patent_count``, where a patent of several of its companies counts once."""
    owners = mapping.groupBy("owner_id").agg(
        F.max(F.when(F.col("company_id") == F.col("owner_id"), F.col("name"))).alias("name"),
        F.count(F.lit(1)).alias("company_count"),
    )
    links = patent_companies.where("patent_id is not null").select("company_id", "patent_id")
    owned = salted_join(links, mapping.select("company_id", "owner_id"), "company_id", ["patent_id"])
    counts = owned.select("owner_id", "patent_id").distinct().groupBy("owner_id").agg(F.count(F.lit(1)).alias("patents"))
    return owners.join(counts, "owner_id", "left").select(
        "owner_id", "name", "company_count", F.coalesce("patents", F.lit(0)).cast("bigint").alias("patent_count")
    )


def consolidate_owners(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Write the mapping from ``company_id`` to ``owner_id`` under
    ``<out_root>/owner_mapping`` and return the owners (:func:`owner_patents`)."""
    model = PatentModel(spark, raw_root)
    mapping = owner_mapping(organisations(model.raw("g_assignee_disambiguated")))
    stored = write_parquet(mapping, os.path.join(out_root, "owner_mapping"))
    return owner_patents(stored, model.patent_companies)
