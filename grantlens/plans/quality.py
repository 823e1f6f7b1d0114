"""Checks of written tables: violations of the declared primary and foreign
keys, which are documented but never enforced, and a profile of the columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row: how many, and how many rows."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return dup.agg(
        F.lit("primary").alias("kind"),
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("columns"),
        F.count(F.lit(1)).alias("violating_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
    )


def foreign_key_violations(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-null ``column`` has no match in ``parent``; a null is
    never a violation. Child rows are counted per value first, so the
    anti-join sees one row per distinct value however often it repeats."""
    per_value = (
        child.select(column)
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orphans = per_value.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
    return orphans.agg(
        F.lit("foreign").alias("kind"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("columns"),
        F.count(F.lit(1)).alias("violating_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
    )


def integrity_audit(
    patents: DataFrame,
    inventors: DataFrame,
    companies: DataFrame,
    patent_inventors: DataFrame,
    patent_companies: DataFrame,
) -> DataFrame:
    """Nine rows: five primary-key and four foreign-key checks."""
    checks = [
        primary_key_violations(patents, "patents", ["patent_id"]),
        primary_key_violations(inventors, "inventors", ["inventor_id"]),
        primary_key_violations(companies, "companies", ["company_id"]),
        primary_key_violations(patent_inventors, "patent_inventors", ["patent_id", "inventor_id"]),
        primary_key_violations(patent_companies, "patent_companies", ["patent_id", "company_id"]),
        foreign_key_violations(patent_inventors, "patent_inventors", "patent_id", patents, "patent_id"),
        foreign_key_violations(patent_inventors, "patent_inventors", "inventor_id", inventors, "inventor_id"),
        foreign_key_violations(patent_companies, "patent_companies", "patent_id", patents, "patent_id"),
        foreign_key_violations(patent_companies, "patent_companies", "company_id", companies, "company_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


#: Longer values are told apart by a digest, so that texts are not shuffled.
LONGEST_COMPARED = 40


def column_profile(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One row per column of every named table: ``row_count``, ``non_null`` and
    ``distinct_values`` (different non-null values, compared exactly).

    Each table is read once. Its values are counted per column and value, which
    aggregates before the shuffle, however many columns there are.
    """
    profiles = []
    for name, df in tables:
        values = []
        for column in df.columns:
            text = F.col(column).cast("string")
            short = F.when(F.length(text) > LONGEST_COMPARED, F.sha2(text, 256)).otherwise(text)
            values.append(F.struct(F.lit(column).alias("column_name"), short.alias("value")))
        counts = df.select(F.inline(F.array(*values))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        found = counts.groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("different")
        )
        named = df.sparkSession.createDataFrame([(name, c) for c in df.columns], "table_name string, column_name string")
        profiles.append(
            named.join(found, "column_name", "left").select(
                "table_name",
                "column_name",
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce("filled", F.lit(0)).cast("bigint").alias("non_null"),
                F.coalesce("different", F.lit(0)).cast("bigint").alias("distinct_values"),
            )
        )
    return reduce(DataFrame.unionByName, profiles)
