"""Ad-hoc SQL over named tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register every DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run user-written ``sql`` after registering ``tables`` as views; errors
    are raised, never turned into empty results."""
    if tables:
        register_views(tables)
    return spark.sql(sql)
