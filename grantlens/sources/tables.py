"""Stored tables: the shared work folder, Parquet tables, catalog tables,
result tables and the JSON report."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output data: the session's
    ``spark.checkpoint.dir``. A local session without one gets a fresh
    temporary folder (registered as its checkpoint folder); a cluster
    session without one is an error, as a machine-local folder would not be
    visible to every executor."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return os.path.dirname(existing.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="grantlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def staged(df: DataFrame, label: str = "stage") -> DataFrame:
    """``df`` computed once, written as Parquet to a fresh folder under the
    session's shared work folder and read back: for intermediate results a
    plan reads more than once (Spark does not always share identical
    sub-plans). The lineage ends at the written table, and later reads get
    column pruning. Runs the job now."""
    return write_parquet(df, new_work_dir(df.sparkSession, label))


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under :func:`work_root`."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def row_counts(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """(table_name, row_count) for named tables, one aggregate per table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def qualified_name(spark: SparkSession, name: str, database: str | None = None) -> str:
    """``name`` in ``database``, or in the current one. With its database, a
    name never means a temporary view that is called the same."""
    return f"{database or spark.catalog.currentDatabase()}.{name}"


def save_catalog_table(
    df: DataFrame, name: str, path: str, mode: str = "overwrite", database: str | None = None
) -> DataFrame:
    """Store ``df`` as catalog table ``name`` with its data under ``path``.
    ``overwrite`` replaces an existing table; ``append`` adds rows."""
    spark = df.sparkSession
    qualified = qualified_name(spark, name, database)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(qualified)
    return spark.table(qualified)


def register_table(spark: SparkSession, name: str, path: str, database: str | None = None) -> DataFrame:
    """Make the Parquet folder ``path`` the catalog table ``name``, replacing
    an existing table of that name; no data is copied."""
    qualified = qualified_name(spark, name, database)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(qualified, path=path, source="parquet")
    return spark.table(qualified)


def append_to_table(df: DataFrame, name: str, path: str, database: str | None = None) -> DataFrame:
    """Append ``df``'s rows to catalog table ``name``, creating it (with data
    under ``path``) when it does not exist yet."""
    spark = df.sparkSession
    qualified = qualified_name(spark, name, database)
    if spark.catalog.tableExists(qualified):
        df.write.insertInto(qualified)
        spark.catalog.refreshTable(qualified)
        return spark.table(qualified)
    return save_catalog_table(df, name, path, "append", database)


def read_catalog_table(
    spark: SparkSession, name: str, schema: StructType | str, database: str | None = None
) -> DataFrame:
    """Catalog table ``name``, or an empty table of ``schema`` (a StructType
    or DDL string) when it does not exist."""
    qualified = qualified_name(spark, name, database)
    if spark.catalog.tableExists(qualified):
        return spark.table(qualified)
    log.info("table %s does not exist; reading it as empty", qualified)
    return spark.createDataFrame([], schema)


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row document as JSON under folder ``path``, every key
    written, null values included."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
