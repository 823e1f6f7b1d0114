"""Readers for the raw extracts.

An extract is read with its declared schema, only the needed columns are
selected by name (so extra columns and any column order are accepted), and
missing-value tokens are turned into nulls in every string column. Parquet
is the default storage; headered tab-separated text is read by
:mod:`grantlens.sources.delimited`.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from grantlens.functions.text import NULL_TOKENS, null_if_token_sql
from grantlens.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)

EXTRACTS = tuple(RAW_SCHEMAS)


def extract_path(root: str, name: str) -> str:
    """Location of extract ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def apply_null_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Null out missing-value tokens in every string column of ``df``."""
    cols = [
        null_if_token_sql(f.name, tokens).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def conform(df: DataFrame, schema: StructType, columns: Iterable[str] | None = None, tokens=NULL_TOKENS) -> DataFrame:
    """Select ``columns`` (default: all of ``schema``) by name, cast them to
    the declared types and null out missing-value tokens."""
    wanted = list(columns) if columns is not None else schema.fieldNames()
    types = {f.name: f.dataType for f in schema.fields}
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in wanted:
        dtype = types[name]
        if name not in present:
            col = F.lit(None).cast(dtype)
        elif present[name] == dtype:
            col = F.col(name)
        elif isinstance(present[name], StringType) and isinstance(dtype, IntegralType):
            # integers may arrive written as floats ("2.0"); "2.7" is not one
            number = F.col(name).try_cast("double")
            whole = F.when(number == F.rint(number), number.try_cast(dtype))
            col = F.when(F.col(name).contains("."), whole).otherwise(F.coalesce(F.col(name).try_cast(dtype), whole))
        else:
            col = F.col(name).try_cast(dtype)
        cols.append(col.alias(name))
    return apply_null_tokens(df.select(*cols), tokens)


def read_extract(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Iterable[str] | None = None,
    tokens=NULL_TOKENS,
) -> DataFrame:
    """Read raw extract ``name`` from ``root`` with its declared schema (the
    files are matched by column name; a declared column absent from the files
    reads as null)."""
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(extract_path(root, name))
    return conform(df, RAW_SCHEMAS[name], columns, tokens)


def read_optional_extract(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Iterable[str] | None = None,
    tokens=NULL_TOKENS,
) -> DataFrame | None:
    """As :func:`read_extract`, but ``None`` when the extract is absent."""
    try:
        return read_extract(spark, root, name, columns, tokens)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            log.warning("extract %s not found under %s; continuing without it", name, root)
            return None
        raise


def read_location_extract(spark: SparkSession, root: str, tokens=NULL_TOKENS) -> DataFrame | None:
    """The location reference table, or ``None`` when it is absent."""
    return read_optional_extract(
        spark, root, "g_location_disambiguated",
        ["location_id", "disambig_city", "disambig_state", "disambig_country"], tokens,
    )
