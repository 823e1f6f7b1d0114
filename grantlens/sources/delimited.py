"""Headered delimited text (CSV and tab-separated) with quoted fields.

Writing quotes a field only when it holds the separator, a quote or a line
break, doubles inner quotes, keeps outer white space and writes null and
the empty string as an empty field. Reading selects columns by header name
(extra columns and any order are accepted), applies the declared types and
turns missing-value tokens into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from grantlens.functions.text import NULL_TOKENS, null_if_token
from grantlens.operators.positions import with_scan_position
from grantlens.sources.extracts import conform


def write_options(sep: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "dateFormat": "yyyy-MM-dd",
        "lineSep": "\n",
    }


def read_options(sep: str, multiline: bool) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multiline else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "mode": "FAILFAST",
        # A file whose header differs from the schema is an error, not misread.
        "enforceSchema": "false",
        "inferSchema": "false",
    }


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as headered delimited text under folder ``path``."""
    df.write.mode(mode).options(**write_options(sep)).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headered CSV under folder ``path``, replacing it."""
    write_delimited(df, path, ",", mode)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    multiline: bool = True,
    position: str | None = None,
    tokens=NULL_TOKENS,
) -> DataFrame:
    """Read headered delimited text into ``schema``'s columns and types.

    Every field is read as text and columns are picked by header name, so a
    file with extra columns or another column order binds correctly. With
    ``position``, a 1-based record position in scan order is added under that
    name. ``multiline`` allows line breaks inside quoted fields, which makes
    each file a single split; turn it off for inputs without them.
    """
    raw = spark.read.options(**read_options(sep, multiline)).csv(path)
    if position:
        raw = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))
        raw = with_scan_position(raw, "_file", "_block", position)
    wanted = [f for f in schema.fields if f.name != position]
    cols = []
    for f in wanted:
        if f.name not in raw.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.try_to_date(null_if_token(F.col(f.name), tokens), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    if position:
        cols.append(F.col(position))
    typed = raw.select(*cols)
    out_schema = StructType(wanted + ([f for f in schema.fields if f.name == position]))
    return conform(typed, out_schema, None, tokens)


def read_csv(spark: SparkSession, path: str, schema: StructType, tokens=NULL_TOKENS) -> DataFrame:
    """Read headered CSV written by :func:`write_csv` back into ``schema``."""
    return read_delimited(spark, path, schema, ",", True, None, tokens)


def read_tsv_extract(
    spark: SparkSession, path: str, schema: StructType, position: str = "line_no", multiline: bool = True
) -> DataFrame:
    """Read a raw headered tab-separated extract, with ``position`` as the
    1-based record position. Without line breaks inside values, pass
    ``multiline=False``, so that large files are read in parts."""
    return read_delimited(spark, path, schema, "\t", multiline, position)

