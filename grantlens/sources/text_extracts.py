"""Raw extracts as they are delivered: folders of headered tab-separated files.

The files of an extract follow one another by path. Each is read by its own
header, so they may differ in their columns and in the order of these.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from grantlens.functions.text import NULL_TOKENS
from grantlens.sources.delimited import read_options
from grantlens.sources.extracts import conform
from grantlens.sources.schemas import NEEDED_COLUMNS, RAW_SCHEMAS

#: More than the records of any one file.
FILE_RECORDS = 2**33
HEADERS_AT_ONCE = 16


def _by_header(spark: SparkSession, files: list[str], options: dict[str, str]) -> dict[tuple[str, ...], list[str]]:
    """``files`` (URI-encoded) by the column names of their headers. Only the
    first record of each is read."""

    def header(file: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**options).csv(unquote(file)).columns)

    layouts = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, columns in zip(files, pool.map(header, files), strict=True):
            layouts[columns].append(file)
    return layouts


def read_text_extract(spark: SparkSession, path: str, name: str, sep: str = "\t", tokens=NULL_TOKENS) -> DataFrame:
    """Extract ``name`` from the files under folder ``path``: the columns that
    cleaning needs, with their declared types, and ``line_no``.

    ``line_no`` rises in file order, then record order; it has gaps between
    files. It needs no pass over the data: it is made of the file's number and
    the record's place in its task, and a file is never split, since fields may
    hold line breaks. Deliver large extracts in many files.

    Raises ``ValueError`` for files that lack a needed column.
    """
    needed = NEEDED_COLUMNS[name]
    options = read_options(sep, multiline=True)
    files = sorted(spark.read.option("recursiveFileLookup", "true").text(path).inputFiles())
    layouts = _by_header(spark, files, options)
    for columns, members in layouts.items():
        missing = sorted(set(needed) - set(columns))
        if missing:
            raise ValueError(f"{members[0]} lacks the columns {missing} of {name}")
    if not layouts:
        return spark.createDataFrame([], RAW_SCHEMAS[name])

    def scan(columns: tuple[str, ...], members: list[str]) -> DataFrame:
        schema = StructType([StructField(c, StringType()) for c in columns])
        rows = spark.read.options(**options).schema(schema).csv([unquote(f) for f in members])
        return rows.select(*needed, F.input_file_name().alias("_file"))

    numbers = spark.createDataFrame(list(enumerate(files)), "_number long, _file string")
    record = F.monotonically_increasing_id().bitwiseAND(FILE_RECORDS - 1)
    rows = reduce(DataFrame.unionByName, [scan(c, m) for c, m in layouts.items()]).withColumn("_record", record)
    placed = rows.join(F.broadcast(numbers), "_file")
    ordered = placed.withColumn("line_no", F.col("_number") * FILE_RECORDS + F.col("_record") + 1)
    columns = [c for c in RAW_SCHEMAS[name].names if c in needed or c == "line_no"]
    return conform(ordered, RAW_SCHEMAS[name], columns, tokens)
