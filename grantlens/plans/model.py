"""The clean relational model, built lazily from raw extracts or read from
stored clean tables."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from grantlens.functions.text import NULL_TOKENS
from grantlens.plans import clean
from grantlens.sources.extracts import read_extract, read_location_extract, read_optional_extract

CLEAN_TABLES = ("patents", "inventors", "patent_inventors", "companies", "patent_companies", "cpc_classifications")


class PatentModel:
    """Clean tables over one set of raw extracts.

    Every attribute is a lazy DataFrame: nothing runs until an action, and
    Catalyst prunes whatever a query does not use (for instance the abstract
    join when only years are needed, via :attr:`patent_years`).
    """

    def __init__(self, spark: SparkSession, raw_root: str, tokens=NULL_TOKENS):
        self.spark = spark
        self.raw_root = raw_root
        self.tokens = tokens
        self._extracts: dict[str, DataFrame] = {}

    def raw(self, name: str, columns=None) -> DataFrame:
        """Raw extract ``name`` (read once per model), optionally narrowed
        to ``columns``; the scan reads only the columns a query uses."""
        if name not in self._extracts:
            self._extracts[name] = read_extract(self.spark, self.raw_root, name, None, self.tokens)
        df = self._extracts[name]
        return df.select(*columns) if columns is not None else df

    def optional_raw(self, name: str, columns=None) -> DataFrame | None:
        return read_optional_extract(self.spark, self.raw_root, name, columns, self.tokens)

    @cached_property
    def location(self) -> DataFrame | None:
        return read_location_extract(self.spark, self.raw_root, self.tokens)

    @cached_property
    def patents(self) -> DataFrame:
        return clean.clean_patents(
            self.raw("g_patent"),
            self.optional_raw("g_patent_abstract", ["patent_id", "patent_abstract", "line_no"]),
            self.optional_raw("g_application", ["patent_id", "filing_date", "line_no"]),
        )

    @cached_property
    def patent_years(self) -> DataFrame:
        """patent_id, grant_date and year of the clean patents (same rows as
        ``patents``, without side inputs or text)."""
        return clean.patent_core(self.raw("g_patent", ["patent_id", "patent_date", "withdrawn", "line_no"]), ())

    @cached_property
    def patent_titles(self) -> DataFrame:
        """As :attr:`patent_years`, with the title."""
        return clean.patent_core(
            self.raw("g_patent", ["patent_id", "patent_date", "patent_title", "withdrawn", "line_no"]), ("title",)
        )

    @cached_property
    def inventors(self) -> DataFrame:
        return clean.clean_inventors(self.raw("g_inventor_disambiguated"), self.location)

    @cached_property
    def patent_inventors(self) -> DataFrame:
        return clean.clean_patent_inventors(
            self.raw("g_inventor_disambiguated", ["patent_id", "inventor_id", "inventor_sequence"])
        )

    @cached_property
    def inventor_link_rows(self) -> DataFrame | None:
        """inventor_id of every raw link row with an inventor (before the
        link dedupe): a cheap, narrow source for finding prolific inventors."""
        rows = self.raw("g_inventor_disambiguated", ["inventor_id"])
        return rows.filter(rows["inventor_id"].isNotNull())

    @cached_property
    def companies(self) -> DataFrame:
        return clean.clean_companies(self.raw("g_assignee_disambiguated"), self.location)

    @cached_property
    def patent_companies(self) -> DataFrame:
        return clean.clean_patent_companies(
            self.raw("g_assignee_disambiguated", ["patent_id", "assignee_id", "assignee_sequence"])
        )

    @cached_property
    def cpc_classifications(self) -> DataFrame:
        return clean.clean_cpc(self.raw("g_cpc_current"))

    @cached_property
    def primary(self) -> DataFrame:
        return clean.primary_classification(self.cpc_classifications)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class StoredModel(PatentModel):
    """Clean tables read back from Parquet folders ``<root>/<table>``, as
    written by the cleaning job."""

    def __init__(self, spark: SparkSession, clean_root: str):
        super().__init__(spark, clean_root)
        self.clean_root = clean_root

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.clean_root, name))

    @cached_property
    def patents(self) -> DataFrame:
        return self._read("patents")

    @cached_property
    def patent_years(self) -> DataFrame:
        return self.patents.select("patent_id", "grant_date", "year")

    @cached_property
    def patent_titles(self) -> DataFrame:
        return self.patents.select("patent_id", "title", "grant_date", "year")

    @cached_property
    def inventors(self) -> DataFrame:
        return self._read("inventors")

    @cached_property
    def inventor_link_rows(self) -> DataFrame | None:
        return None

    @cached_property
    def patent_inventors(self) -> DataFrame:
        return self._read("patent_inventors")

    @cached_property
    def companies(self) -> DataFrame:
        return self._read("companies")

    @cached_property
    def patent_companies(self) -> DataFrame:
        return self._read("patent_companies")

    @cached_property
    def cpc_classifications(self) -> DataFrame:
        return self._read("cpc_classifications")
