"""Patents as nested documents for a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators import salted_join
from grantlens.plans.model import PatentModel


def _listed(links: DataFrame, key: str, sequence: str, name: str, people: DataFrame | None = None) -> DataFrame:
    """``patent_id`` and ``name``: a list of the different ``key`` values linked to
    it, by their smallest sequence (null last), then by themselves."""
    links = links.where(F.col("patent_id").isNotNull() & F.col(key).isNotNull())
    entries = links.groupBy("patent_id", key).agg(F.min(sequence).alias("sequence"))
    fields = [key, "sequence"]
    if people is not None:
        entries = salted_join(entries, people.select(key, "name", "country"), key, ["patent_id"])
        fields = [key, "name", "country", "sequence"]
    order = [F.col("sequence").isNull().alias("last"), F.col("sequence").alias("place"), F.col(key).alias("key")]
    listed = F.array_sort(F.collect_list(F.struct(*order, F.struct(*fields).alias("entry"))))
    return entries.groupBy("patent_id").agg(listed.alias("listed")).select("patent_id", F.col("listed.entry").alias(name))


def patent_records(model: PatentModel) -> DataFrame:
    """One row per clean patent: its columns, ``primary_area`` and the lists
    ``inventors``, ``companies`` and ``classifications``, empty where it has none."""
    lists = [
        _listed(model.patent_inventors, "inventor_id", "inventor_sequence", "inventors", model.inventors),
        _listed(model.patent_companies, "company_id", "assignee_sequence", "companies", model.companies),
        _listed(model.cpc_classifications, "cpc_group", "cpc_sequence", "classifications"),
    ]
    records = model.patents.join(model.primary.select("patent_id", F.col("technology_area").alias("primary_area")), "patent_id", "left")
    for part in lists:
        name = part.columns[1]
        records = records.join(part, "patent_id", "left").withColumn(name, F.coalesce(name, F.array().cast(part.schema[name].dataType)))
    return records


def write_records(model: PatentModel, path: str) -> DataFrame:
    """Write :func:`patent_records` under ``path`` as one JSON document a line, every
    field present, replacing earlier ones, and return them as stored."""
    records = patent_records(model)
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return model.spark.read.schema(records.schema).json(path)
