"""New deliveries of the raw extracts merged into stored clean tables.

Rows that came earlier win, as in a single extract: a delivery adds keys and
fills what no earlier row spoke of, but corrects nothing that is stored. So only
new rows are appended, and of the patents only the grant years with new or
changed rows are written again.

The store is a folder that :class:`~grantlens.plans.model.StoredModel` reads. It
also holds, under ``waiting_abstract`` and ``waiting_filing_date``, the side rows
that no stored patent shows: of patents not delivered yet, and those that came
first but without a value, which still bar later ones.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions import parse_date
from grantlens.operators import first_per_key
from grantlens.plans.clean import patent_core
from grantlens.plans.model import CLEAN_TABLES, PatentModel
from grantlens.sources.schemas import CLEAN_SCHEMAS
from grantlens.sources.tables import staged

KEYS = {
    "inventors": ["inventor_id"],
    "patent_inventors": ["patent_id", "inventor_id", "inventor_sequence"],
    "companies": ["company_id"],
    "patent_companies": ["patent_id", "company_id", "assignee_sequence"],
    "cpc_classifications": ["line_no"],
}


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table stored under ``path``; empty if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _append_new(arrived: DataFrame, path: str, name: str) -> tuple[str, int, int, int, int]:
    """Append the rows of ``arrived`` whose key is not stored yet. Stored keys
    are narrowed to those that arrived before anything else is done with them."""
    spark, keys = arrived.sparkSession, KEYS[name]
    stored = _stored(spark, path, CLEAN_SCHEMAS[name])
    before = stored.count()
    arrived = staged(arrived, "delivery")
    if before:
        asked = arrived.select([F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        known = stored.select(keys).join(asked, same, "left_semi").select([F.col(k).alias(f"_{k}") for k in keys])
        arrived = staged(arrived.join(known, same, "left_anti"), "delivery")
    added = arrived.count()
    if added or not before:
        arrived.write.mode("append").parquet(path)
    return name, before, added, 0, _stored(spark, path, CLEAN_SCHEMAS[name]).count()


def _first_spoken(rows: DataFrame | None, value: str, waiting: DataFrame) -> DataFrame:
    """``patent_id`` and ``value`` of the first side row of each patent that has
    no earlier row in ``waiting``."""
    if rows is None:
        return waiting.limit(0)
    first = first_per_key(rows.where("patent_id is not null"), ["patent_id"], "line_no").select("patent_id", value)
    return staged(first.join(waiting, "patent_id", "left_anti"), "delivery")


def _merge_patents(model: PatentModel, store_root: str) -> tuple[str, int, int, int, int]:
    spark, path = model.spark, os.path.join(store_root, "patents")
    schema = CLEAN_SCHEMAS["patents"]
    stored = _stored(spark, path, schema).select(schema.names)
    before = stored.count()

    abstracts = model.optional_raw("g_patent_abstract", ["patent_id", "patent_abstract", "line_no"])
    filings = model.optional_raw("g_application", ["patent_id", "filing_date", "line_no"])
    arrived = {
        "abstract": abstracts and abstracts.withColumnRenamed("patent_abstract", "abstract"),
        "filing_date": filings and filings.withColumn("filing_date", parse_date(F.col("filing_date"))),
    }
    waiting_at = {value: os.path.join(store_root, f"waiting_{value}") for value in arrived}
    waiting = {
        value: _stored(spark, at, f"patent_id string, {value} {schema[value].dataType.simpleString()}")
        for value, at in waiting_at.items()
    }
    spoken = {value: _first_spoken(rows, value, waiting[value]) for value, rows in arrived.items()}

    new = patent_core(model.raw("g_patent")).join(stored.select("patent_id"), "patent_id", "left_anti")
    for value in arrived:
        new = new.join(waiting[value].unionByName(spoken[value]), "patent_id", "left")
    late = spoken["abstract"].join(spoken["filing_date"], "patent_id", "full").select(
        "patent_id", *[F.col(value).alias(f"_{value}") for value in arrived]
    )
    gains = reduce(lambda a, b: a | b, [F.col(v).isNull() & F.col(f"_{v}").isNotNull() for v in arrived])
    changed = stored.join(late, "patent_id").where(gains)
    for value in arrived:
        changed = changed.withColumn(value, F.coalesce(value, f"_{value}"))
    written = staged(
        new.select(*schema.names, F.lit(True).alias("_new")).unionByName(
            changed.select(*schema.names, F.lit(False).alias("_new"))
        ),
        "delivery",
    )
    counts = dict(map(tuple, written.groupBy("_new").count().collect()))
    if counts or not before:
        # Grant years number a few hundred at most; -1 stands for none.
        year = F.coalesce("year", F.lit(-1))
        years = [r[0] for r in written.select(year).distinct().collect()]
        kept = stored.where(year.isin(years)).join(written.select("patent_id"), "patent_id", "left_anti")
        whole = kept.unionByName(written.drop("_new")).hint("rebalance", "year")
        whole.write.partitionBy("year").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    now = _stored(spark, path, schema)
    for value, rows in spoken.items():
        shown = now.where(F.col(value).isNotNull()).select("patent_id")
        rows.join(shown, "patent_id", "left_anti").write.mode("append").parquet(waiting_at[value])
    return "patents", before, counts.get(True, 0), counts.get(False, 0), now.count()


def apply_delivery(spark: SparkSession, raw_root: str, store_root: str) -> DataFrame:
    """Clean the delivery under ``raw_root`` (extracts as for the other jobs) and
    merge it into the tables under ``store_root``, which the first delivery
    creates. One row per table: ``rows_before``, ``rows_added``,
    ``rows_changed`` and ``rows_after``.

    After every delivery the tables equal those cleaned from all deliveries
    together. Deliveries come in source order; ``line_no`` runs on through all.
    Merging one again changes nothing, so a run that failed half-way is repeated.
    """
    model = PatentModel(spark, raw_root)
    merged = {"patents": _merge_patents(model, store_root)}
    for name in KEYS:
        merged[name] = _append_new(model.table(name), os.path.join(store_root, name), name)
    return spark.createDataFrame(
        [merged[name] for name in CLEAN_TABLES],
        "table_name string, rows_before long, rows_added long, rows_changed long, rows_after long",
    )
