"""Technology share and country specialisation kept up to date while the
classification extract arrives as a stream of files.

Each patent is counted once, in the area of its first sequence-0 row. Those
rows are the streaming state: one native aggregation keeps a small entry per
patent, checkpointed with the query, so a restart from the checkpoint neither
loses nor repeats a patent. After every micro-batch the areas of all patents are
counted anew from that state, so rows that arrive late, in any order, still end
in the batch result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.plans.clean import clean_cpc, primary_classification
from grantlens.plans.technology import MAJOR_COUNTRIES, lead_countries, technology_share
from grantlens.sources.extracts import conform
from grantlens.sources.schemas import RAW_SCHEMAS
from grantlens.sources.tables import write_parquet


#: Input of a micro-batch. Each one counts all patents anew, so many small ones
#: cost far more than few large ones.
BYTES_PER_TRIGGER = 2**30


def read_cpc_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """The raw classification extract as a stream of Parquet files under
    ``source``, oldest file first, cleaned as in the batch job. A micro-batch
    takes ``files_per_trigger`` files if given, else files of about
    ``bytes_per_trigger`` together."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", bytes_per_trigger)
    raw = (
        spark.readStream.schema(RAW_SCHEMAS["g_cpc_current"])
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(source)
    )
    return clean_cpc(conform(raw, RAW_SCHEMAS["g_cpc_current"]))


def first_primary_rows(cpc_stream: DataFrame) -> DataFrame:
    """``patent_id``, ``technology_area`` and ``line_no`` of each patent's primary
    classification among the rows that have arrived."""
    primary = cpc_stream.filter(F.col("cpc_sequence") == 0)
    first = F.min(F.struct("line_no", "technology_area")).alias("first")
    return primary.groupBy("patent_id").agg(first).select("patent_id", "first.technology_area", "first.line_no")


def run_complete(
    firsts: DataFrame, counts: Callable[[DataFrame], DataFrame], result_path: str, checkpoint: str, available_now: bool = True
):
    """Run the aggregation ``firsts``; after every micro-batch ``counts`` of all
    its rows replaces the Parquet table at ``result_path``. Returns the started
    query (already finished when ``available_now``)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts(batch).write.mode("overwrite").parquet(result_path)

    writer = firsts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def technology_share_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Process every file under ``source`` (resuming from the checkpoint in
    ``work_dir`` if one exists) and return the running technology share."""
    firsts = first_primary_rows(read_cpc_stream(spark, source, files_per_trigger, bytes_per_trigger))
    result = os.path.join(work_dir, "technology_share")
    run_complete(firsts, technology_share, result, os.path.join(work_dir, "checkpoint_technology_share"))
    return spark.read.parquet(result).orderBy(F.desc("patent_count"), F.asc("technology_area"))


def country_counts(firsts: DataFrame, leads: DataFrame) -> DataFrame:
    """Patents per lead-inventor country and technology area.

    ``firsts`` holds every patent that has arrived, but the planner sees only the
    size of the newest files and would broadcast it, through the driver, in every
    micro-batch. A merge join keeps it where the state is; only ``leads`` move.
    """
    placed = firsts.join(leads.hint("merge"), "patent_id")
    return placed.groupBy("country", "technology_area").agg(F.count(F.lit(1)).alias("patents"))


def country_specialisation_stream(
    spark: SparkSession,
    source: str,
    patent_inventors: DataFrame,
    inventors: DataFrame,
    work_dir: str,
    files_per_trigger: int | None = None,
    countries=MAJOR_COUNTRIES,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Process every file under ``source`` against the static lead-inventor
    countries and return the running country specialisation. The static
    side is written once under ``work_dir`` so micro-batches read it instead
    of recomputing the joins behind it."""
    leads = write_parquet(lead_countries(patent_inventors, inventors, countries), os.path.join(work_dir, "lead_countries"))
    firsts = first_primary_rows(read_cpc_stream(spark, source, files_per_trigger, bytes_per_trigger))
    result = os.path.join(work_dir, "country_specialisation")
    checkpoint = os.path.join(work_dir, "checkpoint_country_specialisation")
    run_complete(firsts, lambda batch: country_counts(batch, leads), result, checkpoint)
    return spark.read.parquet(result).orderBy("country", "technology_area")


def unseen_patents(new_batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Primary rows of ``new_batch`` (clean classification rows) for patents
    with no sequence-0 row in ``earlier``: per such patent, its new sequence-0
    row with the smallest line_no."""
    seen = earlier.filter(F.col("cpc_sequence") == 0).select("patent_id").distinct()
    fresh = primary_classification(new_batch).select("patent_id", "technology_area", "line_no")
    return fresh.join(seen, "patent_id", "left_anti")
