"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before
kept, and returns a DataFrame; all but the last return the columns of the
``documents`` table. :func:`run` writes each stage's result as Parquet to the
shared work folder and hands the stored table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.mixing import mix_documents
from grantlens.llm.near_duplicates import keep_one_of_each_group
from grantlens.llm.packing import assign_sequences, cut_documents
from grantlens.llm.queries import SOURCE_WEIGHTS, TOXIC_FROM, table, tokenizer_file
from grantlens.llm.secret_scan import find_secrets, masked
from grantlens.llm.toxicity import learn_toxicity, score_toxicity
from grantlens.sources.tables import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents whose toxicity score is 0.7 or more."""
    scored = score_toxicity(docs, learn_toxicity(docs, table(spark, sf_dir, "labels")))
    return scored.where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return keep_one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of passwords, keys and tokens."""
    found = find_secrets(docs).withColumn("text", masked(F.col("text"), F.col("secrets")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares: a row for each time that the mix
    takes a document, the last one of a source in part."""
    mixed = mix_documents(docs, SOURCE_WEIGHTS, share=1.5, max_epochs=2.0)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = cut_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_by_weight),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
