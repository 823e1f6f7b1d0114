"""The training-data operators applied to the corpus tables of a folder.

Each function reads the whole table it works on and returns the operator's
full result with production parameters. Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.main_text import extract_main_text
from grantlens.llm.manifest import build_manifest, folded, record_digest, siblings
from grantlens.llm.mixing import plan_mix
from grantlens.llm.near_duplicates import group_documents
from grantlens.llm.packing import assign_sequences, cut_documents
from grantlens.llm.repeats import remove_repeats
from grantlens.llm.secret_scan import RULES, count_of, find_secrets, span_list
from grantlens.llm.sentence_pieces import encode_pieces
from grantlens.llm.token_counts import count_tokens
from grantlens.llm.toxicity import held_out, learn_toxicity, score_toxicity
from grantlens.llm.vector_codes import compress_vectors
from grantlens.llm.vector_links import link_vectors
from grantlens.llm.vector_search import top_products
from grantlens.sources.tables import staged


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece,
    with a checksum of its token ids instead of the ids."""
    pieces = cut_documents(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document: weights 3,
    1 and 2 in turn, 150% of all words, no source more than twice."""
    planned = plan_mix(table(spark, sf_dir, "documents"), SOURCE_WEIGHTS, share=1.5, max_epochs=2.0)
    return planned.select("doc_id", "size", "source_size", "target", "taken")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document: how many of each kind, and their places
    with a checksum."""
    found = find_secrets(table(spark, sf_dir, "documents"))
    counts = [count_of(F.col("secrets"), r.kind).alias(f"n_{r.kind}") for r in RULES]
    spans = span_list(F.col("secrets"))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


TOXIC_FROM = 0.7


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, by a model that has not seen the
    labels of the held-out third."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, table(spark, sf_dir, "labels"))
    ids = docs.withColumn("held_out", held_out(F.col("doc_id")))
    scored = score_toxicity(ids, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors with one label whose cosine is 0.93 or more."""
    return link_vectors(table(spark, sf_dir, "embeddings"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 75% of their word shingles."""
    return group_documents(table(spark, sf_dir, "documents"))


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more
    that earlier documents have."""
    left = remove_repeats(table(spark, sf_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


#: Tables with a row for each label are broadcast up to so many rows.
BROADCAST_LABELS = 100_000


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as a code of four bytes, with its squared distance to what the
    code stands for, the sum of these over its label and a checksum of the codebooks."""
    found = compress_vectors(table(spark, sf_dir, "embeddings"))
    entries = ",".join(map(str, found.codebooks.ravel().tolist()))
    codes = staged(found.codes, "vector_codes")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    few = totals.count() <= BROADCAST_LABELS
    summed = codes.join(F.broadcast(totals) if few else totals, F.col("label").eqNullSafe(F.col("_label")))
    checksum = F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256")
    return summed.select(F.col("id").alias("vec_id"), "code", "error", "label_error", checksum)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens every document has, with checksums of their ids and of the
    text that these decode to."""
    found = encode_pieces(table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents: each one's leaf, roots and a checksum of its
    proof. As a trial, a fifth of the texts are put into lower case afterwards;
    ``verified`` tells whether a record, altered or not, still leads to the root."""
    docs = table(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(
        F.col("source").alias("tree"),
        F.col("doc_id").alias("id"),
        record_digest(*fields, F.col("text")).alias("digest"),
        F.when(chosen, record_digest(*fields, lowered)).alias("altered"),
    )
    again = folded(F.coalesce("altered", "digest"), F.col("path"))
    rows = build_manifest(leaves).select("id", "digest", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), again.alias("folded_root"))
    return rows.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
