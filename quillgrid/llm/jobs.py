"""One function per text job: (spark, root) -> DataFrame, reading the tables under `root`.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names where
the session starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quillgrid.llm import (decontamination, language_id, line_dedup, line_quality, near_dedup, piece_codec, secrets,
                           token_counts, top_products, toxicity)
from quillgrid.session import configure

TOKEN_LIMIT = 512
# Documents that score at least this much are called toxic.
TOXIC = 0.3
# Documents that score at least this much are called good.
GOOD = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, root, "documents").withColumn("held_out", language_id.in_fold("doc_id", 3, 1))
    return language_id.identify_languages(docs, docs.where("NOT held_out"), keep=["doc_id", "held_out"])


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether they exceed 512."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    coded = piece_codec.encode_pieces(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"],
                                      decode=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier line nearly equals."""
    return line_dedup.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents").withColumn("held_out", language_id.in_fold("doc_id", 4, 2))
    labels = table(spark, root, "labels").where(~language_id.in_fold("doc_id", 4, 2))
    scored = toxicity.score_toxicity(docs, toxicity.labelled_sample(docs, labels), keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item whose passage it holds."""
    marked = decontamination.mark_benchmark(table(spark, root, "documents"), table(spark, root, "benchmark"), keep=["doc_id"])
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_products.top_products(table(spark, root, "embeddings"), "vec_id % 50 = 0")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, root, "documents").withColumn("held_out", language_id.in_fold("doc_id", 5, 0))
    labels = table(spark, root, "labels").where(~language_id.in_fold("doc_id", 5, 0))
    scored = line_quality.score_quality(docs, line_quality.labelled_lines(docs, labels), keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
