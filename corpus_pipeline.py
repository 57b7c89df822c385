"""From raw documents to training ids: drop toxic documents, repeated lines, near duplicates and
documents that hold benchmark passages, then encode the rest.

Each stage takes (spark, docs, sf_dir), with the other tables under `sf_dir`, and returns the
columns of its input; the last one adds the ids.  Every stage is written before the next reads it.
Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.llm import decontamination, line_dedup, near_dedup, piece_codec, toxicity
from quillgrid.llm.batches import unused
from quillgrid.llm.jobs import TOXIC, table, tokenizer_file
from quillgrid.session import discard, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score stays below the limit, learned from the `labels` table."""
    sample = toxicity.labelled_sample(docs, table(spark, sf_dir, "labels"))
    aside = unused("score", docs.columns)  # a name for the documents' own score meanwhile
    scored = toxicity.score_toxicity(docs.withColumnRenamed("score", aside), sample)
    return scored.where(F.col("score") < TOXIC).drop("score").withColumnRenamed(aside, "score").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Later near copies of lines go, and documents of which nothing else is left."""
    cut = line_dedup.drop_repeated_lines(docs)
    left = cut.where("n_removed = 0 OR n_removed < n_lines").drop("n_lines", "n_removed")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    marked = decontamination.mark_benchmark(docs, table(spark, sf_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their piece ids and the text that these decode to."""
    return piece_codec.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = table(spark, sf_dir, "documents")
    written = None
    for _, stage in STAGES:
        done = materialize(stage(spark, docs, sf_dir))
        if written is not None:
            discard(written)
        docs = written = done
    return docs
