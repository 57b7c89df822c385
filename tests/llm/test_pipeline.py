"""The stages of the corpus pipeline, each on what the one before kept, and columns with clashing names."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from quillgrid.llm import jobs
from quillgrid.llm.decontamination import mark_benchmark
from quillgrid.llm.line_dedup import drop_repeated_lines
from quillgrid.llm.near_dedup import near_duplicates

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def test_stages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = jobs.table(spark, root, "documents").withColumn("score", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, root)
        kept = docs.select("doc_id").distinct()
        assert 0 < kept.count() <= before.count() and kept.join(before, "doc_id", "left_anti").count() == 0
        if name == "near_dedup":
            assert near_duplicates(docs).where("NOT kept").count() == 0
        if name == "decontamination":
            assert mark_benchmark(docs, jobs.table(spark, root, "benchmark")).where(F.size("leaks") > 0).count() == 0
        if name != "sentencepiece":
            assert docs.columns == before.columns
            docs.write.parquet(os.path.join(spark.conf.get("spark.checkpoint.dir"), f"stage-{name}"))
            docs = spark.read.parquet(os.path.join(spark.conf.get("spark.checkpoint.dir"), f"stage-{name}"))
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    for row in docs.collect():
        assert row.ids == model.encode(row.text or "") and row.decoded == model.decode(row.ids) and row.score == "own"


def test_line_dedup_with_clashing_columns(spark):
    # Made-up rows with the names that the operator would use itself.
    rows = spark.createDataFrame([(1, "a b\nc d", "w", "x", "y", "z"), (2, "a b\ne", "w", "x", "y", "z")],
                                 "doc_id long, text string, _doc string, _mark string, _kept string, _cut string")
    got = drop_repeated_lines(rows).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "a b\nc d", "w", "x", "y", "z", 2, 0), (2, "e", "w", "x", "y", "z", 2, 1)]
