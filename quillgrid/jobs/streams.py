"""Streaming jobs: each reads its tables as file streams and runs until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillgrid.session import configure, new_output_dir
from quillgrid.sources.tables import read_table_stream
from quillgrid.streaming.downloads import run_download_landing
from quillgrid.streaming.manifest import run_manifest_stream
from quillgrid.streaming.trade import run_trade_stream


def stream_trade_extract(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    out = out_dir or new_output_dir(spark, "stream-trade")
    return run_trade_stream(read_table_stream(spark, root, "sheet_rows"), out)


def stream_download_landing(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    out = out_dir or new_output_dir(spark, "stream-downloads")
    return run_download_landing(read_table_stream(spark, root, "downloads"), out)


def stream_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    out = out_dir or new_output_dir(spark, "stream-manifest")
    return run_manifest_stream(read_table_stream(spark, root, "archive_pages"),
                               read_table_stream(spark, root, "article_pages"),
                               read_table_stream(spark, root, "downloads"), out)
