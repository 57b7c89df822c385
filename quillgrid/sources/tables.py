"""Readers for the raw input tables, always with fixed schemas.

Reading with an explicit schema avoids schema inference (one pass over file
footers per read at scale) and pins the types every operator relies on.
Column pruning and filter pushdown still reach the Parquet scan, so a reader
that needs ``path`` and ``modified`` never reads the ``content`` bytes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL = T.StructType([T.StructField("text", T.StringType()), T.StructField("num", T.DoubleType())])
CELLS = T.ArrayType(CELL)

SHEET_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("office_id", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", CELLS),
])

REPORT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

ARCHIVE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("office_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
])

DOWNLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCHEMAS = {
    "sheet_rows": SHEET_ROWS,
    "reissued_rows": SHEET_ROWS,
    "monthly_rows": SHEET_ROWS,
    "report_files": REPORT_FILES,
    "archive_pages": ARCHIVE_PAGES,
    "article_pages": ARTICLE_PAGES,
    "downloads": DOWNLOADS,
}


def table_path(root: str, name: str) -> str:
    """Location of a named input table under a data root (``ROOT/NAME.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the raw input tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one of the raw tables as a file stream with its fixed schema.

    A table stored as a directory of files is streamed file by file; a table
    stored as one file is streamed from its folder with a file-name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


# Compressed input bytes per shuffle partition when a job sizes its own shuffle.
# Grid rows take some thirty times as much memory as in their files.
TARGET_PARTITION_BYTES = 16 * 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path, from the file system's metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hp).getLength()) if fs.exists(hp) else 0


def shuffle_partitions(spark: SparkSession, root: str, name: str) -> int:
    """Partitions for the first shuffle of a table: enough for TARGET_PARTITION_BYTES each, and
    never fewer than the session's spark.sql.shuffle.partitions."""
    return partitions_for(spark, table_path(root, name))


def partitions_for(spark: SparkSession, path: str) -> int:
    """`shuffle_partitions` for the files under a path."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    need = -(-input_bytes(spark, path) // TARGET_PARTITION_BYTES)
    return max(base, need)
