"""The bronze store: raw report workbooks kept as versioned objects.

The store is a Parquet table with one row per written object version
(``path``, ``size``, ``modified``, ``content``), partitioned by report year and
month.  Writing a key again appends a newer version, so every write is an
append and a retried or repeated write cannot lose data; readers take the
latest version of each path.  Listing reads only ``path``, ``size`` and
``modified``: the Parquet scan never touches the ``content`` column for it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillgrid.functions import periods as P
from quillgrid.sources import xlsx as X

DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StructType([T.StructField("text", T.StringType()),
                                                     T.StructField("num", T.DoubleType())]))),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("kind", T.StringType()),
])


def list_objects(objects: DataFrame, prefix: str = "") -> DataFrame:
    """Current version of every object under a prefix (case-sensitive), with its version count."""
    o = objects.select("path", "size", "modified")
    if prefix:
        o = o.where(F.col("path").startswith(prefix))
    g = o.groupBy("path").agg(F.max(F.struct("modified", "size")).alias("_c"), F.count("*").alias("n_versions"))
    return g.select("path", F.col("_c.size").alias("size"), F.col("_c.modified").alias("modified"), "n_versions")


def address() -> list[Column]:
    """Where a row of a stored table lies: enough to come back for its bytes."""
    return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]


def current_versions(*stores: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """The latest version of each path in tables of object versions, bytes included; `paths` names the paths if not all.

    The latest versions are found from paths and times alone.  The bytes are then fetched by
    file and row, so they are neither aggregated nor sorted, and copies of a version are
    fetched once.
    """
    small = [s.select("path", "modified", "size", *address()) for s in stores]
    latest = reduce(DataFrame.unionByName, small).groupBy("path").agg(
        F.max(F.struct("modified", "size", "_file", "_row")).alias("_c")).select("path", "_c.*")
    if paths is not None:
        latest = latest.join(paths.select("path"), "path", "left_semi")
    held = reduce(DataFrame.unionByName, [s.select(*address(), "content") for s in stores])
    return held.join(latest.hint("shuffle_hash"), ["_file", "_row"]).select("path", "modified", "size", "content")


def _kinds(content):
    return content.map(X.workbook_kind)


def workbook_kind(content: str) -> "F.Column":
    """'xlsx', 'xls' or 'corrupt' for a binary column, computed on the executors in Arrow batches."""
    return F.pandas_udf(_kinds, T.StringType())(F.col(content))


def scan_workbooks(objects: DataFrame) -> DataFrame:
    """Current bytes of every stored workbook with its period, digest and kind."""
    cur = current_versions(objects)
    y, m = P.path_period("path")
    return cur.select("path", y.alias("year"), m.alias("month"), "size",
                      F.sha2("content", 256).alias("content_sha256"), workbook_kind("content").alias("kind"),
                      "content")


def decode(workbooks: DataFrame, wanted: Callable[[str], bool] | None = None) -> DataFrame:
    """Sheet and row records of workbooks (path, content): each workbook decoded once, in one task.

    With `wanted`, only sheets whose name it accepts are read.
    """
    return workbooks.select("path", "content").mapInArrow(lambda batches: X.decode_batches(batches, wanted), DECODED_SCHEMA)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modified, size, content) of all files at any depth under a folder; paths are relative to it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.substring("path", len(root.rstrip("/")) + 2, 1 << 30).alias("path"),
                        F.col("modificationTime").alias("modified"), F.col("length").alias("size"), "content")


def sheet_catalog(decoded: DataFrame) -> DataFrame:
    """One row per sheet in workbook order, or one error row per unreadable workbook."""
    return decoded.where(F.col("row_idx").isNull()).select("path", "sheet_idx", "sheet_name", "n_rows", "n_cols",
                                                          "error")


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Headerless grid rows, in the form of the decoded ``sheet_rows`` table."""
    y, m = P.path_period("path")
    rows = decoded.where(F.col("row_idx").isNotNull())
    return rows.select("path", y.alias("year"), m.alias("month"), "sheet_idx", "sheet_name", "row_idx", "cells")


def workbook_kinds(decoded: DataFrame) -> DataFrame:
    """Per decoded workbook: its kind ('xlsx', 'xls' or 'corrupt'), from its first record."""
    return decoded.where(F.col("row_idx").isNull()).groupBy("path").agg(F.first("kind").alias("kind"))


def unreadable(decoded: DataFrame) -> DataFrame:
    """Issues for workbooks that could not be decoded: subject 'file', reason 'xls' or 'corrupt'."""
    return decoded.where(F.col("error").isNotNull()).select("path", F.lit("file").alias("subject"),
                                                           F.col("error").alias("reason"))


def write_objects(files: DataFrame, root: str, modified: Column | None = None) -> None:
    """Append object versions (path, content, year, month) to the store, partitioned by year and month.

    `modified` is the versions' time, now if not given.
    """
    out = files.select("path", F.length("content").cast("long").alias("size"),
                       (F.current_timestamp() if modified is None else modified).alias("modified"), "content", "year", "month")
    out.write.mode("append").partitionBy("year", "month").parquet(root)


def read_objects(spark, root: str) -> DataFrame:
    """All object versions of a store written by :func:`write_objects`."""
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampType()), T.StructField("content", T.BinaryType()),
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    ])
    return spark.read.schema(schema).parquet(root)
