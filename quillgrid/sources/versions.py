"""The version index: time and digest of every stored object version, beside the bytes.

The index is a Parquet table that only grows.  A run hashes the versions that it lacks and
appends them; bytes are read from those files alone that hold such a version.  Which
version is current, and what changed from one to the next, follows from the index alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillgrid.session import exists

KEYS = ["path", "modified"]
INDEX_SCHEMA = "path string, modified timestamp, size long, content_sha256 string"


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """(path, modified, size, content_sha256) of the versions indexed so far."""
    if not exists(spark, index_dir):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(index_dir)


def index_versions(objects: DataFrame, index_dir: str) -> None:
    """Add the versions in a stored table of objects that the index lacks; copies of a version count once."""
    spark = objects.sparkSession
    held = read_index(spark, index_dir)
    if exists(spark, index_dir):
        file = F.col("_metadata.file_path")
        new = objects.select(*KEYS, file.alias("file")).join(held, KEYS, "left_anti")
        files = [r["file"] for r in new.select("file").distinct().collect()]  # names of files added since
        if not files:
            return
        objects = objects.where(file.isin(files))
    digests = objects.select(*KEYS, F.length("content").cast("long").alias("size"),
                             F.sha2("content", 256).alias("content_sha256"))
    digests.join(held, KEYS, "left_anti").dropDuplicates(KEYS).write.mode("append").parquet(index_dir)


def version_history(index: DataFrame) -> DataFrame:
    """Every indexed version with its number, how its bytes differ from the version before, and whether it is current."""
    in_time = Window.partitionBy("path").orderBy("modified")
    before = F.lag("content_sha256").over(in_time)
    return index.select(
        *KEYS, F.row_number().over(in_time).cast("int").alias("version"), "size", "content_sha256",
        F.when(before.isNull(), "new").when(before == F.col("content_sha256"), "same").otherwise("changed").alias("change"),
        F.lead("modified").over(in_time).isNull().alias("is_current"))


def current_digests(spark: SparkSession, index_dir: str) -> DataFrame:
    """(path, modified, content_sha256) of the current version of every path."""
    return version_history(read_index(spark, index_dir)).where("is_current").select(*KEYS, "content_sha256")
