"""Keyed upserts into Parquet tables from Structured Streaming micro-batches.

Without a transactional table format, an upsert rewrites whole partitions.
Tables here are partitioned by a hash *bucket* of their key, so a
micro-batch rewrites only the buckets its rows touch, with dynamic partition
overwrite.  Where the new content of a bucket depends on its old content,
the merged bucket is first written to a table in the shared checkpoint
folder, which cuts the lineage back to the files being replaced.  Every step is idempotent, so a micro-batch replayed after a
restart from the streaming checkpoint leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def bucket_of(key: Column | str, n_buckets: int = DEFAULT_BUCKETS) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(n_buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp)


def overwrite_buckets(df: DataFrame, path: str) -> None:
    """Replace exactly the buckets present in df."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def touched(df: DataFrame) -> DataFrame:
    """The distinct buckets of a micro-batch, as a small DataFrame (at most n_buckets rows)."""
    return df.select("bucket").distinct()


def read_buckets(spark: SparkSession, path: str, schema, buckets: DataFrame) -> DataFrame:
    """Rows of the given buckets of a bucketed table (empty when the table does not exist yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    t = spark.read.schema(schema).parquet(path)
    return t.join(F.broadcast(buckets), "bucket", "left_semi")


SENTINEL = "_bucket_marker"


def with_sentinels(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add one marker row per touched bucket, so a bucket whose new content is empty is still replaced."""
    marks = buckets.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields
                             if f.name != "bucket"], "bucket").withColumn(SENTINEL, F.lit(True))
    return df.withColumn(SENTINEL, F.lit(False)).unionByName(marks)


def without_sentinels(df: DataFrame) -> DataFrame:
    return df.where(~F.col(SENTINEL)).drop(SENTINEL, "bucket")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
