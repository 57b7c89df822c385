"""Landing attachment downloads that arrive as a stream: the latest good bytes per url.

Each micro-batch reduces its successful fetches (status 200 with bytes) to
the best fetch per url (latest ``fetched_at``, then larger ``fetch_id``),
merges them with the landed rows of the buckets it touches, and replaces
those buckets.  The merge is a max, so replaying a micro-batch after a
restart changes nothing, failed fetches never replace good ones, and no url
appears twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillgrid.streaming import upsert as U
from quillgrid.session import materialize

LANDED_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("content", T.BinaryType()),
    T.StructField("bucket", T.IntegerType()),
])


def best_per_url(fetches: DataFrame) -> DataFrame:
    best = F.max(F.struct("fetched_at", "fetch_id", "content"))
    g = fetches.groupBy("url", "bucket").agg(best.alias("_b"))
    return g.select("url", "_b.fetched_at", "_b.fetch_id", "_b.content", "bucket")


class DownloadLanding:
    def __init__(self, spark: SparkSession, out_root: str, n_buckets: int = U.DEFAULT_BUCKETS):
        self.spark = spark
        self.table = os.path.join(out_root, "landed")
        self.checkpoint = os.path.join(out_root, "_checkpoint")
        self.n_buckets = n_buckets

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        good = batch.where((F.col("http_status") == 200) & F.col("content").isNotNull())
        good = best_per_url(good.withColumn("bucket", U.bucket_of("url", self.n_buckets)))
        buckets = U.touched(good)
        old = U.read_buckets(self.spark, self.table, LANDED_SCHEMA, buckets)
        merged = materialize(best_per_url(old.unionByName(good)))
        U.overwrite_buckets(merged, self.table)

    def start(self, stream: DataFrame):
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        t = U.read_or_empty(self.spark, self.table, LANDED_SCHEMA)
        return t.select("url", "fetch_id", "fetched_at", F.length("content").cast("long").alias("size"),
                        F.sha2("content", 256).alias("content_sha256"))


def run_download_landing(stream: DataFrame, out_root: str) -> DataFrame:
    job = DownloadLanding(stream.sparkSession, out_root)
    job.start(stream).awaitTermination()
    return job.result()
