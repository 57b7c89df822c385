"""The report manifest kept up to date while archive pages, articles and downloads arrive as streams.

The three fetch streams are unioned into one stream of fetch records, so
their micro-batches are processed in one sequence.  Each micro-batch lands
its fetches (append-only: the latest successful fetch per page or url is
chosen when read), then recomputes the manifest of every *affected* archive
from all landed fetches and replaces those archives' partitions.  An archive
is affected when one of its pages arrived, or when a fetched article or
attachment url appears in its current manifest.  The month sequence and the
stop token depend on whole archives, so intermediate manifests may differ
from the final one; once every fetch has arrived the table equals the batch
manifest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillgrid.operators.crawl import MANIFEST_COLUMNS, Crawl
from quillgrid.sources.tables import ARCHIVE_PAGES, ARTICLE_PAGES, DOWNLOADS
from quillgrid.streaming import upsert as U
from quillgrid.session import materialize

FETCH_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()), T.StructField("office_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()), T.StructField("content", T.BinaryType()),
    T.StructField("content_type", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
])


MANIFEST_SCHEMA = T.StructType([
    T.StructField("office_id", T.StringType()), T.StructField("seq", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("article_url", T.StringType()),
    T.StructField("file_url", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("title_month", T.IntegerType()), T.StructField("month_mismatch", T.BooleanType()),
    T.StructField("object_key", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField(U.SENTINEL, T.BooleanType()), T.StructField("bucket", T.StringType()),
])


def as_fetches(df: DataFrame, kind: str) -> DataFrame:
    cols = {f.name for f in df.schema.fields}
    return df.select(F.lit(kind).alias("kind"), *[
        (F.col(f.name) if f.name in cols else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in FETCH_SCHEMA.fields if f.name != "kind"])


class ManifestStream:
    def __init__(self, spark: SparkSession, out_root: str):
        self.spark = spark
        self.landing = os.path.join(out_root, "landing")
        self.manifest = os.path.join(out_root, "manifest")
        self.checkpoint = os.path.join(out_root, "_checkpoint")

    def landed(self, kind: str, schema: T.StructType) -> DataFrame:
        t = U.read_or_empty(self.spark, self.landing, T.StructType([*FETCH_SCHEMA.fields]))
        return t.where(F.col("kind") == kind).select(*schema.names)

    def current_manifest(self) -> DataFrame:
        t = U.read_or_empty(self.spark, self.manifest, MANIFEST_SCHEMA)
        return t.select("office_id", "article_url", "file_url")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").partitionBy("kind").parquet(self.landing)
        urls = batch.where(F.col("kind") != "archive").select("url").distinct()
        m = self.current_manifest()
        by_url = (m.join(urls.withColumnRenamed("url", "article_url"), "article_url", "left_semi").select("office_id")
                  .unionByName(m.join(urls.withColumnRenamed("url", "file_url"), "file_url", "left_semi")
                               .select("office_id")))
        affected = (batch.where(F.col("kind") == "archive").select("office_id")
                    .unionByName(by_url).distinct())
        archive = self.landed("archive", ARCHIVE_PAGES).join(affected, "office_id", "left_semi")
        crawl = Crawl(archive, self.landed("article", ARTICLE_PAGES), self.landed("download", DOWNLOADS))
        fresh = crawl.manifest().select(*MANIFEST_COLUMNS).withColumn("bucket", F.col("office_id"))
        marks = affected.withColumn("bucket", F.col("office_id"))
        out = U.with_sentinels(fresh, marks.select("bucket"))
        out = materialize(out.withColumn("office_id", F.coalesce("office_id", "bucket")))
        U.overwrite_buckets(out, self.manifest)

    def start(self, stream: DataFrame):
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        t = U.read_or_empty(self.spark, self.manifest, MANIFEST_SCHEMA)
        return U.without_sentinels(t).select(*MANIFEST_COLUMNS)


def run_manifest_stream(archive: DataFrame, articles: DataFrame, downloads: DataFrame, out_root: str) -> DataFrame:
    stream = (as_fetches(archive, "archive").unionByName(as_fetches(articles, "article"))
              .unionByName(as_fetches(downloads, "download")))
    job = ManifestStream(stream.sparkSession, out_root)
    job.start(stream).awaitTermination()
    return job.result()
