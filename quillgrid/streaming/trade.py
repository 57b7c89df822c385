"""Trade facts kept up to date while decoded grid rows arrive as a stream.

Rows of one workbook may arrive in several micro-batches, in any order, and
a workbook may arrive twice.  Each micro-batch

1. appends its rows to a landing table bucketed by ``path`` (repeated rows
   are harmless: extraction drops rows equal in path, sheet and row), then
2. re-extracts the trade facts of the buckets it touched from all their
   landed rows and replaces those buckets of the trade table.

So the facts of a workbook are replaced, never duplicated, when more of its
rows arrive, and once the whole input has been read the table equals the
batch extraction over the whole input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quillgrid.plans.extract import TRADE_COLUMNS, Workbooks
from quillgrid.sources.tables import SHEET_ROWS, partitions_for
from quillgrid.streaming import upsert as U

LANDING_SCHEMA = T.StructType([*SHEET_ROWS.fields, T.StructField("bucket", T.IntegerType())])
TRADE_TABLE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("flow", T.StringType()),
    T.StructField("layout", T.StringType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("label", T.StringType()), T.StructField("quantity", T.DoubleType()),
    T.StructField("value", T.DoubleType()), T.StructField("report_year", T.IntegerType()),
    T.StructField("report_month", T.IntegerType()), T.StructField(U.SENTINEL, T.BooleanType()),
    T.StructField("bucket", T.IntegerType()),
])


class TradeStream:
    def __init__(self, spark: SparkSession, out_root: str, n_buckets: int = U.DEFAULT_BUCKETS):
        self.spark = spark
        self.root = out_root
        self.n_buckets = n_buckets
        self.landing = os.path.join(out_root, "landing")
        self.trade = os.path.join(out_root, "trade")
        self.checkpoint = os.path.join(out_root, "_checkpoint")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("bucket", U.bucket_of("path", self.n_buckets))
        rows.write.mode("append").partitionBy("bucket").parquet(self.landing)
        buckets = U.touched(rows)
        landed = U.read_buckets(self.spark, self.landing, LANDING_SCHEMA, buckets)
        # A fixed number of partitions: adaptive execution would gather them into a few large ones.
        wb = Workbooks(landed.drop("bucket"), n_partitions=partitions_for(self.spark, self.landing))
        facts = wb.trade().withColumn("bucket", U.bucket_of("path", self.n_buckets))
        U.overwrite_buckets(U.with_sentinels(facts, buckets), self.trade)

    def start(self, stream: DataFrame):
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        t = U.read_or_empty(self.spark, self.trade, TRADE_TABLE_SCHEMA)
        return U.without_sentinels(t).select(*TRADE_COLUMNS)


def run_trade_stream(stream: DataFrame, out_root: str) -> DataFrame:
    """Run the stream over everything available now (or resume it), then return the trade table."""
    job = TradeStream(stream.sparkSession, out_root)
    job.start(stream).awaitTermination()
    return job.result()
