"""Writing the extracted facts: silver tables, resumable extraction and the bronze crawl sink.

Silver tables are Parquet, partitioned by report year and month.  A rerun
replaces all earlier rows of the workbooks it was given, also where they no
longer give any, and leaves those of other workbooks alone: writing the same
input twice equals writing it once.

All four tables come from one pass over the grid, written once to a table
in the shared checkpoint folder: the four writes and the summary start from
it instead of re-reading and re-shuffling the input, and a lost executor
costs a re-read of those files, not of the whole lineage.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillgrid.functions import periods as P
from quillgrid.functions.numbers import number_from_text
from quillgrid.plans.extract import GDP_COLUMNS, INVESTMENT_COLUMNS, TRADE_COLUMNS, Workbooks
from quillgrid.sources import bronze as B
from quillgrid.session import discard, exists, materialize

SUBJECTS = ("gdp", "trade", "investment", "issues")
PARTITIONS = ["report_year", "report_month"]


ISSUE_COLUMNS = ["path", "subject", "reason", "report_year", "report_month"]
COLUMNS = {"gdp": GDP_COLUMNS, "trade": TRADE_COLUMNS, "investment": INVESTMENT_COLUMNS, "issues": ISSUE_COLUMNS}
COUNT_COLUMNS = {"gdp": "n_gdp", "trade": "n_trade", "investment": "n_investment", "issues": "n_issues"}


def extract_outputs(wb: Workbooks) -> DataFrame:
    """All outputs of one pass over the grid, written once: the four writes and the summary read it."""
    return materialize(wb.outputs())


def split_outputs(outputs: DataFrame, extra_issues: DataFrame | None = None) -> dict[str, DataFrame]:
    tables = {name: outputs.where(F.col("table") == name).select(*cols) for name, cols in COLUMNS.items()}
    if extra_issues is not None:
        tables["issues"] = tables["issues"].unionByName(extra_issues.select(*ISSUE_COLUMNS))
    return tables


def recovered(facts: DataFrame) -> DataFrame:
    """Facts with the numbers that their cells hold as text; `gained` marks those that got one."""
    number = {m: number_from_text(F.col(f"{m}_text")) for m in ("value", "quantity")}
    gained = [F.col(m).isNull() & n.isNotNull() for m, n in number.items()]
    return facts.withColumns({"gained": gained[0] | gained[1]} | {m: F.coalesce(F.col(m), n) for m, n in number.items()})


def fact_tables(wb: Workbooks) -> dict[str, DataFrame]:
    """The four silver tables of a set of workbooks (each a projection of one pass)."""
    return split_outputs(wb.outputs())


def write_partitioned(df: DataFrame, path: str) -> None:
    """Write by report period, replacing only the periods present.

    The rebalance hint lets adaptive execution gather small periods into
    few files and split a large period into several, instead of every task
    writing a file for every period it happens to hold.
    """
    (df.hint("rebalance", *PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


# The folder name of a NULL partition value.
NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def report_period() -> Column:
    """A report period as one number, so that it selects partitions; 0 where a workbook's period is invalid."""
    return F.coalesce(F.col("report_year") * 100 + F.col("report_month"), F.lit(0))


def replace_workbooks(rows: DataFrame, workbooks: DataFrame, path: str) -> None:
    """Put `rows` in place of all that a table by report period holds of `workbooks` (path and report period).

    A path names its period, so only the periods of `workbooks` are read and written.  Other
    workbooks of those periods keep their rows; a period left without rows becomes empty.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        write_partitioned(rows, path)
        return
    periods = [r[0] for r in workbooks.select(report_period()).distinct().collect()]  # one number per month
    held = spark.read.schema(rows.schema).parquet(path).where(report_period().isin(periods))
    kept = held.join(workbooks.select("path"), "path", "left_anti").select(*rows.columns)
    after = rows.unionByName(kept)
    emptied = held.select(*PARTITIONS).distinct().join(
        after.select(report_period().alias("_p")).distinct(), report_period() == F.col("_p"), "left_anti").collect()
    write_partitioned(after, path)
    for r in emptied:
        part = [f"{c}={NO_PARTITION if r[c] is None else r[c]}" for c in PARTITIONS]
        rows.drop(*PARTITIONS).limit(0).write.mode("overwrite").parquet(os.path.join(path, *part))


def write_silver(tables: dict[str, DataFrame], workbooks: DataFrame, out_root: str) -> None:
    """Write the four tables under out_root/<subject>, in place of earlier rows of the same workbooks."""
    for name in SUBJECTS:
        replace_workbooks(tables[name], workbooks, os.path.join(out_root, name))


def workbooks_of(outputs: DataFrame) -> DataFrame:
    """Path and report period of every workbook that was extracted, with or without facts."""
    return outputs.where(F.col("table") == "workbook").select("path", *PARTITIONS)


def extract_files(files: DataFrame, out_root: str) -> DataFrame:
    """Extract workbook files (path, content) into the silver tables; returns one row per file with its counts.

    Each file is decoded once.  Unreadable ones become ('file', kind) issues and the run goes on.
    """
    decoded = materialize(B.decode(files))
    outputs = extract_outputs(Workbooks(B.sheet_rows(decoded).drop("year", "month")))
    y, m = P.path_period("path")
    valid = P.period_valid("_y", "_m")
    kinds = (B.workbook_kinds(decoded).withColumn("_y", y).withColumn("_m", m)
             .select("path", "kind", F.when(valid, F.col("_y")).alias("report_year"),
                     F.when(valid, F.col("_m")).alias("report_month")))
    file_issues = B.unreadable(decoded).join(kinds.select("path", *PARTITIONS), "path")
    write_silver(split_outputs(outputs, file_issues), kinds, out_root)
    n_file = file_issues.groupBy("path").agg(F.count("*").alias("_n_file"))
    j = kinds.join(summary(outputs).drop(*PARTITIONS), "path", "left").join(n_file, "path", "left")
    counts = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in ("n_gdp", "n_trade", "n_investment")]
    n_issues = (F.coalesce(F.col("n_issues"), F.lit(0)) + F.coalesce(F.col("_n_file"), F.lit(0))).cast("long")
    result = materialize(j.select("path", *PARTITIONS, "kind", *counts, n_issues.alias("n_issues")))
    discard(decoded, outputs)
    return result


def written_counts(outputs: DataFrame) -> DataFrame:
    """Rows per (subject, report_year, report_month) of the four tables, from the outputs written."""
    o = outputs.where(F.col("table").isin(*SUBJECTS))
    return o.groupBy(F.col("table").alias("subject"), *PARTITIONS).agg(F.count("*").alias("n_rows"))


def summary(outputs: DataFrame) -> DataFrame:
    """Per workbook: its report period and the rows each table received from it."""
    t = F.col("table")
    g = outputs.groupBy("path").agg(
        F.max("report_year").alias("report_year"), F.max("report_month").alias("report_month"),
        *[F.count(F.when(t == name, 1)).alias(col) for name, col in COUNT_COLUMNS.items()])
    return g.select("path", F.col("report_year").cast("int"), F.col("report_month").cast("int"),
                    *COUNT_COLUMNS.values())


# ---- Resumable extraction ---------------------------------------------------------------------

DEFAULT_BUCKETS = 16
# Buckets extracted at the same time, so that one fills the cores that another leaves idle.
TOGETHER = 3
SUMMARY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("report_year", T.IntegerType()),
    T.StructField("report_month", T.IntegerType()), T.StructField("n_gdp", T.LongType()),
    T.StructField("n_trade", T.LongType()), T.StructField("n_investment", T.LongType()),
    T.StructField("n_issues", T.LongType()),
])


class ResumableExtraction:
    """Extraction in workbook buckets, each committed atomically, so a stopped run can resume.

    Layout under ``out_root``:

    * ``staged/``: the de-duplicated grid, partitioned by bucket (written once);
    * ``facts/<subject>/bucket=b/attempt=a/``: the output of one attempt at a bucket;
    * ``commits/bucket=b/attempt=a/``: the per-workbook summary of that attempt, written
      last.  An attempt counts only once its commit exists, so a stop in the middle
      of a bucket leaves an attempt that is never read, never a half-written
      workbook.  A restart skips committed buckets.
    """

    def __init__(self, spark: SparkSession, out_root: str, n_buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = out_root
        self.n_buckets = n_buckets

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _exists(self, path: str) -> bool:
        hp, fs = self._fs(path)
        return fs.exists(hp)

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hp = jvm.org.apache.hadoop.fs.Path(path)
        return hp, hp.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def staged_dir(self) -> str | None:
        """The completed staging attempt, if any (the one Spark marked with _SUCCESS)."""
        hp, fs = self._fs(self._p("staged"))
        if not fs.exists(hp):
            return None
        done = sorted(st.getPath().toString() for st in fs.listStatus(hp)
                      if st.isDirectory() and fs.exists(self._fs(st.getPath().toString() + "/_SUCCESS")[0]))
        return done[0] if done else None

    def stage(self, sheet_rows: DataFrame) -> str:
        """Write the de-duplicated grid once, partitioned by bucket; reuse a completed earlier staging."""
        d = self.staged_dir()
        if d:
            # A restart may be configured otherwise; the rows lie in the buckets of the first run.
            self.n_buckets = int(d.rpartition("-")[2])
            return d
        d = self._p("staged", f"attempt=a{uuid.uuid4().hex[:12]}-{self.n_buckets}")
        rows = Workbooks(sheet_rows).rows
        bucket = F.pmod(F.xxhash64("path"), F.lit(self.n_buckets)).cast("int")
        rows.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(d)
        return d

    def committed(self) -> DataFrame:
        if not self._exists(self._p("commits")):
            schema = T.StructType([*SUMMARY_SCHEMA.fields, T.StructField("bucket", T.IntegerType()),
                                   T.StructField("attempt", T.StringType())])
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._p("commits"))

    def committed_attempts(self) -> list[tuple[int, str]]:
        """(bucket, attempt) of every committed bucket; one small row per bucket reaches the driver."""
        c = self.committed().groupBy("bucket").agg(F.min("attempt").alias("attempt"))
        return [(r["bucket"], r["attempt"]) for r in c.collect()]

    def run(self, sheet_rows: DataFrame, max_buckets: int | None = None) -> int:
        """Process uncommitted buckets (at most max_buckets of them); returns how many were committed."""
        staged_dir = self.stage(sheet_rows)
        done = {b for b, _ in self.committed_attempts()}
        todo = [b for b in range(self.n_buckets) if b not in done]
        if max_buckets is not None:
            todo = todo[:max_buckets]
        staged = self.spark.read.parquet(staged_dir)

        def extract(b: int) -> None:
            attempt = "a" + uuid.uuid4().hex[:12]
            rows = staged.where(F.col("bucket") == b).drop("bucket")
            outputs = extract_outputs(Workbooks(rows))
            for name, df in split_outputs(outputs).items():
                out = self._p("facts", name, f"bucket={b}", f"attempt={attempt}")
                df.write.partitionBy(*PARTITIONS).parquet(out)
            # The commit, written last, records the workbooks of the bucket as complete.
            summary(outputs).coalesce(1).write.parquet(self._p("commits", f"bucket={b}", f"attempt={attempt}"))
            discard(outputs)

        with ThreadPoolExecutor(TOGETHER) as pool:
            list(pool.map(extract, todo))
        return len(todo)

    def table(self, name: str, schema) -> DataFrame:
        """A silver table as the union of the committed attempts of every bucket."""
        paths = [self._p("facts", name, f"bucket={b}", f"attempt={a}") for b, a in self.committed_attempts()]
        parts = [self.spark.read.schema(schema).option("basePath", p).parquet(p) for p in paths]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def summary(self) -> DataFrame:
        attempts = self.spark.createDataFrame(self.committed_attempts(), "bucket int, attempt string")
        return self.committed().join(attempts, ["bucket", "attempt"]).select(*SUMMARY_SCHEMA.names)


# ---- Bronze crawl sink ------------------------------------------------------------------------

def bronze_files(manifest: DataFrame) -> DataFrame:
    """One file per object key: the 'ok' row with the greatest seq of its office (the last one written)."""
    ok = manifest.where((F.col("status") == "ok") & F.col("object_key").isNotNull())
    best = F.max(F.struct("seq", "office_id", "year", "month", "file_name", "content"))
    g = ok.groupBy("object_key").agg(best.alias("_b"))
    return g.select("object_key", *[F.col(f"_b.{c}").alias(c) for c in
                                    ("office_id", "year", "month", "file_name", "content", "seq")])


def store_bronze(manifest: DataFrame, store_root: str, resume: bool = True) -> DataFrame:
    """Store every downloaded attachment under its object key; returns the rows not stored.

    With ``resume`` only keys are written that the store lacks or holds with other
    bytes, which serves restarts after a stop as well as reruns with newer
    downloads; without it every key is written again.  For readers a new version
    replaces the old one.
    """
    files = bronze_files(manifest)
    spark = manifest.sparkSession
    if resume and exists(spark, store_root):
        held = B.current_versions(B.read_objects(spark, store_root)).select(
            F.col("path").alias("object_key"), F.sha2("content", 256).alias("_digest"))
        files = files.withColumn("_digest", F.sha2("content", 256)).join(held, ["object_key", "_digest"], "left_anti")
    B.write_objects(files.select(F.col("object_key").alias("path"), "content", "year", "month"), store_root)
    return manifest.where((F.col("status") != "ok") | F.col("object_key").isNull()).select(
        "office_id", "seq", "object_key", "status")


def stored_objects(spark: SparkSession, store_root: str) -> DataFrame:
    """Current version of every stored object, with its office, period, file name, size and digest."""
    cur = B.current_versions(B.read_objects(spark, store_root))
    y, m = P.path_period("path")
    return cur.select(F.col("path").alias("object_key"), F.substring_index("path", "/", 1).alias("office_id"),
                      y.alias("year"), m.alias("month"), F.substring_index("path", "/", -1).alias("file_name"),
                      F.length("content").cast("long").alias("size"),
                      F.sha2("content", 256).alias("content_sha256"))
