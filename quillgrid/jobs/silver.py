"""Jobs that write silver fact tables and bronze objects into a fresh folder under the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.jobs.crawl import crawl
from quillgrid.jobs.grids import workbooks
from quillgrid.plans import silver as S
from quillgrid.plans.refile import refile
from quillgrid.session import configure, materialize, new_output_dir
from quillgrid.sources import bronze as B
from quillgrid.sources.tables import input_bytes, read_table, table_path

# Compressed sheet_rows bytes per bucket of the resumable extraction, and bounds on the bucket count.
BUCKET_BYTES = 32 * 1024 ** 3
MIN_BUCKETS = 4
MAX_BUCKETS = 4096


def write_silver(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Extract gdp, trade, investment and issues from sheet_rows and write them as silver tables."""
    out = out_dir or new_output_dir(spark, "silver")
    outputs = S.extract_outputs(workbooks(spark, root))
    S.write_silver(S.split_outputs(outputs), S.workbooks_of(outputs), out)
    return S.written_counts(outputs)


def extract_all_from_grids(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run every extractor on the decoded grids, write the silver tables, report rows per workbook."""
    out = out_dir or new_output_dir(spark, "grids")
    outputs = S.extract_outputs(workbooks(spark, root))
    S.write_silver(S.split_outputs(outputs), S.workbooks_of(outputs), out)
    return S.summary(outputs)


def extract_all(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Entry point over the bronze store: decode every current workbook once, extract, write, summarise."""
    configure(spark)
    current = B.current_versions(read_table(spark, root, "report_files"))
    return S.extract_files(current, out_dir or new_output_dir(spark, "extract"))


def resume_extraction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Extraction that stops after a third of its workbook buckets, then restarts and completes.

    Buckets are sized from the input (about BUCKET_BYTES of sheet_rows each),
    so a restart loses at most the work of the few buckets under way.
    """
    configure(spark)
    out = out_dir or new_output_dir(spark, "resume")
    need = -(-input_bytes(spark, table_path(root, "sheet_rows")) // BUCKET_BYTES)
    job = S.ResumableExtraction(spark, out, n_buckets=int(min(max(need, MIN_BUCKETS), MAX_BUCKETS)))
    rows = read_table(spark, root, "sheet_rows")
    job.run(rows, max_buckets=max(1, job.n_buckets // 3))
    job.run(rows)
    return job.summary()


def quarantine_measures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Measure cells holding text instead of a number, written to their own table."""
    out = out_dir or new_output_dir(spark, "quarantine")
    q = workbooks(spark, root).quarantined_measures()
    q.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def statistics_figures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every figure of the sheets that no other extractor reads, written by report period."""
    out = os.path.join(out_dir or new_output_dir(configure(spark), "statistics"), "statistics")
    wb = workbooks(spark, root)
    figures = wb.other_figures()
    S.replace_workbooks(figures, wb.report_periods(), out)
    return spark.read.schema(figures.schema).parquet(out)


def recover_text_figures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Facts that gain a number which their sheet holds as text; all facts are written with those numbers in place."""
    out = out_dir or new_output_dir(configure(spark), "recovered")
    wb = workbooks(spark, root)
    facts = materialize(S.recovered(wb.facts_with_texts()))
    tables = S.split_outputs(facts)
    for name in ("gdp", "trade", "investment"):
        S.replace_workbooks(tables[name], wb.report_periods(), os.path.join(out, name))
    return facts.where("gained").select(
        F.col("table").alias("subject"), F.coalesce("price_basis", "flow", F.lit("")).alias("part"), "path", "year",
        "quarter", "month", "row_no", "label", "value", "quantity", "value_text", "quantity_text")


def refile_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store a crawl's attachments, then file each workbook under the report month that its own sheets name."""
    out = out_dir or new_output_dir(configure(spark), "refile")
    crawl_to_bronze(spark, root, os.path.join(out, "crawled"))
    return refile(B.read_objects(spark, os.path.join(out, "crawled", "store")), os.path.join(out, "refiled"))


def crawl_to_bronze(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store each report's downloaded attachment under its object key; return what the store holds."""
    out = out_dir or new_output_dir(spark, "bronze")
    store = os.path.join(out, "store")
    m = crawl(spark, root).manifest(with_content=True)
    not_stored = S.store_bronze(m, store, resume=True)
    not_stored.write.mode("overwrite").parquet(os.path.join(out, "not_stored"))
    return S.stored_objects(spark, store)
