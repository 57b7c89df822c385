"""Jobs over the bronze store of workbooks (``report_files`` under a data root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quillgrid.jobs.crawl import crawl
from quillgrid.operators.locate import is_trade_sheet
from quillgrid.plans.extract import Workbooks
from quillgrid.plans.refresh import MaintainedStore
from quillgrid.session import configure, materialize, new_output_dir
from quillgrid.sources import bronze as B
from quillgrid.sources import versions as V
from quillgrid.sources.tables import read_table


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    configure(spark)
    return B.list_objects(read_table(spark, root, "report_files"), prefix)


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return B.scan_workbooks(read_table(spark, root, "report_files")).drop("content")


def sheet_catalog(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    cur = B.current_versions(read_table(spark, root, "report_files"))
    return B.sheet_catalog(B.decode(cur))


def read_sheet_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Grid rows of every current workbook; unreadable ones go to the table `issues` under `out_dir`."""
    configure(spark)
    decoded = materialize(B.decode(B.current_versions(read_table(spark, root, "report_files"))))
    write_issues(decoded, out_dir or new_output_dir(spark, "sheet-rows"))
    return B.sheet_rows(decoded)


def write_issues(decoded: DataFrame, out_dir: str) -> None:
    B.unreadable(decoded).write.mode("overwrite").parquet(os.path.join(out_dir, "issues"))


def trade_from_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Trade facts of all workbook files under a folder, reading only sheets named like imports or exports.

    Files that are not readable workbooks go to the table `issues` under `out_dir`.
    """
    configure(spark)
    decoded = materialize(B.decode(B.workbook_files(spark, folder), is_trade_sheet))
    write_issues(decoded, out_dir or new_output_dir(spark, "trade-files"))
    return Workbooks(B.sheet_rows(decoded).drop("year", "month")).trade()


def store_versions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Index all stored workbook versions; a later run with the same `out_dir` reads only new ones."""
    configure(spark)
    index = os.path.join(out_dir or new_output_dir(spark, "versions"), "index")
    V.index_versions(read_table(spark, root, "report_files"), index)
    return V.version_history(V.read_index(spark, index))


def monthly_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store a new crawl's attachments and redo only the workbooks that are new or changed.

    The store starts from `report_files`, which is only read; what is added, the version index
    and the fact tables lie under `out_dir`, where the next refresh goes on from them.
    """
    store = MaintainedStore(read_table(configure(spark), root, "report_files"), out_dir or new_output_dir(spark, "refresh"))
    return store.refresh(crawl(spark, root).manifest(), read_table(spark, root, "downloads"))
