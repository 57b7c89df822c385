"""Moving stored workbooks to the report month that their own sheets name.

A crawl counts report months down the archive's listing, so one report missing or listed
twice shifts all that follow.  The titles in a workbook's first column tell its month, and
the one that most of them name decides.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.functions import periods as P
from quillgrid.functions.text import cell_text, plain_letters
from quillgrid.session import discard, materialize
from quillgrid.sources import bronze as B

# "tháng M năm YYYY" without its accents.
MONTH_PHRASE = r"(?U)thang\s+(0?[1-9]|1[0-2])\s+nam\s+([0-9]{4})(?![0-9])"


def own_periods(decoded: DataFrame) -> DataFrame:
    """(path, sheet_year, sheet_month) that most first-column cells of a workbook name; the latest of equals."""
    title = plain_letters(cell_text(0))
    named = decoded.where(F.col("row_idx").isNotNull()).select("path", title.alias("title")).where(F.col("title").rlike(MONTH_PHRASE))
    part = lambda i: F.regexp_extract("title", MONTH_PHRASE, i).cast("int")
    votes = named.groupBy("path", part(2).alias("sheet_year"), part(1).alias("sheet_month")).count()
    best = votes.groupBy("path").agg(F.max(F.struct("count", "sheet_year", "sheet_month")).alias("_b"))
    return best.select("path", "_b.sheet_year", "_b.sheet_month")


def refile(objects: DataFrame, out_root: str) -> DataFrame:
    """Write the current workbooks of a store under their final keys; returns where each of them went.

    Of workbooks with one final key, the one that already has it stays, else the one with the
    greatest old key; the others go to the table `displaced`.  The new store is `store` under `out_root`.
    """
    files = materialize(B.current_versions(objects))
    periods = own_periods(B.decode(files))
    moved = files.select("path").join(periods, "path", "left")
    named = P.object_key(F.substring_index("path", "/", 1), "sheet_year", "sheet_month", F.substring_index("path", "/", -1))
    moved = moved.withColumn("final_key", F.coalesce(named, "path"))
    first = F.row_number().over(Window.partitionBy("final_key").orderBy(F.desc(F.col("path") == F.col("final_key")), F.desc("path")))
    moved = materialize(moved.withColumn("is_stored", first == 1))
    new_year, new_month = P.path_period("final_key")
    kept = files.select("path", "content").join(moved.where("is_stored"), "path")
    B.write_objects(kept.select(F.col("final_key").alias("path"), "content", new_year.alias("year"), new_month.alias("month")),
                    os.path.join(out_root, "store"))
    result = moved.select(F.col("path").alias("object_key"), "sheet_year", "sheet_month", "final_key", "is_stored")
    result.where("NOT is_stored").write.mode("overwrite").parquet(os.path.join(out_root, "displaced"))
    discard(files)
    return result
