"""A written series of all figures, kept up to date by merging further reports into it.

An entry is one office's line of one subject in one period.  Its figures come from the
latest report that gives them; among reports of one month a re-issue beats a first issue,
and then the greatest path wins.  Entries carry the report they came from, so a merge
needs only the written series and the new facts, whatever their order of arrival, and
merging the same facts again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.functions.text import first_path_segment, fold_key
from quillgrid.session import discard, exists, materialize

KEYS = ["office_id", "subject", "part", "year", "quarter", "month", "label_key", "occ"]
SERIES_SCHEMA = ("office_id string, subject string, part string, quarter int, month int, label_key string, occ int, "
                 "report int, reissued boolean, source_path string, value double, quantity double, year int")
ENTRY = ["report", "reissued", "source_path", "value", "quantity"]


def series_entries(outputs: DataFrame, reissued: bool) -> DataFrame:
    """The facts among the outputs of an extraction as series entries, one for each report that gives them."""
    facts = outputs.where(F.col("table").isin("gdp", "trade", "investment")).select(
        first_path_segment("path").alias("office_id"), F.col("table").alias("subject"),
        F.coalesce("price_basis", "flow", F.lit("")).alias("part"), "year", "quarter", "month",
        fold_key("label").alias("label_key"), "row_no", (F.col("report_year") * 100 + F.col("report_month")).alias("report"),
        F.lit(reissued).alias("reissued"), F.col("path").alias("source_path"), "value", "quantity")
    lines = Window.partitionBy("source_path", *KEYS[1:-1]).orderBy("row_no")
    return facts.withColumn("occ", F.row_number().over(lines)).select(*KEYS, *ENTRY)


def merge_series(entries: DataFrame, series_dir: str) -> DataFrame:
    """Merge entries into the written series; returns those that it added or changed, as a written table.

    The series is partitioned by year, and only years with new entries are read and written.
    """
    spark = entries.sparkSession
    new = materialize(entries)
    years = [r.year for r in new.select("year").distinct().collect()]
    held = spark.createDataFrame([], SERIES_SCHEMA)
    if exists(spark, series_dir):
        held = spark.read.schema(SERIES_SCHEMA).parquet(series_dir).where(F.col("year").isin(years))
    entry = F.struct(*ENTRY)
    both = held.select(*KEYS, entry.alias("new"), entry.alias("old")).unionByName(
        new.select(*KEYS, entry.alias("new")), allowMissingColumns=True)
    merged = materialize(both.groupBy(*KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new")))
    same = F.col("old.value").eqNullSafe(F.col("new.value")) & F.col("old.quantity").eqNullSafe(F.col("new.quantity"))
    changes = materialize(merged.where(F.col("old").isNull() | ~same).select(
        *KEYS, F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
        F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
        F.col("old.quantity").alias("old_quantity"), F.col("new.quantity").alias("new_quantity"), "new.source_path"))
    (merged.select(*KEYS, "new.*").hint("rebalance", "year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(series_dir))
    discard(new, merged)
    return changes
