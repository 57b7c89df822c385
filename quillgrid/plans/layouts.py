"""Following sheet layouts over the years: which roles were found, and where they changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgrid.functions.text import first_path_segment, fold_key
from quillgrid.operators.crawl import number_in_blocks
from quillgrid.session import materialize


def layout_drift(picks: DataFrame, stats: DataFrame) -> DataFrame:
    """Per office and year, over workbooks with a valid period: roles found and trade sheet names."""
    p = picks.where(F.col("valid")).withColumn("office_id", first_path_segment("path"))
    gdp_ok = (F.when(F.col("gdp_layout") == "single", F.col("gdp_name_sheet_idx").isNotNull())
              .otherwise(F.col("gdp_current_sheet_idx").isNotNull() & F.col("gdp_constant_sheet_idx").isNotNull()))
    q = F.col("quarter").isNotNull()
    names = stats.select("path", "sheet_idx", "sheet_name")
    chosen = (p.select("path", F.explode(F.array("import_sheet_idx", "export_sheet_idx")).alias("sheet_idx"))
              .where(F.col("sheet_idx").isNotNull()).join(names, ["path", "sheet_idx"])
              .groupBy("path").agg(F.collect_set("sheet_name").alias("_names")))
    p = p.join(chosen, "path", "left")
    g = p.groupBy("office_id", "year").agg(
        F.count("*").alias("n_workbooks"),
        F.count(F.when(F.col("import_sheet_idx").isNotNull(), 1)).alias("n_import"),
        F.count(F.when(F.col("export_sheet_idx").isNotNull(), 1)).alias("n_export"),
        F.count(F.when(q, 1)).alias("n_quarterly"),
        F.count(F.when(q & gdp_ok, 1)).alias("n_gdp"),
        F.count(F.when(q & F.col("investment_sheet_idx").isNotNull(), 1)).alias("n_investment"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("_names", F.array().cast("array<string>"))))))
        .alias("trade_sheet_names"),
    )
    return g


def layout_change_points(picks: DataFrame, stats: DataFrame, trade: DataFrame) -> DataFrame:
    """Paths where the chosen trade sheet's folded name or its set of label keys changed.

    Paths are numbered per office and role in per-year blocks and joined to
    their predecessor, so no step gathers a whole office into one task.
    """
    p = picks.where(F.col("valid")).withColumn("office_id", first_path_segment("path"))
    roles = p.select("office_id", "path", "year", "month", F.explode(F.array(
        F.struct(F.lit("import").alias("role"), F.col("import_sheet_idx").alias("sheet_idx")),
        F.struct(F.lit("export").alias("role"), F.col("export_sheet_idx").alias("sheet_idx")),
    )).alias("r")).select("office_id", "path", "year", "month", "r.role", "r.sheet_idx").where(
        F.col("sheet_idx").isNotNull())
    names = stats.select("path", "sheet_idx", fold_key("sheet_name").alias("name_key"))
    labels = (trade.select("path", F.col("flow").alias("role"), fold_key("label").alias("k"))
              .groupBy("path", "role").agg(F.array_sort(F.collect_set("k")).alias("labels")))
    r = (roles.join(names, ["path", "sheet_idx"]).join(labels, ["path", "role"], "left")
         .withColumn("labels", F.coalesce("labels", F.array().cast("array<string>"))))
    # Previous path of the same office and role: number the paths by (year, month, path) in
    # per-year blocks, then join each path to the one numbered just before it.
    r = number_in_blocks(materialize(r), ["office_id", "role"], "year", ["month", "path"], "_n")
    prev = r.select("office_id", "role", (F.col("_n") + 1).alias("_n"), F.col("path").alias("prev_path"),
                    F.col("name_key").alias("_pn"), F.col("labels").alias("_pl"))
    r = r.join(prev, ["office_id", "role", "_n"])
    out = r.select(
        "office_id", "role", "path", "year", "month", "prev_path",
        (F.col("name_key") != F.col("_pn")).alias("name_changed"),
        F.size(F.array_except("labels", "_pl")).cast("long").alias("n_added"),
        F.size(F.array_except("_pl", "labels")).cast("long").alias("n_removed"),
    )
    return out.where(F.col("name_changed") | (F.col("n_added") > 0) | (F.col("n_removed") > 0))
