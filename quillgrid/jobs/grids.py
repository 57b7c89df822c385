"""Jobs over decoded workbook grids (the ``sheet_rows`` table under a data root).

Each job takes ``(spark, root)``, reads the tables it needs under ``root``
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.functions import periods as P
from quillgrid.functions.text import cell_text, fold_key
from quillgrid.operators import grid as G
from quillgrid.operators.locate import ROLE_RULES, sheet_candidates
from quillgrid.plans import layouts as LY
from quillgrid.plans import workbook_similarity as WS
from quillgrid.plans.extract import Workbooks
from quillgrid.session import configure
from quillgrid.sources.tables import read_table, shuffle_partitions


def workbooks(spark: SparkSession, root: str, table: str = "sheet_rows", reports: Callable[[Column, Column], Column] | None = None) -> Workbooks:
    """The extraction over a table of decoded grids, its shuffle sized from the table's bytes.

    `reports`, a condition on report year and month, keeps other workbooks out of the shuffle.
    """
    configure(spark)
    rows = read_table(spark, root, table)
    if reports:
        year, month = P.path_period("path")
        rows = rows.where(P.period_valid(year, month) & reports(year, month))
    return Workbooks(rows, n_partitions=shuffle_partitions(spark, root, table))


def quarterly(spark: SparkSession, root: str) -> Workbooks:
    """The extraction over workbooks of quarter-end months, the only ones with GDP and investment sheets."""
    return workbooks(spark, root, reports=lambda year, month: month % 3 == 0)


def report_paths(spark: SparkSession, root: str) -> DataFrame:
    """(path, year, month) of every decoded workbook with a valid report period."""
    year, month = P.path_period("path")
    paths = read_table(configure(spark), root, "sheet_rows").select("path").distinct()
    return paths.select("path", year.alias("year"), month.alias("month")).where(P.period_valid("year", "month"))


def period_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Report year and month of every stored or decoded workbook path."""
    paths = (read_table(spark, root, "report_files").select("path")
             .unionByName(read_table(spark, root, "sheet_rows").select("path")).distinct())
    y, m = P.path_period("path")
    return paths.select("path", y.alias("year"), m.alias("month")).withColumn(
        "valid", P.period_valid("year", "month"))


def quarterly_reports(spark: SparkSession, root: str) -> DataFrame:
    p = report_paths(spark, root).withColumn("quarter", P.quarter_of("month"))
    return p.where(F.col("quarter").isNotNull())


def gdp_layout(spark: SparkSession, root: str) -> DataFrame:
    return quarterly_reports(spark, root).select("path", "year", "quarter", P.gdp_layout("year", "quarter").alias("layout"))


def trade_layout(spark: SparkSession, root: str) -> DataFrame:
    return report_paths(spark, root).withColumn("layout", P.trade_layout("year", "month"))


def cell_kind(spark: SparkSession, root: str) -> DataFrame:
    return G.cell_kind(workbooks(spark, root).rows)


def pick_columns(spark: SparkSession, root: str) -> DataFrame:
    return G.pick_columns(workbooks(spark, root).rows, label=1, measures=(2, 3))


def unpivot_periods(spark: SparkSession, root: str) -> DataFrame:
    wb = workbooks(spark, root)
    picked = G.pick_columns(wb.rows, label=1, measures=(2, 3))
    periods = wb.picks.where(F.col("valid")).select("path", "year", "month")
    return G.unpivot_periods(picked.join(periods, "path"))


def coalesce_label(spark: SparkSession, root: str) -> DataFrame:
    return workbooks(spark, root).rows.select(*G.ROW_KEYS, G.coalesce_label().alias("label"))


def rewrite_labels(spark: SparkSession, root: str) -> DataFrame:
    rows = workbooks(spark, root).rows.where(cell_text(1).isNotNull())
    out = rows.select(*G.ROW_KEYS, cell_text(1).alias("label")).withColumn(
        "new_label", G.rewrite_labels(F.col("label")))
    return out.withColumn("changed", F.col("new_label") != F.col("label"))


def override_label_at(spark: SparkSession, root: str) -> DataFrame:
    b = workbooks(spark, root).bodies
    hit = b.where((F.col("role") == "import") & (F.col("trade_layout") == "legacy")
                  & (F.col("row_no") == G.LEGACY_COMPLETE_CAR_ROW))
    return hit.select("path", "sheet_idx", "row_idx", cell_text(1).alias("old_label"),
                      F.lit(G.LEGACY_COMPLETE_CAR_LABEL).alias("new_label"))


def trim_to_first_text(spark: SparkSession, root: str) -> DataFrame:
    return G.trim_to_first_text(workbooks(spark, root).rows, col=1)


def trim_after_marker(spark: SparkSession, root: str) -> DataFrame:
    return G.marker_stats(workbooks(spark, root).rows)


def drop_trailing_rows(spark: SparkSession, root: str) -> DataFrame:
    return G.drop_trailing_rows(workbooks(spark, root).rows, n=1).select(*G.ROW_KEYS)


def renumber_rows(spark: SparkSession, root: str) -> DataFrame:
    body = G.after_marker(workbooks(spark, root).rows, G.TRADE_MARKER)
    return G.renumber_rows(body).select(*G.ROW_KEYS, "row_no")


def fold_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sheet name and cell text with its folded and strict keys."""
    rows = read_table(spark, root, "sheet_rows")
    names = rows.select(F.col("sheet_name").alias("text"))
    texts = rows.select(F.explode("cells.text").alias("text"))
    distinct = names.unionByName(texts).where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", fold_key("text").alias("key"), fold_key("text", map_d=False).alias("key_strict"))


def sheet_by_name(spark: SparkSession, root: str) -> DataFrame:
    p = workbooks(spark, root).picks
    return p.select("path", F.col("gdp_name_sheet_idx").alias("gdp_sheet_idx"), F.col("n_gdp_name").alias("n_gdp"),
                    "ttxh_sheet_idx", "n_ttxh")


def classify_sheets(spark: SparkSession, root: str) -> DataFrame:
    p = workbooks(spark, root).picks
    return p.select("path", "import_sheet_idx", "n_import", "export_sheet_idx", "n_export")


def sheet_by_title(spark: SparkSession, root: str) -> DataFrame:
    p = workbooks(spark, root).picks
    return p.select("path", F.col("gdp_current_sheet_idx").alias("current_sheet_idx"),
                    F.col("gdp_constant_sheet_idx").alias("constant_sheet_idx"))


def sheet_by_title_tokens(spark: SparkSession, root: str) -> DataFrame:
    p = workbooks(spark, root).picks
    return p.select("path", F.col("investment_sheet_idx").alias("invest_sheet_idx"),
                    F.col("investment_strict_sheet_idx").alias("invest_sheet_idx_strict"))


def missing_sheets(spark: SparkSession, root: str) -> DataFrame:
    return workbooks(spark, root).missing_sheets()


def sheet_unit(spark: SparkSession, root: str) -> DataFrame:
    return workbooks(spark, root).sheet_unit()


def probe_header(spark: SparkSession, root: str) -> DataFrame:
    return workbooks(spark, root).probe_header()


def ambiguous_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks where a role's rule accepts several sheets, with the one it picks."""
    wb = workbooks(spark, root)
    cand = sheet_candidates(wb.stats).where(F.col("role") != "investment_strict")
    last = F.create_map(*[x for role, (_, lst) in ROLE_RULES.items() for x in (F.lit(role), F.lit(lst))])
    g = cand.groupBy("path", "role").agg(
        F.count("*").alias("n_candidates"),
        F.min("sheet_idx").alias("_min"), F.max("sheet_idx").alias("_max"),
        F.array_sort(F.collect_list(F.struct("sheet_idx", "sheet_name"))).alias("_c"),
    ).where(F.col("n_candidates") >= 2)
    return g.select(
        "path", "role", "n_candidates",
        F.when(last[F.col("role")], F.col("_max")).otherwise(F.col("_min")).alias("chosen_sheet_idx"),
        F.transform("_c", lambda x: x.getField("sheet_name")).alias("candidate_names"),
    )


def gdp_single(spark: SparkSession, root: str) -> DataFrame:
    return quarterly(spark, root).gdp_single()


def gdp_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return quarterly(spark, root).gdp_quarterly()


def gdp_annual(spark: SparkSession, root: str) -> DataFrame:
    return quarterly(spark, root).gdp_annual()


def gdp(spark: SparkSession, root: str) -> DataFrame:
    return quarterly(spark, root).gdp()


def trade_current(spark: SparkSession, root: str) -> DataFrame:
    return workbooks(spark, root, reports=lambda y, m: P.trade_layout(y, m) == "current").trade_current()


def trade_legacy(spark: SparkSession, root: str) -> DataFrame:
    return workbooks(spark, root, reports=lambda y, m: P.trade_layout(y, m) == "legacy").trade_legacy()


def trade(spark: SparkSession, root: str) -> DataFrame:
    return workbooks(spark, root).trade()


def investment_by_title(spark: SparkSession, root: str) -> DataFrame:
    return quarterly(spark, root).investment_by_title()


def investment_by_name(spark: SparkSession, root: str) -> DataFrame:
    return quarterly(spark, root).investment_by_name()


def duplicate_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks stored under more than one path with identical decoded content."""
    configure(spark)
    return WS.duplicate_workbooks(read_table(spark, root, "sheet_rows"))


def layout_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per office and year: how often each sheet role was found."""
    wb = workbooks(spark, root)
    return LY.layout_drift(wb.picks, wb.stats)


def layout_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Reports where an office's chosen trade sheet name or commodity list changed."""
    wb = workbooks(spark, root)
    return LY.layout_change_points(wb.picks, wb.stats, wb.trade())


def near_duplicate_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks whose decoded content is nearly identical (re-issued reports with a few corrections)."""
    configure(spark)
    return WS.near_duplicate_workbooks(read_table(spark, root, "sheet_rows"))
