"""Jobs that build series, revisions and catalogues from the facts extracted from ``sheet_rows``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.jobs.grids import quarterly, workbooks
from quillgrid.plans import anomalies as AN
from quillgrid.plans import labels as LA
from quillgrid.plans import merge as M
from quillgrid.plans import roles as RO
from quillgrid.plans import series as S
from quillgrid.plans.forecast import forecast_values
from quillgrid.session import configure, new_output_dir


def trade_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return S.trade_monthly_series(workbooks(spark, root).trade())


def trade_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return S.trade_yoy_growth(trade_monthly_series(spark, root))


def top_commodities(spark: SparkSession, root: str) -> DataFrame:
    return S.top_commodities(trade_monthly_series(spark, root))


def trade_balance(spark: SparkSession, root: str) -> DataFrame:
    return S.trade_balance(trade_monthly_series(spark, root))


def trade_revisions(spark: SparkSession, root: str) -> DataFrame:
    return S.trade_revisions(workbooks(spark, root).trade())


def derive_q4(spark: SparkSession, root: str) -> DataFrame:
    return S.derive_q4(quarterly(spark, root).gdp())


def split_cumulative_gdp(spark: SparkSession, root: str) -> DataFrame:
    """Single quarters of GDP from figures that run from January."""
    return S.derive_q4(quarterly(spark, root).gdp(), cumulative=True)


def trade_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """The monthly trade series in million USD throughout, each figure by its own sheet's unit."""
    return S.trade_in_usd(workbooks(spark, root).trade_with_headings())


def forecast_trade(spark: SparkSession, root: str) -> DataFrame:
    """Trade values of monthly reporters for the next half year, and for the last one as a test."""
    return forecast_values(S.trade_in_usd(workbooks(spark, root, "monthly_rows").trade_with_headings()))


def apply_reissues(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the series of all figures, merge re-issued workbooks into it, and list what they add or change."""
    series = os.path.join(out_dir or new_output_dir(configure(spark), "reissues"), "series")
    M.merge_series(M.series_entries(workbooks(spark, root).outputs(), reissued=False), series)
    return M.merge_series(M.series_entries(workbooks(spark, root, "reissued_rows").outputs(), reissued=True), series)


def gdp_growth(spark: SparkSession, root: str) -> DataFrame:
    return S.gdp_growth(quarterly(spark, root).gdp())


def backfill_quarters(spark: SparkSession, root: str) -> DataFrame:
    return S.backfill_quarters(quarterly(spark, root).investment_by_title())


def investment_revisions(spark: SparkSession, root: str) -> DataFrame:
    return S.investment_revisions(quarterly(spark, root).investment_by_title())


def _labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the gdp, trade and investment facts, from one pass over the grid."""
    o = workbooks(spark, root).outputs().where(F.col("table").isin("gdp", "trade", "investment"))
    return o.select(F.col("table").alias("subject"), "path", "label", "report_year", "report_month")


def label_catalog(spark: SparkSession, root: str) -> DataFrame:
    return S.label_catalog(_labels(spark, root))


def approx_distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_labels(_labels(spark, root))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_value_quantiles(trade_monthly_series(spark, root))


def label_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    """Labels linked across years by spelling and by renamed lines at the same position."""
    wb = workbooks(spark, root)
    return LA.label_alias_groups(LA.positioned_labels(wb.gdp(), wb.trade(), wb.investment_by_title()))


def sheet_role_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Roles learned from rule-placed sheets, predicted for every sheet (held-out sheets marked)."""
    return RO.sheet_role_classifier(workbooks(spark, root).frame)


def anomalous_figures(spark: SparkSession, root: str) -> DataFrame:
    """Figures that break sharply from their own series (unit changes, typing errors)."""
    wb = workbooks(spark, root)
    return AN.anomalous_figures(wb.trade(), wb.gdp(), wb.investment_by_title())
