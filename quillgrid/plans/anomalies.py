"""Flagging figures that break sharply from their series.

Typical causes are a change of unit (thousands against millions), a typing
error (a digit too many) or a misplaced decimal separator.  Each series (an
office's trade value or quantity per commodity, its GDP per sector and price
basis, or its investment per line; whole years apart from quarters) is
compared with its own median: a figure at least ``RATIO`` times above or
below it is flagged, and so is a figure that jumps by that ratio from both
its neighbours.  Medians and neighbours are windows keyed by the series, a
fine key, over the latest figure of each period.  The figures that a later
report replaced are held against the same median and neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.plans.series import gdp_with_keys, report_order, with_series_keys

RATIO = 10.0


# What tells one series from another, and one period of it from another.
SERIES = ["subject", "office_id", "measure", "label_key", "occ", "whole_year"]
PERIOD = ["year", "month", "quarter"]


def with_surroundings(series: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The figures that are set, with the median of their series and their neighbours."""
    w = Window.partitionBy(*keys)
    wo = w.orderBy(*order)
    return series.where(F.col("value").isNotNull()).select(
        "*", F.percentile_approx("value", 0.5, 10000).over(w).alias("series_median"),
        F.lag("value").over(wo).alias("prev_value"), F.lead("value").over(wo).alias("next_value"))


def breaks(s: DataFrame, ratio: float = RATIO) -> DataFrame:
    """The figures that are far from their surroundings, with the reason."""
    r = F.try_divide("value", "series_median")  # 0 and figures of the other sign are as far off as small ones
    v, before, after = (F.abs(c) for c in ("value", "prev_value", "next_value"))
    spike = (F.greatest(v, before, after) > 0) & (((v >= ratio * before) & (v >= ratio * after))
                                                  | ((v * ratio <= before) & (v * ratio <= after)))
    far = (r >= ratio) | (r <= 1 / ratio)
    reason = F.when(far & F.coalesce(spike, F.lit(False)), "spike_and_level").when(far, "level").when(spike, "spike")
    return s.withColumn("ratio_to_median", r).withColumn("reason", reason).where(F.col("reason").isNotNull())


def flag_breaks(series: DataFrame, keys: list[str], order: list[str], ratio: float = RATIO) -> DataFrame:
    return breaks(with_surroundings(series, keys, order), ratio)


def all_figures(trade: DataFrame, gdp: DataFrame, investment: DataFrame) -> DataFrame:
    """Every extracted figure of every report, one per row, with the keys of its series and period."""
    none = F.lit(None).cast("int")

    def figures(facts: DataFrame, subject: str, measure: Column, value: str, month: Column, quarter: Column) -> DataFrame:
        return facts.select(
            F.lit(subject).alias("subject"), "office_id", measure.alias("measure"), "label_key", "occ",
            (month.isNull() & quarter.isNull()).alias("whole_year"), "year", month.alias("month"), quarter.alias("quarter"),
            "label", F.col(value).alias("value"), "path", "report_year", "report_month").where(F.col("value").isNotNull())

    t = with_series_keys(trade, ["year", "month"], ["flow"])
    i = with_series_keys(investment, ["year", "quarter"])
    # Some reports give the quarter before theirs as a total since January.
    earlier = F.col("year") * 4 + F.col("quarter") < F.col("report_year") * 4 + F.col("report_month") / 3
    span = F.when(earlier & ~F.col("prev_is_quarter"), "to_date").otherwise("quarter")
    return (figures(t, "trade", F.col("flow"), "value", F.col("month"), none)
            .unionByName(figures(t, "trade", F.concat("flow", F.lit("_quantity")), "quantity", F.col("month"), none))
            .unionByName(figures(gdp_with_keys(gdp), "gdp", F.col("price_basis"), "value", none, F.col("quarter")))
            .unionByName(figures(i, "investment", span, "value", none, F.col("quarter"))))


def anomalous_figures(trade: DataFrame, gdp: DataFrame, investment: DataFrame) -> DataFrame:
    f = all_figures(trade, gdp, investment)
    periods = f.groupBy(*SERIES, *PERIOD).agg(F.max_by("value", report_order(f)).alias("value"),
                                              F.collect_list(F.struct("label", "value", "path")).alias("figures"))
    near = with_surroundings(periods, SERIES, PERIOD).drop("value")
    return breaks(near.select("*", F.inline("figures"))).select(
        "subject", "office_id", "measure", "label_key", "occ", *PERIOD, "label", "value", "series_median",
        "ratio_to_median", "prev_value", "next_value", "reason", "path")
