"""Time series and revisions built from the extracted facts.

Labels are not keys: they repeat inside a sheet and change spelling between
reports.  A series is therefore identified by the office, the folded label
key and its occurrence number (``occ``): the 1-based rank, by ``row_no``, of
the row among rows of the same workbook and period with the same key.  When
several reports give the same period, the latest report wins.

All operators are aggregations or windows keyed by the series key, a fine
key with no hot values; a coarse key such as the office alone is only used
after the data is reduced to one row per series and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.functions.text import first_path_segment, fold_key

TOP_N = 10
# Folded units in the headings of trade values.
THOUSAND_USD = "nghinusd"
MILLION_USD = "trieuusd"


def with_series_keys(facts: DataFrame, period: list[str], extra: list[str] = ()) -> DataFrame:
    """Add office_id, label_key and occ (rank by row_no among same path, period, extra and key)."""
    f = facts.withColumn("office_id", first_path_segment("path")).withColumn("label_key", fold_key("label"))
    w = Window.partitionBy("path", *extra, *period, "label_key").orderBy("row_no")
    return f.withColumn("occ", F.row_number().over(w).cast("int"))


def report_order(facts: DataFrame) -> Column:
    """Ordering of reports: later report first, then greater path."""
    return F.struct((F.col("report_year") * 100 + F.col("report_month")).alias("r"), F.col("path").alias("p"))


def latest_per(facts: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the columns of the row from the latest report (ties: greatest path)."""
    best = F.max(F.struct(report_order(facts).alias("_o"), *[F.col(c) for c in cols]))
    g = facts.groupBy(*keys).agg(best.alias("_b"))
    return g.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def pct_change(value: Column, prev: Column) -> Column:
    return F.when(value.isNotNull() & prev.isNotNull() & (prev != 0), 100 * (value / prev - 1))


# ---- Trade -----------------------------------------------------------------------------------

SERIES_KEYS = ["office_id", "flow", "label_key", "occ", "year", "month"]


def trade_monthly_series(trade: DataFrame) -> DataFrame:
    t = with_series_keys(trade, ["year", "month"], ["flow"])
    s = latest_per(t, SERIES_KEYS, ["label", "quantity", "value", "path"])
    return s.withColumnRenamed("path", "source_path")


def trade_in_usd(trade: DataFrame) -> DataFrame:
    """The monthly series in million USD, by the unit that heads each figure's own column.

    `trade` holds facts with headings; a figure under a heading without a known unit has no
    value in million USD.
    """
    t = with_series_keys(trade, ["year", "month"], ["flow"])
    s = latest_per(t, SERIES_KEYS, ["label", "value_heading", "value", "path"])
    unit = fold_key("value_heading")
    value = F.when(unit.contains(THOUSAND_USD), F.col("value") / 1000).when(unit.contains(MILLION_USD), F.col("value"))
    return s.select(*SERIES_KEYS, "label", F.col("value_heading").alias("unit_text"), value.alias("value_musd"),
                    F.col("path").alias("source_path"))


def trade_yoy_growth(series: DataFrame) -> DataFrame:
    prev = series.select("office_id", "flow", "label_key", "occ", (F.col("year") + 1).alias("year"), "month",
                         F.col("value").alias("prev_value"))
    j = series.select(*SERIES_KEYS, "value").join(prev, SERIES_KEYS)
    return j.withColumn("growth_pct", pct_change(F.col("value"), F.col("prev_value")))


def top_commodities(series: DataFrame, n: int = TOP_N) -> DataFrame:
    w = Window.partitionBy("office_id", "flow", "year", "month").orderBy(
        F.col("value").desc(), F.col("label_key"), F.col("occ"))
    ranked = series.where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("office_id", "flow", "year", "month", "rank", "label_key",
                                                   "occ", "label", "value")


def trade_balance(series: DataFrame) -> DataFrame:
    f = F.col("flow")
    g = series.groupBy("office_id", "year", "month").agg(
        F.sum(F.when(f == "export", F.col("value"))).alias("export_value"),
        F.sum(F.when(f == "import", F.col("value"))).alias("import_value"),
        F.count(F.when(f == "export", 1)).alias("n_export"),
        F.count(F.when(f == "import", 1)).alias("n_import"),
    )
    return g.select("office_id", "year", "month", "export_value", "import_value",
                    (F.col("export_value") - F.col("import_value")).alias("balance"), "n_export", "n_import")


def _months_since_report(df: DataFrame) -> Column:
    return (df["report_year"] * 12 + df["report_month"]) - (df["year"] * 12 + df["month"])


def trade_revisions(trade: DataFrame) -> DataFrame:
    """First figure for a month (its own report) against the next month's report's figure."""
    t = with_series_keys(trade, ["year", "month"], ["flow"])
    lag = _months_since_report(t)
    cols = ["value", "quantity", "path"]

    def pick(df: DataFrame, prefix: str) -> DataFrame:
        best = F.max(F.struct(F.col("path"), F.col("value"), F.col("quantity")))
        g = df.groupBy(*SERIES_KEYS).agg(best.alias("_b"))
        return g.select(*SERIES_KEYS, F.col("_b.value").alias(f"{prefix}_value"),
                        F.col("_b.quantity").alias(f"{prefix}_quantity"))

    first = pick(t.where(lag == 0), "first")
    revised = pick(t.where(lag == 1), "revised")
    j = first.join(revised, SERIES_KEYS)
    return j.select(*SERIES_KEYS, "first_value", "revised_value",
                    (F.col("revised_value") - F.col("first_value")).alias("delta"), "first_quantity",
                    "revised_quantity")


# ---- GDP -------------------------------------------------------------------------------------

def gdp_with_keys(gdp: DataFrame) -> DataFrame:
    return with_series_keys(gdp, ["year", "quarter"], ["price_basis"])


def derive_q4(gdp: DataFrame, cumulative: bool = False) -> DataFrame:
    """Q4 = whole year - Q1 - Q2 - Q3 per office, basis and series, from the latest report of each period.

    With ``cumulative``, the figures given for the quarters run from January: Q4 is the whole
    year minus the nine-month figure, and Q2 and Q3 are split out as well.
    """
    g = gdp_with_keys(gdp)
    keys = ["office_id", "price_basis", "label_key", "occ", "year"]
    latest = latest_per(g, [*keys, "quarter"], ["value"])
    q = F.col("quarter")
    w = latest.groupBy(*keys).agg(
        F.max(F.when(q.isNull(), F.struct(F.lit(1).alias("h"), F.col("value").alias("v")))).alias("_a"),
        *[F.max(F.when(q == i, F.struct(F.lit(1).alias("h"), F.col("value").alias("v")))).alias(f"_q{i}")
          for i in (1, 2, 3)],
    )
    out = w.where(F.col("_a.v").isNotNull()).select(
        *keys, F.col("_a.v").alias("annual"), *[F.col(f"_q{i}.v").alias(f"q{i}") for i in (1, 2, 3)])
    if cumulative:
        return out.select(*keys, "annual", "q1", (F.col("q2") - F.col("q1")).alias("q2"),
                          (F.col("q3") - F.col("q2")).alias("q3"), (F.col("annual") - F.col("q3")).alias("q4"))
    return out.withColumn("q4", F.col("annual") - F.col("q1") - F.col("q2") - F.col("q3"))


def gdp_growth(gdp: DataFrame) -> DataFrame:
    g = gdp_with_keys(gdp.where((F.col("price_basis") == "constant") & F.col("quarter").isNotNull()))
    keys = ["office_id", "label_key", "occ", "year", "quarter"]
    latest = latest_per(g, keys, ["value"])
    prev = latest.select("office_id", "label_key", "occ", (F.col("year") + 1).alias("year"), "quarter",
                         F.col("value").alias("prev_value"))
    j = latest.join(prev, keys)
    return j.withColumn("growth_pct", pct_change(F.col("value"), F.col("prev_value")))


# ---- Investment ------------------------------------------------------------------------------

INV_KEYS = ["office_id", "label_key", "occ", "year", "quarter"]


def _investment_own_next(investment: DataFrame) -> tuple[DataFrame, DataFrame]:
    i = with_series_keys(investment, ["year", "quarter"])
    lag = (F.col("report_year") * 4 + F.col("report_month") / 3) - (F.col("year") * 4 + F.col("quarter"))

    def pick(df: DataFrame, prefix: str) -> DataFrame:
        best = F.max(F.struct(F.col("path"), F.col("value"), F.col("prev_is_quarter")))
        g = df.groupBy(*INV_KEYS).agg(best.alias("_b"))
        return g.select(*INV_KEYS, F.col("_b.value").alias(f"{prefix}_value"),
                        F.col("_b.prev_is_quarter").alias(f"{prefix}_piq"), F.lit(True).alias(f"{prefix}_row"))

    return pick(i.where(lag == 0), "own"), pick(i.where(lag == 1), "next")


def backfill_quarters(investment: DataFrame) -> DataFrame:
    own, nxt = _investment_own_next(investment)
    nxt = nxt.where(F.coalesce(F.col("next_piq"), F.lit(True)))
    j = own.join(nxt, INV_KEYS, "full")
    own_v = F.col("own_value")
    backfilled = own_v.isNull() & F.coalesce(F.col("next_row"), F.lit(False))
    return j.select(*INV_KEYS, F.when(backfilled, F.col("next_value")).otherwise(own_v).alias("value"),
                    backfilled.alias("is_backfilled"))


def investment_revisions(investment: DataFrame) -> DataFrame:
    own, nxt = _investment_own_next(investment)
    j = own.join(nxt, INV_KEYS)
    est, real = F.col("own_value"), F.col("next_value")
    rev = real - est
    return j.select(*INV_KEYS, est.alias("estimate"), real.alias("realised"), rev.alias("revision"),
                    F.when(est.isNotNull() & real.isNotNull() & (est != 0), 100 * rev / est).alias("revision_pct"))


# ---- Labels ----------------------------------------------------------------------------------

def subject_labels(gdp: DataFrame, trade: DataFrame, investment: DataFrame) -> DataFrame:
    cols = ["path", "label", "report_year", "report_month"]
    return (gdp.select(F.lit("gdp").alias("subject"), *cols)
            .unionByName(trade.select(F.lit("trade").alias("subject"), *cols))
            .unionByName(investment.select(F.lit("investment").alias("subject"), *cols)))


def label_catalog(labels: DataFrame) -> DataFrame:
    rep = F.col("report_year") * 100 + F.col("report_month")
    l = labels.withColumn("label_key", fold_key("label"))
    return l.groupBy("subject", "label_key").agg(
        F.count("*").alias("n_rows"), F.count_distinct("path").alias("n_paths"),
        F.array_sort(F.collect_set("label")).alias("spellings"),
        F.min(rep).cast("int").alias("first_report"), F.max(rep).cast("int").alias("last_report"),
    )


def approx_distinct_labels(labels: DataFrame, rsd: float = 0.01) -> DataFrame:
    l = labels.where(F.col("label").isNotNull()).withColumn("office_id", first_path_segment("path"))
    return l.groupBy("office_id", "subject").agg(
        F.approx_count_distinct(fold_key("label"), rsd).cast("double").alias("approx_labels"))


def approx_value_quantiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    s = series.where(F.col("value").isNotNull())
    g = s.groupBy("flow", "label_key").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_p"),
    )
    return g.select("flow", "label_key", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
