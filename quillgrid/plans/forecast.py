"""Half-year forecasts of monthly trade values.

The figure of the same month one, two or three years earlier is carried forward by how much
the series has grown since, and the median of the three is the forecast.  Growth is the
median ratio of the last twelve months to the same months back then, so single typing
errors, of which series hold some, move neither.

The same forecast is made from six months before an office's last month, to be held against
what the office reported since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ["office_id", "flow", "label_key", "occ"]
AHEAD = 6
YEARS = (1, 2, 3)
# A series takes part with so many figures in so many months before the forecast.
LEAST_FIGURES, RECENT = 12, 24


def median(values: Column) -> Column:
    """Median of an array's non-null numbers; NULL without any."""
    ordered = F.array_sort(F.array_compact(values))
    last = F.size(ordered) - 1
    return (F.get(ordered, F.floor(last / 2).cast("int")) + F.get(ordered, F.ceil(last / 2).cast("int"))) / 2


def forecast_values(series: DataFrame, value: str = "value_musd") -> DataFrame:
    """Forecasts of a monthly series (SERIES, year, month, value), one row per series and month forecast."""
    month = F.col("year") * 12 + F.col("month") - 1
    held = series.select(*SERIES, month.alias("at"), F.col(value).alias("value"))
    last = held.groupBy("office_id").agg(F.max("at").alias("last"))
    whole = held.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("at", "value"))).alias("figures")).join(last, "office_id")
    # `origin` is the last month that a forecast knows.
    start = whole.withColumn("is_test", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "origin", F.when(F.col("is_test"), F.col("last") - AHEAD).otherwise(F.col("last")))
    figure = lambda at: F.try_element_at("figures", at.cast("int"))

    def back(months: int, of: Callable[[Column], Column]) -> Column:
        """`of` each of the months up to the origin."""
        return F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: of(F.col("origin") - k))

    start = start.withColumn("recent", F.array_compact(back(RECENT, figure))).where(F.size("recent") >= LEAST_FIGURES)
    start = start.withColumns({f"growth_{y}": median(back(12, lambda at, y=y: F.try_divide(figure(at), figure(at - 12 * y)))) for y in YEARS})
    months = start.withColumn("at", F.explode(F.transform(F.sequence(F.lit(1), F.lit(AHEAD)), lambda k: F.col("origin") + k)))
    carried = median(F.array(*[figure(F.col("at") - 12 * y) * F.col(f"growth_{y}") for y in YEARS]))
    return months.select(
        *SERIES, F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), "is_test",
        F.when(F.col("is_test"), figure(F.col("at"))).alias("actual"), F.coalesce(carried, median(F.col("recent"))).alias("forecast"))
