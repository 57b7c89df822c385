"""Operators on decoded sheet grids (one row per sheet row, cells by position).

A Spark DataFrame has no row order, so the order of a sheet lives in
``row_idx``.  Every operator here is keyed by ``(path, sheet_idx)``; the input
is hash-partitioned by ``path`` once (:func:`distinct_rows`) and all later
per-sheet windows and per-workbook aggregations reuse that partitioning, so
the grid work needs a single shuffle however many operators follow.  A
workbook is small and bounded, so one workbook per task is safe; no office or
other coarse key is ever used as a partitioning key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.functions.text import cell_num, cell_text, fold_key, is_blank, is_text

SHEET_KEYS = ["path", "sheet_idx"]
ROW_KEYS = ["path", "sheet_idx", "row_idx"]

# Folded markers of the table bodies.
TRADE_MARKER = "mathangchuyeu"  # "MẶT HÀNG CHỦ YẾU", main commodities
GDP_MARKER = "tongso"  # "TỔNG SỐ", grand total

# Car label rules of import sheets.
CAR_KEY = "oto"
CAR_LABEL = "Ô tô và linh kiện"
COMPLETE_CAR_RAW = "Trong đó: Nguyên chiếc(*)"
COMPLETE_CAR_LABEL = "Ô tô nguyên chiếc"
# Label of body row 29 of legacy import sheets.
LEGACY_COMPLETE_CAR_ROW = 29
LEGACY_COMPLETE_CAR_LABEL = "Ô tô-nguyên chiếc"


def sheet_window(*extra: str) -> Window:
    return Window.partitionBy(*SHEET_KEYS, *extra)


def distinct_rows(sheet_rows: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Hash-partition grid rows by workbook, sort them by position and drop repeated rows.

    Rows equal in (path, sheet_idx, row_idx) are copies (a workbook decoded
    twice), so one of them is kept.  The repartition is the only shuffle of
    the grid stage and the sort by (path, sheet_idx, row_idx) the only sort:
    every later window keyed by a prefix of those columns reuses both.
    """
    w = Window.partitionBy(*ROW_KEYS).orderBy("row_idx")
    parts = sheet_rows.repartition(n_partitions, "path") if n_partitions else sheet_rows.repartition("path")
    return (parts.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def trim_to_first_text(rows: DataFrame, col: int = 1) -> DataFrame:
    """Per sheet: the first row with text in column ``col`` and the rows from it on."""
    first = F.min(F.when(cell_text(col).isNotNull(), F.col("row_idx"))).over(sheet_window())
    marked = rows.select(*SHEET_KEYS, "row_idx", first.alias("first_row"))
    return marked.groupBy(*SHEET_KEYS).agg(
        F.max("first_row").alias("first_row"),
        F.count(F.when(F.col("row_idx") >= F.col("first_row"), 1)).alias("n_kept"),
    )


def marker_stats(rows: DataFrame) -> DataFrame:
    """Per sheet: the trade and GDP marker rows in column 0 and how many rows follow them."""
    k0 = fold_key(cell_text(0))
    w = sheet_window()
    marked = rows.select(
        *SHEET_KEYS, "row_idx",
        F.min(F.when(k0.contains(TRADE_MARKER), F.col("row_idx"))).over(w).alias("trade_marker"),
        F.min(F.when(k0 == GDP_MARKER, F.col("row_idx"))).over(w).alias("gdp_marker"),
    )
    return marked.groupBy(*SHEET_KEYS).agg(
        F.max("trade_marker").alias("trade_marker"),
        F.count(F.when(F.col("row_idx") > F.col("trade_marker"), 1)).alias("n_after_trade"),
        F.max("gdp_marker").alias("gdp_marker"),
        F.count(F.when(F.col("row_idx") > F.col("gdp_marker"), 1)).alias("n_after_gdp"),
    )


def after_marker(rows: DataFrame, marker: str = TRADE_MARKER, exact: bool = False) -> DataFrame:
    """Rows strictly after the first column-0 marker row of each sheet; no marker, no rows."""
    k0 = fold_key(cell_text(0))
    hit = (k0 == marker) if exact else k0.contains(marker)
    m = F.min(F.when(hit, F.col("row_idx"))).over(sheet_window())
    return rows.withColumn("_marker", m).where(F.col("row_idx") > F.col("_marker")).drop("_marker")


def drop_trailing_rows(rows: DataFrame, n: int = 1) -> DataFrame:
    """Drop the last n rows of each sheet, whatever they hold."""
    last = F.max("row_idx").over(sheet_window())
    return rows.withColumn("_last", last).where(F.col("row_idx") <= F.col("_last") - n).drop("_last")


def renumber_rows(rows: DataFrame, *partition: str) -> DataFrame:
    """Number the rows of each sheet (or finer partition) from 0 by row_idx."""
    w = sheet_window(*partition).orderBy("row_idx")
    return rows.withColumn("row_no", (F.row_number().over(w) - 1).cast("int"))


def pick_columns(rows: DataFrame, label: int = 1, measures: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Label text and measure numbers by 0-based column position.

    A cell past the end, a blank cell or (for a measure) a text cell gives NULL.
    """
    cols = [cell_text(label).alias("label")]
    cols += [cell_num(j).alias(f"m{i + 1}") for i, j in enumerate(measures)]
    return rows.select(*ROW_KEYS, *cols)


def unpivot_periods(picked: DataFrame, year: str = "year", month: str = "month") -> DataFrame:
    """Two rows per row: offset -1 carries m1 for the previous month, offset 0 m2 for the month itself."""
    exploded = picked.select(
        *ROW_KEYS, year, month,
        F.inline(F.array(
            F.struct(F.lit(-1).alias("offset"), F.col("m1").alias("value")),
            F.struct(F.lit(0).alias("offset"), F.col("m2").alias("value")),
        )),
    )
    idx = F.col(year) * 12 + (F.col(month) - 1) + F.col("offset")
    return exploded.select(
        *ROW_KEYS, F.col("offset").cast("int").alias("offset"),
        F.floor(idx / 12).cast("int").alias("year"),
        (F.pmod(idx, F.lit(12)) + 1).cast("int").alias("month"),
        "value",
    )


def coalesce_label(sub: Column | None = None, sector: Column | None = None) -> Column:
    """Sub-sector label, or the sector label of the same row when it is blank (no filling from above)."""
    sub = cell_text(1) if sub is None else sub
    sector = cell_text(0) if sector is None else sector
    return F.coalesce(sub, sector)


def rewrite_labels(label: Column) -> Column:
    """Import sheets' car rules: 'Ô tô' becomes the parts line, the 'of which complete' line is renamed."""
    return (
        F.when(fold_key(label) == CAR_KEY, F.lit(CAR_LABEL))
        .when(label.contains(COMPLETE_CAR_RAW), F.lit(COMPLETE_CAR_LABEL))
        .otherwise(label)
    )


def override_label_at(label: Column, row_no: Column, at: int = LEGACY_COMPLETE_CAR_ROW,
                      new_label: str = LEGACY_COMPLETE_CAR_LABEL) -> Column:
    """Relabel one numbered body row; no row is added when the body is shorter."""
    return F.when(row_no == at, F.lit(new_label)).otherwise(label)


def cell_kind(rows: DataFrame) -> DataFrame:
    """Count text, numeric and blank cells per sheet."""
    c = F.col("cells")
    n_text = F.size(F.filter(c, lambda x: is_text(x)))
    n_blank = F.size(F.filter(c, lambda x: is_blank(x)))
    n_num = F.size(c) - n_text - n_blank
    return rows.groupBy(*SHEET_KEYS).agg(
        F.min("sheet_name").alias("sheet_name"),
        F.count("*").alias("n_rows"),
        F.sum(n_text).cast("long").alias("n_text"),
        F.sum(n_num).cast("long").alias("n_number"),
        F.sum(n_blank).cast("long").alias("n_blank"),
    )
