"""Extraction jobs against reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from quillgrid.jobs import grids
from quillgrid.plans import extract_sql as X

CASES = [
    ("classify_sheets", X.CLASSIFY_SHEETS_SQL),
    ("sheet_by_name", X.SHEET_BY_NAME_SQL),
    ("sheet_by_title", X.SHEET_BY_TITLE_SQL),
    ("quarterly_reports", X.QUARTERLY_REPORTS_SQL),
    ("gdp_layout", X.GDP_LAYOUT_SQL),
    ("trade_layout", X.TRADE_LAYOUT_SQL),
    ("trim_after_marker", X.TRIM_AFTER_MARKER_SQL),
    ("cell_kind", X.CELL_KIND_SQL),
    ("trade_current", X.TRADE_CURRENT_SQL),
    ("trade_legacy", X.TRADE_LEGACY_SQL),
    ("trade", X.TRADE_SQL),
    ("gdp", X.GDP_SQL),
    ("investment_by_title", X.INVESTMENT_BY_TITLE_SQL),
    ("missing_sheets", X.MISSING_SHEETS_SQL),
    ("sheet_by_title_tokens", X.SHEET_BY_TITLE_TOKENS_SQL),
    ("trim_to_first_text", X.TRIM_TO_FIRST_TEXT_SQL),
    ("drop_trailing_rows", X.DROP_TRAILING_ROWS_SQL),
    ("renumber_rows", X.RENUMBER_ROWS_SQL),
    ("pick_columns", X.PICK_COLUMNS_SQL),
    ("coalesce_label", X.COALESCE_LABEL_SQL),
    ("rewrite_labels", X.REWRITE_LABELS_SQL),
    ("period_from_path", X.PERIOD_FROM_PATH_SQL),
    ("sheet_unit", X.SHEET_UNIT_SQL),
    ("probe_header", X.PROBE_HEADER_SQL),
    ("gdp_single", X.GDP_SINGLE_SQL),
    ("gdp_quarterly", X.GDP_QUARTERLY_SQL),
    ("gdp_annual", X.GDP_ANNUAL_SQL),
    ("investment_by_name", X.INVESTMENT_BY_NAME_SQL),
    ("override_label_at", X.OVERRIDE_LABEL_AT_SQL),
    ("unpivot_periods", X.UNPIVOT_PERIODS_SQL),
    ("ambiguous_sheets", X.AMBIGUOUS_SHEETS_SQL),
    ("layout_drift", X.LAYOUT_DRIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    df = getattr(grids, name)(spark, root)
    assert_same(df, duck(root, sql))
