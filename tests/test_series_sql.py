"""Series jobs against reference SQL run in DuckDB on the raw tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from quillgrid.jobs import series
from quillgrid.plans import series_sql as Q

CASES = [
    ("trade_monthly_series", Q.TRADE_MONTHLY_SERIES_SQL),
    ("trade_yoy_growth", Q.TRADE_YOY_GROWTH_SQL),
    ("top_commodities", Q.TOP_COMMODITIES_SQL),
    ("trade_balance", Q.TRADE_BALANCE_SQL),
    ("trade_revisions", Q.TRADE_REVISIONS_SQL),
    ("derive_q4", Q.DERIVE_Q4_SQL),
    ("gdp_growth", Q.GDP_GROWTH_SQL),
    ("backfill_quarters", Q.BACKFILL_QUARTERS_SQL),
    ("investment_revisions", Q.INVESTMENT_REVISIONS_SQL),
    ("label_catalog", Q.LABEL_CATALOG_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, sql):
    assert_same(getattr(series, name)(spark, sf), duck(sf, sql))
