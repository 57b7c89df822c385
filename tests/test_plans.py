"""Physical plans: the grid extraction shuffles once, sorts once and stays in the JVM."""

from __future__ import annotations

from quillgrid.jobs import crawl, grids, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(plan: str, token: str) -> int:
    return plan.count(token)


def test_extractors_shuffle_once_without_joins_or_python(spark, sf):
    for df in (grids.trade(spark, sf), grids.gdp(spark, sf), grids.investment_by_title(spark, sf),
               grids.missing_sheets(spark, sf), grids.classify_sheets(spark, sf)):
        plan = _plan(df)
        assert _count(plan, "Exchange hashpartitioning(path") == 1, plan
        assert "Join" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert _count(plan, "Sort [") <= 1, plan


def test_scan_prunes_columns(spark, sf):
    plan = _plan(grids.trade(spark, sf))
    assert "ReadSchema: struct<path:string,sheet_idx:int,sheet_name:string,row_idx:int,cells:" in plan
    assert "office_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_store_listing_never_reads_bytes(spark, sf):
    from quillgrid.jobs import store
    plan = _plan(store.list_objects(spark, sf))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "content" not in schema


def test_series_windows_are_keyed_finely(spark, sf):
    plan = _plan(series.trade_monthly_series(spark, sf))
    # The grid is shuffled by path and the series by its full key, never by the office alone.
    for line in plan.splitlines():
        if "Exchange hashpartitioning(" in line:
            keys = line.split("Exchange hashpartitioning(")[1].rsplit(")", 1)[0].rsplit(",", 1)[0]
            assert keys.startswith("path#") or keys.count(",") >= 3, line


def test_manifest_runs_no_row_at_a_time_python(spark, sf):
    # HTML is parsed once by Arrow batches into a written table; the rest of the plan is JVM-side.
    plan = _plan(crawl.report_manifest(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_reports_are_chosen_before_the_shuffle(spark, sf):
    plan = grids.gdp(spark, sf)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    shuffle = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    assert any("Filter" in line and "path" in line for line in plan[shuffle:])
