"""Crawl-table and store jobs against reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from quillgrid.jobs import crawl, store
from quillgrid.operators import crawl_sql
from quillgrid.sources import bronze_sql

CASES = [
    (crawl.latest_page_fetches, crawl_sql.LATEST_PAGE_FETCHES_SQL),
    (crawl.page_url, crawl_sql.PAGE_URL_SQL),
    (store.list_objects, bronze_sql.LIST_OBJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))
