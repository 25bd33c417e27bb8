"""Check that every query with reference SQL matches DuckDB on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from storescan.queries import (
    crawl_sql,
    products_sql,
    registry_sql,
    stores_sql,
    tools_sql,
)
from storescan.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql, run_sql

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in (crawl_sql, registry_sql, stores_sql, tools_sql, products_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since on small tables they mostly wait."""
    selected_queries = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_its_sql(results, folder, name):
    assert_matches_sql(results[name].result(), folder, SQL_BY_QUERY[name])


def test_every_reference_query_returns_rows(data_dir):
    assert [
        name
        for name, sql in SQL_BY_QUERY.items()
        if not run_sql(data_dir, sql).num_rows
    ] == []


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_BY_QUERY])
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    expected = [(None, 0, 0, 0)] if name == "approx_crawl_reach" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected
