"""Verify that each query with a SQL statement matches its results on regular, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ladderworks.catalog import all_queries, get_query_sql
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected comparisons to a thread pool, since planning dominates the runtime of small queries."""

    def run_comparison(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), QUERIES[name], data_dir)

    test_items = (
        item
        for item in request.session.items
        if getattr(item, "function", None) is test_query_as_stated
    )
    selected_cases = [item.callspec.params for item in test_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_as_stated(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_approximate_and_ml_queries_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
