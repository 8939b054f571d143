"""Compare each catalog query with its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickmill.plans.catalog import get_all_queries, load_expected_sql
from tests.support import assert_same_rows, connect_duckdb

QUERIES_WITH_EXPECTED_SQL = {
    name: query for name, query in get_all_queries().items() if load_expected_sql(query)
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently, as Spark scheduling overhead dominates on small data."""

    def run_query(name, store):
        return QUERIES_WITH_EXPECTED_SQL[name](spark.newSession(), store).toArrow()

    selected_tests = request.session.items
    cases = [
        test.callspec.params
        for test in selected_tests
        if "results" in test.fixturenames
    ]
    query_args = [
        (case["name"], request.getfixturevalue(case["store_name"])) for case in cases
    ]
    pool = ThreadPoolExecutor(4)
    yield {args: pool.submit(run_query, *args) for args in query_args}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("store_name", ["small_store", "odd_store"])
@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_sql(results, request, name, store_name):
    store = request.getfixturevalue(store_name)

    expected = (
        connect_duckdb(store)
        .sql(load_expected_sql(QUERIES_WITH_EXPECTED_SQL[name]))
        .to_arrow_table()
    )

    assert expected.num_rows > 0 or store_name == "small_store"
    assert_same_rows(results[name, store].result(), expected)


def test_every_query_is_documented(pytestconfig):
    query_docs = (pytestconfig.rootpath / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in get_all_queries() if f"| `{name}` |" not in query_docs
    ] == []
