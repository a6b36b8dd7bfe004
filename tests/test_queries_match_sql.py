"""Test each query that has reference SQL against that SQL, on the sample feed and on edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

import feedmirror.queries
from feedmirror.queries.payments import respelled_double_payments
from tests.duck import assert_matches_sql

# The sample feed has no payment duplicated under a different spelling. All other cases must return rows.
EXPECTED_EMPTY_RESULTS = {(respelled_double_payments, "sample_dir")}


def _queries_with_sql():
    for module_info in iter_modules(feedmirror.queries.__path__, "feedmirror.queries."):
        if module_info.name.endswith("_sql"):
            queries = vars(import_module(module_info.name.removesuffix("_sql")))
            for name, statement in vars(import_module(module_info.name)).items():
                if (
                    name.isupper()
                    and not name.startswith("_")
                    and callable(queries.get(name.lower()))
                ):
                    yield pytest.param(
                        queries[name.lower()], statement, id=name.lower()
                    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries in a small thread pool, since each mostly waits on tiny Spark jobs."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["data"]): pool.submit(
                run_query, case["query"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_sql(request, results, query, statement, data):
    result = results[query, data].result()
    assert_matches_sql(result, request.getfixturevalue(data), statement)
    assert (result.num_rows == 0) == ((query, data) in EXPECTED_EMPTY_RESULTS)
