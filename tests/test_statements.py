"""Compare each query with its reference SQL, where available, on data with orphaned records and skewed keys."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import catalog, sqltext
from tests.support import assert_same_rows, connect_duckdb

QUERIES = {
    name: query
    for name, query in catalog.get_all_queries().items()
    if sqltext.has_statement(name)
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Yield a future for each selected query, keyed by name.

    Queries run concurrently because a single query leaves most cores idle on this small dataset.
    """
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(QUERIES[name], spark, awkward_dir) for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, awkward_dir, name):
    result_df = results[name].result()
    assert_same_rows(
        result_df, connect_duckdb(awkward_dir).sql(sqltext.load_statement(name))
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]
