"""Compare each query that has a SQL equivalent with that SQL on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from leadlens.plans import (
    deliveries_sql,
    evaluation_sql,
    features_sql,
    preparation_sql,
    requests_sql,
    searches_sql,
    streams_sql,
)
from leadlens.plans.catalog import QUERIES
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan

SQL_MODULES = (
    deliveries_sql,
    preparation_sql,
    features_sql,
    requests_sql,
    evaluation_sql,
    searches_sql,
    streams_sql,
)
SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name, query in QUERIES.items()
    if module.__name__ == f"{query.__module__}_sql" and hasattr(module, name.upper())
}
EXPENSIVE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield futures for the selected queries, keyed by name. They run concurrently as small queries leave cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(outcomes, data_dir, name):
    result_df, arrow_table = outcomes[name].result()
    assert_same_rows(
        arrow_table, connect_duckdb(data_dir).sql(SQL_BY_QUERY[name]).to_arrow_table()
    )
    assert not EXPENSIVE_OPERATOR_PATTERN.search(get_physical_plan(result_df))
