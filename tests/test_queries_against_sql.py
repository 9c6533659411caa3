"""Test queries against their reference SQL on typical, edge-case, skewed and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from offercast.queries import all_queries, statements
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    run_statement_as_arrow,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]
CONF_BY_DATASET = {"sample_dir": {}, "messy_dir": LARGE_DATA_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def runs(request, spark):
    """Return the data directory and a future per selected query. Small jobs run faster concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with configured(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, empty_dir, name):
    data_dir, futures = runs
    expected = run_statement_as_arrow(name, data_dir)
    assert expected.num_rows > 0 or data_dir == empty_dir
    assert_same_rows(futures[name].result(), expected)
