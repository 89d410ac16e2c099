"""Tests that each catalog query with a DuckDB SQL equivalent returns the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from namesieve.plans.catalog import QUERIES
from tests.support import assert_same_as_sql

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each uses only one core on small data."""

    def compare(name):
        assert_same_as_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])

    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(compare, name) for name in sorted(query_names)}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
