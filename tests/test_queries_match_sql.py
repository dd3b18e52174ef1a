"""Compare every query that has reference SQL against DuckDB on typical, edge-case and empty datasets."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ordermill.queries import all_queries
from tests.support import LARGE_SCALE_CONF, assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

CONF_BY_DATASET = {"small_shop": {}, "awkward_shop": LARGE_SCALE_CONF, "empty_shop": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons for one dataset concurrently, since they mostly block on Spark."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in CONF_BY_DATASET[request.param].items():
        session.conf.set(key, value)

    def compare_with_sql(name: str) -> None:
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(session, data_dir), data_dir, sql)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
