"""Test that every deterministic query matches its SQL definition."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from dwellflow.queries import Query, archive_queries
from tests.support import assert_matches_sql, rows


def get_sql_definition(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = {
    name: query
    for name, query in archive_queries().items()
    if get_sql_definition(query)
}


@pytest.fixture(
    scope="module", params=["small_archive", "odd_archive", "empty_archive"]
)
def archive(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, archive) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since no single query saturates the machine on data this small."""

    def run_query(query: Query) -> tuple[list[str], list[tuple]]:
        result = query(spark, archive)
        return result.columns, rows(result)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, query)
        for name, query in QUERIES_WITH_SQL.items()
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, archive, name):
    assert_matches_sql(
        *results[name].result(), archive, get_sql_definition(QUERIES_WITH_SQL[name])
    )
