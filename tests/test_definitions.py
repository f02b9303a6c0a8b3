"""Tests that every query with a SQL definition returns the same result as that SQL.

On small tables, queries mostly wait on short Spark jobs, so each class runs several queries concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quotemart.catalog import discover_queries
from quotemart.definitions import get_query_sql
from tests.support import assert_same_rows, plans_of_large_tables, run_sql

QUERIES = discover_queries()
DEFINITIONS = {
    name: get_query_sql(query)
    for name, query in QUERIES.items()
    if get_query_sql(query)
}


def run_selected_queries(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Submit the queries for the requesting class's selected tests and yield their futures by query name."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, sample_dir):
        yield from run_selected_queries(request, spark, sample_dir)

    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_result_matches_sql_definition(self, results, sample_dir, name):
        expected = run_sql(sample_dir, DEFINITIONS[name])
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestOnEdgeCaseTablesWithLargeTablePlans:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward_dir):
        with plans_of_large_tables(spark):
            yield from run_selected_queries(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_result_matches_sql_definition(self, results, awkward_dir, name):
        expected = run_sql(awkward_dir, DEFINITIONS[name])
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_dir):
        yield from run_selected_queries(request, spark, empty_dir)

    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_result_matches_sql_definition(self, results, empty_dir, name):
        assert_same_rows(results[name].result(), run_sql(empty_dir, DEFINITIONS[name]))

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in DEFINITIONS]
    )
    def test_queries_without_sql_definition_return_no_rows(self, results, name):
        assert results[name].result().num_rows == 0
