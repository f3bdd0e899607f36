"""Compare queries with their reference SQL. Queries on small data mostly wait, so they run concurrently."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.conditions import non_utc_time_zone, routes_of_large_data
from tests.support import to_multiset, run_sql

MAX_CONCURRENT_QUERIES = 5


class QueriesAgainstSql:
    """The tests of a subclass that is parametrized by query, sql and rows_without_input."""

    def test_on_the_sample(
        self, on_the_sample, sample_dir, query, sql, rows_without_input
    ):
        assert_matches_sql(*on_the_sample[query].result(), sample_dir, sql)

    def test_on_awkward_rows(
        self, on_awkward_rows, awkward_dir, query, sql, rows_without_input
    ):
        assert_matches_sql(*on_awkward_rows[query].result(), awkward_dir, sql)

    def test_on_empty_tables(self, on_empty_tables, query, sql, rows_without_input):
        _, rows = on_empty_tables[query].result()
        assert len(rows) == rows_without_input

    @pytest.fixture(scope="class")
    @classmethod
    def on_the_sample(cls, request, spark, sample_dir):
        return run_selected_queries(request, spark, sample_dir)

    @pytest.fixture(scope="class")
    @classmethod
    def on_awkward_rows(cls, request, spark, awkward_dir):
        with routes_of_large_data(spark), non_utc_time_zone(spark):
            return run_selected_queries(request, spark, awkward_dir)

    @pytest.fixture(scope="class")
    @classmethod
    def on_empty_tables(cls, request, spark, empty_dir):
        return run_selected_queries(request, spark, empty_dir)


def run_selected_queries(request, spark, data_dir):
    """Run the queries whose tests use the requested fixture, mapping each to a completed future of (dtypes, rows)."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    tests = [
        t
        for t in request.session.items
        if t.cls is request.cls and request.fixturename in t.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (test.callspec.params["query"] for test in tests)
        }


def assert_matches_sql(dtypes, rows, data_dir, sql):
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert dtypes == expected_dtypes
    actual = to_multiset(rows)
    expected = to_multiset(expected_rows)
    assert (actual - expected, expected - actual) == ({}, {})
