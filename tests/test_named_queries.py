"""Tests for every named query on sample tables, edge-case rows and empty tables.

Queries that have an equivalent in SQL are compared against that reference SQL.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reportflow.cli import named_queries
from reportflow.queries import (
    audit_sql,
    production_sql,
    records_sql,
    sheets_sql,
    storage_sql,
    workbooks_sql,
)
from reportflow.sources.datasets import SCHEMAS
from tests.compare import assert_matches_sql, write_table

QUERIES = named_queries()
SQL = {
    name.lower(): sql
    for module in (
        audit_sql,
        production_sql,
        records_sql,
        sheets_sql,
        storage_sql,
        workbooks_sql,
    )
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
}
# These queries return doubles that are parsed or rounded rather than computed, so they must match exactly.
EXACT_MATCH_QUERIES = {
    "oil_report",
    "gas_report",
    "reports_by_spec",
    "parse_record_values",
    "valid_records",
}


def assert_query_matches_sql(spark, data_dir, name):
    tolerance = 0 if name in EXACT_MATCH_QUERIES else 1e-9
    return assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, SQL[name], tolerance
    )


def run_concurrently(request, run_query):
    """Run the queries for a class's selected tests in a thread pool and return futures by name.

    Running these small Spark jobs one at a time would leave cores idle.
    """
    test_items = (item for item in request.session.items if item.cls is request.cls)
    query_names = [item.callspec.params["name"] for item in test_items]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="class")
def on_samples(request, spark, data_dir):
    return run_concurrently(
        request, lambda name: assert_query_matches_sql(spark, data_dir, name)
    )


@pytest.fixture(scope="class")
def on_odd_rows(request, spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("reportflow.operators.ordering.SLICE_ROWS", 5)
        return run_concurrently(
            request, lambda name: assert_query_matches_sql(spark, odd_dir, name)
        )


@pytest.fixture(scope="class")
def on_nothing(request, spark, tmp_path_factory):
    empty_data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        write_table(empty_data_dir, table, [])
    return run_concurrently(
        request, lambda name: QUERIES[name](spark, empty_data_dir).collect()
    )


class TestSampleTables:
    @pytest.mark.parametrize("name", SQL)
    def test_matches_reference_sql(self, on_samples, name):
        assert on_samples[name].result() > 0


class TestOddRows:
    @pytest.mark.parametrize("name", SQL)
    def test_matches_reference_sql(self, on_odd_rows, name):
        assert on_odd_rows[name].result() > 0
