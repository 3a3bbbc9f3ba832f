"""Tests that queries with exact results match their DuckDB statement or, if none exists, a pure-Python reference."""

import re
from types import SimpleNamespace

import pytest

from lapledger.catalog import discover_queries
from lapledger.sql_checks import has_check_sql
from tests.support.checks import (
    assert_rows_equal,
    get_physical_plan,
    run_jobs_concurrently,
    watching_writes,
)
from tests.support.expected import REFERENCE_IMPLEMENTATIONS, get_expected_rows
from tests.support.result_schemas import RESULT_SCHEMAS

EXACT_QUERIES = [
    name
    for name in discover_queries()
    if has_check_sql(name) or name in REFERENCE_IMPLEMENTATIONS
]


def assert_scalable_plan(plan):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


@pytest.fixture(scope="module")
def result_of(request, spark, mixed_dir):
    """Run the queries, failing any that writes an intermediate table using a non-scalable physical operator."""

    def run_query(name):
        result_df = discover_queries()[name](spark, mixed_dir)
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in result_df.dtypes
        )
        return SimpleNamespace(
            rows=result_df.toArrow(), plan=get_physical_plan(result_df), schema=schema
        )

    with watching_writes(lambda df: assert_scalable_plan(get_physical_plan(df))):
        yield from run_jobs_concurrently(request, run_query)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_returns_expected_schema_and_rows(result_of, mixed_dir, name):
    expected = get_expected_rows(name, mixed_dir)
    assert expected
    assert result_of(name=name).schema == RESULT_SCHEMAS[name]
    assert_rows_equal(result_of(name=name).rows, expected)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_final_query_plan_is_scalable(result_of, name):
    assert_scalable_plan(result_of(name=name).plan)
