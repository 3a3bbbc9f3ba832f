"""DataFrame assertions and other test utilities."""

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _to_arrow(data):
    return data.toArrow() if isinstance(data, DataFrame) else data


def records(data):
    """Convert a DataFrame or Arrow table to a list of dicts with timezone-aware timestamps."""
    return _to_arrow(data).to_pylist()


def to_sorted_tuples(data):
    """Convert a DataFrame or Arrow table to a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in records(data)), key=_row_sort_key)


def _value_sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_value_sort_key(item) for item in value])
    if isinstance(value, dict):
        return _value_sort_key(list(value.values()))
    if isinstance(value, datetime):
        return (1, value.astimezone(UTC))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _row_sort_key(row):
    return [_value_sort_key(value) for value in row]


def _values_equal(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that a DataFrame or Arrow table contains exactly the ``expected`` tuples or dicts, ignoring row order."""
    table = _to_arrow(actual)
    expected_rows = [
        [row[name] for name in table.column_names] if isinstance(row, dict) else row
        for row in expected
    ]
    expected_rows = sorted(map(tuple, expected_rows), key=_row_sort_key)
    actual_rows = to_sorted_tuples(table)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            matches
        ), f"found {actual_row}, expected {expected_row}; {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def table(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    values = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(values, arrow_schema))


def evaluate_column_function(spark, function, texts):
    """Apply a column ``function`` to each of ``texts`` and return the results in input order."""
    df = table(spark, [(list(texts),)], "texts array<string>").selectExpr(
        "explode(texts) AS text"
    )
    return [
        row["value"] for row in records(df.select(function(df.text).alias("value")))
    ]


def read_output_lines(output_dir):
    """Return the lines of all Spark text part files under ``output_dir``, read recursively in path order."""
    return [
        line
        for file in sorted(output_dir.rglob("part-*"))
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def list_data_files(base_dir, *tables):
    """Return the part file paths of the given tables under ``base_dir``."""
    return {file for name in tables for file in (base_dir / name).rglob("part-*")}


@contextmanager
def watching_writes(watch):
    """Call ``watch`` with every DataFrame written while the context is active."""
    get_writer = ClassicDataFrame.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(lambda df: (watch(df), get_writer(df))[1]),
        )
        yield


def run_jobs_concurrently(request, job) -> Iterator:
    """Run ``job`` in a thread pool with each selected test's parameters, for use in a module-scoped fixture.

    Query planning dominates the runtime of small queries, so running them concurrently is much faster. Yields a
    function that returns the result for a given test's parameters.
    """
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = dict.fromkeys(
        frozenset(test.callspec.params.items()) for test in selected_tests
    )
    pool = ThreadPoolExecutor(4)
    futures = {case: pool.submit(job, **dict(case)) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
