"""Helpers for reading and writing input tables without Spark."""

from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lapledger.sources.tables import SCHEMAS, table_path
from lapledger.sql_checks import build_check_sql

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(seconds=0.0, *, year=2023):
    """Return the UTC timestamp ``seconds`` after the start of ``year``."""
    return datetime(year, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def write_parquet_file(path, table, rows):
    """Write row tuples to a single Parquet file using the schema of ``table``."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, SCHEMAS[table].split(", "))
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data_dir(folder, **tables):
    """Write all input tables to ``folder``, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_parquet_file(table_path(folder, table), table, tables.get(table, []))
    return str(folder)


def write_union(folder, *data_dirs):
    """Union each input table across ``data_dirs`` and write it to ``folder``. IDs must not overlap."""
    for table in SCHEMAS:
        rows = [
            tuple(row.values())
            for data_dir in data_dirs
            for row in load(data_dir, table)
        ]
        write_parquet_file(table_path(folder, table), table, rows)
    return str(folder)


@cache
def load(data_dir, table):
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


@cache
def sql_rows(data_dir, statement):
    """Run one of the library's DuckDB statements and return the result as a list of dicts."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS FROM read_parquet('{table_path(data_dir, table)}')"
        )
    result = connection.sql(build_check_sql(statement))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]
