"""Shared helpers for document keys, materializing intermediate tables and joining on skewed keys."""

from collections.abc import Callable, Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from lapledger.workspace import materialize, session_settings, short_lived_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_KEYS = 10_000
MAX_BROADCAST_BYTES = 8 << 20
ROWS_PER_SALT = 256
MAX_SALTS = 4096

_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Each Arrow batch is held twice: off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Shuffle files account for most disk usage and are not read again once a step's table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Return a non-null 16-byte hash of a row's ``doc_id``, ``text`` and ``extra_cols``."""
    key_fields = struct(
        col("doc_id").alias("id"), xxhash64(text()).alias("text"), *extra_cols
    )
    return unhex(md5(to_json(key_fields))).alias("row_key")


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so that it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that later steps can read them even after executor loss."""
    with session_settings(rows.sparkSession, _STORE_SETTINGS):
        return materialize(rows)


def materialize_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of ``step`` and clean up its intermediate tables."""
    outer_context = copy_context()
    with short_lived_tables():
        return outer_context.run(store, step(*args))


def attach(
    docs: DataFrame, results: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join ``docs`` to ``results``, which has one row per ``row_key``, overwriting columns with the same name.

    The results are materialized first so that Spark knows their size and avoids shuffling text when they are small.
    This also lets it split duplicates of one row across tasks, which it cannot do in a join that directly follows an
    aggregation.
    """
    key_col = make_unique_column_name(docs, "row_key")
    results = store(results).withColumnRenamed("row_key", key_col)
    keyed_docs = docs.withColumn(key_col, row_key() if key is None else key)
    return (
        keyed_docs.drop(*set(results.columns) - {key_col})
        .join(results, key_col, how)
        .drop(key_col)
    )


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and expand its fields into columns, overwriting any with the same name."""
    struct_col = make_unique_column_name(rows, "record")
    with_struct = rows.withColumn(struct_col, struct_expr)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    n_rows: str,
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized ``table`` with one row per ``key``, salting hot keys to avoid skew.

    ``n_rows`` names the table's column that holds each key's row count. The table is broadcast if its measured size is
    small enough. Otherwise, only the hashes of the ``MAX_BROADCAST_KEYS`` most frequent keys are broadcast. Rows with
    those keys are salted by ``salt_source``, and the matching table row is replicated for each salt. Every other key
    accounts for a negligible fraction of the rows.
    """
    if _is_broadcastable(table):
        return rows.join(broadcast(table), list(key), how)
    key_hash, salt, n_salts = (
        make_unique_column_name(rows, name) for name in ("key_hash", "salt", "n_salts")
    )
    hot_keys = (
        table.filter(col(n_rows) > ROWS_PER_SALT)
        .groupBy(xxhash64(*key).alias(key_hash))
        .agg(ceil(F.sum(n_rows) / ROWS_PER_SALT).alias(n_salts))
        .orderBy(desc(n_salts), key_hash)
        .limit(MAX_BROADCAST_KEYS)
    )
    salt_count = least(coalesce(n_salts, lit(1)), lit(MAX_SALTS)).cast("int")

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        with_salt_counts = df.withColumn(key_hash, xxhash64(*key)).join(
            broadcast(hot_keys), key_hash, "left"
        )
        return with_salt_counts.withColumn(salt, salt_expr).drop(key_hash, n_salts)

    replicated = add_salt(table, explode(sequence(lit(0), salt_count - 1)))
    return (
        add_salt(rows, pmod(F.hash(salt_source), salt_count))
        .join(replicated.hint("merge"), [*key, salt], how)
        .drop(salt)
    )


def cap_hot_key_duplicates(
    rows: DataFrame, key: str, counts: DataFrame, n_kept: int = 1
) -> DataFrame:
    """Keep at most ``n_kept`` rows for each hot ``key``. Rows with the same key must be exact duplicates.

    ``counts`` holds ``n_rows`` per key, and hot keys are defined as in ``salted_lookup``. Each task drops its excess
    duplicates locally, so they are never shuffled to one task. Rows with other keys pass through without a shuffle.
    """
    frequent_keys = counts.filter(col("n_rows") > ROWS_PER_SALT).orderBy(
        desc("n_rows"), key
    )
    hot_keys = store(frequent_keys.limit(MAX_BROADCAST_KEYS).select(key))
    if hot_keys.isEmpty():
        return rows
    row_num = make_unique_column_name(rows, "place")
    numbered = rows.join(broadcast(hot_keys), key, "left_semi").withColumn(
        row_num, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return rows.join(broadcast(hot_keys), key, "left_anti").unionByName(
        numbered.filter(col(row_num) <= n_kept).drop(row_num)
    )


def _is_broadcastable(table: DataFrame) -> bool:
    row_sizes = table.select(octet_length(to_json(struct("*")))).take(
        MAX_BROADCAST_KEYS + 1
    )
    return (
        len(row_sizes) <= MAX_BROADCAST_KEYS
        and sum(size for [size] in row_sizes) <= MAX_BROADCAST_BYTES
    )
