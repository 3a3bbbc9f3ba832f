"""Joins for tables with skewed keys.

Only ``prefilter`` uses a broadcast hint, and it checks the key count first. Elsewhere, Spark broadcasts a side only if
its size is below the session's broadcast threshold.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, lead, xxhash64

MAX_PREFILTER_KEYS = 500_000


def union_all(*tables: DataFrame) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that scale with the input. Neither is broadcast, regardless of its estimated size."""
    return left.join(right.hint("merge"), list(key), how)


def prefilter(rows: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop ``rows`` whose ``key`` is not in the materialized table ``wanted`` at scan time, before any shuffle.

    This is only an optimization for a subsequent join. Keys are compared by hash, and filtering is skipped if
    ``wanted`` has more than ``MAX_PREFILTER_KEYS`` rows.
    """
    if wanted.count() > MAX_PREFILTER_KEYS:
        return rows
    key_hashes = wanted.select(xxhash64(*key).alias("_wanted_hash"))
    return rows.join(
        broadcast(key_hashes), xxhash64(*key) == col("_wanted_hash"), "semi"
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``rows`` many-to-one to ``table`` on ``key`` and the ``where`` condition, allowing hot keys to be split.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A table just
    aggregated by the join key needs no shuffle, which would leave all rows of a hot key in one task. Adding the key's
    hash to the join condition forces a shuffle on that side.
    """
    key_aliases = {name: f"_listed_{name}" for name in key}
    hash_condition = f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    condition = " AND ".join(
        [
            hash_condition,
            *(f"{name} = {alias}" for name, alias in key_aliases.items()),
            f"({where})",
        ]
    )
    return rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def as_of_lookup(
    rows: DataFrame, versions: DataFrame, key: Sequence[str], at: str, since: str
) -> DataFrame:
    """Left join each row to the latest version of its key with ``since`` at or before the row's ``at``.

    ``versions`` must have at most one row per key and ``since``. Each row is compared with every version of its key, so
    this is best suited to coarse validity periods such as seasons.
    """
    periods = versions.withColumn(
        "_until", lead(since).over(Window.partitionBy(*key).orderBy(since))
    )
    is_effective = f"{since} <= {at} AND (_until IS NULL OR {at} < _until)"
    return lookup(rows, periods, key, where=is_effective).drop(since, "_until")
