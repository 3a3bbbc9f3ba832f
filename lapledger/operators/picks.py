"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_cols`` and numbered from 1 in ``rank_col``.

    For ``n`` below 1,000, Spark plans this as a ``WindowGroupLimit``, which each task applies before the shuffle. Each
    task therefore shuffles at most ``n`` rows per key, regardless of skew. Unlike ``max_by`` over a struct of the
    row, this also allows column pruning.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order_cols))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``."""
    return top_n_per_key(rows, key, order_cols, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key."""
    return first_per_key(rows, key, [desc(name) for name in order_cols])
