"""Helpers to evaluate an expensive expression once. Spark would otherwise recompute it in every filter and lambda."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, get, transform


def with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but via a generator, which the optimizer never inlines into later operators."""
    return df.withColumn(name, explode(array(expr)))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return get(transform(array(expr), lambda value: func(value)), 0)
