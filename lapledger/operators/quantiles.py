"""Exact quantiles for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median

from lapledger.operators.groups import Groups
from lapledger.operators.joins import lookup
from lapledger.operators.ordered import slice_by_width, sum_before

MEDIAN = Fraction(1, 2)


def _place(quantile: Fraction) -> str:
    """Return SQL for the zero-based index of the sorted value at or just below ``quantile``."""
    return f"((n_values - 1) * {quantile.numerator} DIV {quantile.denominator})"


def _interpolate_quantile(value: str, quantile: Fraction) -> Column:
    lower, upper = (
        f"max(IF(n_below <= {_place(quantile)} + {offset}, {value}, NULL))"
        for offset in (0, 1)
    )
    remainder = f"max((n_values - 1) * {quantile.numerator} % {quantile.denominator})"
    return expr(f"{lower} + ({upper} - {lower}) * {remainder} / {quantile.denominator}")


def compute_exact_quantiles(
    rows: DataFrame,
    key: Sequence[str],
    value: str,
    slice_width: int,
    **quantiles: Fraction,
) -> DataFrame:
    """Compute linearly interpolated ``quantiles``, returning one row per ``key`` that has a non-null ``value``.

    The first pass builds a histogram of fixed-width slices to find the few that contain the target ranks. The second
    counts occurrences of each value in those slices only. Both are ordinary aggregations, so no single task has to
    sort or hold all rows of a group. ``rows`` is read twice.
    """
    slice_key = [*key, "_slice"]
    values = rows.filter(f"{value} IS NOT NULL").select(
        *key, value, slice_by_width(value, slice_width).alias("_slice")
    )
    histogram = values.groupBy(slice_key).agg(count("*").alias("n_in_slice"))
    n_before = sum_before("n_in_slice").over(key, ["_slice"])
    n_values = F.sum("n_in_slice").over(Window.partitionBy(*key))
    rank_conditions = (
        f"{_place(quantile)} BETWEEN n_before - 1 AND n_before + n_in_slice - 1"
        for quantile in quantiles.values()
    )
    target_slices = histogram.withColumns(
        {"n_before": n_before, "n_values": n_values}
    ).filter(" OR ".join(rank_conditions))
    return (
        lookup(values, target_slices, slice_key)
        # Values outside the target slices collapse into one null row per key, which the final aggregation ignores.
        .groupBy(
            *key,
            "n_before",
            "n_values",
            expr(f"IF(n_values IS NULL, NULL, {value}) AS {value}"),
        )
        .count()
        .repartition(*key)
        .withColumn(
            "n_below",
            col("n_before") + sum_before("count").over([*key, "n_before"], [value]),
        )
        .groupBy(*key)
        .agg(
            *(
                _interpolate_quantile(value, quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )


def with_median(
    rows: DataFrame, groups: Groups, value: str, slice_width: int, output_col: str
) -> DataFrame:
    """Add a column with the exact median of each group's non-null values."""
    if not groups.hot:
        return rows.withColumn(output_col, median(value).over(groups.window))
    rows = groups.reusable(rows)
    return groups.attach(
        rows,
        compute_exact_quantiles(
            rows, groups.key, value, slice_width, **{output_col: MEDIAN}
        ),
    )
