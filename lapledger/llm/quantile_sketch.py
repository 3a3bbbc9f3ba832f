"""A DataFrame-backed quantile sketch with bounded relative error, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in logarithmically spaced buckets. Sketches merge by summing their counts, so the result is
independent of partitioning and partial sketches never have to be collected into a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, isnotnull, lit, log, when


@dataclass(frozen=True)
class QuantileSketch:
    """Builds and queries sketches of non-negative values, stored as rows of key, ``bucket`` and ``n_values``.

    Quantiles are accurate to within ``relative_error``, except that values below ``least_value`` are clamped to it.
    """

    relative_error: float = 0.01
    least_value: float = 1e-4

    @property
    def _growth(self) -> float:
        return (1 + self.relative_error) / (1 - self.relative_error)

    def value(self) -> Column:
        """Return the representative value of a ``bucket``."""
        return 2 * F.pow(self._growth, "bucket") / (self._growth + 1)

    def build(self, df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
        """Build a sketch of the non-null values in ``value_col``, grouped by ``keys``."""
        bucket = ceil(
            log(greatest(value_col, lit(self.least_value))) / math.log(self._growth)
        )
        return (
            df.filter(isnotnull(value_col))
            .groupBy(*keys, bucket.alias("bucket"))
            .agg(count("*").alias("n_values"))
        )

    def merge(self, sketches: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Merge sketches by rolling them up to the coarser grouping ``keys``."""
        return sketches.groupBy(*keys, "bucket").agg(
            F.sum("n_values").alias("n_values")
        )

    def quantiles(
        self, sketches: DataFrame, keys: Sequence[str], **probabilities: float
    ) -> DataFrame:
        """Return ``n_values`` and one named quantile column per entry in ``probabilities``, grouped by ``keys``.

        Each quantile is the smallest value whose cumulative fraction is at least the given probability.
        """
        window = Window.partitionBy(*keys)
        cdf = sketches.withColumns(
            {
                "value": self.value(),
                "share": F.sum("n_values").over(window.orderBy("bucket"))
                / F.sum("n_values").over(window),
            }
        )
        agg_exprs = (
            F.min(when(col("share") >= p, col("value"))).alias(name)
            for name, p in probabilities.items()
        )
        return cdf.groupBy(*keys).agg(F.sum("n_values").alias("n_values"), *agg_exprs)
