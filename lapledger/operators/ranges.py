"""Expands counts into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from lapledger.workspace import get_shuffle_partitions


def explode_range(
    rows: DataFrame, count_col: str, output_col: str, block: int = 10_000
) -> DataFrame:
    """Repeat each row with ``output_col`` running from 1 to ``count_col``. Drop rows whose count is null or below 1.

    Ranges are split into blocks and repartitioned before exploding, so a very large count does not have to fit in a
    single array or task.
    """
    total = col(count_col).cast("bigint")
    block_start = col("_first")
    return (
        rows.filter(total >= 1)
        .withColumn("_first", explode(sequence(lit(1), total, lit(block))))
        .repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn(
            output_col,
            explode(
                sequence(block_start, least(block_start + (block - 1), total)).cast(
                    "array<int>"
                )
            ),
        )
        .drop("_first")
    )
