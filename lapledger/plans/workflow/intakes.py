"""Combines the merged tables from every ingestion source (intake) into one table covering all series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lapledger.operators.joins import lookup, union_all


def union_intakes(
    merged_by_intake: Mapping[str, DataFrame], championships: DataFrame
) -> DataFrame:
    """Union the merged tables on their common columns, adding ``intake`` and the series title and category.

    Rows are kept even if their series has no match in ``championships``.
    """
    first_df, *other_dfs = merged_by_intake.values()
    common_columns = [
        name for name in first_df.columns if all(name in df.columns for df in other_dfs)
    ]
    tagged_dfs = (
        df.select(lit(intake).alias("intake"), *common_columns)
        for intake, df in merged_by_intake.items()
    )
    return lookup(
        union_all(*tagged_dfs),
        championships.select("series", "title", "category"),
        ["series"],
    )
