"""Builds the merged table for the crawl and archive ingestion paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapledger.domain import RACE_KEY, RACE_CAR_KEY, RACE_SCHEMA
from lapledger.functions.headers import unknown_cells
from lapledger.operators.groups import Groups
from lapledger.operators.joins import sort_merge_join
from lapledger.plans.cleaning.car_numbers import apply_overrides
from lapledger.plans.cleaning.results import clean_races

MERGED_SCHEMA = (
    f"{RACE_SCHEMA}, driver_id string, row_idx int, driver_number int, n_pitstops bigint, median_pit_seconds double, "
    "position string, driver string, constructor string, laps int, finish_kind string, finish_seconds double, "
    "finish_status string, grid string, points decimal(6,2)"
)
MERGED_COLUMNS = [column.split()[0] for column in MERGED_SCHEMA.split(", ")]


def merge_races(
    summaries: DataFrame, records: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Join stop summaries to raw classification ``records`` on race and car number.

    Records are cleaned before the join, so a winner with no pit stops still sets the base time. Null car numbers never
    match, duplicate join keys fan out, and unmatched rows are dropped. The output has ``MERGED_COLUMNS`` followed by
    ``unknown_cells``, which holds the cells with unknown headers.
    """
    # All records for a race come from one page or file, so they fit in a single task.
    results = clean_races(records, Groups(RACE_KEY, hot=False))
    joined = sort_merge_join(
        apply_overrides(summaries, overrides), results, RACE_CAR_KEY
    )
    return joined.select(
        *MERGED_COLUMNS, unknown_cells(col("other_cells")).alias("unknown_cells")
    )


def find_unpaired_races(inputs: DataFrame) -> DataFrame:
    """Return one row per race that appears in only one ``source``, with the maximum of each non-key column."""
    value_columns = [name for name in inputs.columns if name not in RACE_KEY]
    max_exprs = (F.max(name).alias(name) for name in value_columns)
    races = inputs.groupBy(RACE_KEY).agg(
        F.min("source").alias("first_source"), *max_exprs
    )
    return races.filter("source = first_source").select(*RACE_KEY, *value_columns)
