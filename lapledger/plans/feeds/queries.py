"""Entry point for merging the row feeds."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.feeds.merge import Feeds, merged
from lapledger.sources.tables import save_table
from lapledger.workspace import new_output_path


def merge_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save the stop count, median stop duration, position, finish time and points per race and driver."""
    output_dir = output_dir or new_output_path(spark, "merge_feeds")
    return save_table(merged(Feeds.read(spark, data_dir)), output_dir, "merged_feeds")
