"""Entry points that fit models. Those with an ``output_dir`` save a report there as the table ``model_report``."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.analysis.strategy import get_starts_with_pit_laps
from lapledger.plans.archive.catalog import get_selected_files
from lapledger.plans.archive.contents import parse_files
from lapledger.plans.cleaning.stops import get_distinct_stops
from lapledger.plans.feeds.merge import Feeds, starts, get_starts_without_stop_times
from lapledger.plans.models import (
    column_meaning,
    place_regression,
    points_chance,
    stop_length,
    strategy_kinds,
)
from lapledger.plans.models.fitted import ModelResult
from lapledger.sources.tables import read_table, save_table
from lapledger.workspace import new_output_path


def _save_model_report(result: ModelResult, output_dir: str | None) -> DataFrame:
    save_table(
        result.report,
        output_dir or new_output_path(result.rows.sparkSession, "model"),
        "model_report",
    )
    return result.rows


def finish_place_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of grid position, pit stop count and stop duration on finishing position, per season."""
    return place_regression.fit_place_regression(starts(Feeds.read(spark, data_dir)))


def predict_points_finish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on past seasons and predict the probability that a car scores points, using only pre-race features."""
    return _save_model_report(
        points_chance.predict_points_probability(
            get_starts_without_stop_times(Feeds.read(spark, data_dir))
        ),
        output_dir,
    )


def impute_stop_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model normal pit stop duration from past seasons, and impute unparseable durations in later seasons."""
    stops = get_distinct_stops(read_table(spark, data_dir, "pit_stops"))
    calendar = read_table(spark, data_dir, "race_calendar")
    circuits = read_table(spark, data_dir, "circuits")
    return _save_model_report(
        stop_length.impute_durations(stops, calendar, circuits), output_dir
    )


def strategy_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster finishers into four pit strategies by the number and timing of their stops."""
    return _save_model_report(
        strategy_kinds.cluster_strategies(
            get_starts_with_pit_laps(Feeds.read(spark, data_dir))
        ),
        output_dir,
    )


def classify_file_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to identify classification columns by their values, and propose aliases for unknown headers."""
    parsed_files = parse_files(
        get_selected_files(read_table(spark, data_dir, "data_files"))
    )
    return _save_model_report(column_meaning.classify_columns(parsed_files), output_dir)
