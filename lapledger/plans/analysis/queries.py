"""Entry points for the analysis jobs on the row feeds."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.analysis import (
    drivers,
    ratings,
    sketches,
    standings,
    stop_times,
    strategy,
)
from lapledger.plans.cleaning.results import with_typed_cells
from lapledger.plans.feeds.merge import Feeds, starts, get_starts_without_stop_times
from lapledger.sources.tables import read_table, save_table
from lapledger.workspace import materialize, new_output_path, tasks_sized_for


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_typed_cells(read_table(spark, data_dir, "result_rows"))


def _read_pit_stop_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pit_stops")


def _read_venue_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "race_calendar"), read_table(
        spark, data_dir, "circuits"
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's championship standings by car number."""
    return standings.compute_final_standings(_read_results(spark, data_dir))


def standings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the championship standings after every round, including cars that missed the round."""
    return standings.compute_standings_by_round(_read_results(spark, data_dir))


def retirement_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each season's retirements by cause, including how far into the race they occurred."""
    return standings.summarize_retirements(_read_results(spark, data_dir))


def stop_count_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare finishing positions and points by number of pit stops."""
    return strategy.summarize_outcomes_by_stop_count(
        starts(Feeds.read(spark, data_dir))
    )


def pit_time_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-race correlation between stop time and finishing position for each season."""
    return strategy.compute_stop_time_correlation(starts(Feeds.read(spark, data_dir)))


def order_without_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank each race's timed finishers net of pit time, to show positions gained or lost in the pits."""
    return strategy.rank_net_of_pit_time(starts(Feeds.read(spark, data_dir)))


def team_pit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by stop time relative to the rest of the field in the same races."""
    return strategy.rank_pit_crews(starts(Feeds.read(spark, data_dir)))


def stint_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each car's race into stints between pit stops, up to its last completed lap."""
    return strategy.split_into_stints(
        strategy.get_starts_with_pit_laps(Feeds.read(spark, data_dir))
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates' finishing positions and stop times over each season."""
    return drivers.compare_teammates(starts(Feeds.read(spark, data_dir)))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph, which link drivers through comparisons in equal cars."""
    feeds = Feeds.read(spark, data_dir)
    with tasks_sized_for(spark, feeds.stop_messages.count()):
        return materialize(
            drivers.find_teammate_components(get_starts_without_stop_times(feeds))
        )


def points_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each driver's longest streak of consecutive points-scoring starts."""
    return drivers.find_longest_streaks(
        get_starts_without_stop_times(Feeds.read(spark, data_dir))
    )


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each start, summarize the driver's results and stop times over the previous five starts."""
    return drivers.compute_recent_form(starts(Feeds.read(spark, data_dir)))


def driver_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers with PageRank over head-to-head results, so wins against strong drivers carry more weight."""
    feeds = Feeds.read(spark, data_dir)
    with tasks_sized_for(spark, feeds.stop_messages.count()):
        return ratings.rank_by_wins(get_starts_without_stop_times(feeds))


def driver_pit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's relative stop time, controlling for pit lane differences between races."""
    return ratings.pit_factors(_read_pit_stop_messages(spark, data_dir))


def fastest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three fastest pit stops per circuit and season."""
    return stop_times.get_fastest_stops_by_circuit(
        _read_pit_stop_messages(spark, data_dir), *_read_venue_tables(spark, data_dir)
    )


def circuit_pit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the typical stop time and the number of stops at each circuit from season to season."""
    return stop_times.compute_circuit_trend(
        _read_pit_stop_messages(spark, data_dir), *_read_venue_tables(spark, data_dir)
    )


def stop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stop duration outliers within each race, such as repairs, race suspensions and timing errors."""
    return stop_times.outliers(_read_pit_stop_messages(spark, data_dir))


def pit_lane_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stop, count the other stops that overlapped it in the pit lane."""
    return stop_times.compute_lane_traffic(_read_pit_stop_messages(spark, data_dir))


def stop_duration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact stop duration statistics by category, series and season, with subtotals and a grand total."""
    return stop_times.compute_duration_rollup(
        _read_pit_stop_messages(spark, data_dir),
        read_table(spark, data_dir, "championships"),
    )


def approx_stop_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each season's stop durations."""
    return sketches.estimate_duration_quantiles(
        _read_pit_stop_messages(spark, data_dir)
    )


def approx_distinct_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a sketch of the drivers who pitted in each season, then estimate per-season and cumulative distinct counts."""
    season_sketches = sketches.driver_sketches(read_table(spark, data_dir, "pit_stops"))
    output_dir = output_dir or new_output_path(spark, "approx_distinct_drivers")
    return sketches.estimate_cumulative_drivers(
        save_table(season_sketches, output_dir, "driver_sketches")
    )


def frequent_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among finish statuses: all with a frequency of at least 1%, and none below 0.5%."""
    return sketches.find_frequent_statuses(_read_results(spark, data_dir))
