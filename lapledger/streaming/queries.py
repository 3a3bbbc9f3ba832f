"""Entry points that backfill each streaming job from a stored input table and return its output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.cleaning.car_numbers import get_latest_listings
from lapledger.sources.tables import read_table
from lapledger.streaming.documents import FilePairs, PageClassifications, ResponseStops
from lapledger.streaming.feeds import MergedFeeds, union_feeds
from lapledger.streaming.job import StreamJob
from lapledger.streaming.sources import stream_table
from lapledger.streaming.stops import PitWaves, StopSummaries, StopWindows
from lapledger.workspace import materialize, new_output_path, run_concurrently


def _run_backfill(
    job_class: type[StreamJob],
    table: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    output_dir = output_dir or new_output_path(spark, job_class.__name__)
    return job_class(spark, output_dir).run(
        stream_table(spark, data_dir, table, output_dir)
    )


def stream_stop_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each driver's stop count and median stop duration from the pit stop stream."""
    return _run_backfill(StopSummaries, "pit_stops", spark, data_dir, output_dir)


def stream_stop_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate pit stops per series over ten-minute event-time windows that slide every five minutes."""
    return _run_backfill(StopWindows, "pit_stops", spark, data_dir, output_dir)


def stream_pit_waves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect waves of cars pitting together (e.g. under a safety car) in the pit stop stream."""
    return _run_backfill(PitWaves, "pit_stops", spark, data_dir, output_dir)


def stream_response_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten incoming API responses into pit stops. A newer response for a page overwrites that page's stops."""
    return _run_backfill(ResponseStops, "api_responses", spark, data_dir, output_dir)


def stream_page_classifications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract classifications from the stream of crawled pages, keeping only the latest revision of each page."""
    return _run_backfill(
        PageClassifications, "page_fetches", spark, data_dir, output_dir
    )


def stream_file_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair incoming race files from the two sources to determine when each race became ready to merge."""
    return _run_backfill(FilePairs, "data_files", spark, data_dir, output_dir)


def stream_merge_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the result and pit stop feeds, regardless of arrival order."""
    output_dir = output_dir or new_output_path(spark, MergedFeeds.__name__)
    stops_stream, results_stream, listings_df = run_concurrently(
        spark,
        lambda: stream_table(spark, data_dir, "pit_stops", output_dir),
        lambda: stream_table(spark, data_dir, "result_rows", output_dir),
        lambda: materialize(
            get_latest_listings(read_table(spark, data_dir, "driver_entries"))
        ),
    )
    job = MergedFeeds(
        spark, output_dir, listings_df, read_table(spark, data_dir, "number_overrides")
    )
    return job.run(union_feeds(stops_stream, results_stream))
