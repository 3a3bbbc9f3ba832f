"""Entry points for queries over the stored timing API responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lapledger.domain import RACE_KEY, STOP_SEASONS
from lapledger.plans.timing import completeness, legacy_summaries, payloads, stage
from lapledger.sources.tables import read_table, save_table
from lapledger.workspace import new_output_path


def _read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def driver_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the dimension table mapping driver ID to car number from the paginated driver listings."""
    output_dir = output_dir or new_output_path(spark, "driver_dimension")
    stage.run_driver_stage(_read_api_responses(spark, data_dir), output_dir)
    return stage.get_driver_table(spark, output_dir).read()


def stop_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = STOP_SEASONS,
) -> DataFrame:
    """Compute each driver's stop count, median stop time and car number per race, and save them by season."""
    output_dir = output_dir or new_output_path(spark, "stop_summary")
    responses = _read_api_responses(spark, data_dir)
    stage.run_driver_stage(responses, output_dir)
    stage.run_stop_stage(responses, output_dir, seasons)
    return stage.get_summary_table(spark, output_dir).read().drop("load_no")


def stop_summary_compat(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = STOP_SEASONS
) -> DataFrame:
    """Compare each stop summary with the legacy tooling's values and report the reason for any mismatch."""
    return legacy_summaries.compare_with_legacy(
        _read_api_responses(spark, data_dir), seasons
    )


def flatten_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the paginated stop payloads of all races into one row per pit stop."""
    pages = payloads.get_current_payloads(
        _read_api_responses(spark, data_dir), ["stops"]
    )
    return payloads.flatten_stops(pages).drop("response_id")


def response_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every request without a valid payload, along with its response body and reject reason."""
    responses = _read_api_responses(spark, data_dir)
    fetch_counts = responses.groupBy("url").agg(count("*").alias("n_fetches"))
    rejects = payloads.rejects(payloads.get_current_payloads(responses)).join(
        fetch_counts, "url"
    )
    quarantine = save_table(
        rejects,
        output_dir or new_output_path(spark, "response_rejects"),
        "response_quarantine",
    )
    return quarantine.select("url", "kind", *RACE_KEY, "reason", "n_fetches")


def season_round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's round count, taken from its last race, with the stored rounds."""
    return completeness.check_round_completeness(_read_api_responses(spark, data_dir))


def paging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag races whose stored stop count differs from the API's declared total, and list the pages to refetch."""
    return completeness.check_page_completeness(
        payloads.get_current_payloads(_read_api_responses(spark, data_dir), ["stops"])
    )
