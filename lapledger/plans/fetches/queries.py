"""Entry points for queries over the page and API fetch logs."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.fetches import log, work_list
from lapledger.plans.timing import payloads
from lapledger.sources.tables import read_table, save_table
from lapledger.workspace import new_output_path, run_concurrently


def _read_fetch_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "page_fetches"), read_table(
        spark, data_dir, "api_responses"
    )


def current_fetches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact both logs to the current fetch per URL, save the results, and summarise each URL's history."""
    output_dir = output_dir or new_output_path(spark, "current_fetches")
    pages, responses = _read_fetch_logs(spark, data_dir)
    run_concurrently(
        spark,
        lambda: save_table(
            log.get_current_fetches(pages, "fetch_id").fillna({"html": ""}),
            output_dir,
            "current_pages",
        ),
        lambda: save_table(
            log.get_current_fetches(responses, "response_id").fillna({"body": ""}),
            output_dir,
            "current_responses",
        ),
    )
    return log.summarize_urls(log.union_fetch_logs(pages, responses))


def expected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every URL required by a default run with its fetch state, to identify what needs refetching."""
    pages, responses = _read_fetch_logs(spark, data_dir)
    round_counts = payloads.extract_round_counts(
        payloads.get_current_payloads(responses, ["last"])
    )
    required_urls = work_list.build_required_urls(
        read_table(spark, data_dir, "championships"), round_counts
    )
    return work_list.with_fetch_state(
        required_urls, log.union_fetch_logs(pages, responses)
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly failures, rate-limited requests and time to a successful retry for each source."""
    return log.compute_monthly_health(
        log.union_fetch_logs(*_read_fetch_logs(spark, data_dir))
    )
