"""The driver and stop stages and their outputs: the driver table, stop summaries by season, and reject tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit

from lapledger.domain import (
    RACE_KEY,
    RACE_DRIVER_KEY,
    SEASON_KEY,
    SERIES_DRIVER_KEY,
    STOP_SEASONS,
)
from lapledger.functions.urls import DEFAULT_SITES, Sites
from lapledger.operators.joins import lookup, union_all
from lapledger.operators.ranges import explode_range
from lapledger.plans.cleaning.stops import SUMMARY_SCHEMA, summarize_stops
from lapledger.plans.timing import payloads
from lapledger.sources.csv_tables import CsvTable
from lapledger.sources.race_folders import PartitionedRaceTable, filter_by_scope
from lapledger.sources.tables import save_table
from lapledger.workspace import materialize, run_concurrently

DRIVER_REJECTS_TABLE = "driver_page_rejects"

# Reject reason from validating a stop page's round against its season's ``n_rounds``. Null if the round is declared.
UNDECLARED_REASON_EXPR = """CASE WHEN n_rounds IS NULL THEN 'no_round_count'
                     WHEN round NOT BETWEEN 1 AND n_rounds THEN 'beyond_last_round' END"""


def get_driver_table(spark: SparkSession, output_dir: str) -> CsvTable:
    """Return the output table that maps driver ID to car number."""
    schema = "series string, driver_id string, driver_number int"
    return CsvTable(
        spark,
        f"{output_dir}/drivers",
        schema,
        headers=["Series", "DriverId", "DriverNumber"],
    )


def get_summary_table(spark: SparkSession, output_dir: str) -> PartitionedRaceTable:
    """Return the stop summary table. ``load_no`` identifies the run that wrote each row."""
    schema = f"{SUMMARY_SCHEMA}, driver_number int, load_no int"
    return PartitionedRaceTable(spark, f"{output_dir}/stop_summaries", schema, "csv")


def reject_folders(spark: SparkSession, output_dir: str) -> PartitionedRaceTable:
    """Return the stop stage's reject table, which includes the invalid response bodies."""
    return PartitionedRaceTable(
        spark, f"{output_dir}/stop_page_rejects", payloads.REJECTS_SCHEMA
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Compute each driver's stop count and median stop time across all pages of a race, as ``SUMMARY_SCHEMA``."""
    # Duplicate stops are all counted, so the stop ID is derived from position.
    stop_id = expr("shiftleft(bigint(page_offset), 32) + stop_idx")
    summaries = summarize_stops(
        payloads.flatten_stops(pages).withColumn("stop_id", stop_id)
    )
    return summaries.select(*RACE_DRIVER_KEY, "n_pitstops", "median_pit_seconds")


def get_pages_with_round_counts(parsed_responses: DataFrame) -> DataFrame:
    """Join each stop page to the ``n_rounds`` from its season's last-race response."""
    return lookup(
        payloads.stop_pages(parsed_responses).drop("n_rounds"),
        payloads.extract_round_counts(parsed_responses),
        SEASON_KEY,
    )


def summarize_declared_rounds(parsed_responses: DataFrame) -> DataFrame:
    """Apply ``summarize_pages`` to rounds 1 to ``n_rounds`` of each season."""
    return summarize_pages(
        get_pages_with_round_counts(parsed_responses).filter(
            f"{UNDECLARED_REASON_EXPR} IS NULL"
        )
    )


def find_rejected_inputs(parsed_responses: DataFrame, sites: Sites) -> DataFrame:
    """Return rejects for invalid responses, valid pages of undeclared rounds, and declared rounds with no page."""
    checked_pages = (
        get_pages_with_round_counts(parsed_responses)
        .filter("reason IS NULL")
        .withColumn("reason", expr(UNDECLARED_REASON_EXPR))
    )
    first_page_url = sites.api_url(
        col("series"), concat_ws("/", "season", "round", lit("pitstops")), lit(0)
    )
    missing_rounds = (
        explode_range(
            payloads.extract_round_counts(parsed_responses), "n_rounds", "round"
        )
        .join(payloads.stop_pages(parsed_responses).select(RACE_KEY), RACE_KEY, "anti")
        .select(
            first_page_url.alias("url"),
            lit("stops").alias("kind"),
            *RACE_KEY,
            lit("not_stored").alias("reason"),
        )
    )
    return union_all(
        payloads.rejects(parsed_responses),
        payloads.rejects(checked_pages),
        missing_rounds,
    )


def filter_by_seasons(
    responses: DataFrame, seasons: Sequence[int], sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Filter responses to ``seasons``, also keeping those with no season in the URL, such as driver listings."""
    return responses.filter(
        coalesce(sites.api_keys(col("url"))["season"].isin(list(seasons)), lit(True))
    )


def materialize_payloads(
    responses: DataFrame, kinds: Sequence[str], sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Materialize the current payloads for reuse, keeping ``body`` only for rejected responses."""
    parsed_responses = payloads.get_current_payloads(responses, kinds, sites)
    return materialize(
        parsed_responses.withColumn("body", expr("IF(reason IS NULL, NULL, body)"))
    )


def run_driver_stage(
    responses: DataFrame, output_dir: str, sites: Sites = DEFAULT_SITES
) -> None:
    """Save the driver table and the rejected driver pages."""
    spark = responses.sparkSession
    parsed_responses = materialize_payloads(responses, ["drivers"], sites)
    run_concurrently(
        spark,
        lambda: get_driver_table(spark, output_dir).replace(
            payloads.extract_driver_numbers(parsed_responses)
        ),
        lambda: save_table(
            payloads.rejects(parsed_responses), output_dir, DRIVER_REJECTS_TABLE
        ),
    )


def run_stop_stage(
    responses: DataFrame,
    output_dir: str,
    seasons: Sequence[int] = STOP_SEASONS,
    sites: Sites = DEFAULT_SITES,
    *,
    load_no: int = 1,
    scope: DataFrame | None = None,
    drivers: DataFrame | None = None,
) -> None:
    """Save the stop summaries for the declared rounds of ``seasons``, along with all rejected inputs.

    Overwrites the summaries of races with a stored stop page, and the rejects for their series and seasons. If a
    ``scope`` within ``seasons`` is given, only that scope is processed and overwritten. Car numbers come from
    ``drivers``, which defaults to the table the driver stage saved in ``output_dir``. If that default table is missing,
    ``FileNotFoundError`` is raised before any processing starts.
    """
    spark = responses.sparkSession
    drivers = get_driver_table(spark, output_dir).read() if drivers is None else drivers
    scoped_responses = filter_by_seasons(responses, seasons, sites)
    if scope is not None and "round" in scope.columns:
        scope_with_last_races = scope.unionByName(scope.withColumn("round", lit(None)))
        scoped_responses = filter_by_scope(
            payloads.filter_responses_by_kind(scoped_responses, sites=sites),
            scope_with_last_races,
        ).select(responses.columns)
    parsed_responses = materialize_payloads(scoped_responses, ["last", "stops"], sites)

    def overwrite_scope(
        table: PartitionedRaceTable, df: DataFrame, processed_keys: DataFrame
    ) -> None:
        table.replace(
            filter_by_scope(df, scope),
            processed_keys.distinct() if scope is None else scope,
        )

    def save_summaries() -> None:
        with_driver_numbers = lookup(
            summarize_declared_rounds(parsed_responses), drivers, SERIES_DRIVER_KEY
        )
        summaries = with_driver_numbers.withColumn("load_no", lit(load_no))
        overwrite_scope(
            get_summary_table(spark, output_dir),
            summaries,
            payloads.stop_pages(parsed_responses).select(RACE_KEY),
        )

    def save_rejects() -> None:
        overwrite_scope(
            reject_folders(spark, output_dir),
            find_rejected_inputs(parsed_responses, sites),
            parsed_responses.select(SEASON_KEY),
        )

    run_concurrently(spark, save_summaries, save_rejects)
