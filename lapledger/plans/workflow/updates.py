"""Persisted tables that are updated incrementally from batches of new input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapledger.domain import RACE_KEY, RACE_DRIVER_KEY, SERIES_DRIVER_KEY
from lapledger.functions.urls import DEFAULT_SITES, Sites
from lapledger.operators.changes import diff_snapshots
from lapledger.plans.cleaning.car_numbers import (
    LISTING_ORDER,
    LISTING_SCHEMA,
    get_driver_listings,
)
from lapledger.plans.cleaning.stops import SUMMARY_SCHEMA
from lapledger.plans.fetches.log import IS_SUCCESSFUL
from lapledger.plans.timing import payloads
from lapledger.plans.timing.stage import summarize_pages
from lapledger.sources.history import DerivedTable
from lapledger.sources.incremental import KeyedTable
from lapledger.sources.race_folders import PartitionedRaceTable, filter_by_scope
from lapledger.sources.tables import SCHEMAS
from lapledger.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class StopSummaryStore:
    """Pit stop summaries for all races, updated incrementally from the response log.

    The latest parsed page for each URL is stored alongside them, so an update only needs to read new responses.
    """

    spark: SparkSession
    output_dir: str
    sites: Sites = DEFAULT_SITES

    @property
    def table(self) -> DerivedTable:
        """The stored pages and their summaries, which have one row per race and driver."""
        pages = PartitionedRaceTable(
            self.spark,
            f"{self.output_dir}/current_stop_pages",
            payloads.STOP_PAGE_SCHEMA,
        )
        summaries = PartitionedRaceTable(
            self.spark, f"{self.output_dir}/current_stop_summaries", SUMMARY_SCHEMA
        )
        return DerivedTable(
            pages, summaries, summarize_pages, ["url"], ["fetched_at", "response_id"]
        )

    def apply(self, responses: DataFrame) -> None:
        """Recompute the races affected by ``responses``. Responses older than their URL's stored page are ignored."""
        self.table.add(
            payloads.get_current_payloads(
                responses.filter(IS_SUCCESSFUL), ["stops"], self.sites
            )
        )

    def refresh(self, responses: DataFrame) -> DataFrame:
        """Apply ``responses`` and return every row of the old or new summaries with its ``change`` type."""
        summaries = self.table.results
        summaries.recover()
        new_pages = payloads.filter_responses_by_kind(
            responses.filter(IS_SUCCESSFUL), ["stops"], self.sites
        )
        affected_races = materialize(new_pages.select(RACE_KEY).distinct())
        old_summaries = materialize(summaries.read(affected_races))
        self.apply(responses)
        unaffected = filter_by_scope(
            summaries.read(), affected_races, "anti"
        ).withColumn("change", lit("unchanged"))
        return diff_snapshots(
            old_summaries, summaries.read(affected_races), RACE_DRIVER_KEY
        ).unionByName(unaffected)


@dataclass(frozen=True)
class DriverRegisterStore:
    """Stores the latest listing for each driver, regardless of arrival order."""

    spark: SparkSession
    output_dir: str

    @property
    def table(self) -> KeyedTable:
        """The driver register, with one row per series and driver."""
        return KeyedTable(
            self.spark,
            f"{self.output_dir}/register",
            LISTING_SCHEMA,
            SERIES_DRIVER_KEY,
            LISTING_ORDER,
        )

    @property
    def set_aside(self) -> KeyedTable:
        """The quarantine table for listings with a null driver ID."""
        path = f"{self.output_dir}/listings_without_driver"
        return KeyedTable(self.spark, path, SCHEMAS["driver_entries"], ["entry_id"])

    def apply(self, entries: DataFrame, batch_id: int) -> None:
        """Upsert a batch of register entries. Reapplying a batch is a no-op."""
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(get_driver_listings(entries), batch_id),
            lambda: self.set_aside.upsert(
                entries.filter("driver_id IS NULL"), batch_id
            ),
        )
