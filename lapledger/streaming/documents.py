"""Streaming jobs for pages, API responses and files.

Each page or response is stored as one row with nested records, versioned by fetch time and ID. A newer version replaces
all records for its URL at once, even if it is empty, and a late-arriving older version is ignored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from lapledger.domain import RACE_KEY, RACE_SCHEMA
from lapledger.functions.headers import RESULT_FIELDS
from lapledger.functions.urls import DEFAULT_SITES, Sites
from lapledger.plans.archive.catalog import HAS_RACE, get_race_files
from lapledger.plans.crawl.tables import extract_result_records, with_classification
from lapledger.plans.fetches.log import IS_SUCCESSFUL, get_current_fetches
from lapledger.plans.timing import payloads
from lapledger.sources.incremental import BatchLog, KeyedTable
from lapledger.sources.tables import declared_columns
from lapledger.streaming.job import StreamJob
from lapledger.workspace import run_concurrently


class PageClassifications(StreamJob):
    """Maintains the race classification parsed from each URL's current page."""

    @property
    def _pages(self) -> KeyedTable:
        schema = "url string, fetched_at timestamp, fetch_id bigint, headers array<string>, records array<array<string>>"
        return KeyedTable(
            self.spark,
            f"{self.output_dir}/pages",
            schema,
            ["url"],
            version=["fetched_at", "fetch_id"],
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = with_classification(get_current_fetches(batch, "fetch_id"))
        self._pages.upsert(
            parsed.transform(declared_columns, self._pages.schema), batch_id
        )

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [self._for_each_batch(stream, self._apply)]

    def read(self) -> DataFrame:
        return extract_result_records(self._pages.read()).select(
            "url", "row_idx", "fetch_id", *RESULT_FIELDS
        )


@dataclass(frozen=True)
class ResponseStops(StreamJob):
    """Maintains the pit stops parsed from each current page of the timing service."""

    sites: Sites = DEFAULT_SITES

    @property
    def _pages(self) -> KeyedTable:
        path = f"{self.output_dir}/stop_pages"
        return KeyedTable(
            self.spark,
            path,
            payloads.STOP_PAGE_SCHEMA,
            ["url"],
            ["fetched_at", "response_id"],
        )

    @property
    def quarantine(self) -> BatchLog:
        """The log of pit stop responses that failed or had no usable payload."""
        return BatchLog(
            self.spark,
            f"{self.output_dir}/response_quarantine",
            payloads.REJECTS_SCHEMA,
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = payloads.with_payload(
            batch.withColumn("is_current", expr(IS_SUCCESSFUL))
        ).persist()
        pages = parsed.filter("is_current").transform(
            declared_columns, self._pages.schema
        )
        try:
            run_concurrently(
                self.spark,
                lambda: self._pages.upsert(pages, batch_id),
                lambda: self.quarantine.append(payloads.rejects(parsed), batch_id),
            )
        finally:
            parsed.unpersist()

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                payloads.filter_responses_by_kind(stream, ["stops"], self.sites),
                self._apply,
            )
        ]

    def read(self) -> DataFrame:
        return payloads.flatten_stops(self._pages.read())


class FilePairs(StreamJob):
    """Tracks, per race, the selected file from each source and when both sources became available."""

    @property
    def _table(self) -> KeyedTable:
        schema = f"{RACE_SCHEMA}, api_file string, wiki_file string, state string, ready_at timestamp"
        return KeyedTable(self.spark, f"{self.output_dir}/file_pairs", schema, RACE_KEY)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        state_sql = """CASE WHEN api_file IS NULL THEN 'awaiting_api'
                        WHEN wiki_file IS NULL THEN 'awaiting_wiki'
                        ELSE 'ready' END"""
        pairs = (
            get_race_files(stream)
            .filter(HAS_RACE)
            .groupBy(RACE_KEY)
            .agg(
                expr("max(IF(source = 'API', file_name, NULL)) AS api_file"),
                expr("max(IF(source = 'WIKI', file_name, NULL)) AS wiki_file"),
                expr("min(IF(source = 'API', modified_at, NULL)) AS api_at"),
                expr("min(IF(source = 'WIKI', modified_at, NULL)) AS wiki_at"),
            )
            .withColumn("state", expr(state_sql))
            .withColumn(
                "ready_at", expr("IF(state = 'ready', greatest(api_at, wiki_at), NULL)")
            )
            .drop("api_at", "wiki_at")
        )
        return [self._upsert_into(pairs, self._table)]

    def read(self) -> DataFrame:
        return self._table.read()
