"""Transformations over fetch logs, where a URL may have multiple fetch attempts with any status.

A URL's *current* fetch is its latest fetch with status 200, ordered by timestamp and then id, regardless of content.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from lapledger.functions.times import utc_month
from lapledger.operators.groups import Groups, apply_per_group
from lapledger.operators.joins import union_all
from lapledger.operators.ordered import (
    Ordering,
    slice_by_hour,
    min_after,
    slice_by_width,
    with_running_aggregates,
)
from lapledger.operators.picks import latest_per_key
from lapledger.operators.quantiles import MEDIAN, compute_exact_quantiles
from lapledger.workspace import materialize

IS_SUCCESSFUL = "status <=> 200"

_IDS_PER_SLICE = 20_000
_WAIT_SLICE_MICROS = 1_000_000


def get_current_fetches(fetches: DataFrame, id_column: str) -> DataFrame:
    """Return the latest successful fetch for each URL that has one."""
    return latest_per_key(
        fetches.filter(IS_SUCCESSFUL), ["url"], ["fetched_at", id_column]
    )


def get_current_or_last_failed_fetches(fetches: DataFrame, id_column: str) -> DataFrame:
    """Return each URL's current fetch, or its latest failure with ``is_current`` false if it never succeeded."""
    return latest_per_key(
        fetches.withColumn("is_current", expr(IS_SUCCESSFUL)),
        ["url"],
        ["is_current", "fetched_at", id_column],
    )


def build_fetch_ordering(urls: Groups, id_column: str) -> Ordering:
    """Order each URL's fetches by timestamp, then id. The finer slice handles skew when many share a timestamp."""
    slices = [
        slice_by_hour("fetched_at"),
        struct("fetched_at", slice_by_width(id_column, _IDS_PER_SLICE)),
    ]
    return Ordering(urls, ["fetched_at", id_column], slices)


def union_fetch_logs(page_fetches: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Union the page and API logs, tagging each row with its ``source``."""
    common_columns = ("url", "fetched_at", "status")
    return union_all(
        page_fetches.selectExpr(
            "'page' AS source",
            *common_columns,
            "fetch_id AS id",
            "coalesce(html, '') AS content",
        ),
        api_responses.selectExpr(
            "'api' AS source",
            *common_columns,
            "response_id AS id",
            "coalesce(body, '') AS content",
        ),
    )


def summarize_urls(log: DataFrame) -> DataFrame:
    """Return the fetch count, distinct version count, current fetch and last status of each URL in a combined log.

    Content is reduced to a SHA-256 digest and a length at scan time to avoid shuffling page bodies.
    """
    digests = log.selectExpr(
        "source",
        "url",
        "struct(fetched_at, id, status) AS attempt",
        f"IF({IS_SUCCESSFUL}, struct(fetched_at, id, bigint(length(content)) AS n_chars), NULL) AS success",
        f"IF({IS_SUCCESSFUL}, sha2(content, 256), NULL) AS version",
    )
    return (
        digests.groupBy("source", "url")
        .agg(
            count("*").alias("n_fetches"),
            count_distinct("version").alias("n_versions"),
            F.max("success").alias("success"),
            F.max("attempt").alias("attempt"),
        )
        .selectExpr(
            "source",
            "url",
            "n_fetches",
            "n_versions",
            "success.id AS current_id",
            "success.fetched_at AS current_at",
            "success.n_chars",
            "attempt.status AS last_status",
        )
    )


def _compute_recovery_times(log: DataFrame, urls: Groups) -> DataFrame:
    """Return the microseconds from each failed request to the URL's next success, omitting unrecovered failures."""
    success_at = expr(f"IF({IS_SUCCESSFUL}, fetched_at, NULL)")
    return (
        with_running_aggregates(
            log, build_fetch_ordering(urls, "id"), recovered_at=min_after(success_at)
        )
        .filter(f"NOT ({IS_SUCCESSFUL}) AND recovered_at IS NOT NULL")
        .selectExpr(
            "source",
            "month",
            "unix_micros(recovered_at) - unix_micros(fetched_at) AS wait",
        )
    )


def compute_monthly_health(log: DataFrame) -> DataFrame:
    """Compute request, failure, rate-limit and recovery counts and median recovery time per source and UTC month."""
    group_key = ["source", "month"]
    log_with_month = log.withColumn("month", utc_month(col("fetched_at")))
    recovery_times = materialize(
        apply_per_group(log_with_month, ["source", "url"], _compute_recovery_times)
    )
    counts = (
        union_all(log_with_month, recovery_times)
        .groupBy(group_key)
        .agg(
            expr("count(id) AS n_requests"),
            expr(f"count(id) - count_if({IS_SUCCESSFUL}) AS n_failed"),
            expr("count_if(status = 429) AS n_limited"),
            expr("count(wait) AS n_recovered"),
        )
    )
    medians = compute_exact_quantiles(
        recovery_times, group_key, "wait", _WAIT_SLICE_MICROS, median_wait=MEDIAN
    )
    return counts.join(
        medians.selectExpr(*group_key, "median_wait / 1e6 AS median_wait_seconds"),
        group_key,
        "left",
    )
