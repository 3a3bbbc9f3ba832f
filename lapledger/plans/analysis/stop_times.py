"""Statistics on individual pit stops, computed from the stop message feed."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, expr, lag, unix_micros

from lapledger.domain import RACE_KEY, RACE_DRIVER_KEY, SEASON_KEY
from lapledger.functions.times import to_seconds
from lapledger.operators.groups import Groups, apply_per_group
from lapledger.operators.intervals import count_overlaps
from lapledger.operators.joins import lookup
from lapledger.operators.picks import latest_per_key, top_n_per_key
from lapledger.operators.quantiles import MEDIAN, compute_exact_quantiles, with_median
from lapledger.plans.cleaning.stops import (
    DURATION_SLICE_MS,
    get_distinct_stops,
    with_duration_ms,
    deduplicate_stops,
)
from lapledger.workspace import materialize

_CIRCUIT_SEASON_KEY = ["circuit_id", "season"]
_LANE_SLICE_MICROS = 600_000_000
# Grouping columns for each rollup level.
_ROLLUP_LEVELS = {
    "season": ["category", *SEASON_KEY],
    "series": ["category", "series"],
    "category": ["category"],
    "all": [],
}


def _map_races_to_circuits(calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return the ``circuit_id`` of each calendar race held at a known circuit."""
    return (
        latest_per_key(calendar, RACE_KEY, ["race_id"])
        .join(circuits, "circuit_id", "semi")
        .select(*RACE_KEY, "circuit_id")
    )


def _with_circuit_name(df: DataFrame, circuits: DataFrame) -> DataFrame:
    return df.join(circuits.select("circuit_id", "circuit_name"), "circuit_id")


def _prefilter_fastest_stops(messages: DataFrame, top_n: int) -> DataFrame:
    """Keep the ``top_n`` fastest stops per race within each input partition, so only those are shuffled.

    Duplicates tie and all pass the rank filter, but those from different partitions go to different tasks.
    """
    duration_window = Window.partitionBy(*RACE_KEY, "origin").orderBy(
        "duration_ms", "stop_id"
    )
    return deduplicate_stops(
        with_duration_ms(messages)
        .filter("duration_ms > 0")
        .selectExpr(
            "stop_id", *RACE_DRIVER_KEY, "duration_ms", "spark_partition_id() AS origin"
        )
        .withColumn("local_rank", dense_rank().over(duration_window))
        .filter(f"local_rank <= {top_n}")
    )


def get_fastest_stops_by_circuit(
    messages: DataFrame, calendar: DataFrame, circuits: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` fastest stops per circuit and season."""
    circuit_stops = lookup(
        _prefilter_fastest_stops(messages, top_n),
        _map_races_to_circuits(calendar, circuits),
        RACE_KEY,
        "inner",
    )
    fastest_stops = top_n_per_key(
        circuit_stops,
        _CIRCUIT_SEASON_KEY,
        ["duration_ms", "stop_id"],
        top_n,
        "stop_rank",
    )
    return _with_circuit_name(fastest_stops, circuits).select(
        *_CIRCUIT_SEASON_KEY,
        "stop_rank",
        "circuit_name",
        "stop_id",
        "series",
        "round",
        "driver_id",
        to_seconds(col("duration_ms")).alias("seconds"),
    )


def compute_circuit_trend(
    messages: DataFrame, calendar: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Compute race count, stop count and median stop duration per circuit and season.

    Also reports the change in the median since the last season in which the circuit was used.
    """
    circuit_stops = lookup(
        get_distinct_stops(messages),
        _map_races_to_circuits(calendar, circuits),
        RACE_KEY,
        "inner",
    )
    circuit_stops = materialize(
        circuit_stops.select("circuit_id", *RACE_KEY, "duration_ms")
    )
    counts = circuit_stops.groupBy(_CIRCUIT_SEASON_KEY).agg(
        expr("count(DISTINCT series, round) AS n_races"), expr("count(*) AS n_stops")
    )
    medians = compute_exact_quantiles(
        circuit_stops,
        _CIRCUIT_SEASON_KEY,
        "duration_ms",
        DURATION_SLICE_MS,
        median_ms=MEDIAN,
    )
    circuit_window = Window.partitionBy("circuit_id").orderBy("season")
    return _with_circuit_name(
        counts.join(medians, _CIRCUIT_SEASON_KEY, "left"), circuits
    ).select(
        *_CIRCUIT_SEASON_KEY,
        "circuit_name",
        "n_races",
        "n_stops",
        to_seconds(col("median_ms")).alias("median_seconds"),
        lag("season").over(circuit_window).alias("previous_season"),
        to_seconds(col("median_ms") - lag("median_ms").over(circuit_window)).alias(
            "change_seconds"
        ),
    )


def _with_deviations(messages: DataFrame, races: Groups) -> DataFrame:
    timed_stops = (
        get_distinct_stops(messages)
        .filter("duration_ms IS NOT NULL")
        .select("stop_id", *RACE_DRIVER_KEY, "duration_ms")
    )
    stops_with_median = with_median(
        timed_stops, races, "duration_ms", DURATION_SLICE_MS, "median_ms"
    )
    deviations = stops_with_median.withColumn(
        "deviation", expr("abs(duration_ms - median_ms)")
    )
    return with_median(deviations, races, "deviation", DURATION_SLICE_MS, "mad_ms")


def outliers(messages: DataFrame, threshold: int = 5) -> DataFrame:
    """Return stops that are more than ``threshold`` median absolute deviations (MAD) from their race's median."""
    return (
        apply_per_group(messages, RACE_KEY, _with_deviations)
        .filter(f"mad_ms > 0 AND deviation > {threshold} * mad_ms")
        .select(
            "stop_id",
            *RACE_DRIVER_KEY,
            to_seconds(col("duration_ms")).alias("seconds"),
            to_seconds(col("median_ms")).alias("race_median"),
            to_seconds(col("mad_ms")).alias("race_mad"),
            expr("IF(duration_ms > median_ms, 'slow', 'fast') AS direction"),
        )
    )


def _count_lane_overlaps(messages: DataFrame, races: Groups) -> DataFrame:
    intervals = (
        get_distinct_stops(messages)
        .filter("duration_ms > 0")
        .withColumn("start", unix_micros("stopped_at"))
        .selectExpr("stop_id", *RACE_KEY, "start", "start + duration_ms * 1000 AS end")
    )
    return count_overlaps(
        races.reusable(intervals), races, "stop_id", _LANE_SLICE_MICROS
    )


def compute_lane_traffic(messages: DataFrame) -> DataFrame:
    """For each timed stop, count overlapping stops in the same race, both in total and at pit lane entry."""
    counts = apply_per_group(
        messages.filter("stopped_at IS NOT NULL"), RACE_KEY, _count_lane_overlaps
    )
    return counts.selectExpr(
        "stop_id", *RACE_KEY, "n_overlaps", "n_at_start AS n_at_entry"
    )


def _explode_rollup_levels(df: DataFrame) -> DataFrame:
    """Emit each row once per rollup level, with its grouping key in ``heading``. Rolled-up key columns are null."""
    group_columns = _ROLLUP_LEVELS["season"]

    def build_grouping_key(level: str) -> str:
        fields = (
            f"{name if name in _ROLLUP_LEVELS[level] else 'NULL'} AS {name}"
            for name in group_columns
        )
        return f"struct('{level}' AS level, {', '.join(fields)})"

    grouping_keys = ", ".join(map(build_grouping_key, _ROLLUP_LEVELS))
    return df.withColumn("heading", expr(f"explode(array({grouping_keys}))")).drop(
        *group_columns
    )


def compute_duration_rollup(messages: DataFrame, championships: DataFrame) -> DataFrame:
    """Compute exact stop counts and mean, median and p90 durations by season, series, category and overall."""
    categorized_stops = lookup(
        get_distinct_stops(messages),
        championships.select("series", "category"),
        ["series"],
    )
    stops = materialize(
        categorized_stops.selectExpr(
            "coalesce(category, 'unknown') AS category", *SEASON_KEY, "duration_ms"
        )
    )
    season_totals = stops.groupBy(_ROLLUP_LEVELS["season"]).agg(
        expr("count(*) AS n"),
        expr("count(duration_ms) AS n_readable"),
        expr("sum(double(duration_ms)) AS total_ms"),
    )
    totals = (
        _explode_rollup_levels(season_totals)
        .groupBy("heading")
        .agg(
            expr("sum(n) AS n_stops"),
            expr("sum(n - n_readable) AS n_unreadable"),
            expr("try_divide(sum(total_ms), sum(n_readable)) AS mean"),
        )
    )
    quantiles = compute_exact_quantiles(
        _explode_rollup_levels(stops),
        ["heading"],
        "duration_ms",
        DURATION_SLICE_MS,
        median=MEDIAN,
        p90=Fraction(9, 10),
    )
    seconds_columns = (
        to_seconds(col(name)).alias(f"{name}_seconds")
        for name in ("mean", "median", "p90")
    )
    return totals.join(quantiles, "heading", "left").select(
        "heading.*", "n_stops", "n_unreadable", *seconds_columns
    )
