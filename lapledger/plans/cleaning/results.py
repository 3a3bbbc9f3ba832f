"""Cleans race classification rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from lapledger.domain import RACE_KEY, RACE_CAR_KEY
from lapledger.functions.cells import clean_points, clean_position
from lapledger.functions.numbers import whole_number
from lapledger.functions.text import null_if_empty
from lapledger.functions.times import (
    finish_kind,
    laps_behind,
    parse_finish_time_ms,
    to_seconds,
)
from lapledger.operators.groups import Groups, apply_per_group, with_group_aggregates
from lapledger.operators.picks import first_per_key

# Per-race aggregate: the race time of the first row in position 1, or null if that row has no absolute time.
_BASE_MS_EXPR = "min_by(IF(finish_kind = 'absolute', stated_ms, NULL), IF(position = '1', row_idx, NULL))"


@cache
def _build_cell_parsers() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the raw-cell and derived expressions. Cached because building them is slower than running a small batch."""
    finish = col("time_retired")
    cell_exprs = {
        "position": clean_position(col("pos")),
        "points": clean_points(col("points")),
        "driver_number": whole_number(col("car_no")),
        "laps": whole_number(col("laps")),
        "grid_place": whole_number(col("grid")),
        "finish_kind": finish_kind(finish),
        "laps_behind": laps_behind(finish),
        **{
            name: null_if_empty(col(name)) for name in ("driver", "constructor", "grid")
        },
    }
    derived_exprs = {
        "place": whole_number(col("position")),
        "stated_ms": parse_finish_time_ms(finish, col("finish_kind")),
        "finish_status": expr("IF(finish_kind = 'status', time_retired, NULL)"),
    }
    return cell_exprs, derived_exprs


def with_typed_cells(rows: DataFrame) -> DataFrame:
    """Parse raw cells into typed columns using only row-level expressions.

    Adds ``position``, ``place``, ``driver_number``, ``grid_place``, ``finish_kind``, ``finish_status``, ``laps_behind``
    and ``stated_ms`` (the finish cell's time or gap). Casts ``laps`` and ``points``, and converts blank text to null.
    """
    cell_exprs, derived_exprs = _build_cell_parsers()
    return rows.withColumns(cell_exprs).withColumns(derived_exprs)


def deduplicate_by_car(typed_rows: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``row_idx`` per race and car number. Rows with a null number are dropped."""
    return first_per_key(
        typed_rows.filter("driver_number IS NOT NULL"), RACE_CAR_KEY, ["row_idx"]
    )


def with_finish_times(typed_rows: DataFrame, races: Groups) -> DataFrame:
    """Add ``base_ms`` (the race's winning time), ``finish_ms`` and ``finish_seconds``.

    Gaps are relative to the base time. Lapped cars are assigned the slowest timed finish, regardless of laps behind.
    """
    finish_ms_expr = """CASE finish_kind WHEN 'absolute' THEN stated_ms
                                    WHEN 'gap' THEN base_ms + stated_ms
                                    WHEN 'lapped' THEN greatest(longest_time_ms, base_ms + longest_gap_ms) END"""
    return (
        with_group_aggregates(
            typed_rows,
            races,
            base_ms=expr(_BASE_MS_EXPR),
            longest_time_ms=F.max(
                expr("IF(finish_kind = 'absolute', stated_ms, NULL)")
            ),
            longest_gap_ms=F.max(expr("IF(finish_kind = 'gap', stated_ms, NULL)")),
        )
        .withColumn("finish_ms", expr(finish_ms_expr))
        .withColumn("finish_seconds", to_seconds(col("finish_ms")))
        .drop("longest_time_ms", "longest_gap_ms")
    )


def clean_races(rows: DataFrame, races: Groups) -> DataFrame:
    """Add typed columns and finish times to the raw rows of complete ``races``. No rows are dropped."""
    return with_finish_times(with_typed_cells(rows), races)


def _deduplicate_and_clean(rows: DataFrame, races: Groups) -> DataFrame:
    return clean_races(
        first_per_key(rows, ["result_id", *RACE_KEY], ["result_id"]), races
    )


def clean_results(rows: DataFrame, deduplicate: bool = False) -> DataFrame:
    """Apply ``clean_races`` to races of any size. If ``deduplicate`` is set, keep one row per race and ``result_id``."""
    return apply_per_group(
        rows, RACE_KEY, _deduplicate_and_clean if deduplicate else clean_races
    )


def races_without_base_time(rows: DataFrame) -> DataFrame:
    """Return the races in the raw rows that have no winning time to resolve gaps against."""
    # Only the winner's finish cell is needed, so null out the rest to skip parsing them.
    masked_rows = rows.withColumn(
        "time_retired", when(clean_position(col("pos")) == "1", col("time_retired"))
    )
    base_times = (
        with_typed_cells(masked_rows)
        .groupBy(RACE_KEY)
        .agg(expr(f"{_BASE_MS_EXPR} AS base_ms"))
    )
    return base_times.filter("base_ms IS NULL").select(RACE_KEY)
