"""Cleans classifications with the legacy parsing rules and compares the output with that of the corrected rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from lapledger.domain import RACE_KEY, SEASON_KEY
from lapledger.functions.cells import clean_position
from lapledger.functions.legacy import parse_legacy_finish, legacy_points
from lapledger.functions.times import to_seconds
from lapledger.operators.groups import Groups, apply_per_group
from lapledger.plans.cleaning.results import clean_races, with_finish_times


def _clean_races_by_legacy_rules(rows: DataFrame, races: Groups) -> DataFrame:
    finish = parse_legacy_finish(col("time_retired"))
    typed_rows = rows.withColumns(
        {
            "position": clean_position(col("pos")),
            "points": legacy_points(col("points")),
            "finish_kind": finish.kind,
            "stated_ms": finish.whole_seconds * 1000 + finish.rest_ms,
            "finish_status": finish.status,
        }
    )
    return with_finish_times(typed_rows, races).drop("base_ms")


def clean_results_by_legacy_rules(rows: DataFrame) -> DataFrame:
    """Derive ``points``, ``finish_ms``, ``finish_seconds`` and ``finish_status`` as previously published."""
    return apply_per_group(rows, RACE_KEY, _clean_races_by_legacy_rules)


def _compare_rules_by_race(rows: DataFrame, races: Groups) -> DataFrame:
    """Compare both rule sets per race, applying them to the same rows in sequence to avoid a row-level join."""
    legacy_rows = _clean_races_by_legacy_rules(
        rows.withColumn("raw_points", col("points")), races
    )
    legacy_values = struct("points", "finish_ms", "finish_status")
    restored_rows = legacy_rows.withColumns(
        {"legacy": legacy_values, "points": col("raw_points")}
    )
    return (
        clean_races(restored_rows, races)
        .groupBy(RACE_KEY)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(NOT (points <=> legacy.points)) AS n_points"),
            expr("count_if(NOT (finish_ms <=> legacy.finish_ms)) AS n_times"),
            expr(
                "count_if(NOT (finish_status <=> legacy.finish_status)) AS n_statuses"
            ),
            expr("max(abs(finish_ms - legacy.finish_ms)) AS shift_ms"),
        )
    )


def summarize_rule_differences(rows: DataFrame) -> DataFrame:
    """Count the rows and races where the rule sets differ, with the maximum time difference, per series and season."""
    return (
        apply_per_group(rows, RACE_KEY, _compare_rules_by_race)
        .groupBy(SEASON_KEY)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("n_rows", "n_points", "n_times", "n_statuses")
            ),
            expr("count_if(n_points + n_times + n_statuses > 0) AS n_races"),
            to_seconds(F.max("shift_ms")).alias("max_shift_seconds"),
        )
    )
