"""Uses the free-text driver names in classifications as a secondary join key alongside the car number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_distinct, desc

from lapledger.domain import SEASON_KEY
from lapledger.functions.names import name_form
from lapledger.functions.numbers import whole_number
from lapledger.operators.joins import lookup
from lapledger.operators.picks import first_per_key
from lapledger.operators.similarity import find_nearest_within_two_edits
from lapledger.plans.cleaning.car_numbers import with_car_numbers
from lapledger.workspace import materialize, run_concurrently


def match_names(result_rows: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the row count and closest registered driver within edit distance 2 for each series and raw name."""
    result_names = (
        result_rows.filter("driver != ''")
        .groupBy("series", "driver")
        .agg(count("*").alias("n_rows"))
    )
    full_name = concat_ws(" ", "given_name", "family_name")
    result_names, registered_names = run_concurrently(
        result_rows.sparkSession,
        lambda: materialize(result_names.withColumn("form", name_form(col("driver")))),
        lambda: materialize(
            drivers.select("series", "driver_id", name_form(full_name).alias("form"))
        ),
    )
    best_matches = find_nearest_within_two_edits(
        result_names, registered_names, ["series"], "form", "driver_id"
    )
    return lookup(result_names, best_matches, ["series", "form"]).select(
        "series", "driver", "n_rows", "driver_id", "distance"
    )


def find_missing_overrides(
    result_rows: DataFrame, drivers: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Find seasons in which a driver, matched by name, used the same unexpected car number in a majority of rounds."""
    driver_season_key = [*SEASON_KEY, "driver_id"]
    matched_results = lookup(
        result_rows, match_names(result_rows, drivers), ["series", "driver"], "inner"
    )
    observed_numbers = materialize(
        matched_results.select(
            *driver_season_key,
            "round",
            whole_number(col("car_no")).alias("raced_number")
        )
        .dropna()
        .distinct()
    )
    round_counts = observed_numbers.groupBy(driver_season_key).agg(
        count_distinct("round").alias("n_rounds")
    )
    number_counts = observed_numbers.groupBy(*driver_season_key, "raced_number").agg(
        count("*").alias("n_support")
    )
    most_common_numbers = first_per_key(
        number_counts, driver_season_key, [desc("n_support"), "raced_number"]
    ).join(round_counts, driver_season_key)
    return (
        with_car_numbers(
            most_common_numbers.filter("2 * n_support > n_rounds"), drivers, overrides
        )
        .filter("NOT (driver_number <=> raced_number)")
        .selectExpr(
            *driver_season_key,
            "driver_number AS expected_number",
            "raced_number",
            "n_support",
            "n_rounds"
        )
    )
