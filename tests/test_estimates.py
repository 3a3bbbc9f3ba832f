"""Tests for model accuracy on later, held-out seasons and for sketch error bounds."""

from collections import Counter
from operator import itemgetter
from statistics import fmean, median

import numpy as np
import pytest

from lapledger.domain import RACE_SCHEMA
from lapledger.plans.analysis import queries as analysis
from lapledger.plans.models import queries as models
from lapledger.plans.models.place_regression import fit_place_regression
from lapledger.plans.models.points_chance import predict_points_probability
from lapledger.plans.models.strategy_kinds import cluster_strategies
from tests.support.checks import assert_rows_equal, records, table
from tests.support.plain_cleaning import group_by
from tests.support.tables import make_timestamp, sql_rows, write_data_dir

driver_race_key = itemgetter("series", "season", "round", "driver_id")


def read_model_report(spark, output_dir):
    return records(spark.read.parquet(f"{output_dir}/model_report"))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, mixed_dir):
    valid_stops = [
        stop for stop in sql_rows(mixed_dir, "timed_stops") if stop["ms"] is not None
    ]
    stops_by_season = group_by(valid_stops, itemgetter("season"))
    estimates = records(analysis.approx_stop_quantiles(spark, mixed_dir))
    assert len(estimates) == 3 * len(stops_by_season)
    for row in estimates:
        values = np.array(
            [stop["ms"] / 1000 for stop in stops_by_season[row["season"]]]
        )
        rank = row["pct"] / 100 * len(values)
        tolerance = 1 + len(values) / 1000
        assert row["n_stops"] == len(values) and row["seconds"] in values
        assert (
            (values < row["seconds"]).sum() - tolerance
            <= rank
            <= (values <= row["seconds"]).sum() + tolerance
        )


def test_distinct_drivers_are_estimated_within_five_percent(spark, mixed_dir):
    rows_by_season = group_by(
        sql_rows(mixed_dir, "effective_numbers"), itemgetter("season")
    )
    estimates = {
        row["season"]: row
        for row in records(analysis.approx_distinct_drivers(spark, mixed_dir))
    }
    assert estimates.keys() == rows_by_season.keys()
    drivers_to_date = set()
    for season in sorted(rows_by_season):
        drivers = {row["driver_id"] for row in rows_by_season[season]}
        drivers_to_date |= drivers
        assert estimates[season]["n_drivers"] == pytest.approx(
            len(drivers), rel=0.05, abs=2
        )
        assert estimates[season]["n_drivers_to_date"] == pytest.approx(
            len(drivers_to_date), rel=0.05, abs=2
        )


def test_frequent_statuses_includes_common_and_excludes_rare_values(spark, mixed_dir):
    counts = Counter(
        row["finish_status"]
        for row in sql_rows(mixed_dir, "classify_finish")
        if row["finish_status"]
    )
    estimates = {
        row["status"]: row
        for row in records(analysis.frequent_statuses(spark, mixed_dir))
    }
    assert estimates.keys() >= {
        status for status, count in counts.items() if count >= counts.total() / 100
    }
    for status, row in estimates.items():
        assert row["n_total"] == counts.total()
        assert (
            abs(row["n_estimate"] - counts[status])
            <= counts.total() / 200
            <= counts[status]
        )


def test_place_regression_matches_least_squares_solver(spark, mixed_dir):
    get_variables = itemgetter("grid_place", "n_pitstops", "median_ms", "place")
    complete_starts = [
        start
        for start in sql_rows(mixed_dir, "starts")
        if None not in get_variables(start)
    ]
    valid_starts = [
        start for start in complete_starts if 0 < start["median_ms"] < 60_000
    ]

    def fit(starts):
        data = np.array([(1, *get_variables(start)) for start in starts]) / [
            1,
            1,
            1,
            1000,
            1,
        ]
        coefficients, residuals, rank, _ = np.linalg.lstsq(data[:, :4], data[:, 4])
        if len(starts) < 30 or rank < 4:
            return [None] * 5
        return *coefficients, 1 - residuals[0] / (data[:, 4].var() * len(starts))

    expected = [
        (season, len(starts), *fit(starts))
        for season, starts in group_by(valid_starts, itemgetter("season")).items()
    ]
    assert_rows_equal(models.finish_place_regression(spark, mixed_dir), expected)


def test_place_regression_returns_nulls_for_collinear_features(spark):
    row_factories = {
        2020: lambda i: (i, 2, 20.0 + i % 7, i),
        2021: lambda i: (i, i % 3, 20.1 + 0.1 * i, i),
        2022: lambda i: (i, i % 3, 20.0 + i % 7, 5),
    }
    rows = [
        (season, *make_row(i))
        for season, make_row in row_factories.items()
        for i in range(40)
    ]
    starts_df = table(
        spark,
        rows,
        "season int, grid_place int, n_pitstops bigint, median_pit_seconds double, place int",
    )
    assert_rows_equal(
        fit_place_regression(starts_df),
        [
            (2020, 40, *[None] * 5),
            (2021, 40, *[None] * 5),
            (2022, 40, 5, 0, 0, 0, None),
        ],
    )


def test_points_model_is_no_worse_than_grid_position_baseline(
    spark, mixed_dir, tmp_path
):
    starts = [
        start for start in sql_rows(mixed_dir, "starts") if start["points"] is not None
    ]
    train_rows, test_rows = itemgetter(False, True)(
        group_by(starts, lambda start: start["season"] > 2022)
    )
    starts_by_grid = {
        **group_by(train_rows, itemgetter("grid_place")),
        None: train_rows,
    }
    scoring_rates = {
        grid_place: fmean(start["points"] > 0 for start in group)
        for grid_place, group in starts_by_grid.items()
    }
    baseline_mse = fmean(
        (
            scoring_rates.get(start["grid_place"], scoring_rates[None])
            - (start["points"] > 0)
        )
        ** 2
        for start in test_rows
    )

    predictions = records(models.predict_points_finish(spark, mixed_dir, str(tmp_path)))
    model_mse = fmean((row["probability"] - row["scored"]) ** 2 for row in predictions)
    assert {driver_race_key(row): row["scored"] for row in predictions} == {
        driver_race_key(row): row["points"] > 0 for row in test_rows
    }
    assert model_mse <= baseline_mse
    expected_report = {
        "n_starts": len(test_rows),
        "model_mse": model_mse,
        "baseline_mse": baseline_mse,
    }
    assert read_model_report(spark, tmp_path) == [pytest.approx(expected_report)]


def test_points_probability_has_no_leakage_from_current_or_future_races(spark):
    def predict_probabilities(order_from_round_two):
        rows = [
            (
                "gt",
                season,
                round_no,
                f"d{grid_place}",
                grid_place,
                place,
                int(place < 3),
            )
            for season in (2022, 2023)
            for round_no in range(1, 4)
            for grid_place, place in enumerate(
                (
                    order_from_round_two
                    if (season, round_no) >= (2023, 2)
                    else [1, 3, 2, 4]
                ),
                start=1,
            )
        ]
        starts_df = table(
            spark,
            rows,
            f"{RACE_SCHEMA}, driver_id string, grid_place int, place int, points int",
        )
        return {
            driver_race_key(row): row["probability"]
            for row in records(predict_points_probability(starts_df).rows)
            if row["round"] < 3
        }

    assert predict_probabilities([1, 2, 3, 4]) == pytest.approx(
        predict_probabilities([4, 3, 2, 1])
    )


def test_duration_imputation_outperforms_median_baseline(spark, sample_dir, tmp_path):
    stops = sql_rows(sample_dir, "timed_stops")
    train_median = median(
        stop["ms"] / 1000
        for stop in stops
        if stop["season"] <= 2022 and 0 < (stop["ms"] or 0) < 60_000
    )
    imputed_rows = records(
        models.impute_stop_durations(spark, sample_dir, str(tmp_path))
    )
    assert sorted(row["stop_id"] for row in imputed_rows) == sorted(
        row["stop_id"] for row in stops if row["season"] > 2022
    )
    assert all(
        row["filled"]
        == (row["predicted"] if row["seconds"] is None else row["seconds"])
        for row in imputed_rows
    )

    normal_stops = [row for row in imputed_rows if 0 < (row["seconds"] or 0) < 60]
    model_mae = fmean(abs(row["predicted"] - row["seconds"]) for row in normal_stops)
    assert model_mae <= 0.6 * fmean(
        abs(train_median - row["seconds"]) for row in normal_stops
    )
    assert read_model_report(spark, tmp_path)[0]["model_mae"] == pytest.approx(
        model_mae
    )


@pytest.mark.parametrize(
    ("earlier_duration", "expected"), [("20.000", 20.0), ("14:00.000", None)]
)
def test_duration_imputation_trains_only_on_normal_stops_from_earlier_seasons(
    spark, tmp_path, earlier_duration, expected
):
    seasons_and_durations = [(2022, earlier_duration), (2023, "40.000"), (2023, "n/a")]
    stops = [
        (stop_id, "gt", season, 1, None, None, None, duration, None, make_timestamp())
        for stop_id, (season, duration) in enumerate(seasons_and_durations)
    ]
    imputed_df = models.impute_stop_durations(
        spark, write_data_dir(tmp_path, pit_stops=stops)
    )
    assert_rows_equal(
        imputed_df, [(1, 40.0, expected, 40.0), (2, None, expected, expected)]
    )


def test_strategy_clusters_have_low_within_cluster_variance(
    spark, sample_dir, tmp_path
):
    rows = records(models.strategy_clusters(spark, sample_dir, str(tmp_path)))
    classified_keys = {
        driver_race_key(start)
        for start in sql_rows(sample_dir, "starts")
        if start["place"] is not None
    }
    pit_lap_counts = Counter(
        driver_race_key(stint)
        for stint in sql_rows(sample_dir, "stint_lengths")
        if not stint["is_final"]
    )
    assert {driver_race_key(row): row["n_cuts"] for row in rows} == {
        key: pit_lap_counts[key] for key in classified_keys & pit_lap_counts.keys()
    }

    features = np.array(
        list(map(itemgetter("n_cuts", "first_share", "last_share"), rows))
    )
    features, labels = features / features.std(axis=0), np.array(
        [row["cluster"] for row in rows]
    )
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).mean() <= 0.45
    assert {
        row["cluster"]: row["n_starts"] for row in read_model_report(spark, tmp_path)
    } == Counter(labels)


@pytest.mark.parametrize("n_strategies", [2, 4])
def test_few_distinct_strategies_get_separate_clusters_despite_imbalance(
    spark, n_strategies
):
    pit_laps = [10] * 500 + [20, 21, 40][: n_strategies - 1]
    rows = [("gt", 2021, 1, f"d{i}", 1, 50, [lap]) for i, lap in enumerate(pit_laps)]
    starts_df = table(
        spark,
        rows,
        f"{RACE_SCHEMA}, driver_id string, place int, laps int, cuts array<int>",
    )
    assert len(records(cluster_strategies(starts_df).report)) == n_strategies


def test_column_classifier_predicts_fields_from_values(spark, sample_dir, tmp_path):
    columns = records(models.classify_file_columns(spark, sample_dir, str(tmp_path)))
    labeled_columns = [column for column in columns if column["known_field"]]
    assert all(int(column["path"].split("/")[2]) > 2022 for column in labeled_columns)
    assert (
        fmean(
            column["predicted_field"] == column["known_field"]
            for column in labeled_columns
        )
        >= 0.9
    )
    proposed_headers = {
        row["header"]
        for row in read_model_report(spark, tmp_path)
        if row["proposed_field"]
    }
    assert proposed_headers == {
        column["header"] for column in columns if not column["known_field"]
    }
