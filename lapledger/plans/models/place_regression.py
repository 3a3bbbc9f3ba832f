"""Per-season least-squares regression of finishing position on grid position, pit stop count and stop duration.

A single aggregation computes the covariance matrices for all seasons, and the coefficients are then solved in
closed form.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide, when

MIN_STARTS = 30

# Map each coefficient name to its feature column.
_FEATURES = {
    "per_grid": "grid_place",
    "per_stop": "n_pitstops",
    "per_second": "median_pit_seconds",
}
_VARIABLES = [*_FEATURES.values(), "place"]
_PLACE_INDEX = _VARIABLES.index("place")
# Features are treated as collinear unless the determinant of their correlation matrix exceeds this threshold.
_MIN_DETERMINANT = 1e-11


def _covariance_column_name(row: int, column: int) -> str:
    return f"covariance_{min(row, column)}_{max(row, column)}"


def _determinant(column_indices: list[int]) -> Column:
    """Return the determinant of the 3x3 matrix of covariances between the features and the selected variables."""

    def diagonal_product(start: int, direction: int) -> str:
        return " * ".join(
            _covariance_column_name(row, column_indices[(start + direction * row) % 3])
            for row in range(3)
        )

    return expr(
        " + ".join(
            f"{diagonal_product(start, 1)} - {diagonal_product(start, -1)}"
            for start in range(3)
        )
    )


def fit_place_regression(starts: DataFrame) -> DataFrame:
    """Return the coefficients and ``r2`` per season, or nulls if there are too few starts or no unique solution."""
    moments = (
        starts.filter("place IS NOT NULL AND grid_place IS NOT NULL")
        .filter("median_pit_seconds > 0 AND median_pit_seconds < 60")
        .groupBy("season")
        .agg(
            expr("count(*) AS n_starts"),
            *(expr(f"avg({name}) AS mean_{name}") for name in _VARIABLES),
            *(
                expr(
                    f"covar_pop({_VARIABLES[row]}, {_VARIABLES[column]}) AS {_covariance_column_name(row, column)}"
                )
                for row, column in combinations_with_replacement(
                    range(len(_VARIABLES)), 2
                )
            ),
        )
    )
    determinant = _determinant([0, 1, 2])
    variance_product = expr(
        " * ".join(_covariance_column_name(index, index) for index in range(3))
    )
    is_solvable = (col("n_starts") >= MIN_STARTS) & (
        try_divide(determinant, variance_product) > _MIN_DETERMINANT
    )
    # Solve the normal equations with Cramer's rule.
    slopes = {
        name: try_divide(
            _determinant(
                [_PLACE_INDEX if column == index else column for column in range(3)]
            ),
            when(is_solvable, determinant),
        )
        for index, name in enumerate(_FEATURES)
    }
    mean_contribution = expr(
        " + ".join(f"{slope} * mean_{feature}" for slope, feature in _FEATURES.items())
    )
    explained_variance = expr(
        " + ".join(
            f"{slope} * {_covariance_column_name(index, _PLACE_INDEX)}"
            for index, slope in enumerate(_FEATURES)
        )
    )
    return moments.withColumns(slopes).select(
        "season",
        "n_starts",
        (col("mean_place") - mean_contribution).alias("intercept"),
        *_FEATURES,
        try_divide(
            explained_variance, _covariance_column_name(_PLACE_INDEX, _PLACE_INDEX)
        ).alias("r2"),
    )
