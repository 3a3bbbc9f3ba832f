"""Predicts the field of each column in a classification file from its values alone, using a random forest."""

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    log1p,
    mode,
    size,
    transform,
    zeroifnull,
)

from lapledger.functions.headers import RESULT_FIELDS, map_header_to_field
from lapledger.functions.text import regexp_extract_or_null
from lapledger.plans.archive.contents import explode_columns
from lapledger.plans.models.fitted import LAST_TRAINING_SEASON, ModelResult
from lapledger.workspace import materialize_with_metric


def _with_features(columns_df: DataFrame) -> DataFrame:
    """Add numeric ``features`` that profile each column's ``values``, mostly as fractions of its row count."""
    values = col("values")
    numbers = col("numbers")
    n_rows = size(values)

    def fraction_matching(items: Column, predicate: Callable[..., Column]) -> Column:
        return size(F.filter(items, predicate)) / n_rows

    features = [
        size(array_compact(values)) / n_rows,
        size(array_compact(numbers)) / n_rows,
        size(array_distinct(values)) / n_rows,
        fraction_matching(values, lambda text: text.contains(" ")),
        fraction_matching(values, lambda text: text.rlike(r"^\+|\d:\d")),
        fraction_matching(
            numbers, lambda number, index: F.abs(number - index - 1) <= 2
        ),
        fraction_matching(
            numbers, lambda number, index: number <= get(numbers, index - 1)
        ),
        fraction_matching(
            numbers, lambda number, index: number == get(numbers, index - 1) + 1
        ),
        fraction_matching(numbers, lambda number: number <= n_rows + 2),
        log1p(zeroifnull(array_max(numbers))),
        log1p(length(array_join(values, "")) / n_rows),
    ]
    leading_numbers = transform(
        values,
        lambda text: regexp_extract_or_null(text, r"^\s*(\d{1,9})").cast("bigint"),
    )
    return columns_df.withColumn("numbers", leading_numbers).withColumn(
        "features", array(*features)
    )


def classify_columns(
    parsed_files: DataFrame, last_training_season: int = LAST_TRAINING_SEASON
) -> ModelResult:
    """Return a ``predicted_field`` for each column that is from a held-out season or has an unknown header.

    The report proposes an alias for each unknown header: its most frequently predicted field.
    """
    is_training = col("known_field").isNotNull() & (
        col("season") <= last_training_season
    )
    features_df, n_training = materialize_with_metric(
        _with_features(explode_columns(parsed_files.filter("source = 'WIKI'"))).select(
            "path",
            "season",
            "col_idx",
            "header",
            map_header_to_field(col("header")).alias("known_field"),
            "features",
        ),
        count_if(is_training),
    )
    fields = lit(list(RESULT_FIELDS))
    features_df = features_df.withColumn("features", array_to_vector(col("features")))
    if n_training:
        train_df = features_df.filter(is_training).withColumn(
            "label", array_position(fields, col("known_field")) - 1
        )
        model = RandomForestClassifier(numTrees=25, maxDepth=8, seed=0).fit(train_df)
        predictions = model.transform(features_df.filter(~is_training))
    else:
        predictions = features_df.withColumn("prediction", lit(None))

    predicted_field = get(fields, col("prediction").cast("int"))
    output_df = predictions.select(
        "path",
        "col_idx",
        "header",
        "known_field",
        predicted_field.alias("predicted_field"),
    )
    report = (
        output_df.filter("known_field IS NULL")
        .groupBy("header")
        .agg(
            count("*").alias("n_columns"),
            mode("predicted_field", deterministic=True).alias("proposed_field"),
        )
    )
    return ModelResult(output_df, report)
