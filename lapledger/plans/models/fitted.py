"""Result type and training cutoff shared by the models."""

from typing import NamedTuple

from pyspark.sql import DataFrame

LAST_TRAINING_SEASON = 2022


class ModelResult(NamedTuple):
    """A model's output ``rows`` and a small evaluation ``report``."""

    rows: DataFrame
    report: DataFrame
