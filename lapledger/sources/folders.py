"""Reads plain files into DataFrames that match the input table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, substr

from lapledger.sources import filesystem
from lapledger.sources.tables import SCHEMAS, create_empty_df


def read_data_folder(
    spark: SparkSession, root: str, series: str | None = None
) -> DataFrame:
    """Return one row per file in ``root/{series}/{season}/``, using the ``data_files`` schema.

    Pass ``series`` if the directory holds a single series laid out as ``root/{season}/``. Jobs that only select paths
    never open the files. Spark skips zero-byte files.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"There is no data folder at {root}.")
    files = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    relative_path = substr(
        "path", lit(len(filesystem.qualify_path(spark, root).rstrip("/")) + 1)
    )
    return files.select(
        concat(lit(f"data/{series}" if series else "data"), relative_path).alias(
            "path"
        ),
        col("modificationTime").alias("modified_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def read_overrides(spark: SparkSession, path: str | None) -> DataFrame:
    """Read ``number_overrides`` from a CSV file with a matching header. The result is empty if ``path`` is ``None``."""
    schema = SCHEMAS["number_overrides"]
    if path is None:
        return create_empty_df(spark, schema)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no file of overrides at {path}.")
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
