"""The input tables, stored as ``{data_dir}/{name}.parquet``, and their declared schemas."""

from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "championships": "series string, title string, category string, intake string",
    "number_overrides": (
        "rule_id bigint, series string, driver_id string, from_season int, driver_number int, remark string"
    ),
    "page_fetches": "fetch_id bigint, url string, fetched_at timestamp, status int, html string",
    "api_responses": "response_id bigint, url string, fetched_at timestamp, status int, body string",
    "data_files": "path string, modified_at timestamp, content string",
    "pit_stops": (
        "stop_id bigint, series string, season int, round int, driver_id string, stop_no int, lap int, "
        "duration string, stopped_at timestamp, received_at timestamp"
    ),
    "result_rows": (
        "result_id bigint, series string, season int, round int, row_idx int, pos string, car_no string, "
        "driver string, constructor string, laps string, time_retired string, grid string, points string, "
        "received_at timestamp"
    ),
    "driver_entries": (
        "entry_id bigint, series string, driver_id string, permanent_number string, given_name string, "
        "family_name string, listed_at timestamp"
    ),
    "race_calendar": (
        "race_id bigint, series string, season int, round int, race_name string, circuit_id bigint, "
        "starts_at timestamp"
    ),
    "circuits": "circuit_id bigint, circuit_name string, country string, lap_km double, pit_lane_m int",
}


@cache
def _parse_column_names(schema: str) -> tuple[str, ...]:
    """Return the column names in a DDL schema string."""
    return tuple(StructType.fromDDL(schema).names)


def declared_columns(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns declared in ``schema``, in schema order."""
    return rows.selectExpr(*(f"`{name}`" for name in _parse_column_names(schema)))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so downstream steps can be pruned."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises ``FileNotFoundError`` if it is not in ``data_dir``."""
    path = table_path(data_dir, name)
    try:
        return declared_columns(
            spark.read.schema(SCHEMAS[name]).parquet(path), SCHEMAS[name]
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"There is no input table at {path}.") from None
        raise


def save_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``output_dir`` with ``rows`` and return the saved table."""
    path = f"{output_dir}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
