"""CSV output tables that round-trip without data loss."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapledger.sources import filesystem
from lapledger.sources.tables import declared_columns

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep each file small enough for a single task.
WRITE_OPTIONS = {**_DIALECT, "maxRecordsPerFile": 2_000_000}
# Null is written as an empty field and an empty string as "". Spark only distinguishes them if nullValue is some other
# string, so use a Unicode noncharacter as a sentinel.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "nullValue": "\ufdd0",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class CsvTable:
    """A directory of CSV files. ``headers`` lists the output names of the ``schema`` columns, in order."""

    spark: SparkSession
    path: str
    schema: str
    headers: Sequence[str]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. Sort order is preserved across files when they are read in filename order."""
        output_df = rows.transform(declared_columns, self.schema).toDF(*self.headers)
        output_df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(self.path)

    def read(self) -> DataFrame:
        """Read the table. Raises ``FileNotFoundError`` if it was never written."""
        if not filesystem.exists(self.spark, self.path):
            raise FileNotFoundError(
                f"There is no table at {self.path}; run the stage that saves it first."
            )
        return (
            self.spark.read.schema(self.schema).options(**READ_OPTIONS).csv(self.path)
        )
