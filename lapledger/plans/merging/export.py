"""Exports a merged table as sorted CSV in the layout that analysts use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    expr,
    get,
    lit,
    size,
    to_json,
    when,
)

from lapledger.domain import RACE_DRIVER_KEY
from lapledger.operators.groups import Groups
from lapledger.operators.ordered import Ordering, sum_before, with_running_aggregates
from lapledger.sources.csv_tables import CsvTable

# Map column names to CSV headers. Cells with unknown headers are written between the result and race columns.
RESULT_HEADERS = {
    "driver_id": "DriverId",
    "n_pitstops": "NPitstops",
    "median_pit_seconds": "MedianPitStopDuration",
    "driver_number": "DriverNumber",
    "position": "Position",
    "driver": "Driver",
    "constructor": "Constructor",
    "laps": "Laps",
    "time_retired": "Time/Retired",
    "grid": "Grid",
    "points": "Points",
}
RACE_HEADERS = {"season": "Season", "round": "RaceNumber", "series": "Series"}
OTHER_CELLS_HEADER = "OtherCells"

EXPORT_ORDER = [*RACE_DRIVER_KEY, "row_idx", "n_pitstops", "median_pit_seconds"]


def write_merged_export(
    merged: DataFrame, output_dir: str, extra_headers: Sequence[str] = ()
) -> CsvTable:
    """Write a materialized merged table as globally sorted CSV files. The header never depends on the data.

    ``Time/Retired`` holds the finish time to three decimals, falling back to the status. Each of ``extra_headers`` gets
    a column holding the leftmost matching cell. ``OtherCells`` holds the remaining cells with unknown headers as JSON.
    """
    headers = [
        *RESULT_HEADERS.values(),
        *extra_headers,
        OTHER_CELLS_HEADER,
        *RACE_HEADERS.values(),
    ]
    if len({header.lower() for header in headers} - {""}) < len(headers):
        raise ValueError(
            f"Extra headers must not be blank, repeated or among the usual ones: {list(extra_headers)}"
        )
    cells = col("unknown_cells")
    extra_indices = [
        (array_position(cells["header"], header) - 1).cast("int")
        for header in extra_headers
    ]
    remaining_cells = (
        F.filter(cells, lambda _, index: ~index.isin(extra_indices))
        if extra_indices
        else cells
    )
    extra_columns = {
        f"extra_{i}": get(cells["value"], index)
        for i, index in enumerate(extra_indices)
    }
    formatted_columns = {
        "time_retired": expr(
            "coalesce(string(CAST(finish_seconds AS decimal(16,3))), finish_status)"
        ),
        "remainder": when(size(remaining_cells) > 0, to_json(remaining_cells)),
    }
    sorted_df = merged.orderBy(*map(asc_nulls_last, EXPORT_ORDER))
    export_df = sorted_df.withColumns(formatted_columns | extra_columns).select(
        *RESULT_HEADERS, *extra_columns, "remainder", *RACE_HEADERS
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in export_df.dtypes)
    table = CsvTable(merged.sparkSession, f"{output_dir}/merged_csv", schema, headers)
    table.replace(export_df)
    return table


def with_line_numbers(records: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per directory, in file order. ``records`` must be read directly from text files."""
    # Each file split is read sequentially by one task, so the generated ids preserve row order within the split.
    records_with_position = records.selectExpr(
        "*",
        "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS folder",
        "struct(_metadata.file_name, _metadata.file_block_start) AS part",
        "monotonically_increasing_id() AS place",
    )
    ordering = Ordering(Groups(["folder"]), ["part", "place"], [col("part")])
    return with_running_aggregates(
        records_with_position, ordering, n_before=sum_before(lit(1))
    ).withColumn("line_no", col("n_before") + 1)


def read_with_line_numbers(table: CsvTable) -> DataFrame:
    """Read an export's result and race columns, with a 1-based ``line_no`` in file order."""
    return with_line_numbers(table.read()).select(
        "line_no", *RESULT_HEADERS, *RACE_HEADERS
    )
