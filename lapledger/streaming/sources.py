"""Streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.sources import filesystem
from lapledger.sources.tables import SCHEMAS, read_table, table_path

MAX_BATCH_BYTES = 4 << 30

_MAX_LANDED_ROWS_PER_FILE = 1_000_000


def stream_folder(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of the input ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    min_batches: int = 3,
) -> DataFrame:
    """Read a stored input table as a stream to backfill a job.

    The file source cannot split a file across micro-batches, so each call first rewrites the files added since the
    last call as smaller files in a landing directory under ``output_dir``. Micro-batches are capped at
    ``MAX_BATCH_BYTES``, or lower if the table would otherwise produce fewer than ``min_batches``.
    """
    landing_dir = f"{output_dir}/landing/{table}"
    rows_per_file = min(
        read_table(spark, data_dir, table).count() // min_batches + 1,
        _MAX_LANDED_ROWS_PER_FILE,
    )
    # A glob lets the path be either a file or a directory. The large maxFileAge keeps old files from being skipped.
    path_glob = table_path(data_dir, f"{{{table}}}")
    source_stream = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFileAge", "36500d")
        .parquet(path_glob)
    )
    writer = source_stream.writeStream.trigger(availableNow=True)
    writer = writer.options(maxRecordsPerFile=rows_per_file, compression="zstd")
    writer.start(
        landing_dir, "parquet", checkpointLocation=f"{output_dir}/_landed/{table}"
    ).awaitTermination()
    return stream_folder(
        spark,
        landing_dir,
        table,
        min(filesystem.size(spark, landing_dir) // min_batches + 1, MAX_BATCH_BYTES),
    )
