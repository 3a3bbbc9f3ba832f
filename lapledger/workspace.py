"""Intermediate storage and concurrency helpers for multi-step jobs.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``, so they survive executor loss.
"""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from lapledger.sources.filesystem import TempFolder

ROWS_PER_TASK_SETTING = "spark.lapledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_folder_lock = threading.Lock()
_settings_lock = threading.Lock()
# Maps each overridden (session, setting) to its original value, followed by the active overrides in order.
_setting_values: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapledger-"))
        return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count needed to meet ``ROWS_PER_TASK_SETTING``, or ``None`` if Spark already uses enough."""
    n_tasks = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    return (
        n_tasks
        if n_tasks
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at 4 MB, unless the session already sets a limit.

    By default a batch holds up to 10,000 rows, and a worker needs several times the batch size in memory. The setting
    is not restored, because Spark reads it only at execution time.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, "4m")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path in the shared directory. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/lapledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    The table lasts until the application or the enclosing ``short_lived_tables`` block exits. Like a checkpoint, this
    truncates the lineage. Downstream steps also get column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    temp_folder = TempFolder(spark, f"{get_shared_folder(spark)}/lapledger")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(temp_folder.discard)
    rows.write.parquet(temp_folder.path, mode="append")
    return spark.read.schema(rows.schema).parquet(temp_folder.path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result along with the value of the aggregate ``metric``."""
    materialized_df = materialize(rows)
    [(value,)] = materialized_df.select(metric).collect()
    return materialized_df, value


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables materialized in this context on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. The original value is restored even if concurrent overrides exit out of order."""
    token = object()
    with _settings_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        values = _setting_values.setdefault((spark, name), {None: previous_value})
        values[token] = value
    try:
        yield
    finally:
        with _settings_lock:
            del values[token]
            if len(values) == 1:
                del _setting_values[spark, name]
            if (restored_value := next(reversed(values.values()))) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, restored_value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to the actions run in this context and restore the previous values on exit."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


@contextmanager
def tasks_sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily tune partition sizes for ``n_rows`` so that each task can sort in memory.

    Spark sizes partitions by compressed bytes, and race data takes about ten times as much memory when sorted.
    """
    settings = {}
    if n_tasks := estimate_task_count(spark, n_rows):
        settings = {
            "spark.sql.shuffle.partitions": str(
                max(n_tasks, get_shuffle_partitions(spark))
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
            "spark.sql.files.maxPartitionBytes": "16m",
        }
    with session_settings(spark, settings):
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
