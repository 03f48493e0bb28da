"""Spark session setup and the shared checkpoint directory that protects intermediate results from executor loss."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings."""
    builder = SparkSession.builder.appName("wavetally").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder; on a cluster that would scatter
    the files over machines, so a missing setting is an error.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wavetally-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory to avoid recomputing it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty local relation whose size is known to the optimiser and that needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions by value, so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return run_concurrently(spark, lambda step: step(), steps)
