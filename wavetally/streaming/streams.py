"""Helpers for reading tables as streams and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally import filesystem
from wavetally.functions.names import quoted, to_ddl_schema
from wavetally.functions.parsing import safe_cast
from wavetally.operators.combine import union_all
from wavetally.operators.harmonise import harmonise_answers
from wavetally.sinks.commits import AppendTable
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_table, table_path
from wavetally.waves import WAVES, Wave, responses_table

BatchHandler = Callable[[DataFrame, int], object]

# Each partition writes a state file per micro-batch. Reports have at most one row per hour, so few are needed.
REPORT_STATE_PARTITIONS = 4

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream. Each micro-batch reads all pending files, or up to ``files_per_batch``."""
    # By default, Spark ignores new files with a timestamp more than a week older than the latest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can only stream a single-file table if its path is a glob pattern.
    return reader.parquet(table_path(data_dir, "{" + table_name + "}"))


def stream_responses(
    spark: SparkSession, data_dir: str, wave: Wave, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a wave's raw responses, casting columns whose stored types differ from the declared schema."""
    table_name, source_types = responses_table(wave.year), dict(wave.layout)
    path = table_path(data_dir, table_name)
    if filesystem.exists(spark, path) and filesystem.find_any_data_file(spark, path):
        source_types |= {
            name: dtype
            for name, dtype in read_table(spark, data_dir, table_name).dtypes
            if name in source_types
        }
    responses_df = stream_table(
        spark, data_dir, table_name, to_ddl_schema(source_types), files_per_batch
    )
    columns_to_cast = {
        name: dtype
        for name, dtype in wave.layout.items()
        if dtype != source_types[name]
    }
    return responses_df.withColumns(
        {
            name: safe_cast(F.col(quoted(name)), source_types[name], dtype)
            for name, dtype in columns_to_cast.items()
        }
    )


def stream_answers(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Union the given harmonised columns of all waves into one stream, with multi-select answers as strings."""
    streams = {
        wave: stream_responses(spark, data_dir, wave, files_per_batch) for wave in WAVES
    }
    return union_all(
        harmonise_answers(responses_df, wave, columns)
        for wave, responses_df in streams.items()
    )


def process_available_batches(
    stream_df: DataFrame,
    tables: Warehouse,
    checkpoint_name: str,
    batch_handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each pending micro-batch and its ID. The last batch may be replayed on restart."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{tables.root}/_streams/{checkpoint_name}"
    )
    writer.trigger(availableNow=True).foreachBatch(
        batch_handler
    ).start().awaitTermination()


def create_report_session(spark: SparkSession) -> SparkSession:
    """Clone the session and cap shuffle partitions for small-state streams, leaving the caller's config unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set(
        _PARTITIONS_SETTING,
        min(int(spark.conf.get(_PARTITIONS_SETTING)), REPORT_STATE_PARTITIONS),
    )
    return session


def update_report_table(
    report_df: DataFrame, tables: Warehouse, table_name: str
) -> DataFrame:
    """Commit a snapshot of a small streaming aggregate to ``table_name`` after each batch and return the latest.

    Commits are atomic, so readers never see an empty or partially written report.
    """
    snapshots_table = AppendTable(tables, table_name, report_df.schema)
    process_available_batches(
        report_df,
        tables,
        table_name,
        lambda batch_df, batch_id: snapshots_table.commit(batch_id, batch_df),
        "complete",
    )
    return snapshots_table.latest()
