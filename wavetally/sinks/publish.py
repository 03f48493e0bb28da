"""Publish a dataset for downstream consumers, skipping the write when the data is unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally import filesystem
from wavetally.sinks.warehouse import write_parquet

_FINGERPRINT_MARKER = "_FINGERPRINT"


def checksum(*columns: str) -> Column:
    """Aggregate ``columns`` into a row count and checksum string, independent of row order and partitioning."""
    row_hash = F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(20, 0)")
    return F.concat_ws(" rows, checksum ", F.count("*"), F.sum(row_hash))


def publish(df: DataFrame, output_dir: str) -> bool:
    """Write ``df`` to ``output_dir`` unless the stored fingerprint matches. Return whether data was written.

    The fingerprint is written last, so an interrupted write is retried on the next run.
    """
    spark = df.sparkSession
    marker_path = f"{output_dir}/{_FINGERPRINT_MARKER}"
    fingerprint = df.agg(checksum("*")).first()[0]
    if filesystem.read_marker(spark, marker_path) == fingerprint:
        return False
    write_parquet(df, output_dir)
    filesystem.write_marker(spark, marker_path, fingerprint)
    return True
