"""Read uncompressed survey CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wavetally.sources.downloads import read_landing_folder
from wavetally.sources.formats import DEFAULT_FORMAT, FileFormat
from wavetally.sources.unzip import BLOCK_SCHEMA, split_plain_files


def read_csv_blocks(
    spark: SparkSession, path: str, year: int, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Read response files as blocks for :mod:`wavetally.sources.archives`, using each file's own header.

    Spark's CSV source would apply one header to all files and truncate records with extra fields. Answers may contain
    line breaks, so each file is read by one task and must be smaller than 2 GB; split a large wave into multiple files.
    """
    files = (
        read_landing_folder(spark, path)
        .drop("landed_at")
        .withColumn("year", F.lit(year))
    )
    return files.mapInArrow(
        partial(split_plain_files, file_format=file_format),
        from_arrow_schema(BLOCK_SCHEMA),
    )
