"""Read landed downloads, parse their file names and identify the latest version of each file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.operators.combine import fits_broadcast, bloom_filter_join
from wavetally.session import checkpoint
from wavetally.sources.tables import read_table

DOWNLOADS_TABLE = "survey_archives"
DOWNLOAD_SCHEMA = (
    "download_id bigint, file_name string, landed_at timestamp_ntz, file_bytes binary"
)

# A later download supersedes earlier ones with the same file name.
LANDING_ORDER = ("landed_at", "download_id")

# Archives are saved as survey_<id>_<year>.zip.
NAME_PREFIX = "survey_"
NAME_SUFFIX = ".zip"


def archive_name(survey_id: Column, year: Column) -> Column:
    """Build an archive's file name in the landing directory."""
    return F.concat(
        F.lit(NAME_PREFIX),
        survey_id,
        F.lit("_"),
        year.cast("string"),
        F.lit(NAME_SUFFIX),
    )


def with_name_parts(downloads: DataFrame) -> DataFrame:
    """Add ``survey_id`` and ``year`` parsed from ``file_name``; both are null if the stem does not end in a year.

    Every occurrence of the prefix, the suffix and ``_<year>`` is removed, not only leading or trailing ones.
    """
    stem = F.replace(F.replace("file_name", F.lit(NAME_PREFIX)), F.lit(NAME_SUFFIX))
    year = F.nullif(F.regexp_extract(stem, r"[0-9]{4}\z", 0), F.lit(""))
    return downloads.withColumns(
        {
            "survey_id": F.replace(stem, F.concat(F.lit("_"), year)),
            "year": year.cast("int"),
        }
    )


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all downloads, with ``survey_id`` and ``year`` parsed from the file name."""
    return with_name_parts(read_table(spark, data_dir, DOWNLOADS_TABLE))


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files in ``landing_dir`` into the downloads table schema.

    ``download_id`` is a hash of the file's path, modification time and size, so it is stable across runs.
    """
    files = spark.read.format("binaryFile").load(landing_dir)
    return files.select(
        F.xxhash64("path", "modificationTime", "length").alias("download_id"),
        F.try_url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        ).alias("file_name"),
        F.convert_timezone(
            F.current_timezone(), F.lit("UTC"), "modificationTime"
        ).alias("landed_at"),
        F.col("content").alias("file_bytes"),
    )


def _latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the ``downloads`` count and ``newest_id`` per ``file_name``, without reading file contents."""
    return downloads.groupBy("file_name").agg(
        F.count("*").alias("downloads"),
        F.max_by("download_id", F.struct(*LANDING_ORDER)).alias("newest_id"),
    )


def with_is_current(downloads: DataFrame) -> DataFrame:
    """Flag the latest download per file name. Joining on the unique id avoids skew from hot file names."""
    latest_ids = _latest_downloads(downloads).selectExpr(
        "newest_id AS download_id", "true AS is_current"
    )
    return downloads.join(latest_ids, "download_id", "left").fillna(
        {"is_current": False}
    )


def current_archives(downloads: DataFrame) -> DataFrame:
    """Return the latest download of each file whose name has a year.

    Only duplicate file names need a lookup. If that lookup is small enough to broadcast, file contents are
    scanned and unpacked without a shuffle; otherwise the latest downloads are shuffled by ``download_id``.
    """
    archives = downloads.filter(F.col("year").isNotNull())
    latest = checkpoint(_latest_downloads(archives))
    duplicates = latest.filter("downloads > 1").drop("downloads")
    if not fits_broadcast(duplicates):
        return bloom_filter_join(
            archives,
            latest.selectExpr("newest_id AS download_id"),
            ["download_id"],
            "left_semi",
        )
    return (
        archives.join(F.broadcast(duplicates), "file_name", "left")
        .filter("newest_id IS NULL OR newest_id = download_id")
        .drop("newest_id")
    )
