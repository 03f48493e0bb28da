"""Archive discovery: published archives, their landing status and change detection between downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.operators.combine import join_groups
from wavetally.operators.ordering import with_row_index
from wavetally.session import checkpoint
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.downloads import (
    DOWNLOADS_TABLE,
    LANDING_ORDER,
    archive_name,
    read_downloads,
    with_is_current,
)
from wavetally.sources.index_pages import (
    PAGES_TABLE,
    extract_download_links,
    summarise_listed_surveys,
)
from wavetally.sources.tables import read_table
from wavetally.waves import FIRST_YEAR

# An archive's URL is this prefix followed by its survey id.
DOWNLOAD_URL = "https://files.example.org/get?export=download&id="


def index_survey_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the survey id and year of every download link on the index pages, flagging invalid links."""
    return extract_download_links(read_table(spark, data_dir, PAGES_TABLE))


def download_surveys(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    since: int = FIRST_YEAR,
    url_prefix: str = DOWNLOAD_URL,
) -> DataFrame:
    """Write ``download_list``: the published archives from year ``since`` onwards, and whether each has landed.

    This job downloads nothing; the list is a manifest for an external downloader.
    """
    listed_surveys = summarise_listed_surveys(
        read_table(spark, data_dir, PAGES_TABLE), since
    )
    landed_files = (
        read_table(spark, data_dir, DOWNLOADS_TABLE).select("file_name").distinct()
    )
    manifest = (
        listed_surveys.withColumn(
            "file_name", archive_name(F.col("survey_id"), F.col("year"))
        )
        .join(landed_files.withColumn("found", F.lit(True)), "file_name", "left")
        .select(
            "survey_id",
            "year",
            F.concat(F.lit(url_prefix), "survey_id").alias("url"),
            "file_name",
            "pages",
            F.col("found").isNotNull().alias("landed"),
        )
    )
    return Warehouse(spark, warehouse).replace("download_list", manifest)


def archive_name_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed download with its survey id and year, flagging the latest per file name."""
    downloads = with_is_current(read_downloads(spark, data_dir))
    return downloads.select(
        "download_id", "file_name", "survey_id", "year", "is_current"
    )


def archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's version number and change status, so unchanged files can skip reloading.

    Downloads can be heavily skewed to one file name, which rules out a window partitioned by name. Instead, a
    range-partitioned sort assigns a global row index, and a self-join on that unique index finds the previous
    download. File contents are compared by SHA-256 digest and never shuffled.
    """
    digests = read_table(spark, data_dir, DOWNLOADS_TABLE).select(
        "file_name",
        *LANDING_ORDER,
        F.sha2("file_bytes", 256).alias("digest"),
        F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
    )
    indexed = with_row_index(
        checkpoint(digests).orderBy("file_name", *LANDING_ORDER), "place"
    )
    offsets = indexed.groupBy("file_name").agg(F.min("place").alias("start"))
    previous = indexed.select(
        "file_name",
        (F.col("place") + 1).alias("place"),
        F.col("download_id").alias("previous_download_id"),
        F.col("digest").alias("previous_digest"),
    )
    change_type = (
        F.when(F.col("previous_download_id").isNull(), "new")
        .when(F.col("digest") == F.col("previous_digest"), "same")
        .otherwise("changed")
    )
    return join_groups(
        indexed.join(previous, ["place", "file_name"], "left"), offsets, ["file_name"]
    ).select(
        "download_id",
        "file_name",
        (F.col("place") - F.col("start") + 1).alias("version"),
        "previous_download_id",
        change_type.alias("change"),
        "size_bytes",
    )
