"""Streaming ingestion of fetched index pages and downloaded archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavetally.operators.combine import broadcast_if_small
from wavetally.session import checkpoint
from wavetally.sinks.commits import COMMIT_COLUMN, AppendTable, KeyedTable
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources import archives
from wavetally.sources.archives import is_used
from wavetally.sources.downloads import (
    DOWNLOAD_SCHEMA,
    DOWNLOADS_TABLE,
    LANDING_ORDER,
    with_name_parts,
)
from wavetally.sources.formats import DEFAULT_FORMAT, RESPONSES, FileFormat
from wavetally.sources.index_pages import (
    PAGE_SCHEMA,
    PAGES_TABLE,
    summarise_listed_surveys,
)
from wavetally.streaming.streams import process_available_batches, stream_table
from wavetally.waves import FIRST_YEAR

FILE_SCHEMA = (
    "file_name string, year int, download_id bigint, landed_at timestamp_ntz, "
    "column_names array<string>, records bigint, filled_cells bigint"
)
RECORD_SCHEMA = "download_id bigint, year int, record_no bigint, fields array<string>"
REGISTER_SCHEMA = "survey_id string, year int, first_seen timestamp_ntz, last_seen timestamp_ntz, pages bigint"


def _files_table(tables: Warehouse) -> KeyedTable:
    return KeyedTable(
        tables,
        "live_archive_files",
        StructType.fromDDL(FILE_SCHEMA),
        keys=["file_name"],
    )


def _records_table(tables: Warehouse) -> AppendTable:
    return AppendTable(
        tables, "live_archive_records", StructType.fromDDL(RECORD_SCHEMA)
    )


def read_current_records(tables: Warehouse) -> DataFrame:
    """Return the records of each file's current download, with the ``column_names`` for their ``fields``."""
    current_files_df = (
        _files_table(tables).read().select("download_id", "file_name", "column_names")
    )
    return (
        _records_table(tables)
        .read()
        .drop(COMMIT_COLUMN)
        .join(broadcast_if_small(current_files_df), "download_id")
    )


def _summarise_contents(blocks_df: DataFrame) -> DataFrame:
    """Return ``column_names`` and the ``records`` and ``filled_cells`` counts for each download with responses."""
    non_null_answers = F.array_compact(F.flatten(F.array_compact("records")))
    return (
        blocks_df.filter(is_used(RESPONSES))
        .groupBy("download_id", "column_names")
        .agg(
            F.sum(archives.loaded_count()).alias("records"),
            F.sum(F.size(non_null_answers)).alias("filled_cells"),
        )
    )


def stream_load_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load new archives incrementally and return the stored record and answer counts for each file.

    A newer download of a file supersedes the previous records, even if it is corrupt; a late-arriving older
    download is skipped. The current download is switched last, in a single commit to ``live_archive_files``, so
    :func:`read_current_records` never returns a mix of two downloads. Rejected data is written to
    ``live_archive_quarantine``.
    """
    tables = Warehouse(spark, warehouse)
    files_table = _files_table(tables)
    records_table = _records_table(tables)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        newer_df = checkpoint(
            files_table.newer_rows(
                batch_id,
                batch_df.select("file_name", "year", *LANDING_ORDER),
                LANDING_ORDER,
            )
        )
        to_load_df = batch_df.join(
            broadcast_if_small(newer_df.select("download_id")),
            "download_id",
            "left_semi",
        )
        blocks_df = checkpoint(
            archives.unpack_archives(to_load_df, file_format, records_of=[RESPONSES])
        )
        rejects_df = archives.extract_rejects(blocks_df)
        quarantine_table = AppendTable(
            tables, "live_archive_quarantine", rejects_df.schema
        )
        records_table.commit(batch_id, archives.records(blocks_df))
        quarantine_table.commit(batch_id, rejects_df)
        file_stats_df = newer_df.join(
            _summarise_contents(blocks_df), "download_id", "left"
        )
        files_table.commit(
            batch_id, file_stats_df.fillna(0, ["records", "filled_cells"])
        )

    downloads_df = with_name_parts(
        stream_table(spark, data_dir, DOWNLOADS_TABLE, DOWNLOAD_SCHEMA, files_per_batch)
    )
    process_available_batches(
        downloads_df.filter(F.col("year").isNotNull()),
        tables,
        records_table.name,
        load_batch,
    )
    return files_table.read().select(
        "file_name", "year", "download_id", "records", "filled_cells"
    )


def stream_new_surveys(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    since: int = FIRST_YEAR,
) -> DataFrame:
    """Upsert published surveys from ``since`` on into ``survey_register``, with listing timestamps and counts."""
    tables = Warehouse(spark, warehouse)
    register_table = KeyedTable(
        tables,
        "survey_register",
        StructType.fromDDL(REGISTER_SCHEMA),
        keys=["survey_id", "year"],
    )

    def upsert_batch(pages_df: DataFrame, batch_id: int) -> None:
        merged_columns = {
            "first_seen": F.least("first_seen", "stored.first_seen"),
            "last_seen": F.greatest("last_seen", "stored.last_seen"),
            "pages": F.col("pages") + F.zeroifnull("stored.pages"),
        }
        register_table.commit(
            batch_id,
            register_table.with_stored(
                batch_id, summarise_listed_surveys(pages_df, since)
            ).withColumns(merged_columns),
        )

    process_available_batches(
        stream_table(spark, data_dir, PAGES_TABLE, PAGE_SCHEMA, files_per_batch),
        tables,
        "survey_register",
        upsert_batch,
    )
    return register_table.read()
