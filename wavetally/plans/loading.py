"""Load landed archives into one responses table and one questions table per year."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.names import quoted
from wavetally.functions.parsing import parse_as
from wavetally.operators.column_types import infer_types
from wavetally.session import (
    checkpoint,
    run_concurrently,
    run_steps_concurrently,
    create_local_dataframe,
)
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources import archives
from wavetally.sources.archives import is_first_block, is_loaded, read_blocks
from wavetally.sources.csv_files import read_csv_blocks
from wavetally.sources.downloads import (
    DOWNLOADS_TABLE,
    LANDING_ORDER,
    current_archives,
    read_downloads,
    read_landing_folder,
)
from wavetally.sources.formats import DEFAULT_FORMAT, OTHER, RESPONSES, FileFormat
from wavetally.sources.tables import TRACE_COLUMNS
from wavetally.waves import WAVE_2019, Wave, responses_table

QUARANTINE_TABLE = "load_quarantine"
SUMMARY_TABLE = "loaded_tables"
SUMMARY_SCHEMA = "table_name string, year int, archives bigint, row_count bigint, column_count bigint, filled_cells bigint"

# Column metadata is collected to the driver to plan each write. Exceeding this many
# distinct headers indicates that data rows were parsed as headers.
MAX_COLUMNS = 100_000

QUESTION_COLUMNS = ("column_name", "question_text")


def _columns_by_year(blocks: DataFrame) -> dict[int, list[Row]]:
    """Collect each year's response columns in ordinal order, with their inferred types and counts."""
    columns = (
        infer_types(archives.extract_column_values(blocks))
        .orderBy("ordinal", "column_name")
        .take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The archives have over {MAX_COLUMNS} distinct columns; look for files without a header."
        )
    by_year = defaultdict(list)
    for column in columns:
        by_year[column.year].append(column)
    return by_year


def _write_responses(
    tables: Warehouse, table_name: str, blocks: DataFrame, columns: Sequence[Row]
) -> tuple[int, int, int]:
    """Write a responses table and return the row, column and non-null cell counts from type inference."""
    column_names = [column.column_name for column in columns]
    cast_exprs = (
        f"CAST({quoted(column.column_name)} AS {column.inferred_type})"
        for column in columns
    )
    responses = archives.align_records(blocks, column_names).selectExpr(
        *cast_exprs, *TRACE_COLUMNS
    )
    tables.replace(table_name, responses.toDF(*column_names, *TRACE_COLUMNS))
    return (
        sum(column.records for column in columns),
        len(columns),
        sum(column.filled for column in columns),
    )


def _write_questions(
    tables: Warehouse, table_name: str, blocks: DataFrame, downloads: DataFrame
) -> tuple[int, int, int]:
    """Write a questions table and return its row, column and non-null cell counts.

    Schemas differ between archives, so an ordinal is only meaningful within its own archive. ``_column``
    therefore records the name of the response column at each question's ordinal in that archive.
    """
    columns = archives.extract_headers(blocks).selectExpr(
        "download_id", "ordinal", "column_name AS _column"
    )
    questions = (
        archives.questions(blocks)
        .join(columns, ["download_id", "ordinal"], "left")
        .join(downloads.select(*LANDING_ORDER), "download_id")
        .selectExpr(
            "bigint(ordinal) AS ordinal",
            *QUESTION_COLUMNS,
            "download_id AS _download_id",
            "landed_at AS _landed_at",
            "_column",
        )
    )
    row_count, *non_null_counts = (
        tables.replace(table_name, questions)
        .agg(*map(F.count, ("*", *QUESTION_COLUMNS)))
        .first()
    )
    return row_count, len(non_null_counts), sum(non_null_counts)


def _replace_other_years(
    tables: Warehouse, table_name: str, df: DataFrame, kept_years: Collection[int]
) -> DataFrame:
    if kept_years:
        df = df.unionByName(
            checkpoint(tables.read(table_name).filter(F.col("year").isin(*kept_years)))
        )
    return tables.replace(table_name, df)


def load_tables(
    blocks: DataFrame,
    downloads: DataFrame,
    tables: Warehouse,
    kept_years: Collection[int] = (),
) -> DataFrame:
    """Write the tables for each year in ``blocks``, unpacked from ``downloads``, and return the load summary.

    Archives are unpacked once into a staging table partitioned by kind and year, so each write reads only
    its own year. Every write overwrites its target and the summary is written last, so an interrupted run
    is safe to retry. Existing summary and quarantine rows for ``kept_years`` are preserved.
    """
    spark = tables.spark
    staged = tables.replace(
        "load_blocks", blocks.filter(F.col("kind") != OTHER), ["kind", "year"]
    )
    # Safe to collect: one row per target table, at most two per four-digit year.
    member_counts = (
        staged.filter(is_loaded() & is_first_block()).groupBy("year", "kind").count()
    )
    columns, targets, _ = run_steps_concurrently(
        spark,
        lambda: _columns_by_year(staged),
        member_counts.collect,
        lambda: _replace_other_years(
            tables, QUARANTINE_TABLE, archives.extract_rejects(staged), kept_years
        ),
    )

    def write_table(target: Row) -> tuple:
        year, kind, member_count = target
        table_name = f"survey_{year}_{kind}"
        year_blocks = staged.filter(f"year = {year}")
        if kind == RESPONSES:
            return (
                table_name,
                year,
                member_count,
                *_write_responses(tables, table_name, year_blocks, columns[year]),
            )
        return (
            table_name,
            year,
            member_count,
            *_write_questions(tables, table_name, year_blocks, downloads),
        )

    summary = create_local_dataframe(
        spark, run_concurrently(spark, write_table, targets), SUMMARY_SCHEMA
    )
    return _replace_other_years(tables, SUMMARY_TABLE, summary.coalesce(1), kept_years)


def load_surveys(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load all current archives into ``survey_<year>_responses`` and ``survey_<year>_questions``.

    Each year's table unions the records from its archives by column name, with types inferred from all
    values. Corrupt archives, malformed questions files and records with too many fields go to
    ``load_quarantine``. Returns ``loaded_tables``, with one row per table written.
    """
    downloads = read_downloads(spark, data_dir)
    blocks = archives.unpack_archives(current_archives(downloads), file_format)
    return load_tables(blocks, downloads, Warehouse(spark, warehouse))


def load_newest_archive_per_year(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load only the latest archive for each year, for publishers that always deliver full snapshots.

    Responses and questions files are selected independently. Selection only needs the headers, so records
    in superseded archives are never parsed.
    """
    downloads = read_downloads(spark, data_dir)
    candidates = (
        read_blocks(spark, data_dir, file_format, records_of=())
        .filter(is_loaded())
        .join(downloads.select(*LANDING_ORDER), "download_id")
    )
    latest_expr = F.max_by(
        F.struct("download_id", "file_name", "member"), F.struct(*LANDING_ORDER)
    )
    # At most two rows per four-digit year, so this is safe to broadcast.
    latest_members = checkpoint(
        candidates.groupBy("year", "kind")
        .agg(latest_expr.alias("newest"), (F.count("*") - 1).alias("replaced"))
        .select("year", "kind", "newest.*", "replaced")
    )
    latest_ids = [
        row.download_id for row in latest_members.select("download_id").collect()
    ]
    blocks = archives.unpack_archives(
        downloads.filter(F.col("download_id").isin(latest_ids)), file_format
    )
    latest_blocks = blocks.join(
        F.broadcast(latest_members), ["download_id", "kind"], "left_semi"
    )
    load_summary = load_tables(latest_blocks, downloads, Warehouse(spark, warehouse))
    return (
        latest_members.withColumn(
            "table_name", F.format_string("survey_%d_%s", "year", "kind")
        )
        .join(load_summary.select("table_name", "row_count"), "table_name")
        .select(
            "table_name", "download_id", "file_name", "member", "row_count", "replaced"
        )
    )


def load_wave_declared_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    wave: Wave = WAVE_2019,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load one wave's archives into ``survey_<year>_typed`` using its declared schema.

    A value that fails to parse becomes null and its record is still loaded. Each invalid value is
    written to ``survey_<year>_bad_values`` with its raw text and lineage.
    """
    tables = Warehouse(spark, warehouse)
    blocks = read_blocks(
        spark,
        data_dir,
        file_format,
        records_of=[RESPONSES],
        where=F.col("year") == wave.year,
    )
    lineage_columns = ("download_id", "record_no")
    raw_df = archives.align_records(blocks, list(wave.layout)).withColumnsRenamed(
        dict(zip(TRACE_COLUMNS, lineage_columns))
    )
    parsed = {
        name: parse_as(F.col(name), data_type)
        for name, data_type in wave.layout.items()
        if data_type != "string"
    }

    def capture_parse_error(name: str) -> Column:
        raw_value = F.col(name)
        error = F.struct(F.lit(name).alias("column_name"), raw_value.alias("value"))
        return F.when(raw_value.isNotNull() & parsed[name].isNull(), error)

    typed_df = raw_df.withColumns(
        {
            **parsed,
            "_misfits": F.array_compact(F.array(*map(capture_parse_error, parsed))),
        }
    )
    stored = tables.replace(
        f"survey_{wave.year}_typed",
        typed_df.withColumn("bad_values", F.size("_misfits")),
    )
    bad_values = stored.filter("bad_values > 0").select(
        *lineage_columns, F.inline("_misfits")
    )
    tables.replace(f"survey_{wave.year}_bad_values", bad_values)
    return stored.drop("_misfits")


def load_csv_responses(
    spark: SparkSession,
    csv_path: str,
    year: int,
    warehouse: str | None = None,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load extracted CSV files into ``survey_<year>_responses`` using the same rules as for archives.

    Columns are matched by each file's header, with types inferred from all values. Records with more fields than
    their header go to ``survey_<year>_quarantine``.
    """
    tables = Warehouse(spark, warehouse)
    blocks = checkpoint(read_csv_blocks(spark, csv_path, year, file_format))
    tables.replace(
        f"survey_{year}_quarantine", archives.extract_rejects(blocks).drop("member")
    )
    _write_responses(
        tables, responses_table(year), blocks, _columns_by_year(blocks)[year]
    )
    return tables.read(responses_table(year))


def register_downloads(
    spark: SparkSession, landing_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest the files in a landing directory into the downloads table, the input to all archive jobs."""
    stored = Warehouse(spark, warehouse).replace(
        DOWNLOADS_TABLE, read_landing_folder(spark, landing_dir)
    )
    return stored.select(
        "download_id",
        "file_name",
        "landed_at",
        F.octet_length("file_bytes").alias("size_bytes"),
    )
