"""Extract members, headers, records, cells and questions from zip archives as DataFrames.

:func:`unpack_archives` opens each archive once and returns blocks of records. All other outputs are
projections of those blocks, so reading archives requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wavetally.functions.names import quoted, snake_case
from wavetally.sources.downloads import current_archives, read_downloads
from wavetally.sources.formats import BROKEN, QUESTIONS, RESPONSES, FileFormat
from wavetally.sources.unzip import BLOCK_SCHEMA, unzip

# A questions member has two fields: the column name and the question text.
QUESTION_FIELDS = 2


def unpack_archives(
    archives: DataFrame,
    file_format: FileFormat,
    records_of: Collection[str] = (RESPONSES, QUESTIONS),
) -> DataFrame:
    """Unpack archives into blocks. For member kinds not in ``records_of``, only the header is parsed."""
    return archives.select("download_id", "file_name", "year", "file_bytes").mapInArrow(
        partial(unzip, file_format=file_format, records_of=tuple(records_of)),
        from_arrow_schema(BLOCK_SCHEMA),
    )


def read_blocks(
    spark: SparkSession,
    data_dir: str,
    file_format: FileFormat,
    records_of: Collection[str] = (RESPONSES, QUESTIONS),
    where: Column | None = None,
) -> DataFrame:
    """Read the current archives in ``data_dir`` as blocks. ``where`` filters on the file name before unpacking."""
    downloads = read_downloads(spark, data_dir)
    return unpack_archives(
        current_archives(downloads if where is None else downloads.where(where)),
        file_format,
        records_of,
    )


def is_used(kind: str) -> Column:
    """Return whether a block belongs to its archive's selected member of the given kind."""
    return F.col("used") & (F.col("kind") == kind)


def is_loaded() -> Column:
    """Return whether a block belongs to a selected member, excluding malformed questions members."""
    return is_used(RESPONSES) | (
        is_used(QUESTIONS) & (F.size("header") == QUESTION_FIELDS)
    )


def is_first_block() -> Column:
    """Return whether a block is the first of its archive entry. Every entry has exactly one."""
    return F.col("records_before") == 0


def loaded_count() -> Column:
    """Count the records in a block, excluding those with more fields than the header."""
    return F.size("records") - F.size("over_long")


def extract_members(blocks: DataFrame) -> DataFrame:
    """Return one row per entry of every readable archive."""
    entries = blocks.where(is_first_block() & (F.col("kind") != BROKEN))
    return entries.select(
        "download_id", "position", "year", "member", "size_bytes", "kind", "used"
    )


def extract_headers(blocks: DataFrame) -> DataFrame:
    """Return one row per header field of the responses members, with its normalised column name."""
    return (
        blocks.where(is_used(RESPONSES) & is_first_block())
        .select(
            "download_id",
            "year",
            "column_names",
            F.posexplode("header").alias("ordinal", "header"),
        )
        .select(
            "download_id",
            "ordinal",
            "year",
            "header",
            F.get("column_names", "ordinal").alias("column_name"),
        )
    )


def _numbered_records(blocks: DataFrame, *keep: str) -> DataFrame:
    """Explode blocks into one row per loaded record, numbered from 1 within its member."""
    return (
        blocks.selectExpr(
            "download_id",
            "year",
            "records_before",
            *keep,
            "posexplode(records) AS (place, fields)",
        )
        .where("fields IS NOT NULL")
        .selectExpr(
            "download_id",
            "year",
            "records_before + place + 1 AS record_no",
            "fields",
            *keep,
        )
    )


def records(blocks: DataFrame, *keep: str) -> DataFrame:
    """Return the loaded response records with their ``fields``, ``column_names`` and the ``keep`` columns."""
    return _numbered_records(blocks.where(is_used(RESPONSES)), "column_names", *keep)


def extract_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-null field of the loaded response records."""
    return (
        records(blocks)
        .select(
            "download_id",
            "record_no",
            "year",
            "column_names",
            F.posexplode("fields").alias("ordinal", "value"),
        )
        .where(F.col("value").isNotNull())
        .select(
            "download_id",
            "record_no",
            F.get("column_names", "ordinal").alias("column_name"),
            "year",
            "value",
        )
    )


def extract_column_values(blocks: DataFrame) -> DataFrame:
    """Unpivot the responses into one row per header column and record, including nulls.

    Unlike :func:`extract_cells`, this keeps columns with no values, so column profiling needs only one
    pass. ``starts_record`` is true for exactly one row of each loaded record.
    """
    key_cols = ("year", "ordinal", "column_name")
    return (
        blocks.where(is_used(RESPONSES))
        .selectExpr(
            "year", "records", "posexplode(column_names) AS (ordinal, column_name)"
        )
        .selectExpr(*key_cols, "explode_outer(records) AS fields")
        .selectExpr(
            *key_cols,
            "get(fields, ordinal) AS value",
            "ordinal = 0 AND fields IS NOT NULL AS starts_record",
        )
    )


def align_records(
    blocks: DataFrame,
    columns: Sequence[str],
    by: str = "column_names",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Align the loaded response records to the given string ``columns``, regardless of each archive's schema.

    Columns are resolved once per block, ``by`` the normalised ``column_names`` or the raw ``header``. Columns missing
    from an archive are null. Use ``keep`` to include the archive's ``year``.
    """
    target_names = F.lit(list(columns)).cast("array<string>")
    ordinals = F.transform(
        target_names, lambda name: (F.array_position(by, name) - 1).cast("int")
    )
    return records(blocks.withColumn("ordinals", ordinals), "ordinals").selectExpr(
        "download_id AS _download_id",
        "record_no AS _record_no",
        *keep,
        *(
            f"get(fields, ordinals[{index}]) AS {quoted(name)}"
            for index, name in enumerate(columns)
        ),
    )


def questions(blocks: DataFrame) -> DataFrame:
    """Return the loaded question records with their zero-based position in the file."""
    return _numbered_records(
        blocks.where(is_loaded() & (F.col("kind") == QUESTIONS))
    ).select(
        "download_id",
        (F.col("record_no") - 1).cast("int").alias("ordinal"),
        "year",
        snake_case(F.get("fields", 0)).alias("column_name"),
        F.get("fields", 1).alias("question_text"),
    )


def extract_rejects(blocks: DataFrame) -> DataFrame:
    """Return rejected archives, members and records with their source and rejection ``reason``."""
    file_reject_reason = F.when(F.col("kind") == BROKEN, "bad_zip").when(
        F.col("used") & ~is_loaded(), "bad_questions"
    )
    file_reject = F.expr(
        "array(named_struct('record_no', bigint(NULL), 'fields', header))"
    )
    return blocks.select(
        "download_id",
        "file_name",
        "year",
        "member",
        F.coalesce(file_reject_reason, F.lit("over_long_record")).alias("reason"),
        F.inline(
            F.when(file_reject_reason.isNull(), F.col("over_long")).when(
                is_first_block(), file_reject
            )
        ),
    )
