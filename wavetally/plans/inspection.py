"""Inspect and validate landed archives without loading them into the survey tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavetally.functions.shares import share
from wavetally.operators.column_types import infer_types
from wavetally.operators.combine import with_wave_totals
from wavetally.session import checkpoint
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources import archives
from wavetally.sources.archives import (
    is_first_block,
    is_loaded,
    is_used,
    loaded_count,
    read_blocks,
)
from wavetally.sources.downloads import read_downloads, with_is_current
from wavetally.sources.formats import (
    BROKEN,
    DEFAULT_FORMAT,
    QUESTIONS,
    RESPONSES,
    FileFormat,
)
from wavetally.waves import FIRST_YEAR

# Downloads with these statuses are current but yield no responses.
QUARANTINED_VERDICTS = ("bad_name", "bad_zip", "no_responses")


def archive_members(
    spark: SparkSession, data_dir: str, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """List the members of each current archive, flagging the responses and questions files in use."""
    return archives.extract_members(
        read_blocks(spark, data_dir, file_format, records_of=())
    )


def archive_headers(
    spark: SparkSession, data_dir: str, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the header fields of each responses file, with their positions and snake-case names."""
    return archives.extract_headers(
        read_blocks(spark, data_dir, file_format, records_of=())
    )


def archive_questions(
    spark: SparkSession, data_dir: str, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the question names and text from each questions file, in file order."""
    return archives.questions(
        read_blocks(spark, data_dir, file_format, records_of=[QUESTIONS])
    )


def archive_response_cells(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Return the answers from all archives as strings in long format, regardless of schema.

    Records with more fields than their header are written to ``response_cells_quarantine``.
    """
    tables = Warehouse(spark, warehouse)
    responses = read_blocks(
        spark, data_dir, file_format, records_of=[RESPONSES]
    ).filter(is_used(RESPONSES))
    blocks = tables.replace("response_cells_blocks", responses)
    tables.replace("response_cells_quarantine", archives.extract_rejects(blocks))
    return archives.extract_cells(blocks)


def archive_column_types(
    spark: SparkSession, data_dir: str, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Infer each column's type per year from all of its values."""
    blocks = read_blocks(spark, data_dir, file_format, records_of=[RESPONSES])
    return infer_types(archives.extract_column_values(blocks)).drop(
        "ordinal", "records"
    )


def _summarise_contents(blocks: DataFrame) -> DataFrame:
    """Return the members present and the record counts by category for each unpacked download."""
    is_responses = is_used(RESPONSES)
    num_loaded = loaded_count()
    num_short = F.size(
        F.filter("records", lambda record: F.array_size(record) < F.size("header"))
    )

    def sum_if(condition: Column, count: Column) -> Column:
        return F.sum(F.when(condition, count))

    return blocks.groupBy("download_id").agg(
        F.bool_or(F.col("kind") == BROKEN).alias("broken"),
        F.bool_or(is_used(QUESTIONS)).alias("has_questions"),
        F.max(F.when(is_responses, F.size("header"))).alias("columns"),
        sum_if(is_loaded() & ~is_responses, num_loaded).alias("questions"),
        sum_if(is_responses, num_loaded).alias("loaded_records"),
        sum_if(is_responses, num_short).alias("short_records"),
        sum_if(is_responses, F.size("over_long")).alias("rejected_records"),
    )


def archive_validation(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Write ``archive_verdicts`` with each download's first failed check, if any, and its record counts.

    Current downloads that yield no responses are also listed in ``archive_quarantine``.
    """
    tables = Warehouse(spark, warehouse)
    downloads = read_downloads(spark, data_dir).drop("file_bytes")
    status = (
        F.when(~F.col("is_current"), "superseded")
        .when(F.col("year").isNull(), "bad_name")
        .when(F.col("broken"), "bad_zip")
        .when(F.col("columns").isNull(), "no_responses")
        .when(~F.col("has_questions"), "no_questions")
        .when(F.col("questions").isNull(), "bad_questions")
        .when(F.col("questions") != F.col("columns"), "count_mismatch")
        .otherwise("ok")
    )
    validation_results = tables.replace(
        "archive_verdicts",
        with_is_current(downloads)
        .join(
            _summarise_contents(read_blocks(spark, data_dir, file_format)),
            "download_id",
            "left",
        )
        .select(
            "download_id",
            status.alias("status"),
            "loaded_records",
            "short_records",
            "rejected_records",
        ),
    )
    quarantined = validation_results.filter(
        F.col("status").isin(*QUARANTINED_VERDICTS)
    ).select("download_id", F.col("status").alias("reason"))
    tables.replace("archive_quarantine", downloads.join(quarantined, "download_id"))
    return validation_results


def question_alignment(
    spark: SparkSession, data_dir: str, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the positions where an archive's questions do not match its response columns.

    Questions are mapped to columns by position, so each mismatch would mislabel the metadata.
    """
    blocks = checkpoint(
        read_blocks(spark, data_dir, file_format, records_of=[QUESTIONS]).filter(
            is_loaded()
        )
    )
    complete_archives = (
        blocks.filter(is_first_block())
        .groupBy("download_id")
        .count()
        .filter("count = 2")
    )
    join_keys = ["download_id", "ordinal"]
    columns = archives.extract_headers(blocks).select(
        *join_keys, F.col("column_name").alias("header_name")
    )
    questions = archives.questions(blocks).select(
        *join_keys,
        F.col("column_name").alias("question_name"),
        F.lit(True).alias("asked"),
    )
    problem = (
        F.when(F.col("asked").isNull(), "no_question")
        .when(F.col("header_name").isNull(), "no_column")
        .when(~F.col("header_name").eqNullSafe(F.col("question_name")), "name_differs")
    )
    return (
        columns.join(questions, join_keys, "full")
        .select(*join_keys, problem.alias("problem"), "header_name", "question_name")
        .filter(F.col("problem").isNotNull())
        .join(complete_archives, "download_id", "left_semi")
    )


def profile_loaded_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    since: int = FIRST_YEAR,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Write ``archive_profile`` with the null rate, distinct count and maximum length of each source column.

    If an archive lacks a column, its records count as null for that column.
    """
    blocks = read_blocks(
        spark,
        data_dir,
        file_format,
        records_of=[RESPONSES],
        where=F.col("year") >= since,
    )
    value_counts = (
        archives.extract_column_values(blocks)
        .groupBy("year", "column_name", "value")
        .agg(
            F.count("value").alias("filled"),
            F.count_if("starts_record").alias("records"),
        )
    )
    column_stats = value_counts.groupBy("year", "column_name").agg(
        F.sum("filled").alias("filled"),
        F.sum("records").alias("records"),
        F.count("value").alias("uniques"),
        F.max(F.length("value")).alias("max_length"),
    )
    profile = with_wave_totals(
        column_stats, F.sum("records").alias("row_count")
    ).select(
        "year",
        "column_name",
        "row_count",
        share(F.col("row_count") - F.col("filled"), "row_count").alias("nulls"),
        "uniques",
        "max_length",
    )
    return Warehouse(spark, warehouse).replace("archive_profile", profile)


def layout_drift(
    spark: SparkSession, data_dir: str, file_format: FileFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Report schema drift: columns added, kept or dropped each year, and their consistency across its archives."""
    columns = checkpoint(
        archive_headers(spark, data_dir, file_format)
        .groupBy("year", "column_name")
        .agg(
            F.count_distinct("download_id").alias("archives_with"),
            F.count_if(F.col("ordinal") == 0).alias("archives_starting"),
            F.min("ordinal").alias("min_ordinal"),
            F.max("ordinal").alias("max_ordinal"),
        )
    )
    # At most one row per four-digit year, so this is safe to broadcast at any data volume.
    years = F.broadcast(
        columns.groupBy("year")
        .agg(F.sum("archives_starting").alias("archives_total"))
        .withColumn("next_year", F.lead("year").over(Window.orderBy("year")))
    )
    previous_columns = columns.join(years, "year").select(
        F.col("next_year").alias("year"), "column_name", F.lit(True).alias("inherited")
    )
    change = (
        F.when(F.col("archives_with").isNull(), "dropped")
        .when(F.col("inherited"), "kept")
        .otherwise("added")
    )
    return (
        columns.join(previous_columns, ["year", "column_name"], "full")
        .join(years, "year")
        .select(
            "year",
            "column_name",
            change.alias("change"),
            F.zeroifnull("archives_with").alias("archives_with"),
            "archives_total",
            "min_ordinal",
            "max_ordinal",
        )
    )
