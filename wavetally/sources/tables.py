"""Read Parquet tables from a data directory. Each table is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally import filesystem
from wavetally.functions.parsing import safe_cast
from wavetally.operators.combine import union_by_year, union_all
from wavetally.operators.harmonise import harmonise_answers, split_lists
from wavetally.operators.ordering import latest_per_key
from wavetally.session import run_concurrently, create_local_dataframe
from wavetally.waves import (
    FACT_COLUMNS,
    STAMP_COLUMNS,
    WAVES,
    Wave,
    questions_table,
    responses_table,
)

# Lineage columns that trace each row of a loaded table back to its source archive.
TRACE_COLUMNS = ("_download_id", "_record_no")

QUESTION_SCHEMA = "ordinal bigint, column_name string, question_text string"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory or warehouse."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def table_names(spark: SparkSession, data_dir: str, pattern: str = "*") -> list[str]:
    """List the table names in ``data_dir`` that match the glob ``pattern``."""
    paths = filesystem.glob_paths(spark, data_dir, f"{pattern}.parquet")
    return [path.rsplit("/", 1)[1].removesuffix(".parquet") for path in paths]


def list_stored_years(spark: SparkSession, data_dir: str) -> list[int]:
    """List the years that have a responses table in ``data_dir``."""
    matches = (
        re.fullmatch("survey_([0-9]+)_responses", name)
        for name in table_names(spark, data_dir, "survey_*")
    )
    return sorted(int(match[1]) for match in matches if match)


def read_traced_responses(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> dict[int, DataFrame]:
    """Read the response tables as stored, keyed by year. Tables loaded from archives include lineage columns."""
    tables = run_concurrently(
        spark, lambda year: read_table(spark, data_dir, responses_table(year)), years
    )
    return dict(zip(years, tables, strict=True))


def _cast_stamp_columns(responses: DataFrame, wave: Wave) -> DataFrame:
    """Cast the submission metadata columns to their declared types.

    One malformed value makes a column load as a string, but these types must match across years.
    """
    casts = {
        name: safe_cast(F.col(name), dtype, wave.layout[name])
        for name, dtype in responses.dtypes
        if name in STAMP_COLUMNS and dtype != wave.layout[name]
    }
    return responses.withColumns(casts) if casts else responses


def read_responses(
    spark: SparkSession, data_dir: str, waves: Sequence[Wave] = WAVES
) -> dict[int, DataFrame]:
    """Read the submission metadata and raw answers of the given waves, keyed by year."""
    tables = read_traced_responses(spark, data_dir, [wave.year for wave in waves])
    return {
        wave.year: _cast_stamp_columns(tables[wave.year].drop(*TRACE_COLUMNS), wave)
        for wave in waves
    }


def _select_best_questions(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Deduplicate questions across archives to one per response column, with that column's ordinal."""
    candidates = questions.withColumn(
        "_agrees", F.col("column_name").eqNullSafe(F.col("_column"))
    )
    deduplicated = latest_per_key(
        candidates, ["_column"], ["_agrees", "_landed_at", "_download_id"]
    )
    ordinals = create_local_dataframe(
        questions.sparkSession,
        list(enumerate(responses.columns)),
        "ordinal bigint, _column string",
    )
    return deduplicated.drop("ordinal").join(F.broadcast(ordinals), "_column")


def _read_year_questions(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    if all(
        filesystem.exists(spark, table_path(data_dir, name_fn(year)))
        for name_fn in (questions_table, responses_table)
    ):
        questions = read_table(spark, data_dir, questions_table(year))
    else:
        questions = create_local_dataframe(spark, [], QUESTION_SCHEMA)
    name_col = "_column" if "_column" in questions.columns else "column_name"
    if name_col == "_column":
        questions = _select_best_questions(
            questions, read_table(spark, data_dir, responses_table(year))
        )
    return questions.selectExpr(
        "ordinal",
        f"{name_col} AS column_name",
        "question_text",
        "column_name AS question_name",
    )


def read_questions(
    spark: SparkSession, data_dir: str, years: Collection[int]
) -> DataFrame:
    """Read each response column's question by ``year`` and ``ordinal``. Years missing either table return no rows.

    ``question_name`` is the column name declared by the question. For tables loaded from archives, ``column_name`` is
    the response header at the same position in the source archive. If a column has several questions, a matching
    name takes priority, then the latest download. Other tables map questions to columns by position only.
    """
    tables = run_concurrently(
        spark, lambda year: _read_year_questions(spark, data_dir, year), years
    )
    return union_by_year(dict(zip(years, tables, strict=True)))


def read_answers(
    spark: SparkSession, data_dir: str, *columns: str, waves: Sequence[Wave] = WAVES
) -> DataFrame:
    """Read and harmonise ``columns`` across waves on the fly, leaving multi-select answers as strings."""
    tables = read_responses(spark, data_dir, waves)
    return union_all(
        harmonise_answers(tables[wave.year], wave, columns) for wave in waves
    )


def read_facts(
    spark: SparkSession, data_dir: str, *columns: str, waves: Sequence[Wave] = WAVES
) -> DataFrame:
    """Compute fact rows across waves on the fly, selecting ``columns`` or all fact columns by default."""
    return split_lists(
        read_answers(spark, data_dir, *(columns or FACT_COLUMNS), waves=waves)
    )
