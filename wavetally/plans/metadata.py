"""Build the codebook for the raw survey waves: question text and response profiles."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavetally.functions.lists import SEPARATOR
from wavetally.functions.names import quoted
from wavetally.functions.shares import share
from wavetally.operators.combine import union_by_year, with_wave_totals
from wavetally.operators.ordering import top_per_group
from wavetally.operators.profile import (
    column_positions,
    count_missing,
    exact_profile,
    example_values,
    sketched_profile,
    text_cells,
)
from wavetally.plans.loading import load_surveys
from wavetally.session import checkpoint, run_steps_concurrently, create_local_dataframe
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.formats import DEFAULT_FORMAT, FileFormat
from wavetally.sources.tables import (
    TRACE_COLUMNS,
    read_questions,
    read_responses,
    read_traced_responses,
    list_stored_years,
)
from wavetally.waves import FIRST_YEAR, STAMP_COLUMNS, responses_table

log = logging.getLogger(__name__)

METADATA_TABLE = "metadata"
PROBLEM_SCHEMA = "year int, columns bigint, questions bigint"
LOADED_METADATA_SCHEMA = (
    "year int, column_name string, question_name string, question_text string, nulls double, uniques bigint, "
    "response_1 string, response_2 string, response_3 string"
)
EXAMPLE_ROWS = 3


def _join_questions_by_position(
    waves: Mapping[int, DataFrame], questions: DataFrame
) -> DataFrame:
    """Join response columns to questions on ``year`` and ``ordinal``, never by name."""
    positions = column_positions(questions.sparkSession, waves).drop("column_name")
    return positions.join(questions.drop("question_name"), ["year", "ordinal"], "left")


def _with_profile(
    columns: DataFrame, traced_waves: Mapping[int, DataFrame], order_by: Sequence[str]
) -> DataFrame:
    """Add each column's null rate, distinct count and first values, sorted by the available ``order_by`` columns."""

    def get_example_answers(df: DataFrame) -> DataFrame:
        sort_keys = [name for name in order_by if name in df.columns] or df.columns[:1]
        data_columns = [name for name in df.columns if name not in TRACE_COLUMNS]
        return example_values(
            df,
            data_columns,
            [F.asc_nulls_last(quoted(name)) for name in sort_keys],
            EXAMPLE_ROWS,
        )

    waves = {year: df.drop(*TRACE_COLUMNS) for year, df in traced_waves.items()}
    return (
        columns.join(exact_profile(waves), ["year", "ordinal"], "left")
        .join(
            union_by_year(traced_waves, get_example_answers),
            ["year", "ordinal"],
            "left",
        )
        .fillna({"uniques": 0})
    )


def _report_mismatches(
    tables: Warehouse, waves: Mapping[int, DataFrame], questions: DataFrame
) -> None:
    """Log and store the years whose question count differs from their column count."""
    question_counts = dict(questions.groupBy("year").count().collect())
    counts = [
        (year, len(responses.columns), question_counts.get(year, 0))
        for year, responses in waves.items()
    ]
    mismatches = [
        (year, num_columns, num_questions)
        for year, num_columns, num_questions in counts
        if num_columns != num_questions
    ]
    for mismatch in mismatches:
        log.warning("The %d wave has %d columns but %d questions.", *mismatch)
    tables.replace(
        "metadata_problems",
        create_local_dataframe(tables.spark, mismatches, PROBLEM_SCHEMA),
    )


def load_metadata(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    since: int = FIRST_YEAR,
) -> DataFrame:
    """Write ``metadata`` with each question's text, null rate, distinct count and three example answers.

    Covers every year from ``since`` onwards that has a responses table. A year with missing questions or
    mismatched question and column counts is still profiled, but is logged and listed in ``metadata_problems``.
    """
    years = [year for year in list_stored_years(spark, data_dir) if year >= since]
    if not years:
        raise ValueError(f"{data_dir} has no responses table from {since} on.")
    traced_waves = read_traced_responses(spark, data_dir, years)
    questions = read_questions(spark, data_dir, years)
    waves = {year: df.drop(*TRACE_COLUMNS) for year, df in traced_waves.items()}
    metadata = _with_profile(
        _join_questions_by_position(waves, questions),
        traced_waves,
        (*STAMP_COLUMNS, *TRACE_COLUMNS),
    )
    tables = Warehouse(spark, warehouse)
    stored, _ = run_steps_concurrently(
        spark,
        lambda: tables.replace(METADATA_TABLE, metadata),
        lambda: _report_mismatches(tables, waves, questions),
    )
    return stored


def metadata_from_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    since: int = FIRST_YEAR,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load the archives, then write ``metadata`` with the question and profile for each loaded column.

    Questions are matched to headers by position within each archive, so schema drift cannot mislabel columns.
    Example answers come from the first records in download order. Columns whose question is missing or
    has a different name are listed in ``metadata_problems``.
    """
    tables = Warehouse(spark, warehouse)
    load_summary = (
        load_surveys(spark, data_dir, tables.root, file_format)
        .filter(F.col("year") >= since)
        .collect()
    )
    years = sorted(
        row.year for row in load_summary if row.table_name == responses_table(row.year)
    )
    metadata = create_local_dataframe(spark, [], LOADED_METADATA_SCHEMA)
    if years:
        traced_waves = read_traced_responses(spark, tables.root, years)
        questions = read_questions(spark, tables.root, years)
        columns = column_positions(
            spark, {year: df.drop(*TRACE_COLUMNS) for year, df in traced_waves.items()}
        )
        labelled_columns = columns.join(
            questions.drop("column_name"), ["year", "ordinal"], "left"
        )
        metadata = _with_profile(labelled_columns, traced_waves, TRACE_COLUMNS).select(
            *metadata.columns
        )
    stored = tables.replace(METADATA_TABLE, metadata)
    mismatches = stored.filter("NOT question_name <=> column_name").select(
        "year", "column_name", "question_name"
    )
    if mismatch_count := tables.replace("metadata_problems", mismatches).count():
        log.warning(
            "%d columns have no question of their own name; see metadata_problems.",
            mismatch_count,
        )
    return stored


def approx_metadata_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large waves with exact null rates and approximate distinct counts, without shuffling values."""
    return union_by_year(read_responses(spark, data_dir), sketched_profile)


def _read_text_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_year(read_responses(spark, data_dir), text_cells)


def answer_frequencies(spark: SparkSession, data_dir: str, top: int = 25) -> DataFrame:
    """Return the most frequent answers to each text question in each wave, with their shares."""
    question_keys = ["year", "column_name"]
    counts = (
        _read_text_answers(spark, data_dir)
        .groupBy(*question_keys, "answer")
        .agg(F.count("*").alias("responses"))
    )
    # One row per question, so this is safe to broadcast.
    totals = counts.groupBy(*question_keys).agg(F.sum("responses").alias("answered"))
    return (
        top_per_group(counts, question_keys, [F.desc("responses"), "answer"], top)
        .join(F.broadcast(totals), question_keys)
        .select(
            *question_keys,
            "place",
            "answer",
            "responses",
            share("responses", "answered").alias("share"),
        )
    )


def nonresponse_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's nonresponse rate by country, alongside its rate for the whole wave."""

    def count_missing_by_country(responses: DataFrame) -> DataFrame:
        question_columns = [
            name
            for name in responses.columns
            if name not in (*STAMP_COLUMNS, "country")
        ]
        return count_missing(responses, ["country"], question_columns)

    counts = union_by_year(read_responses(spark, data_dir), count_missing_by_country)
    wave_null_rate = share(F.sum("missing"), F.sum("responses")).alias("wave_nulls")
    country_rates = counts.withColumn("nulls", share("missing", "responses"))
    return with_wave_totals(country_rates, wave_null_rate, question="column_name")


def survey_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure survey drop-off by counting the respondents who reach each question and those who stop there."""

    def get_last_answered_ordinal(responses: DataFrame) -> DataFrame:
        reversed_columns = reversed(list(enumerate(responses.columns)))
        when_clauses = " ".join(
            f"WHEN {quoted(name)} IS NOT NULL THEN {ordinal}"
            for ordinal, name in reversed_columns
        )
        return responses.selectExpr(f"CASE {when_clauses} END AS ordinal")

    waves = read_responses(spark, data_dir)
    dropoff_counts = (
        union_by_year(waves, get_last_answered_ordinal)
        .groupBy("year", "ordinal")
        .count()
    )
    num_stopped = F.zeroifnull("count")
    reverse_window = Window.partitionBy("year").orderBy(F.desc("ordinal"))
    return (
        _join_questions_by_position(waves, read_questions(spark, data_dir, waves))
        .join(dropoff_counts, ["year", "ordinal"], "left")
        .withColumns(
            {"reached": F.sum(num_stopped).over(reverse_window), "stopped": num_stopped}
        )
        .select("year", "ordinal", "column_name", "reached", "stopped")
    )


def column_overlap_across_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate question matches between consecutive waves by the Jaccard similarity of their answer options.

    Columns are joined only on shared options, which are deduplicated per column, so the number of rows
    per join key on each side is bounded by that wave's column count.
    """
    options = checkpoint(
        _read_text_answers(spark, data_dir)
        .distinct()
        .select(
            "year",
            "column_name",
            F.explode(F.split("answer", SEPARATOR)).alias("piece"),
        )
        .select("year", "column_name", F.trim("piece").alias("option"))
        .filter("option <> ''")
        .distinct()
    )

    def shift_to_next_year(df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(
            "year + 1 AS year", "column_name AS previous_column", *columns
        )

    # One row per question, so this is safe to broadcast.
    option_counts = options.groupBy("year", "column_name").agg(
        F.count("*").alias("options")
    )
    return (
        options.join(shift_to_next_year(options, "option"), ["year", "option"])
        .groupBy("year", "column_name", "previous_column")
        .agg(F.count("*").alias("shared"))
        .join(F.broadcast(option_counts), ["year", "column_name"])
        .join(
            F.broadcast(
                shift_to_next_year(option_counts, "options AS previous_options")
            ),
            ["year", "previous_column"],
        )
        .selectExpr(
            "year",
            "column_name",
            "previous_column",
            "shared",
            "shared / (options + previous_options - shared) AS overlap",
        )
    )
