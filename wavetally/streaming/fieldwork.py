"""Streaming tables and reports over the submissions to an open survey."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.shares import share
from wavetally.functions.times import start_of_hour
from wavetally.operators.combine import union_all
from wavetally.operators.harmonise import split_lists
from wavetally.operators.ordering import deduplicate_forms
from wavetally.operators.profile import count_missing
from wavetally.plans.analyses import count_titles
from wavetally.sinks.commits import COMMIT_COLUMN, AppendTable, KeyedTable
from wavetally.sinks.warehouse import Warehouse
from wavetally.streaming.streams import (
    process_available_batches,
    update_report_table,
    create_report_session,
    stream_answers,
    stream_responses,
)
from wavetally.waves import (
    FACT_COLUMNS,
    FORM_KEY,
    RESPONDENT_KEY,
    STAMP_COLUMNS,
    WAVE_2019,
    Wave,
)


def _in_submission_range(submissions: DataFrame) -> Column:
    """Return whether a row's ``submitted_at`` is within the min/max range of ``submissions`` for its year."""
    time_ranges = submissions.groupBy("year").agg(
        F.expr("string(min(submitted_at))"), F.expr("string(max(submitted_at))")
    )
    predicates = (
        f"year = {year} AND submitted_at BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
        for year, min_ts, max_ts in time_ranges.collect()
    )
    return F.expr(" OR ".join(predicates) or "false")


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Harmonise incoming submissions and append each to ``live_facts`` exactly once, dropping duplicates.

    Batches are deduplicated against the target table, so no separate streaming state accumulates. Duplicates
    share the same ``submitted_at``, which lets a batch skip stored files outside its time range.
    """
    store = Warehouse(spark, warehouse)
    submissions = stream_answers(
        spark, data_dir, [*FACT_COLUMNS, "submitted_at"], files_per_batch
    )
    facts_table = AppendTable(store, "live_facts", split_lists(submissions).schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = deduplicate_forms(batch_df)
        if batch_id:
            existing_rows = facts_table.read(before=batch_id).filter(
                _in_submission_range(batch_df)
            )
            new_rows = new_rows.join(existing_rows, list(FORM_KEY), "left_anti")
        facts_table.commit(batch_id, split_lists(new_rows))

    process_available_batches(submissions, store, facts_table.name, append_batch)
    return facts_table.read().drop(COMMIT_COLUMN)


def stream_titles_per_year(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``live_titles_per_year``, the headline report on analytics titles."""
    columns = ["year", "has_analytics_title", "has_analytics_title_only"]
    report = count_titles(
        stream_answers(create_report_session(spark), data_dir, columns, files_per_batch)
    ).select(
        "year",
        "total_respondents",
        "analytics_titles",
        "analytics_titles_only",
        "percent_analytics_titles",
    )
    return update_report_table(
        report, Warehouse(spark, warehouse), "live_titles_per_year"
    )


def stream_hourly_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``live_hourly_responses`` with submission counts per event-time hour, including late arrivals."""
    columns = ["year", "submitted_at", "has_analytics_title", "student"]
    report = (
        stream_answers(create_report_session(spark), data_dir, columns, files_per_batch)
        .groupBy("year", start_of_hour("submitted_at").alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if("has_analytics_title").alias("analytics_titles"),
            F.count_if("student").alias("students"),
        )
    )
    return update_report_table(
        report, Warehouse(spark, warehouse), "live_hourly_responses"
    )


def stream_daily_nulls(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    wave: Wave = WAVE_2019,
) -> DataFrame:
    """Update ``live_daily_nulls_<year>`` with each question's daily null rate, to help detect broken questions."""
    responses = stream_responses(
        create_report_session(spark), data_dir, wave, files_per_batch
    )
    dated_responses = responses.withColumn(
        "submitted_on", F.col("submitted_at").cast("date")
    )
    null_counts = count_missing(
        dated_responses,
        ["submitted_on"],
        [name for name in wave.layout if name not in STAMP_COLUMNS],
    )
    report = null_counts.withColumn("nulls", share("missing", "responses"))
    return update_report_table(
        report, Warehouse(spark, warehouse), f"live_daily_nulls_{wave.year}"
    )


def stream_employment_latest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update respondent counts per employment status, using only each respondent's latest submission.

    Each respondent's latest status is upserted into ``live_employment``. For every changed respondent, a batch
    increments the new status and decrements the previous one, which avoids a full recount. Each batch's
    totals are committed to ``live_employment_counts``.
    """
    store = Warehouse(spark, warehouse)
    group_cols = ["year", "employment_status"]
    submissions = stream_answers(
        spark, data_dir, [*FORM_KEY, "employment_status"], files_per_batch
    )
    status_table = KeyedTable(
        store, "live_employment", submissions.schema, RESPONDENT_KEY
    )
    counts_table = AppendTable(
        store,
        "live_employment_counts",
        submissions.selectExpr(*group_cols, "1L AS respondents").schema,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = status_table.commit(
            batch_id, status_table.newer_rows(batch_id, batch_df, ["submitted_at"])
        )
        increments = changes.selectExpr(*group_cols, "1L AS respondents")
        decrements = changes.filter("stored IS NOT NULL").selectExpr(
            "year", "stored.employment_status", "-1L AS respondents"
        )
        grouped = union_all(
            [counts_table.latest(before=batch_id), increments, decrements]
        ).groupBy(*group_cols)
        counts_table.commit(
            batch_id,
            grouped.agg(F.sum("respondents").alias("respondents")).filter(
                "respondents > 0"
            ),
        )

    process_available_batches(submissions, store, counts_table.name, upsert_batch)
    return counts_table.latest()
