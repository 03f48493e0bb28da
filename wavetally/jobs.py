"""Registry of jobs runnable by name, grouped by topic. A job takes a session and a folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from wavetally.learning import pay, recommendations, roles, segments, wave_mapping
from wavetally.plans import (
    adhoc,
    analyses,
    audience,
    discovery,
    facts,
    inspection,
    loading,
    metadata,
    presentation,
    quality,
    refresh,
    salaries,
    sampling,
    technology,
)
from wavetally.streaming import fieldwork, landing

Job = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Job, ...]] = {
    "Find and load archives": (
        discovery.index_survey_links,
        discovery.download_surveys,
        loading.register_downloads,
        discovery.archive_name_params,
        discovery.archive_revisions,
        loading.load_surveys,
        loading.load_newest_archive_per_year,
        loading.load_wave_declared_schema,
        loading.load_csv_responses,
        refresh.refresh_from_archives,
    ),
    "Inspect archives": (
        inspection.archive_members,
        inspection.archive_headers,
        inspection.archive_questions,
        inspection.archive_response_cells,
        inspection.archive_column_types,
        inspection.archive_validation,
        inspection.question_alignment,
        inspection.profile_loaded_archives,
        inspection.layout_drift,
    ),
    "Harmonise": (
        facts.fct_all_responses,
        facts.harmonise_new_wave,
        facts.backfill_early_waves,
        facts.rebuild_one_wave,
        facts.upsert_latest_responses,
        facts.experience_buckets,
        facts.education_levels,
        facts.analytics_title_flags,
        facts.response_selections,
        facts.answers_long,
    ),
    "Profile and check": (
        metadata.load_metadata,
        metadata.metadata_from_archives,
        metadata.approx_metadata_uniques,
        metadata.answer_frequencies,
        metadata.nonresponse_by_country,
        metadata.survey_dropoff,
        metadata.column_overlap_across_waves,
        quality.fact_quality_checks,
        quality.unmapped_answers,
        quality.answer_spelling_variants,
        quality.duplicate_answer_sets,
        quality.resubmission_changes,
    ),
    "Standing analyses": (
        analyses.analytics_titles_per_year,
        analyses.analytics_salary_per_year,
        analyses.analytics_titles_by_education_level,
        analyses.employment_status_per_year,
        analyses.students_with_analytics_titles_per_year,
        analyses.years_experience_per_type_of_role,
    ),
    "Present and export": (
        presentation.render_charts,
        presentation.chart_experience_stacked,
        presentation.view_analysis,
        presentation.store_analyses,
        presentation.chart_analysis,
        presentation.publish_own_analyses,
        presentation.publish_report,
        presentation.report_from_stored_facts,
        facts.usd_salary_labels,
        facts.preview_responses,
        facts.export_fact_delimited,
        adhoc.run_sql,
    ),
    "Audience": (
        audience.analytics_share_by_country,
        audience.analytics_change_by_country,
        audience.title_combinations,
        audience.respondent_cube,
        audience.answer_drift_between_waves,
        audience.question_associations,
        sampling.stratified_respondent_sample,
        sampling.rake_wave_weights,
        sampling.weighted_analytics_share,
    ),
    "Technology": (
        technology.technology_popularity,
        technology.technology_retention,
        technology.language_migration,
        technology.language_attraction_rank,
        technology.language_database_pairs,
        technology.analytics_tool_gap,
        technology.frequent_stacks,
        technology.approx_common_language_sets,
    ),
    "Salaries": (
        salaries.salary_percentiles_by_country,
        salaries.approx_salary_percentiles,
        salaries.salary_by_technology,
        salaries.salary_gap_by_stratum,
        salaries.salary_rank_in_country,
        salaries.salary_outliers,
        salaries.salary_period_mistakes,
        salaries.bootstrap_salary_medians,
    ),
    "Learning": (
        pay.salary_drivers,
        pay.impute_salaries,
        roles.predict_analytics_title,
        roles.code_write_in_titles,
        segments.respondent_segments,
        recommendations.recommend_languages,
        wave_mapping.suggest_wave_mapping,
    ),
    "Streaming": (
        landing.stream_new_surveys,
        landing.stream_load_archives,
        fieldwork.stream_fact_append,
        fieldwork.stream_titles_per_year,
        fieldwork.stream_employment_latest,
        fieldwork.stream_hourly_responses,
        fieldwork.stream_daily_nulls,
    ),
}


def index_jobs_by_name(topics: Mapping[str, Sequence[Job]]) -> dict[str, Job]:
    """Return the jobs from all topics, keyed by function name."""
    return {job.__name__: job for jobs in topics.values() for job in jobs}


JOBS = index_jobs_by_name(TOPICS)


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")
