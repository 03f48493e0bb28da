"""Check that every job with a SQL equivalent returns the same result as its reference query."""

import pytest

from tests.helpers import assert_same_rows, query_duckdb, run_reference_sql
from wavetally.jobs import JOBS
from wavetally.statements import list_sql_jobs, build_statement


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_sql(spark, data_dir, job):
    result = JOBS[job](spark, data_dir)
    expected = query_duckdb(data_dir, build_statement(job))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.parametrize(
    "job",
    [
        "analytics_salary_per_year",
        "archive_revisions",
        "duplicate_answer_sets",
        "fact_quality_checks",
        "frequent_stacks",
        "respondent_cube",
        "resubmission_changes",
        "salary_outliers",
        "salary_period_mistakes",
        "salary_rank_in_country",
        "upsert_latest_responses",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, job
):
    assert_same_rows(JOBS[job](spark, awkward_dir), run_reference_sql(awkward_dir, job))
