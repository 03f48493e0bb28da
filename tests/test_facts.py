"""Test the fact table's harmonisation rules and overwrite behaviour."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    configured,
    get_file_mtimes,
    make_response,
    run_reference_sql,
    read_table_rows,
    write_data_folder,
    write_table,
)
from wavetally.jobs import JOBS
from wavetally.operators.harmonise import MissingColumnsError, harmonise, source_column
from wavetally.plans import analyses, facts
from wavetally.plans.quality import fact_quality_checks
from wavetally.session import create_local_dataframe
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_facts, read_table
from wavetally.waves import (
    FACT_TABLE,
    SALARY,
    WAVE_2017,
    WAVE_2018,
    WAVE_2019,
    WAVE_2019_CORRECTED,
    WAVE_2020,
    responses_table,
)


@pytest.mark.parametrize(
    ("wave", "column", "answer", "expected"),
    [
        (WAVE_2019, "years_professional_experience", "8", "10+ years"),
        (WAVE_2019, "years_professional_experience", " 8", "6-10 years"),
        (WAVE_2019_CORRECTED, "years_professional_experience", "8", "6-10 years"),
        (WAVE_2018, "years_professional_experience", "9-11 years", "6-10 years"),
        (WAVE_2017, "years_professional_experience", "", "10+ years"),
        (WAVE_2017, "years_professional_experience", None, None),
        (WAVE_2018, "education_level", "Master's after a Bachelor's", "College"),
        (WAVE_2018, "education_level", "Some college, no bachelor's", "Some college"),
        (WAVE_2018, "education_level", "Associate degree", "Some college"),
        (WAVE_2017, "education_level", "Associate degree", "Associate degree"),
        (WAVE_2018, "education_level", "We prefer not to answer", None),
        (
            WAVE_2017,
            "education_level",
            "We prefer not to answer",
            "We prefer not to answer",
        ),
        (WAVE_2017, "education_level", "I prefer not to answer", None),
        (
            WAVE_2017,
            "titles",
            "Data scientist; Team lead",
            ["Datascientist", "Teamlead"],
        ),
        (WAVE_2017, "databases_used", "A; B;", ["A", " B", ""]),
        (WAVE_2019, "databases_used", "", [""]),
        (WAVE_2019, "databases_used", None, ["Unset"]),
        (WAVE_2018, "has_analytics_title", "Engineer, data", False),
        (WAVE_2019, "has_analytics_title_only", "Engineer, data;Engineer, data", True),
        (WAVE_2019, "has_analytics_title_only", "Engineer, data;", False),
        (WAVE_2020, "has_analytics_title", "Engineer, data", False),
        (WAVE_2019, "student", None, False),
    ],
)
def test_harmonisation_rule(spark, wave, column, answer, expected):
    responses_df = create_local_dataframe(
        spark, [(answer,)], f"{source_column(wave, column)} string"
    )
    assert harmonise(responses_df, wave, [column]).first()[0] == expected


def test_harmonise_casts_columns_and_nulls_invalid_values(spark):
    responses_df = create_local_dataframe(
        spark,
        [(7.0, "4.2e4"), (7.5, "about 50k")],
        "respondent double, converted_comp string",
    )
    assert_same_rows(
        harmonise(responses_df, WAVE_2019, ["respondent", SALARY]),
        [(7, 42000.0), (None, None)],
    )


def test_missing_column_raises_and_preserves_existing_table(spark, tmp_path, warehouse):
    folder = write_data_folder(tmp_path / "data", [make_response(2018)])
    facts.fct_all_responses(spark, folder, warehouse)
    write_table(folder, responses_table(2018), "respondent bigint", [])
    with pytest.raises(MissingColumnsError, match="2018.*dev_type"):
        facts.fct_all_responses(spark, folder, warehouse)
    assert len(read_table_rows(warehouse, FACT_TABLE)) == 1


def test_full_refresh_ignores_dynamic_partition_overwrite_mode(
    spark, tmp_path, warehouse
):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        facts.fct_all_responses(
            spark,
            write_data_folder(
                tmp_path / "old", [make_response(2017), make_response(2018)]
            ),
            warehouse,
        )
        stored_df = facts.fct_all_responses(
            spark,
            write_data_folder(tmp_path / "new", [make_response(2018, 2)]),
            warehouse,
        )
    assert_same_rows(stored_df.select("year", "respondent"), [(2018, 2)])


@pytest.mark.parametrize("years", [None, [2019]])
def test_failed_write_preserves_existing_facts(spark, tmp_path, warehouse, years):
    sink = Warehouse(spark, warehouse)
    folder = write_data_folder(
        tmp_path / "data", [make_response(2018), make_response(2019)]
    )
    original_rows = facts.fct_all_responses(spark, folder, warehouse).collect()
    failing_df = read_facts(spark, folder).withColumn(
        "country", F.raise_error("stopped by the test").cast("string")
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        facts.store_facts(sink, failing_df.filter("year = 2019"), years)
    assert sink.has(FACT_TABLE)
    assert_same_rows(facts.read_stored_facts(sink), original_rows)


def test_rebuilding_empty_wave_clears_its_partition(
    spark, tmp_path, empty_dir, warehouse
):
    facts.fct_all_responses(
        spark,
        write_data_folder(
            tmp_path / "data", [make_response(2018), make_response(2019)]
        ),
        warehouse,
    )
    assert_same_rows(
        facts.rebuild_one_wave(spark, empty_dir, warehouse),
        [(2018, None, 1, 1), (2019, None, 1, 0)],
    )


def test_rebuilding_or_adding_wave_preserves_other_partitions(
    spark, awkward_dir, warehouse
):
    facts.fct_all_responses(spark, awkward_dir, warehouse)
    other_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(warehouse).items()
        if "year=2019" not in path.parts
    }
    assert (
        facts.rebuild_one_wave(spark, awkward_dir, warehouse)
        .filter("rows_before <> rows_after")
        .count()
        == 2
    )
    assert (
        facts.rebuild_one_wave(spark, awkward_dir, warehouse)
        .filter("rows_before <> rows_after")
        .count()
        == 0
    )
    added_count = facts.harmonise_new_wave(spark, awkward_dir, warehouse).count()
    assert (
        facts.harmonise_new_wave(spark, awkward_dir, warehouse).count()
        == added_count
        > 0
    )
    assert other_mtimes.items() <= get_file_mtimes(warehouse).items()


def test_upsert_is_idempotent_and_independent_of_batching(spark, awkward_dir):
    responses_df = read_facts(spark, awkward_dir, *facts.LATEST_COLUMNS)
    batches = [
        responses_df.filter(f"pmod(hash(submitted_at), 3) = {bucket}")
        for bucket in (2, 0, 2, 1)
    ]
    merged_df = facts.merge_deliveries(Warehouse(spark), [*batches, responses_df])
    assert_same_rows(
        merged_df, run_reference_sql(awkward_dir, "upsert_latest_responses")
    )


def test_analyses_match_expected_rows(spark, tmp_path):
    def make_us_response(salary, titles="Designer"):
        return make_response(
            country="United States", annual_salary_usd=salary, titles=titles
        )

    responses = [
        *map(make_us_response, (4.0, 1.0, 3.0, 2.0)),
        make_us_response(None, "Engineer, data"),
        make_response(2018),
    ]
    folder = write_data_folder(tmp_path, responses)
    assert_same_rows(
        analyses.analytics_salary_per_year(spark, folder), [(2019, None, 2.0)]
    )
    assert_same_rows(
        analyses.employment_status_per_year(spark, folder),
        [(2018, None, 0), (2019, None, 0)],
    )
    assert_same_rows(
        analyses.analytics_titles_by_education_level(spark, folder),
        [(2018, None, 0.0), (2019, 0.0, 0.0)],
    )


@pytest.mark.parametrize(
    "job",
    ["students_with_analytics_titles_per_year", "years_experience_per_type_of_role"],
)
def test_ordered_analyses_match_reference_row_order(spark, awkward_dir, job):
    expected = [pytest.approx(row) for row in run_reference_sql(awkward_dir, job)]
    assert [row.asDict() for row in JOBS[job](spark, awkward_dir).collect()] == expected


def test_invalid_rows_are_quarantined_with_check_name(spark, tmp_path, warehouse):
    valid_response = make_response(country="Peru")
    responses = [
        *[valid_response] * 3,
        {**valid_response, "submitted_at": datetime(2019, 4, 1)},
        make_response(respondent=2, country="", annual_salary_usd=0.0),
        make_response(respondent=3, country="Peru", databases_used="A;;B"),
    ]
    fact_quality_checks(
        spark, write_data_folder(tmp_path / "data", responses), warehouse
    )
    assert_same_rows(
        read_table(spark, warehouse, "quality_quarantine").select(
            "respondent", "check_name", "failing"
        ),
        [
            (1, "exact_copy", 2),
            (1, "resubmission", 1),
            (2, "no_country", 1),
            (2, "salary_not_positive", 1),
            (3, "empty_list_piece", 1),
        ],
    )
