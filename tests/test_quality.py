"""Example-based tests for data quality checks and trend decomposition. All responses are synthetic."""

from datetime import datetime

import pytest

from tests.helpers import (
    assert_same_rows,
    make_response,
    run_reference_sql,
    write_data_folder,
)
from wavetally.plans.audience import analytics_change_by_country
from wavetally.plans.quality import (
    answer_spelling_variants,
    duplicate_answer_sets,
    resubmission_changes,
)
from wavetally.plans.salaries import salary_period_mistakes
from wavetally.plans.sampling import weighted_analytics_share

ANALYST_TITLE = "Data or business analyst"


def test_spelling_variants_map_to_most_frequent_spelling(spark, tmp_path):
    variants = [
        "SAO TOME",
        " sao tome ",
        "Sao\u00a0Tome",
        "Sao\t Tome",
        "S\u00e3o Tom\u00e9",
        "Sa\u0303o Tome\u0301",
    ]
    other_values = ["SaoTome", "Sao Tome!", None, "", "", " ", "peru", "Peru"]
    responses = [
        make_response(country=country)
        for country in ["Sao Tome", "Sao Tome", *variants, *other_values]
    ]
    result = answer_spelling_variants(
        spark,
        write_data_folder(tmp_path, [*responses, make_response(2018, country="PERU")]),
    )
    expected = [
        *((variant, 1, "Sao Tome", 2) for variant in variants),
        (" ", 1, "", 2),
        ("peru", 1, "Peru", 1),
    ]
    assert_same_rows(result, [(2019, "country", *row) for row in expected])


def test_same_answers_to_different_questions_are_not_duplicates(spark, tmp_path):
    answers = [
        {"country": "A", "work_week_hrs": 0.0},
        {"country": "A", "work_week_hrs": -0.0},
        {"company_size": "A", "work_week_hrs": 0.0},
        {"country": "A", "company_size": "", "work_week_hrs": 0.0},
    ]
    folder = write_data_folder(
        tmp_path,
        [make_response(respondent=i, **fields) for i, fields in enumerate(answers)],
    )
    assert_same_rows(
        duplicate_answer_sets(spark, folder, min_answers=2), [(2019, 0, 1, 2, 2)]
    )


def test_resubmission_changes_compares_first_and_latest_response(spark, tmp_path):
    first = make_response(country="Peru", education="A", experience="1")
    middle = make_response(submitted_at=datetime(2019, 3, 5), country="Chad")
    latest = make_response(
        submitted_at=datetime(2019, 3, 6),
        country="Peru",
        education="B",
        titles="Designer",
    )
    folder = write_data_folder(
        tmp_path,
        [
            latest,
            first,
            first,
            middle,
            make_response(respondent=2),
            make_response(respondent=2),
        ],
    )
    assert_same_rows(
        resubmission_changes(spark, folder).filter(
            "kept + changed + added + withdrawn > 0"
        ),
        [
            (2019, "country", 1, 1, 0, 0, 0, 1.0),
            (2019, "ed_level", 1, 0, 1, 0, 0, 0.0),
            (2019, "dev_type", 1, 0, 0, 1, 0, None),
            (2019, "years_code_pro", 1, 0, 0, 0, 1, None),
        ],
    )


def test_corrects_salaries_with_wrong_pay_period(spark, tmp_path):
    salaries = [60_000.0] * 20 + [
        55.0,
        4_000.0,
        840_000.0,
        2_500_000.0,
        200_000.0,
        -5_000.0,
    ]
    folder = write_data_folder(
        tmp_path,
        [
            make_response(country="Peru", annual_salary_usd=salary)
            for salary in salaries
        ],
    )
    assert_same_rows(
        salary_period_mistakes(spark, folder).select("mistake", "meant_salary"),
        [
            ("given_in_thousands", 55_000.0),
            ("monthly_taken_as_yearly", 48_000.0),
            ("yearly_taken_as_monthly", 70_000.0),
            ("yearly_taken_as_weekly", 50_000.0),
        ],
    )


def test_detects_increase_caused_only_by_mix_shift(spark, tmp_path):
    def make_responses(year, num_analysts, num_others):
        return [
            make_response(year, country="Peru", titles=ANALYST_TITLE)
        ] * num_analysts + [make_response(year, country="Chad")] * num_others

    folder = write_data_folder(
        tmp_path, make_responses(2018, 1, 3) + make_responses(2019, 3, 1)
    )
    shares_df = weighted_analytics_share(spark, folder).select(
        "year", "share", "weighted_share", "effective_responses"
    )
    assert_same_rows(shares_df, [(2018, 0.25, 0.5, 3.0), (2019, 0.75, 0.5, 3.0)])
    effects_df = analytics_change_by_country(spark, folder).select(
        "country", "mix_effect", "rate_effect"
    )
    assert_same_rows(effects_df, [("Peru", 0.25, 0.0), ("Chad", 0.25, 0.0)])


def test_mix_and_rate_effects_sum_to_overall_share_change(spark, awkward_dir):
    yearly_totals = run_reference_sql(awkward_dir, "analytics_titles_per_year")
    shares = {
        row["year"]: row["analytics_titles"] / row["total_respondents"]
        for row in yearly_totals
    }
    effects = analytics_change_by_country(spark, awkward_dir).collect()
    for year in (2018, 2019):
        total_effect = sum(
            row.mix_effect + row.rate_effect for row in effects if row.year == year
        )
        assert total_effect == pytest.approx(shares[year] - shares[year - 1])
