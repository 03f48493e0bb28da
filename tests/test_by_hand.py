"""Test report jobs on a small set of responses against manually calculated results."""

import pytest

from tests.helpers import (
    assert_same_rows,
    make_download,
    make_response,
    write_data_folder,
)
from wavetally.jobs import JOBS
from wavetally.operators.choices import DATABASES_USED as DATABASES
from wavetally.operators.choices import LANGUAGES_USED as USED
from wavetally.operators.choices import LANGUAGES_WANTED as WANTED
from wavetally.waves import SALARY

RESPONSE_COLUMNS = (
    "year",
    "respondent",
    "country",
    "titles",
    "experience",
    "education",
    SALARY,
    USED,
    WANTED,
    DATABASES,
)
RESPONSES = [
    (2018, 1, "Peru", "Designer", "0-2 years", None, 10.0, "Go"),
    (2018, 2, "Chad"),
    (
        2019,
        1,
        "Peru",
        "Engineer, data;Designer",
        "1",
        "Master's",
        30.0,
        "Go;R",
        "R;Lua",
        "SQL",
    ),
    # The space after the semicolon prevents this from matching an analytics title.
    (2019, 2, "Peru", "Designer; Engineer, data", "2", "Master's", 10.0, "Go", "Lua;R"),
    (2019, 3, "Peru", "Designer", "8", "Self-taught", 20.0, "R; R;;C", None, "Key"),
    (2019, 4, "Chad"),
]
DOWNLOADS = [
    make_download(1, "survey_a_2018b_2018.zip", b"", day=2),
    make_download(2, "survey_a_2018b_2018.zip", b"", day=1),
    make_download(3, "notes.txt", b""),
]

# Job name -> (filter applied to the job's output, expected rows).
EXPECTED = {
    "response_selections": (
        "respondent > 2",
        [
            (2019, 3, "titles", "Designer"),
            (2019, 3, USED, "R"),
            (2019, 3, USED, "C"),
            (2019, 3, DATABASES, "Key"),
        ],
    ),
    "nonresponse_by_country": (
        "year = 2019 AND column_name = 'database_worked_with'",
        [
            (2019, "Peru", "database_worked_with", 3, 1, 1 / 3, 0.5),
            (2019, "Chad", "database_worked_with", 1, 1, 1.0, 0.5),
        ],
    ),
    "survey_dropoff": (
        "year = 2019 AND (stopped > 0 OR ordinal IN (0, 19))",
        [
            (2019, 0, "respondent", 4, 0),
            (2019, 5, "country", 4, 1),
            (2019, 17, "language_desire_next_year", 3, 1),
            (2019, 18, "database_worked_with", 2, 2),
            (2019, 19, "database_desire_next_year", 0, 0),
        ],
    ),
    "column_overlap_across_waves": (
        "true",
        [
            (2019, "country", "country", 2, 1.0),
            (2019, "dev_type", "dev_type", 1, 0.5),
            (2019, "language_worked_with", "language_worked_with", 1, 1 / 3),
        ],
    ),
    "answer_frequencies": (
        "column_name = 'country'",
        [
            (2018, "country", 1, "Chad", 1, 0.5),
            (2018, "country", 2, "Peru", 1, 0.5),
            (2019, "country", 1, "Peru", 3, 0.75),
            (2019, "country", 2, "Chad", 1, 0.25),
        ],
    ),
    "unmapped_answers": (
        "true",
        [
            (2019, "experience", "8", "10+ years", 1),
            (2019, "education", "Self-taught", "Self-taught", 1),
        ],
    ),
    "chart_experience_stacked": (
        "year = 2019 OR position = 0",
        [
            ("Peru", 2018, "0-2 years", 0, 1, 0, 0, 4.5),
            ("Peru", 2019, "0-2 years", 0, 2, 0, 0, 4.5),
            ("Peru", 2019, "3-5 years", 1, 0, 2, 2, 4.5),
            ("Peru", 2019, "6-10 years", 2, 0, 0, 2, 4.5),
            ("Peru", 2019, "10+ years", 3, 1, 0, 2, 4.5),
        ],
    ),
    "preview_responses": (
        "row_index IN (1, 3, 4)",
        [
            (
                1,
                2019,
                2,
                "Peru",
                ["Designer", " Engineer, data"],
                "0-2 years",
                "Masters",
                10.0,
            ),
            (3, 2019, 4, "Chad", ["Unset"], None, None, None),
            (4, 2018, 1, "Peru", ["Designer"], "0-2 years", None, 10.0),
        ],
    ),
    "archive_name_params": (
        "true",
        [
            (1, "survey_a_2018b_2018.zip", "ab", 2018, True),
            (2, "survey_a_2018b_2018.zip", "ab", 2018, False),
            (3, "notes.txt", None, None, True),
        ],
    ),
    "analytics_share_by_country": (
        "year = 2019",
        [
            (2019, "Peru", 3, 1, 1 / 3, 0.061490, 0.792345),
            (2019, "Chad", 1, 0, 0.0, 0.0, 0.793457),
        ],
    ),
    "title_combinations": (
        "true",
        [
            (2018, "Designer", 1, 1, 0, 1.0),
            (2019, "Designer", 1, 1, 0, 1 / 3),
            (2019, "Designer;Engineer, data", 2, 2, 1, 2 / 3),
        ],
    ),
    "answer_drift_between_waves": (
        "true",
        [
            (2019, "country", 0.25, 0, 0),
            (2019, "company_size", 0.0, 0, 0),
            (2019, "years_professional_experience", 0.25, 1, 0),
            (2019, "education_level", 0.75, 2, 0),
            (2019, "employment_status", 0.0, 0, 0),
        ],
    ),
    "question_associations": (
        "year = 2019 AND first_attribute IN ('country', 'education_level') AND responses > 0",
        [
            (2019, "country", "education_level", 3, None, None),
            (2019, "country", "has_analytics_title", 4, 4 / 9, 1 / 3),
            (2019, "country", "student", 4, None, None),
            (2019, "country", "years_professional_experience", 3, None, None),
            (2019, "education_level", "has_analytics_title", 3, 0.75, 0.5),
            (2019, "education_level", "student", 3, None, None),
            (2019, "education_level", "years_professional_experience", 3, 3.0, 1.0),
        ],
    ),
    "respondent_cube": (
        "year = 2019 AND rolled_up IN (3, 5, 7)",
        [
            (2019, 3, "Peru", None, None, 3, 1, 3, 20.0),
            (2019, 3, "Chad", None, None, 1, 0, 0, None),
            (2019, 5, None, "0-2 years", None, 2, 1, 2, 10.0),
            (2019, 5, None, "10+ years", None, 1, 0, 1, 20.0),
            (2019, 5, None, None, None, 1, 0, 0, None),
            (2019, 7, None, None, None, 4, 1, 3, 20.0),
        ],
    ),
    "technology_popularity": (
        f"list_name = '{USED}'",
        [
            (2018, USED, "Go", 1, 1.0, 1, None),
            (2019, USED, "Go", 2, 2 / 3, 1, 1.0),
            (2019, USED, "R", 2, 2 / 3, 1, None),
            (2019, USED, "C", 1, 1 / 3, 3, None),
        ],
    ),
    "technology_retention": (
        "true",
        [
            (2019, "language", "Go", 2, 0, 2, 0, 0.0),
            (2019, "language", "R", 1, 1, 0, 1, 1.0),
            (2019, "language", "Lua", 0, 0, 0, 2, None),
        ],
    ),
    "language_migration": (
        "true",
        [(2019, "Go", "Lua", 2, 2 / 3), (2019, "Go", "R", 1, 1 / 3)],
    ),
    "language_attraction_rank": (
        "true",
        [(2019, "Go", 20 / 77), (2019, "Lua", 94 / 231), (2019, "R", 1 / 3)],
    ),
    "language_database_pairs": (
        "true",
        [
            (2019, "Go", "SQL", 1, 1, 1, 2.0),
            (2019, "R", "SQL", 1, 2, 1, 1.0),
            (2019, "R", "Key", 1, 2, 1, 1.0),
            (2019, "C", "Key", 1, 1, 1, 2.0),
        ],
    ),
    "analytics_tool_gap": (
        f"list_name = '{USED}'",
        [
            (2018, USED, "Go", None, 1.0, None),
            (2019, USED, "Go", 1.0, 0.5, 2.0),
            (2019, USED, "R", 1.0, 0.5, 2.0),
            (2019, USED, "C", 0.0, 0.5, 0.0),
        ],
    ),
    "salary_by_technology": (
        "year = 2019",
        [
            (2019, "Peru", USED, "Go", 2, 10.0, 20.0),
            (2019, "Peru", USED, "R", 2, 20.0, 20.0),
            (2019, "Peru", USED, "C", 1, 20.0, 20.0),
            (2019, "Peru", DATABASES, "SQL", 1, 30.0, 20.0),
            (2019, "Peru", DATABASES, "Key", 1, 20.0, 20.0),
        ],
    ),
    "salary_gap_by_stratum": (
        "true",
        [(2019, "Peru", "0-2 years", "Masters", 1, 1, 30.0, 10.0, 20.0)],
    ),
    "salary_rank_in_country": (
        "true",
        [
            (2018, 1, "Peru", 10.0, 1, 1.0),
            (2019, 1, "Peru", 30.0, 1, 1.0),
            (2019, 3, "Peru", 20.0, 2, 2 / 3),
            (2019, 2, "Peru", 10.0, 3, 1 / 3),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    responses = [
        make_response(**dict(zip(RESPONSE_COLUMNS, answers))) for answers in RESPONSES
    ]
    return write_data_folder(tmp_path_factory.mktemp("by_hand"), responses, DOWNLOADS)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, folder, job):
    condition, expected_rows = EXPECTED[job]
    assert_same_rows(
        JOBS[job](spark, folder).filter(condition), expected_rows, tolerance=1e-5
    )


def test_outlier_detection_requires_twenty_salaries(spark, tmp_path):
    salaries_by_country = {
        "Peru": [-50, 100, *range(1, 19)],
        "Chad": [1000, *range(1, 19)],
    }
    responses = [
        make_response(
            respondent=respondent_id, country=country, annual_salary_usd=float(salary)
        )
        for country, salaries in salaries_by_country.items()
        for respondent_id, salary in enumerate(salaries)
    ]
    assert_same_rows(
        JOBS["salary_outliers"](spark, write_data_folder(tmp_path, responses)),
        [
            (2019, 0, "Peru", -50.0, "low", -11.0, 29.0),
            (2019, 1, "Peru", 100.0, "high", -11.0, 29.0),
        ],
    )


def test_raking_weights_each_year_to_pooled_country_distribution(spark, tmp_path):
    responses = [
        make_response(year, respondent, country=country)
        for year, respondent, country, *_ in RESPONSES
    ]
    weights_df = JOBS["rake_wave_weights"](
        spark, write_data_folder(tmp_path, responses), sweeps=1
    )
    assert_same_rows(
        weights_df.select("year", "country", "responses", "weight"),
        [
            (2018, "Peru", 1, 4 / 3),
            (2018, "Chad", 1, 2 / 3),
            (2019, "Peru", 3, 8 / 9),
            (2019, "Chad", 1, 4 / 3),
        ],
    )
