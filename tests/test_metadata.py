"""Tests for the metadata table, covering question/column mismatches and loaded archives."""

import pytest

from tests.brute_force import read_landed_archives, to_snake_case
from tests.helpers import (
    assert_same_rows,
    make_download,
    make_survey_zip,
    read_table_rows,
    write_data_folder,
    write_table,
)
from wavetally.plans.loading import load_surveys
from wavetally.plans.metadata import load_metadata, metadata_from_archives
from wavetally.sources.tables import QUESTION_SCHEMA, TRACE_COLUMNS, read_table
from wavetally.waves import questions_table, responses_table


def test_questions_are_matched_by_position_and_mismatches_are_reported(
    spark, tmp_path, warehouse, caplog
):
    responses = [{"respondent": 2, "pay": 1.005}, {"respondent": 1, "pay": None}]
    for year in (2016, 2021, 2022):
        write_table(
            tmp_path, responses_table(year), "respondent bigint, pay double", responses
        )
    questions = [
        {"ordinal": ordinal, "column_name": name}
        for ordinal, name in enumerate(["pay", "wage", "surplus"])
    ]
    write_table(tmp_path, questions_table(2021), QUESTION_SCHEMA, questions)

    assert_same_rows(
        load_metadata(spark, str(tmp_path), warehouse),
        [
            (2021, 0, "pay", None, 0.0, 2, "1", "2", None),
            (2021, 1, "wage", None, 0.5, 1, None, "1.01", None),
            (2022, 0, None, None, 0.0, 2, "1", "2", None),
            (2022, 1, None, None, 0.5, 1, None, "1.01", None),
        ],
    )
    assert_same_rows(
        read_table_rows(warehouse, "metadata_problems"), [(2021, 2, 3), (2022, 2, 0)]
    )
    assert "The 2022 wave has 2 columns but 0 questions." in caplog.text


def test_start_year_is_configurable(spark, small_dir):
    assert {
        row.year for row in load_metadata(spark, small_dir, since=2019).collect()
    } == {2019}
    with pytest.raises(ValueError, match="no responses table from 2030"):
        load_metadata(spark, small_dir, since=2030)


def test_loaded_archives_can_be_profiled(spark, tmp_path, warehouse):
    downloads = [
        make_download(
            1,
            "survey_a_2019.zip",
            make_survey_zip("Country,IDE\nPeru,NA\n", "A,B\nCountry,Old?\nIDE,Old?\n"),
        ),
        make_download(
            2,
            "survey_b_2019.zip",
            make_survey_zip(
                "Country,IDE\nChad,Vi\n", "A,B\nCountry,Where?\nIDE,With?\n"
            ),
        ),
    ]
    load_surveys(
        spark, write_data_folder(tmp_path / "data", downloads=downloads), warehouse
    )
    assert_same_rows(
        load_metadata(spark, warehouse, warehouse),
        [
            (2019, 0, "country", "Where?", 0.0, 2, "Peru", "Chad", None),
            (2019, 1, "i_d_e", "With?", 0.5, 1, None, "Vi", None),
        ],
    )


def test_question_mapping_handles_extra_missing_reordered_and_duplicate_headers(
    spark, tmp_path, warehouse
):
    wide_csv = "Extra,Country,country,Country.1,Pay\nx,Peru,Lima,y,1\n"
    downloads = [
        make_download(
            1,
            "survey_a_2019.zip",
            make_survey_zip(wide_csv, "A,B\nExtra,NA\nCountry,Where?\nCity,Which?\n"),
            day=2,
        ),
        make_download(
            2,
            "survey_b_2019.zip",
            make_survey_zip(
                "Pay,Country\n1.0,Chad\n", "A,B\nPay,Paid?\nCountry,Old?\n"
            ),
        ),
        make_download(
            3,
            "survey_c_2019.zip",
            make_survey_zip("Country\nNA\n", "A,B\nPay,Swapped?\n"),
            day=3,
        ),
        make_download(4, "survey_d_2016.zip", make_survey_zip("Country\nMali\n")),
    ]
    assert_same_rows(
        metadata_from_archives(
            spark, write_data_folder(tmp_path / "data", downloads=downloads), warehouse
        ),
        [
            (2019, "extra", "extra", None, 2 / 3, 1, "x", None, None),
            (2019, "country", "country", "Where?", 1 / 3, 2, "Peru", "Chad", None),
            (2019, "country.1", "city", "Which?", 2 / 3, 1, "Lima", None, None),
            (2019, "country.1.1", None, None, 2 / 3, 1, "y", None, None),
            (2019, "pay", "pay", "Paid?", 1 / 3, 1, "1.00", "1.00", None),
        ],
    )
    expected_problems = [(2019, "country.1", "city"), (2019, "country.1.1", None)]
    assert_same_rows(read_table_rows(warehouse, "metadata_problems"), expected_problems)
    rows = (
        read_table(spark, warehouse, responses_table(2019))
        .drop(*TRACE_COLUMNS)
        .collect()
    )
    non_null_counts = {
        row["table_name"]: row["filled_cells"]
        for row in read_table_rows(warehouse, "loaded_tables")
    }
    assert (
        non_null_counts[responses_table(2019)]
        == sum(value is not None for row in rows for value in row)
        == 7
    )


def test_metadata_does_not_mislabel_loaded_columns(spark, typical_dir, warehouse):
    expected = {}
    for archive in read_landed_archives(typical_dir):
        if archive.responses and archive.year >= 2017:
            questions = archive.questions.records if archive.questions else {}
            for position, column in enumerate(archive.responses.names, 1):
                current = expected.setdefault((archive.year, column), (None, None))
                if position in questions and (
                    to_snake_case(questions[position][0]) == column
                    or current[0] != column
                ):
                    expected[archive.year, column] = (
                        to_snake_case(questions[position][0]),
                        questions[position][1],
                    )
    metadata_df = metadata_from_archives(spark, typical_dir, warehouse)
    assert {row[:2]: row[2:4] for row in metadata_df.collect()} == expected

    columns_by_year = {
        year: read_table(spark, warehouse, responses_table(year)).columns
        for year in {key[0] for key in expected}
    }
    for row in load_metadata(spark, warehouse, warehouse).collect():
        column = columns_by_year[row.year][row.ordinal]
        assert (
            row.column_name in (column, None)
            and row.question_text == expected[row.year, column][1]
        )


def test_metadata_is_empty_without_archives(spark, empty_dir):
    assert metadata_from_archives(spark, empty_dir).isEmpty()
