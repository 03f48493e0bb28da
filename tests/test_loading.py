"""Tests for archive ingestion and the end-to-end pipeline from archives to summary metrics."""

import os
from collections import defaultdict
from dataclasses import replace
from datetime import datetime

import pytest

from tests.brute_force import (
    PARSERS_BY_TYPE,
    read_archive_responses,
    read_landed_archives,
    infer_narrowest_type,
    to_snake_case,
    values_by_column,
    read_archives_with_responses,
)
from tests.helpers import (
    assert_same_rows,
    make_download,
    get_file_mtimes,
    run_reference_sql,
    make_survey_zip,
    read_table_rows,
    write_data_folder,
    make_zip,
)
from wavetally.plans import loading, refresh
from wavetally.plans.facts import answers_long, harmonise_new_wave
from wavetally.sources.downloads import DOWNLOADS_TABLE
from wavetally.sources.formats import FileFormat
from wavetally.sources.tables import TRACE_COLUMNS, read_table, table_path
from wavetally.waves import FACT_TABLE, WAVE_2019, WAVE_2020, WAVES


def _group_members_by_table(data_dir):
    """Group the loaded (archive, member) pairs by target table, oldest first."""
    members_by_table = defaultdict(list)
    for archive in read_landed_archives(data_dir):
        for kind, csv_file in (
            ("responses", archive.responses),
            ("questions", archive.questions),
        ):
            if csv_file:
                members_by_table[f"survey_{archive.year}_{kind}", archive.year].append(
                    (archive, csv_file)
                )
    return members_by_table


def _expected_summary(data_dir):
    return [
        (
            name,
            year,
            len(members),
            sum(len(csv_file.records) for _, csv_file in members),
            (
                2
                if name.endswith("questions")
                else len(
                    {column for _, csv_file in members for column in csv_file.names}
                )
            ),
            sum(csv_file.filled() for _, csv_file in members),
        )
        for (name, year), members in _group_members_by_table(data_dir).items()
    ]


def _get_column_name(archive, ordinal):
    return dict(enumerate(archive.responses.names if archive.responses else [])).get(
        ordinal
    )


def test_load_writes_every_record_with_inferred_types(spark, data_dir, warehouse):
    assert_same_rows(
        loading.load_surveys(spark, data_dir, warehouse), _expected_summary(data_dir)
    )
    types = {
        column: infer_narrowest_type(values)
        for column, values in values_by_column(data_dir).items()
    }
    for (name, year), members in _group_members_by_table(data_dir).items():
        stored_df = read_table(spark, warehouse, name)
        if name.endswith("questions"):
            stored_df = stored_df.drop("_landed_at")
            expected = [
                (
                    record_no - 1,
                    to_snake_case(column),
                    question,
                    archive.id,
                    _get_column_name(archive, record_no - 1),
                )
                for archive, csv_file in members
                for record_no, (column, question) in csv_file.records.items()
            ]
        else:
            schema = dict(stored_df.drop(*TRACE_COLUMNS).dtypes)
            assert schema == {
                column: dtype
                for (column_year, column), dtype in types.items()
                if column_year == year
            }
            expected = [
                (
                    *(
                        PARSERS_BY_TYPE[dtype](record.get(column))
                        for column, dtype in schema.items()
                    ),
                    archive.id,
                    record_no,
                )
                for archive, csv_file in members
                for record_no, record in csv_file.named_records().items()
            ]
        assert_same_rows(stored_df, expected)


def test_load_is_idempotent_and_records_quarantine_reasons(
    spark, awkward_dir, warehouse, nothing_is_small
):
    loading.load_surveys(spark, awkward_dir, warehouse)
    first_run_rows = read_table_rows(warehouse, "survey_2019_responses")
    assert_same_rows(
        loading.load_surveys(spark, awkward_dir, warehouse),
        _expected_summary(awkward_dir),
    )
    assert_same_rows(
        read_table_rows(warehouse, "survey_2019_responses"), first_run_rows
    )

    expected = []
    for archive in read_landed_archives(awkward_dir):
        if archive.broken:
            expected.append((archive.id, "bad_zip", None))
        if "questions" in archive.sheets and not archive.questions:
            expected.append((archive.id, "bad_questions", None))
        for csv_file in filter(None, (archive.responses, archive.questions)):
            expected += [
                (archive.id, "over_long_record", record_no)
                for record_no in csv_file.rejected
            ]
    quarantine_df = read_table(spark, warehouse, "load_quarantine")
    assert_same_rows(
        quarantine_df.select("download_id", "reason", "record_no"), expected
    )


def test_latest_archive_overwrites_its_year(spark, data_dir, warehouse):
    expected = [
        (
            name,
            archive.id,
            archive.file_name,
            csv_file.member,
            len(csv_file.records),
            len(superseded),
        )
        for (name, _), (*superseded, (archive, csv_file)) in _group_members_by_table(
            data_dir
        ).items()
    ]
    assert_same_rows(
        loading.load_newest_archive_per_year(spark, data_dir, warehouse), expected
    )
    for name, download_id, _, _, row_count, _ in expected:
        assert [row["_download_id"] for row in read_table_rows(warehouse, name)] == [
            download_id
        ] * row_count


def test_declared_schema_load_reports_cast_failures(spark, data_dir, warehouse):
    expected, expected_bad_values = [], []
    for archive in read_archives_with_responses(data_dir, 2019):
        for record_no, record in archive.responses.named_records().items():
            parsed = {
                name: PARSERS_BY_TYPE[dtype](record.get(name))
                for name, dtype in WAVE_2019.layout.items()
            }
            bad_columns = [
                name
                for name, value in parsed.items()
                if value is None and record.get(name) is not None
            ]
            expected.append((archive.id, record_no, *parsed.values(), len(bad_columns)))
            expected_bad_values += [
                (archive.id, record_no, name, record[name]) for name in bad_columns
            ]
    assert_same_rows(
        loading.load_wave_declared_schema(spark, data_dir, warehouse), expected
    )
    assert_same_rows(
        read_table_rows(warehouse, "survey_2019_bad_values"), expected_bad_values
    )


def test_load_supports_custom_file_format(spark, tmp_path, warehouse):
    archive = make_zip([("2021 Poll.csv", "Answer\né\n-\nNA\n".encode())])
    input_dir = write_data_folder(
        tmp_path / "data", downloads=[make_download(1, "survey_x_2021.zip", archive)]
    )
    file_format = FileFormat(
        encoding="UTF-8", null_tokens=("-",), responses_members=("{year} Poll.csv",)
    )
    loading.load_surveys(spark, input_dir, warehouse, file_format)
    assert [
        row["answer"] for row in read_table_rows(warehouse, "survey_2021_responses")
    ] == ["é", None, "NA"]


def test_new_wave_follows_the_2019_rules_without_analytics_titles(
    spark, data_dir, tmp_path
):
    as_2019_dir = write_data_folder(
        tmp_path, read_archive_responses(data_dir, WAVE_2020, as_year=2019)
    )
    overrides = {
        "year": 2020,
        "has_analytics_title": False,
        "has_analytics_title_only": False,
    }
    expected = [
        {**row, **overrides}
        for row in run_reference_sql(as_2019_dir, "fct_all_responses")
    ]
    assert_same_rows(harmonise_new_wave(spark, data_dir), expected)


def _expected_metrics(data_dir, tmp_dir):
    tables_dir = write_data_folder(
        tmp_dir,
        [row for wave in WAVES for row in read_archive_responses(data_dir, wave)],
    )
    medians = {
        row.pop("year"): tuple(row.values())
        for row in run_reference_sql(tables_dir, "analytics_salary_per_year")
    }
    output_columns = (
        "year",
        "total_respondents",
        "analytics_titles",
        "percent_analytics_titles",
    )
    return [
        (
            *(row[name] for name in output_columns),
            *medians.get(row["year"], (None, None)),
        )
        for row in run_reference_sql(tables_dir, "analytics_titles_per_year")
    ]


def test_refresh_computes_metrics_from_archives(spark, data_dir, tmp_path):
    assert_same_rows(
        refresh.refresh_from_archives(spark, data_dir),
        _expected_metrics(data_dir, tmp_path),
    )


def test_refresh_resumes_after_interruption_and_detects_new_downloads(
    spark, tmp_path, warehouse, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    first_download = make_download(
        1, "survey_a_2019.zip", make_survey_zip('DevType\n"Engineer, data"\nDesigner\n')
    )
    input_dir = write_data_folder(tmp_path / "data", downloads=[first_download])
    completed_mtimes = {}
    for stage, upstream_table in (
        ("build_facts", "survey_2019_responses"),
        ("compute_figures", FACT_TABLE),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(refresh, stage, interrupt)
            refresh.refresh_from_archives(spark, input_dir, warehouse)
        completed_mtimes |= get_file_mtimes(table_path(warehouse, upstream_table))
    assert_same_rows(
        refresh.refresh_from_archives(spark, input_dir, warehouse),
        [(2019, 2, 1, 50.0, None, None)],
    )
    assert (
        completed_mtimes
        and completed_mtimes.items() <= get_file_mtimes(warehouse).items()
    )

    waves_without_titles = [replace(WAVE_2019, analytics_titles=())]
    recomputed_df = refresh.refresh_from_archives(
        spark, input_dir, warehouse, waves=waves_without_titles
    )
    assert_same_rows(recomputed_df, [(2019, 2, 0, 0.0, None, None)])

    # Simulate a re-download of the 2019 archive that returns an error page, plus a new 2018 archive.
    new_downloads = [
        make_download(2, first_download["file_name"], b"Not found", 2),
        make_download(3, "survey_b_2018.zip", make_survey_zip("Age\n7\n")),
    ]
    write_data_folder(input_dir, downloads=[first_download, *new_downloads])
    assert_same_rows(
        refresh.refresh_from_archives(spark, input_dir, warehouse),
        [(2018, 1, 0, 0.0, None, None)],
    )


def test_years_can_be_unioned_when_numeric_column_is_inferred_as_string_in_one(
    spark, tmp_path, warehouse
):
    def make_year_download(year, *respondents):
        records = "".join(
            f"{respondent},{year}-03-04 09:05:00,Peru\n" for respondent in respondents
        )
        return make_download(
            year,
            f"survey_a_{year}.zip",
            make_survey_zip("Respondent,SubmittedAt,Country\n" + records),
        )

    downloads = [
        make_year_download(2017, 1, 2),
        make_year_download(2018, 3, "test"),
        make_year_download(2019, 4.0, 5),
    ]
    loading.load_surveys(
        spark, write_data_folder(tmp_path / "data", downloads=downloads), warehouse
    )
    assert_same_rows(
        answers_long(spark, warehouse).select("respondent"),
        [(1,), (2,), (3,), (None,), (4,), (5,)],
    )


def test_landing_files_are_registered_in_downloads_table(spark, tmp_path, warehouse):
    files = {
        "survey_a+b %20c_2019.zip": make_survey_zip("Country\nPeru\n"),
        "notes.txt": b"hello",
    }
    (tmp_path / "landing").mkdir()
    for name, content in files.items():
        (tmp_path / "landing" / name).write_bytes(content)
        os.utime(tmp_path / "landing" / name, (86_400, 86_400))
    loading.register_downloads(spark, str(tmp_path / "landing"), warehouse)
    stored_rows = read_table_rows(warehouse, DOWNLOADS_TABLE)
    assert {row["file_name"]: row["file_bytes"] for row in stored_rows} == files
    assert {row["landed_at"] for row in stored_rows} == {datetime(1970, 1, 2)}
    assert_same_rows(
        loading.load_surveys(spark, warehouse, warehouse),
        [("survey_2019_responses", 2019, 1, 1, 1, 1)],
    )


def test_plain_csv_is_parsed_like_an_archive_member(spark, tmp_path, warehouse):
    text = 'DevType,,Country,Country\n"a ""b""\nc",N/A,Łódź,x\\\nNA,"", NA\n'
    (tmp_path / "wave.csv").write_bytes(text.encode("ISO-8859-2"))
    loading.load_csv_responses(spark, str(tmp_path / "wave.csv"), 2021, warehouse)
    responses_df = read_table(spark, warehouse, "survey_2021_responses").drop(
        *TRACE_COLUMNS
    )
    assert responses_df.columns == ["dev_type", "col_1_unnamed", "country", "country.1"]
    assert_same_rows(
        responses_df, [('a "b"\nc', None, "Łódź", "x\\"), (None, None, " NA", None)]
    )


def test_csv_load_uses_per_file_headers_and_quarantines_records_with_extra_fields(
    spark, tmp_path, warehouse
):
    (tmp_path / "a.csv").write_text("Country,Salary\nPeru,1\nChad,2,EXTRA\n")
    (tmp_path / "b.csv").write_text("Salary,Country,Age\n9,Mali,30\n")
    responses_df = loading.load_csv_responses(
        spark, str(tmp_path / "*.csv"), 2021, warehouse
    )
    assert_same_rows(
        responses_df.select("country", "salary", "age"),
        [("Peru", 1, None), ("Mali", 9, 30)],
    )
    quarantine_df = read_table(spark, warehouse, "survey_2021_quarantine").drop(
        "download_id", "year"
    )
    assert_same_rows(
        quarantine_df, [("a.csv", "over_long_record", 2, ["Chad", "2", "EXTRA"])]
    )
