"""Tests for jobs that share a stored fact table: adding years, refreshing, viewing and reporting."""

import json
import re
import shlex
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tests.helpers import (
    assert_same_rows,
    make_download,
    get_file_mtimes,
    make_response,
    make_survey_zip,
    read_table_rows,
    write_data_folder,
    write_table,
    make_zip,
)
from wavetally.cli import main
from wavetally.functions.names import to_ddl_schema
from wavetally.plans import analyses, facts, presentation
from wavetally.plans.refresh import refresh_from_archives
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.downloads import DOWNLOADS_TABLE
from wavetally.sources.tables import table_path
from wavetally.waves import FACT_TABLE, WAVE_2019, responses_table

RESPONSES = [
    make_response(2018, company_size="", titles="Designer"),
    make_response(
        2019,
        1,
        company_size="10",
        titles="Engineer, data",
        experience="8",
        study_status="Yes",
    ),
    make_response(
        2019,
        2,
        company_size="10",
        country="United States",
        annual_salary_usd=5.0,
        employment_status="Retired",
    ),
]
DOWNLOADS = [
    make_download(
        1,
        "survey_a_2020.zip",
        make_survey_zip("Country,ConvertedComp,EdLevel\nUnited States,7,Master\n"),
    ),
    make_download(
        2,
        "survey_b_2019.zip",
        make_survey_zip('DevType\n"Engineer, data"\nx,too long\n'),
    ),
]


@pytest.fixture
def folder(tmp_path):
    return write_data_folder(tmp_path / "data", RESPONSES, DOWNLOADS)


def _count_rows_per_year(spark, warehouse):
    return dict(
        facts.read_stored_facts(Warehouse(spark, warehouse))
        .groupBy("year")
        .count()
        .collect()
    )


def test_new_wave_is_preserved_across_views_rebuilds_and_refreshes(
    spark, folder, warehouse
):
    facts.harmonise_new_wave(spark, folder, warehouse)
    initial_mtimes = get_file_mtimes(warehouse)
    counts_df = analyses.analytics_titles_per_year(spark, folder, warehouse).select(
        "year", "total_respondents"
    )
    assert (
        dict(counts_df.collect()) == {2018: 1, 2019: 2, 2020: 1}
        and get_file_mtimes(warehouse) == initial_mtimes
    )

    presentation.view_analysis(spark, folder, warehouse)
    facts.rebuild_one_wave(spark, folder, warehouse)
    assert _count_rows_per_year(spark, warehouse) == {2018: 1, 2019: 2, 2020: 1}
    experience_df = analyses.years_experience_per_type_of_role(spark, folder, warehouse)
    assert experience_df.collect() == [(2019, "6-10 years", 1, 0)]

    refresh_from_archives(spark, folder, warehouse)
    assert _count_rows_per_year(spark, warehouse) == {2019: 1, 2020: 1}
    assert initial_mtimes.items() <= get_file_mtimes(warehouse).items()


def test_refresh_reprocesses_only_overwritten_and_changed_years(
    spark, folder, warehouse
):
    expected = [(2019, 1, 1, 100.0, None, None)]
    refresh_from_archives(spark, folder, warehouse)
    raw_mtimes = get_file_mtimes(table_path(warehouse, responses_table(2019)))
    facts.fct_all_responses(spark, folder, warehouse)
    assert_same_rows(refresh_from_archives(spark, folder, warehouse), expected)
    assert _count_rows_per_year(spark, warehouse) == {2019: 1}

    partition_mtimes = get_file_mtimes(f"{table_path(warehouse, FACT_TABLE)}/year=2019")
    write_data_folder(
        folder,
        downloads=[
            *DOWNLOADS,
            make_download(3, "survey_c_2018.zip", make_survey_zip("Age\n7\n7,8\n")),
        ],
    )
    assert_same_rows(
        refresh_from_archives(spark, folder, warehouse),
        [*expected, (2018, 1, 0, 0.0, None, None)],
    )
    assert (raw_mtimes | partition_mtimes).items() <= get_file_mtimes(warehouse).items()
    assert sorted(
        row["year"] for row in read_table_rows(warehouse, "load_quarantine")
    ) == [2018, 2019]
    assert sorted(
        row["year"] for row in read_table_rows(warehouse, "loaded_tables")
    ) == [2018, 2019, 2020]


def test_report_includes_new_and_rebuilt_waves(spark, folder, warehouse):
    report = presentation.report_from_stored_facts(spark, folder, warehouse).collect()
    metrics = {(row.year, row.category, row.measure): row.value for row in report}
    expected = {
        (2019, None, "percent_analytics_titles"): 50.0,
        (2020, None, "total_respondents"): 1.0,
        (2020, None, "with_analytics_roles"): None,
        (2020, None, "without_analytics_roles"): 7.0,
        (2020, None, "percent_analytics_with_advanced_degrees"): None,
        (2020, None, "percent_without_analytics_with_advanced_degrees"): 1.0,
        (2019, "Retired", "respondants"): 1.0,
        (2019, None, "respondants"): 0.0,
        (2019, None, "students_with_analytics_titles"): 1.0,
        (2019, "6-10 years", "with_analytics_title"): 1.0,
    }
    assert (
        expected.items() <= metrics.items()
        and len(report) == 3 * 7 + 2 * 2 + 3 * 2 + 4 + 2 + 2
    )
    fact_mtimes = get_file_mtimes(table_path(warehouse, FACT_TABLE))
    assert_same_rows(presentation.publish_report(spark, warehouse), report)
    assert get_file_mtimes(table_path(warehouse, FACT_TABLE)) == fact_mtimes


def test_backfills_previews_and_exports_early_waves(spark, tmp_path, warehouse):
    header = 'where do you live?,Where do you live?,"Your role, roughly",Pay_USD'
    csv_2016 = f"{header}\nNo,Peru,Data scientist; A|B,1e3\n,,,50k\n"
    csv_2012 = (
        "Years in the trade,Tools you know,Tools you know\n1 to 2 years,Go; R,No\n"
    )
    downloads = [
        make_download(
            1, "survey_a_2016.zip", make_zip([("2016 Survey Results.csv", csv_2016)])
        ),
        make_download(
            2, "survey_b_2012.zip", make_zip([("2012 Survey Results.csv", csv_2012)])
        ),
    ]
    folder = write_data_folder(tmp_path / "data", RESPONSES, downloads)
    facts.fct_all_responses(spark, folder, warehouse)
    assert_same_rows(
        facts.backfill_early_waves(spark, folder, warehouse),
        [
            (
                0,
                "0|2012||||Unset|0-2 years||||Unset|Go; R|Unset|Unset|Unset|False|False|False",
            ),
            (
                1,
                '1|2016||Peru||"Datascientist;A|B"||1000.00|||Unset|Unset|Unset|Unset|Unset|False|False|False',
            ),
            (2, "2|2016||||Unset|||||Unset|Unset|Unset|Unset|Unset|False|False|False"),
        ],
    )
    assert _count_rows_per_year(spark, warehouse) == {
        2012: 1,
        2016: 2,
        2018: 1,
        2019: 2,
    }
    preview = [
        (row["row_index"], row["year"], row["country"])
        for row in read_table_rows(warehouse, "early_preview")
    ]
    assert preview == [(0, 2016, "Peru"), (1, 2016, None), (2, 2012, None)]


def test_previews_and_exports_wave_without_timestamps(spark, tmp_path):
    schema = {
        name: data_type
        for name, data_type in WAVE_2019.layout.items()
        if name != "submitted_at"
    }
    rows = [
        {"respondent": 2},
        {"respondent": 1, "country": "Peru"},
        {"respondent": 1, "country": "Chad"},
    ]
    write_table(tmp_path, responses_table(2019), to_ddl_schema(schema), rows)
    preview_df = facts.preview_responses(spark, str(tmp_path), waves=[WAVE_2019])
    assert_same_rows(
        preview_df.select("row_index", "country"), [(0, "Chad"), (1, "Peru"), (2, None)]
    )
    lines = sorted(
        facts.export_fact_delimited(spark, str(tmp_path), waves=[WAVE_2019]).collect()
    )
    assert [row.line[:13] for row in lines] == [
        "0|2019|1|Chad",
        "1|2019|1|Peru",
        "2|2019|2|||Un",
    ]


@pytest.mark.parametrize(
    "job", [facts.backfill_early_waves, presentation.report_from_stored_facts]
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_custom_analyses_are_published_and_can_be_rerun_by_name(
    spark, folder, warehouse
):
    points = presentation.publish_own_analyses(spark, folder, warehouse).collect()
    # The 2018 response populates 4 of 21 columns; the 2019 responses populate 12 of 2 * 24 cells. 2017 has no rows.
    null_rates = {"2017": (None, None), "2018": (17 / 21, 1.0), "2019": (0.75, 1.0)}
    role_points = [
        ("roles_by_company_size", "", "Analytics roles", 0, 0.0, 0.0, 3.0),
        ("roles_by_company_size", "", "Other developers", 1, 1.0, 0.0, 3.0),
        ("roles_by_company_size", "10", "Analytics roles", 0, 1.0, 0.0, 3.0),
        ("roles_by_company_size", "10", "Other developers", 1, 1.0, 1.0, 3.0),
    ]
    null_rate_points = [
        ("missing_answers_per_year", year, series, position, values[position], 0.0, 1.5)
        for year, values in null_rates.items()
        for position, series in enumerate(["Mean", "Worst question"])
    ]
    assert_same_rows(points, role_points + null_rate_points)

    initial_mtimes = get_file_mtimes(
        table_path(warehouse, FACT_TABLE)
    ) | get_file_mtimes(table_path(warehouse, "metadata"))
    expected_lines = [
        "|company_size|with_analytics_title|without_analytics_title",
        "0||0|1",
        "1|10|1|1",
    ]
    assert_same_rows(
        presentation.view_analysis(spark, folder, warehouse, "roles_by_company_size"),
        enumerate(expected_lines),
    )
    part_files = sorted(
        Path(warehouse, "views", "roles_by_company_size").glob("part-*")
    )
    assert (
        "".join(path.read_text() for path in part_files).splitlines() == expected_lines
    )
    assert_same_rows(
        presentation.chart_analysis(spark, folder, "roles_by_company_size", warehouse),
        role_points,
    )
    assert initial_mtimes.items() <= get_file_mtimes(warehouse).items()


@pytest.mark.parametrize(
    ("statement", "change", "error", "message"),
    [
        (
            "SELECT 1 AS a",
            {"analysis": "other"},
            ValueError,
            "no analysis called 'other'",
        ),
        ("SELECT 1 AS a", {"style": "pie"}, ValueError, "no chart style called 'pie'"),
        (
            "SELECT '{}' AS a FROM fct_all_responses;",
            {"x": "b"},
            ValueError,
            "no column called 'b'",
        ),
        ("DROP TABLE anything", {}, ParseException, "DROP"),
    ],
)
def test_rejects_invalid_definitions(
    spark, folder, warehouse, tmp_path, statement, change, error, message
):
    (tmp_path / "mine.sql").write_text(statement)
    chart_config = {
        "analysis": "mine",
        "style": "lines",
        "x": "a",
        "series": {"a": "A"},
    }
    (tmp_path / "mine.json").write_text(json.dumps(chart_config | change))
    with pytest.raises(error, match=message):
        presentation.store_analyses(spark, str(tmp_path), warehouse)
        presentation.chart_analysis(spark, folder, "mine", warehouse)


def test_readme_getting_started_commands_run(
    spark, small_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.chdir(Path(__file__).parents[1])
    (tmp_path / "landing").mkdir()
    for row in read_table_rows(small_dir, DOWNLOADS_TABLE):
        if re.fullmatch(r"[\w-]+\.zip", row["file_name"]):
            (tmp_path / "landing" / row["file_name"]).write_bytes(row["file_bytes"])
    readme = Path("README.md").read_text(encoding="utf-8")
    commands = re.findall(
        "^python -m wavetally (.*)", readme.split("```")[3], re.MULTILINE
    )
    assert len(commands) >= 6
    for command in commands:
        main(shlex.split(command.replace("/data/", f"{tmp_path}/")))
    assert (
        "|year|with_analytics_roles|without_analytics_roles\n"
        in capsys.readouterr().out
    )
    profiled_columns = {
        (row["year"], row["column_name"])
        for row in read_table_rows(tmp_path / "survey", "metadata")
    }
    assert (2019, "country") in profiled_columns
    assert read_table_rows(tmp_path / "site", "analytics_titles_per_year")
