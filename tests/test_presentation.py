"""Tests for chart data, text views, the delimited export and the CLI."""

import csv
import io
from itertools import chain
from pathlib import Path

import pytest

from tests.brute_force import dollar_label, in_cents
from tests.helpers import (
    assert_same_rows,
    configured,
    query_duckdb,
    get_file_mtimes,
    make_response,
    run_reference_sql,
    read_table_rows,
    write_data_folder,
)
from wavetally.cli import main
from wavetally.jobs import JOBS
from wavetally.plans import presentation
from wavetally.plans.facts import export_fact_delimited, fct_all_responses
from wavetally.plans.presentation import view_analysis
from wavetally.sources.tables import read_facts, table_path
from wavetally.statements import build_statement
from wavetally.waves import FACT_COLUMNS, FORM_KEY

SERIES = {
    "analytics_titles_per_year": {
        "percent_analytics_and_other_titles": "Analytics and other roles",
        "percent_analytics_titles_only": "Analytics roles only",
    },
    "analytics_salary_per_year": {
        "with_analytics_roles": "Analytics roles",
        "without_analytics_roles": "Other developers",
    },
    "analytics_titles_by_education_level": {
        "percent_without_analytics_with_advanced_degrees": "Without analytics roles",
        "percent_analytics_with_advanced_degrees": "With analytics roles",
    },
}


def test_chart_data(spark, data_dir):
    expected = []
    for name, legends in SERIES.items():
        is_stacked = name == "analytics_titles_per_year"
        values_by_year = {
            row["year"]: [row[column] for column in legends]
            for row in run_reference_sql(data_dir, name)
        }
        heights = (
            map(sum, values_by_year.values())
            if is_stacked
            else chain(*values_by_year.values())
        )
        y_max = max(
            (1.5 * height for height in heights if height is not None), default=None
        )
        for year, values in values_by_year.items():
            for position, (series, value) in enumerate(zip(legends.values(), values)):
                base = values[0] if is_stacked and position else 0.0
                label = (
                    dollar_label(value)
                    if "salary" in name and value is not None
                    else None
                )
                expected.append(
                    (name, year, series, position, value, base, y_max, label)
                )
    assert_same_rows(presentation.render_charts(spark, data_dir), expected)


def test_only_changed_charts_are_republished(spark, tmp_path, warehouse):
    def render(salary):
        responses = [
            make_response(year, country="United States", annual_salary_usd=salary)
            for year in (2019, 2017, 2018)
        ]
        presentation.render_charts(
            spark,
            write_data_folder(tmp_path / "data", responses),
            warehouse,
            str(tmp_path / "site"),
        )
        return {
            name: get_file_mtimes(table_path(tmp_path / "site", name))
            for name in presentation.CHARTS
        }

    initial_mtimes = render(50_000.0)
    changed_charts = [
        name
        for name, mtimes in render(60_000.0).items()
        if mtimes != initial_mtimes[name]
    ]
    assert changed_charts == ["analytics_salary_per_year"]
    for name in presentation.CHARTS:
        assert [row["year"] for row in read_table_rows(tmp_path / "site", name)] == [
            2017,
            2017,
            2018,
            2018,
            2019,
            2019,
        ]


def test_every_analysis_can_be_viewed(spark, awkward_dir, warehouse):
    for name in presentation.ANALYSES:
        text = "\n".join(
            row.line
            for row in sorted(
                view_analysis(spark, awkward_dir, warehouse, name).collect()
            )
        )
        header, *lines = csv.reader(io.StringIO(text, newline=""), delimiter="|")
        expected = query_duckdb(
            awkward_dir,
            build_statement("load_metadata" if name == "metadata" else name),
        )
        assert header == ["", *expected.column_names]
        assert [line[0] for line in lines] == list(map(str, range(len(expected))))
        parsers = [
            {"double": float, "string": str}.get(str(dtype), int)
            for dtype in expected.schema.types
        ]
        assert_same_rows(
            [
                [
                    parse(field) if field else None
                    for parse, field in zip(parsers, line[1:])
                ]
                for line in lines
            ],
            [
                [None if value == "" else value for value in row.values()]
                for row in expected.to_pylist()
            ],
        )


def test_view_reads_materialized_table(spark, tmp_path, empty_dir, warehouse):
    fct_all_responses(
        spark,
        write_data_folder(tmp_path / "data", [make_response(experience="1")]),
        warehouse,
    )
    assert (
        max(view_analysis(spark, empty_dir, warehouse).collect()).line
        == "0|2019|0-2 years|0|1"
    )


def test_unknown_analysis_error_lists_valid_names(spark, empty_dir):
    with pytest.raises(ValueError, match="no analysis called 'nope'.*metadata"):
        view_analysis(spark, empty_dir, name="nope")


def _to_field_value(value):
    if isinstance(value, float):
        return in_cents(value)
    return ";".join(value) if isinstance(value, list) else value


def test_export_matches_csv_writer_output(spark, data_dir, warehouse):
    facts = (
        read_facts(spark, data_dir, *FACT_COLUMNS, "submitted_at").toArrow().to_pylist()
    )
    facts.sort(key=lambda row: [row[name] for name in FORM_KEY])
    lines = []
    for index, row in enumerate(facts):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter="|").writerow(
            [index, *(_to_field_value(row[name]) for name in FACT_COLUMNS)]
        )
        lines.append(buffer.getvalue().removesuffix("\r\n"))

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            export_fact_delimited(spark, data_dir, warehouse), enumerate(lines)
        )
    exported_bytes = b"".join(
        path.read_bytes()
        for path in sorted(Path(warehouse, "fact_export").glob("part-*"))
    )
    assert exported_bytes.decode() == "".join(
        f"{line}\n" for line in ["|".join(["", *FACT_COLUMNS]), *lines]
    )


def test_command_line(spark, tmp_path, warehouse, capsys):
    input_dir = write_data_folder(
        tmp_path / "data", [make_response(experience="8", country="Peru")]
    )
    main(
        [
            "fct_all_responses",
            input_dir,
            "--warehouse",
            warehouse,
            "--waves",
            "2018",
            "2019-corrected",
        ]
    )
    capsys.readouterr()
    main(
        [
            "view_analysis",
            input_dir,
            "--warehouse",
            warehouse,
            "--name",
            "years_experience_per_type_of_role",
        ]
    )
    assert capsys.readouterr().out.splitlines()[1:] == ["0|2019|6-10 years|0|1"]

    join_query = """SELECT years_code_pro, years_professional_experience
        FROM survey_2019_responses JOIN fct_all_responses USING (respondent)"""
    main(
        [
            "run_sql",
            input_dir,
            join_query,
            "--warehouse",
            warehouse,
            "--output",
            table_path(tmp_path, "out"),
        ]
    )
    assert_same_rows(read_table_rows(tmp_path, "out"), [("8", "6-10 years")])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
