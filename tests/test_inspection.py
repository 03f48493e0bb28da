"""Test the archive inspection reports against a pure Python reference implementation."""

from collections import Counter, defaultdict
from itertools import chain

import pytest

from tests.brute_force import (
    as_integer,
    as_number,
    read_landed_archives,
    infer_narrowest_type,
    to_snake_case,
    values_by_column,
    read_archives_with_responses,
)
from tests.helpers import assert_same_rows, read_table_rows
from wavetally.plans import inspection
from wavetally.sources.formats import column_names


def test_archive_members_match_reference(spark, data_dir):
    expected = [
        entry for archive in read_landed_archives(data_dir) for entry in archive.entries
    ]
    assert_same_rows(inspection.archive_members(spark, data_dir), expected)


def test_archive_headers_match_reference(spark, data_dir):
    expected = [
        (archive.id, ordinal, archive.year, header, archive.responses.names[ordinal])
        for archive in read_archives_with_responses(data_dir)
        for ordinal, header in enumerate(archive.responses.header)
    ]
    assert_same_rows(inspection.archive_headers(spark, data_dir), expected)


def test_column_names_are_normalised_and_unique():
    header = [
        "IDE",
        "Pay_USD",
        "Country",
        "",
        "Country",
        "Unnamed: 2",
        "Świat Age?",
        "Country",
    ]
    assert column_names(header) == [
        *(
            "i_d_e",
            "pay__u_s_d",
            "country",
            "col_3_unnamed",
            "country.1",
            "col_5_unnamed",
            "świat _age?",
            "country.2",
        )
    ]


def test_archive_questions_match_reference(spark, data_dir):
    expected = [
        (archive.id, record_no - 1, archive.year, to_snake_case(name), question_text)
        for archive in read_landed_archives(data_dir)
        if archive.questions
        for record_no, (name, question_text) in archive.questions.records.items()
    ]
    assert_same_rows(inspection.archive_questions(spark, data_dir), expected)


def test_extracts_response_cells_and_quarantines_rejected_records(
    spark, data_dir, warehouse
):
    archives = read_archives_with_responses(data_dir)
    expected = [
        (archive.id, record_no, name, archive.year, value)
        for archive in archives
        for record_no, record in archive.responses.named_records().items()
        for name, value in record.items()
        if value is not None
    ]
    assert_same_rows(
        inspection.archive_response_cells(spark, data_dir, warehouse), expected
    )
    assert_same_rows(
        [
            (row["download_id"], row["record_no"])
            for row in read_table_rows(warehouse, "response_cells_quarantine")
        ],
        [
            (archive.id, record_no)
            for archive in archives
            for record_no in archive.responses.rejected
        ],
    )


def test_inferred_column_types_match_reference(spark, data_dir):
    def count_parseable(parse, values):
        return sum(parse(value) is not None for value in values)

    expected = [
        (
            *column_key,
            len(values),
            count_parseable(as_integer, values),
            count_parseable(as_number, values),
            infer_narrowest_type(values),
        )
        for column_key, values in values_by_column(data_dir).items()
    ]
    assert_same_rows(inspection.archive_column_types(spark, data_dir), expected)


def _expected_archive_status(archive):
    responses = archive.responses
    if not responses:
        problems = {
            "superseded": not archive.is_current,
            "bad_name": archive.year is None,
            "bad_zip": archive.broken,
        }
        return (
            archive.id,
            next(filter(problems.get, problems), "no_responses"),
            None,
            None,
            None,
        )
    if archive.questions:
        status = (
            "ok"
            if len(archive.questions.records) == len(responses.header)
            else "count_mismatch"
        )
    else:
        status = "bad_questions" if "questions" in archive.sheets else "no_questions"
    return (
        archive.id,
        status,
        len(responses.records),
        responses.short,
        len(responses.rejected),
    )


def test_validation_records_statuses_and_quarantines_invalid_archives(
    spark, data_dir, warehouse
):
    expected = list(map(_expected_archive_status, read_landed_archives(data_dir)))
    assert_same_rows(
        inspection.archive_validation(spark, data_dir, warehouse), expected
    )
    assert_same_rows(read_table_rows(warehouse, "archive_verdicts"), expected)
    assert_same_rows(
        [
            (row["download_id"], row["reason"])
            for row in read_table_rows(warehouse, "archive_quarantine")
        ],
        [
            result[:2]
            for result in expected
            if result[1] in ("bad_name", "bad_zip", "no_responses")
        ],
    )


def test_edge_case_archives_cover_all_validation_statuses(awkward_dir):
    assert (
        len(
            {
                _expected_archive_status(archive)[1]
                for archive in read_landed_archives(awkward_dir)
            }
        )
        == 8
    )


def test_question_alignment_matches_reference(spark, data_dir):
    expected = []
    for archive in filter(
        lambda archive: archive.questions, read_archives_with_responses(data_dir)
    ):
        columns = dict(enumerate(archive.responses.names))
        questions = {
            record_no - 1: to_snake_case(name)
            for record_no, (name, _) in archive.questions.records.items()
        }
        for ordinal in columns.keys() | questions.keys():
            if ordinal not in columns or columns[ordinal] != questions.get(ordinal):
                problem_if_column_exists = (
                    "name_differs" if ordinal in questions else "no_question"
                )
                problem = (
                    problem_if_column_exists if ordinal in columns else "no_column"
                )
                expected.append(
                    (
                        archive.id,
                        ordinal,
                        problem,
                        columns.get(ordinal),
                        questions.get(ordinal),
                    )
                )
    assert_same_rows(inspection.question_alignment(spark, data_dir), expected)


@pytest.mark.parametrize("since", [2017, 2011])
def test_column_profile_matches_reference(spark, data_dir, since):
    row_counts = Counter(
        archive.year
        for archive in read_archives_with_responses(data_dir)
        for _ in archive.responses.records
    )
    expected = [
        (
            year,
            name,
            row_counts[year],
            1 - len(values) / row_counts[year] if row_counts[year] else None,
            len(set(values)),
            max(map(len, values), default=None),
        )
        for (year, name), values in values_by_column(data_dir).items()
        if year >= since
    ]
    assert_same_rows(
        inspection.profile_loaded_archives(spark, data_dir, since=since), expected
    )


def test_schema_drift_matches_reference(spark, data_dir):
    schemas_by_year = defaultdict(list)
    for archive in read_archives_with_responses(data_dir):
        if archive.responses.names:
            schemas_by_year[archive.year].append(archive.responses.names)
    expected, previous_columns = [], set()
    for year, schemas in sorted(schemas_by_year.items()):
        current_columns = set(chain(*schemas))
        for name in current_columns | previous_columns:
            ordinals = [names.index(name) for names in schemas if name in names]
            change = (
                "dropped"
                if name not in current_columns
                else "kept" if name in previous_columns else "added"
            )
            ordinal_range = min(ordinals, default=None), max(ordinals, default=None)
            expected.append(
                (year, name, change, len(ordinals), len(schemas), *ordinal_range)
            )
        previous_columns = current_columns
    assert_same_rows(inspection.layout_drift(spark, data_dir), expected)
