"""Tests for download link extraction, using Python's built-in HTML parser as the reference."""

from collections import defaultdict

from tests.brute_force import extract_page_links
from tests.helpers import (
    assert_same_rows,
    make_page,
    read_table_rows,
    write_data_folder,
)
from wavetally.plans.discovery import download_surveys, index_survey_links
from wavetally.sources.downloads import DOWNLOADS_TABLE
from wavetally.sources.index_pages import PAGES_TABLE
from wavetally.streaming.landing import stream_new_surveys


def _expected_link_index(data_dir):
    """Map each valid (survey_id, year) to the fetch timestamps of the pages that link to it."""
    fetch_times = defaultdict(list)
    for row in read_table_rows(data_dir, PAGES_TABLE):
        for survey_id, year in set(extract_page_links(row["html"])):
            if survey_id and year and year >= 2017:
                fetch_times[survey_id, year].append(row["fetched_at"])
    return fetch_times


def test_extracted_links_match_reference_parser(spark, data_dir):
    expected = [
        (
            row["page_id"],
            link_no,
            survey_id,
            year,
            "no_id" if not survey_id else "no_year" if year is None else "ok",
        )
        for row in read_table_rows(data_dir, PAGES_TABLE)
        for link_no, (survey_id, year) in enumerate(extract_page_links(row["html"]), 1)
    ]
    assert_same_rows(index_survey_links(spark, data_dir), expected)


def test_decodes_very_long_numeric_character_references(spark, tmp_path):
    huge_ref, padded_ref = f"&#{'9' * 5000};", f"&#{'0' * 5000}68;"
    html = f'<a href="?id=a{huge_ref}" data-year="2019">{padded_ref}ownload Full Data Set (CSV)</a><a>{huge_ref}</a>'
    links_df = index_survey_links(
        spark, write_data_folder(tmp_path, pages=[make_page(1, html)])
    )
    assert_same_rows(links_df, [(1, 1, "a\ufffd", 2019, "ok")])


def test_download_list(spark, data_dir, warehouse):
    downloaded_files = {
        row["file_name"] for row in read_table_rows(data_dir, DOWNLOADS_TABLE)
    }
    expected = []
    for (survey_id, year), times in _expected_link_index(data_dir).items():
        url = f"https://files.example.org/get?export=download&id={survey_id}"
        name = f"survey_{survey_id}_{year}.zip"
        expected.append(
            (survey_id, year, url, name, len(times), name in downloaded_files)
        )
    assert_same_rows(download_surveys(spark, data_dir, warehouse), expected)
    assert_same_rows(read_table_rows(warehouse, "download_list"), expected)


def test_stream_aggregates_fetch_times_per_survey(spark, data_dir):
    expected = [
        (*survey, min(times), max(times), len(times))
        for survey, times in _expected_link_index(data_dir).items()
    ]
    assert_same_rows(stream_new_surveys(spark, data_dir), expected)
