"""Helpers for building small input tables and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wavetally.functions.names import to_ddl_schema
from wavetally.sources.downloads import DOWNLOAD_SCHEMA, DOWNLOADS_TABLE
from wavetally.sources.index_pages import PAGE_SCHEMA, PAGES_TABLE
from wavetally.sources.tables import QUESTION_SCHEMA, table_path
from wavetally.statements import build_statement
from wavetally.waves import WAVES, questions_table, responses_table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_response(year=2019, respondent=1, **answers):
    """Build a response with answers keyed by the canonical column names shared by all waves."""
    return {
        "year": year,
        "respondent": respondent,
        "submitted_at": datetime(year, 3, 4, 9, 5),
        **answers,
    }


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a zip from ``(name, content)`` pairs. Text is encoded as ISO-8859-2, like the survey archives."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            data = content.encode("ISO-8859-2") if isinstance(content, str) else content
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def make_survey_zip(responses=None, questions=None):
    members = {
        "survey_results_public.csv": responses,
        "survey_results_schema.csv": questions,
    }
    return make_zip(
        (name, content) for name, content in members.items() if content is not None
    )


def make_download(download_id, file_name, file_bytes, day=1):
    landed_at = datetime(2020, 6, day)
    return {
        "download_id": download_id,
        "file_name": file_name,
        "landed_at": landed_at,
        "file_bytes": file_bytes,
    }


def make_page(page_id, html, day=1):
    return {
        "page_id": page_id,
        "url": "https://example.org/",
        "fetched_at": datetime(2020, 6, day),
        "html": html,
    }


def write_table(data_dir, table_name, schema, rows):
    fields = [field.replace("`", "").split() for field in schema.split(", ")]
    table = pa.Table.from_pylist(
        list(rows), pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    )
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_path(data_dir, table_name))


def write_data_folder(data_dir, responses=(), downloads=(), pages=()):
    """Write all survey input tables to ``data_dir`` with the given rows and return its path."""
    for wave in WAVES:
        wave_rows = (row for row in responses if row["year"] == wave.year)
        raw_rows = (
            {wave.sources.get(name, name): value for name, value in row.items()}
            for row in wave_rows
        )
        question_rows = (
            {
                "ordinal": ordinal,
                "column_name": name,
                "question_text": f"What is your {name}?",
            }
            for ordinal, name in enumerate(wave.layout)
        )
        write_table(
            data_dir, responses_table(wave.year), to_ddl_schema(wave.layout), raw_rows
        )
        write_table(
            data_dir, questions_table(wave.year), QUESTION_SCHEMA, question_rows
        )
    write_table(data_dir, DOWNLOADS_TABLE, DOWNLOAD_SCHEMA, downloads)
    write_table(data_dir, PAGES_TABLE, PAGE_SCHEMA, pages)
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries, without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def query_duckdb(data_dir, sql):
    """Run ``sql`` in DuckDB against the survey tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("survey_*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir, job):
    """Run a job's reference SQL and return the rows as dictionaries."""
    return query_duckdb(data_dir, build_statement(job)).to_pylist()


def _as_tuples(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-11):
    """Assert rows match in any order, including duplicates. Doubles use a tolerance, as summation order can vary."""
    actual, expected = (
        sorted(_as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_file_mtimes(directory):
    """Return the modification time of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
