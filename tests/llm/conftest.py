"""Shared corpus fixtures for the operator tests."""

import duckdb
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wavetally.sources.tables import table_path


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(
        spark,
        [],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


@pytest.fixture
def stated(typical_dir):
    """Yield a function that runs SQL in DuckDB against the corpus in ``typical_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(table_path(typical_dir, table)).create_view(table)
        yield lambda sql: connection.sql(sql).to_arrow_table().to_pylist()
