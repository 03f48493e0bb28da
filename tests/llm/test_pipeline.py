"""End-to-end pipeline tests on synthetic data. All credentials are fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from wavetally.cli import main
from wavetally.llm.__main__ import TOPICS
from wavetally.sinks.warehouse import Warehouse

BENCHMARK_QUESTION = generate_prose("question", 30)
LEAKED_TEXT = generate_prose("leak", 200)


def write_corpus(spark, output_dir, rows, labels=(), items=()):
    source = F.when(
        F.col("doc_id") % 3 > 0, F.concat(F.lit("source "), F.col("doc_id") % 3)
    )
    documents_df = make_documents_df(spark, rows).select(
        "*",
        F.lit(None).cast("string").alias("lang"),
        source.alias("source"),
        F.length("text").alias("n_chars"),
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace(
        "labels", make_documents_df(spark, labels, "doc_id bigint, quality int")
    )
    warehouse.replace(
        "benchmark", make_documents_df(spark, items, "item_id bigint, text string")
    )
    return warehouse.replace("documents", with_conflicting_columns(documents_df))


def test_applies_every_stage_and_preserves_clean_documents(spark, warehouse):
    clean_rows = [
        (doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(100, 200)
    ]
    low_quality_rows = [
        (doc_id, generate_low_quality_text(doc_id)) for doc_id in range(200, 240)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1]),
        (301, generate_prose("long", 60_000) + " More."),
    ]
    contaminated_row = (302, f"{generate_prose('quoting')} {BENCHMARK_QUESTION}")
    secret_row = (303, f"{LEAKED_TEXT} password=hunter22 is the word.")
    labels = [(doc_id, 1) for doc_id, _ in clean_rows] + [
        (doc_id, 0) for doc_id, _ in low_quality_rows
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        contaminated_row,
        secret_row,
        *make_edge_case_rows(),
    ]
    input_df = write_corpus(spark, warehouse, rows, labels, [(1, BENCHMARK_QUESTION)])

    mixed_df = corpus_pipeline.run(spark, warehouse, warehouse)

    def read_stage_output(stage):
        stage_df = Warehouse(spark, warehouse).read(f"corpus_{stage}")
        assert (
            stage_df.dtypes == input_df.dtypes
            and stage_df.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        return stage_df.filter("n_chars > 100").select("doc_id", "text")

    edge_case_rows = [row for row in make_edge_case_rows() if len(row[1] or "") > 100]
    assert_same_rows(
        read_stage_output("quality"),
        [*clean_rows, *duplicate_rows, contaminated_row, secret_row, *edge_case_rows],
    )
    assert_same_rows(
        read_stage_output("near_duplicates"),
        [*clean_rows, contaminated_row, secret_row, *set(edge_case_rows)],
    )
    assert_same_rows(
        read_stage_output("decontamination"),
        [*clean_rows, secret_row, *set(edge_case_rows)],
    )
    assert_same_rows(
        read_stage_output("secrets"),
        [
            *clean_rows,
            (303, f"{LEAKED_TEXT} [REDACTED] is the word."),
            *set(edge_case_rows),
        ],
    )
    assert mixed_df.columns == [*input_df.columns, "copy_no"]
    copies_by_source = dict(
        mixed_df.groupBy("source").agg(F.max("copy_no") + 1).collect()
    )
    assert copies_by_source == {"source 1": 1, "source 2": 3, None: 3}


def test_empty_tables(spark, warehouse):
    write_corpus(spark, warehouse, [])
    assert corpus_pipeline.run(spark, warehouse).isEmpty()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_all_null_rows(spark, small_dir, no_documents, name):
    nulls_df = make_documents_df(spark, [(None,) * 5] * 2, no_documents.schema)
    expected_counts = {
        "quality": 0,
        "near_duplicates": 1,
        "decontamination": 2,
        "secrets": 2,
        "mixing": 0,
    }
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, nulls_df, small_dir).collect())
        == expected_counts[name]
    )


def test_command_line(spark, small_dir, tmp_path):
    main(["url_verdicts", small_dir, "--output", str(tmp_path / "verdicts")], TOPICS)
    assert spark.read.parquet(str(tmp_path / "verdicts")).columns == [
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    ]
