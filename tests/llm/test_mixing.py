"""Test source target sizes against hand-computed values, and the sampling that meets those targets."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wavetally.llm import jobs, mixing

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_WEIGHTS_SCHEMA = (
    "source string, n_documents bigint, source_size bigint, weight double"
)


def compute_target_sizes(spark, sizes_and_weights, **options):
    rows = [
        (str(i), 1, size, weight) for i, (size, weight) in enumerate(sizes_and_weights)
    ]
    rates_df = mixing.compute_sampling_rates(
        make_documents_df(spark, rows, SOURCE_WEIGHTS_SCHEMA), **options
    )
    return [row.target for row in rates_df.orderBy("source").collect()]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    assert compute_target_sizes(
        spark, [(10, 1), (100, 1), (445, 1), (445, 1)]
    ) == pytest.approx([30, 300, 335, 335])
    assert compute_target_sizes(
        spark, [(0, 3), (50, None), (50, 0), (100, 2)]
    ) == pytest.approx([0, 0, 0, 200])
    assert compute_target_sizes(
        spark, [(10, 1), (20, 5)], budget_share=10
    ) == pytest.approx([30, 60])
    assert compute_target_sizes(spark, [(0, 1)]) == [0]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "\uffff", "😀", None]
    sources_df = make_documents_df(
        spark, [(name,) for name in reversed(names)], "source string"
    )
    assert_same_rows(
        mixing.with_round_robin_weights(sources_df, (1, 2, 3)),
        zip(names, [1.0, 2.0, 3.0] * 2, strict=True),
    )


def test_sampling_matches_rates_regardless_of_partitioning(spark, nothing_is_small):
    rows = [(i, "one two", "big" if i % 4 else None) for i in range(8000)]
    input_df = make_documents_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    rates_df = jobs.compute_source_rates(mixing.compute_document_sizes(input_df))
    mixed_rows = mixing.mix_documents(input_df, rates_df).collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {copy_counts[i] for i in range(0, 8000, 4)} == {2, 3} and {
        copy_counts[i] for i in range(1, 8000, 4)
    } == {0, 1}
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"big": 8000 / 3, None: 16000 / 3}, rel=0.04
    )
    assert_same_rows(
        mixing.mix_documents(input_df.repartition(7), rates_df), mixed_rows
    )
    resampled_df = mixing.mix_documents(
        input_df, rates_df.withColumn("seed", F.lit(99))
    )
    assert Counter(row.doc_id for row in resampled_df.collect()) != copy_counts


def test_sources_with_null_or_duplicate_ids_reach_their_targets(spark):
    rows = [(None, f"text {i}", "no ids") for i in range(1500)] + [
        (7, f"text {i}", "one id") for i in range(1500)
    ]
    input_df = make_documents_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    mixed_df = mixing.mix_documents(
        input_df, jobs.compute_source_rates(mixing.compute_document_sizes(input_df))
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        {"no ids": 1000, "one id": 2000}, rel=0.02
    )


def test_handles_edge_case_rows(spark):
    input_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(*row, None) for row in make_edge_case_rows()],
            SOURCE_DOCUMENTS_SCHEMA,
        )
    )
    input_df = input_df.withColumn("copy_no", F.lit("old"))
    word_counts = [
        (len((text or "").encode().split()),) for _, text in make_edge_case_rows()
    ]
    assert_same_rows(input_df.select(mixing.word_count()), word_counts)
    mixed_df = mixing.mix_documents(
        input_df, jobs.compute_source_rates(mixing.compute_document_sizes(input_df))
    )
    assert mixed_df.columns == input_df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text", "copy_no"),
        [(*row, 0) for row in make_edge_case_rows()],
    )


def test_handles_empty_table(no_documents):
    assert mixing.mix_documents(
        no_documents,
        jobs.compute_source_rates(mixing.compute_document_sizes(no_documents)),
    ).isEmpty()


def test_mixture_report_meets_weighted_targets(spark, typical_dir):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(typical_dir, "documents")
    }
    rows_by_source = defaultdict(list)
    for row in jobs.source_mixture(spark, typical_dir).collect():
        rows_by_source[row.source].append(row)
        assert (
            row.size == word_counts[row.doc_id] and row.taken == row.copies * row.size
        )
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(rows_by_source))}
    for source, rows in rows_by_source.items():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert rows[0].target == pytest.approx(
            sum(word_counts.values()) * weights[source] / sum(weights.values())
        )
        fractional_rate = rows[0].target / rows[0].source_size % 1
        stddev = math.sqrt(
            fractional_rate * (1 - fractional_rate) * sum(row.size**2 for row in rows)
        )
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= stddev
