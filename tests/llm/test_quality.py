"""Test the line-level CRF against brute-force enumeration, and document scores against held-out labels."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from wavetally.llm import jobs
from wavetally.llm.chain_crf import ChainBatch
from wavetally.llm.line_features import FEATURES, extract_line_features
from wavetally.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
OFFSETS = np.array([0, 0, 1, 6, 6, 9, 9])


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (
            i,
            (
                generate_low_quality_text(i, 10 + i)
                if i % 4 == 0
                else generate_prose(i, 10 + i)
            ),
        )
        for i in range(100, 400)
    ]
    labels = [(i, int(i % 4 > 0)) for i, _ in rows] + [
        (None, 1),
        (3, None),
        (-5, 1),
        (101, 1),
        (8, 1),
        (999, 0),
    ]
    return with_conflicting_columns(
        make_documents_df(spark, rows + make_edge_case_rows())
    ), make_documents_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def weights(examples):
    return fit_quality_model(*examples)


@pytest.fixture
def random_field():
    rng = np.random.default_rng(0)
    return rng.random((9, 2)), rng.integers(1, 50, 9), rng.normal(size=8)


def test_marginals_match_enumeration(random_field):
    features, lengths, weights = random_field
    inference = ChainBatch(features, lengths, OFFSETS).infer(weights)
    for chain, (start, end) in enumerate(pairwise(OFFSETS)):
        lines = range(start, end)
        contexts = ([i, max(i - 1, start), min(i + 1, end - 1)] for i in lines)
        potentials = np.array(
            [
                features[context].ravel() @ weights[:6] + weights[6]
                for context in contexts
            ]
        )
        labellings = np.array(list(product((0, 1), repeat=len(lines))))
        unnormalized_probs = np.exp(
            labellings @ potentials
            - weights[7] * np.abs(np.diff(labellings)).sum(axis=1)
        )
        marginals = unnormalized_probs @ labellings / unnormalized_probs.sum()
        assert inference.marginals[start:end] == pytest.approx(marginals)
        assert inference.scores[chain] == pytest.approx(
            np.average(marginals, weights=lengths[lines]) if lines else 0
        )


def test_gradients_match_finite_differences(random_field):
    features, lengths, weights = random_field
    chains = ChainBatch(features, lengths, OFFSETS)
    steps = np.eye(len(weights)) * 1e-6
    numerical_gradients = [
        (chains.infer(weights + step).scores - chains.infer(weights - step).scores)
        / 2e-6
        for step in steps
    ]
    assert chains.score_gradients(chains.infer(weights)) == pytest.approx(
        np.array(numerical_gradients).T, abs=1e-7
    )


def test_line_features_match_known_values():
    lines = extract_line_features(["Ab ab ab ab ab.\n \n  | 1 |\n  | 1 |", "", "| 1 |"])
    feature_values = dict(zip(FEATURES, (lines.features**2).T.tolist(), strict=True))
    assert (lines.lengths.tolist(), lines.numbers.tolist()) == (
        [15, 5, 5, 5],
        [0, 2, 3, 0],
    )
    assert lines.text_offsets.tolist() == [0, 3, 3, 4]
    assert feature_values["symbol_share"] == pytest.approx([0, 2 / 8, 2 / 8, 2 / 6])
    assert feature_values["words_like_the_one_before"] == pytest.approx(
        [2 / 5, 0, 0, 0]
    )
    assert feature_values["ends_with_stop"] == [1, 0, 0, 0]
    assert feature_values["same_as_line_before"] == [0, 0, 1, 0]


def test_held_out_accuracy(spark, typical_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(typical_dir, "labels")
    }
    rows = [
        row
        for row in jobs.document_quality(spark, typical_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if true_labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )


def test_mixed_document_score_is_weighted_by_line_length(spark, weights):
    good_text = generate_prose("mixed", 480)
    bad_text = generate_low_quality_text(0, 160)
    (row,) = score_quality(
        make_documents_df(spark, [(1, f"{good_text}\n\n{bad_text}")]), weights
    ).collect()
    assert (row.n_lines, row.bad_lines) == (16, [13, 14, 15, 16])
    assert row.score == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.05
    )


def test_scores_and_filters_edge_case_rows(odd_documents, weights):
    rows = score_quality(odd_documents, weights).collect()
    for row, (doc_id, text) in zip(rows, make_edge_case_rows(), strict=True):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert (row.score == 0) == (not (text or "").strip())
        assert row.score > 0.9 or len(text or "") < 100
    filtered_df = filter_by_quality_score(odd_documents, weights)
    assert filtered_df.dtypes == odd_documents.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(row.doc_id,) for row in rows if row.score >= 0.7],
    )


def test_training_sample_is_bounded_and_deterministic(examples, monkeypatch):
    monkeypatch.setattr(
        "wavetally.llm.quality.fit_weights", lambda chains, labels: chains
    )
    documents_df, labels_df = examples
    assert (
        48 <= fit_quality_model(documents_df, labels_df, max_documents=50).count <= 50
    )
    first, second = (
        fit_quality_model(
            documents_df.repartition(num_partitions), labels_df, max_lines=100
        )
        for num_partitions in (2, 5)
    )
    assert 90 < len(first.features) <= 100 and np.array_equal(
        first.features, second.features
    )


def test_keeps_all_non_blank_documents_without_labels(
    spark, no_documents, odd_documents
):
    weights = fit_quality_model(
        no_documents, make_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(no_documents, weights).isEmpty()
    assert (
        filter_by_quality_score(odd_documents, weights).count()
        == len(make_edge_case_rows()) - 4
    )
