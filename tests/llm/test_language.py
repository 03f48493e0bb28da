"""Test language identification on held-out texts."""

import numpy as np
import pytest

from tests.helpers import read_table_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from wavetally.llm import jobs
from wavetally.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (language, generate_prose(seed, 300, language))
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [
        ("en", generate_prose("most text", 20_000)),
        ("de", generate_prose("wrong label")),
        (None, "unlabelled"),
        ("xx", None),
    ]
    return fit_language_filters(
        make_documents_df(spark, rows + rows[:2], LABELLED_SCHEMA)
    )


def test_held_out_accuracy(spark, typical_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(typical_dir, "documents")
    }
    rows = jobs.document_languages(spark, typical_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and 0.2 < len(held_out_correct) / len(rows) < 0.3
    assert np.mean(held_out_correct) >= 0.98


def test_classifies_short_unseen_texts(filters):
    for language in SYLLABLES:
        texts = [
            generate_prose(f"unseen {seed}", 5, language).upper() for seed in range(50)
        ]
        assert set(filters.decide(texts)["lang_pred"]) == {language}


def test_saturated_filter_false_positives_do_not_change_prediction(filters):
    slots = filters.slots.copy()
    slots[np.random.default_rng(0).random(len(slots)) < 0.9, 0] |= 1 << len(
        filters.languages
    )
    saturated_filters = LanguageFilters.of([*filters.languages, "noise"], slots)
    assert saturated_filters.false_positive_rates[-1] == pytest.approx(0.81, abs=0.01)
    unseen_text = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 3000))
    )
    assert saturated_filters.decide([generate_prose("mixed", 300, "de") + unseen_text])[
        "lang_pred"
    ].tolist() == ["de"]


def test_supports_more_languages_than_bits_in_a_byte(spark):
    def generate_text(language_index, seed):
        return "".join(
            chr(0x4E00 + 10 * language_index + offset)
            for offset in np.random.default_rng(seed).integers(0, 6, 400)
        )

    filters = fit_language_filters(
        make_documents_df(
            spark, [(f"l{i}", generate_text(i, 0)) for i in range(19)], LABELLED_SCHEMA
        )
    )
    predicted = filters.decide([generate_text(i, 1) for i in range(19)])["lang_pred"]
    assert predicted.tolist() == [f"l{i}" for i in range(19)]


def test_handles_edge_case_rows(filters, odd_documents):
    rows = identify_languages(odd_documents, filters).collect()
    for row, (doc_id, text) in zip(rows, make_edge_case_rows(), strict=True):
        expected = filters.decide([text or ""])
        assert (row.doc_id, row.lang_pred, row.score) == (
            doc_id,
            expected["lang_pred"][0],
            expected["score"][0],
        )
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1


def test_tie_break_prefers_language_with_most_training_text(filters):
    prediction = filters.decide(["ж"])
    assert (prediction["lang_pred"][0], prediction["score"][0]) == ("en", 0)


def test_handles_empty_tables(filters, no_documents, odd_documents):
    assert identify_languages(no_documents, filters).isEmpty()
    untrained_result_df = identify_languages(
        odd_documents, fit_language_filters(no_documents)
    )
    assert {(row.lang_pred, row.score) for row in untrained_result_df.collect()} == {
        ("und", 0)
    }


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="should name languages"):
        fit_language_filters(
            make_documents_df(
                spark, [(str(i), "word") for i in range(600)], LABELLED_SCHEMA
            )
        )
