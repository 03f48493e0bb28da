"""Test benchmark overlap detection against a brute-force search."""

import random
import re

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from wavetally.llm import decontamination, jobs
from wavetally.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(text, items, ngram_size):
    ngram_index = {}
    for item_id, item in items:
        for start in range(
            max(len(words(item)) - ngram_size + 1, 1) if words(item) else 0
        ):
            ngram_index.setdefault(words(item)[start : start + ngram_size], set()).add(
                item_id
            )
    tokens = words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(tokens) - length + 1):
            if tokens[start : start + length] in ngram_index:
                matched_positions.update(range(start, start + length))
                matched_ids |= ngram_index[tokens[start : start + length]]
    return len(tokens), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("portion_bytes", [1 << 20, 250])
def test_overlaps_match_brute_force_search(spark, portion_bytes):
    rng = random.Random(2)

    def generate_text(length):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(length)
        )

    items = [(i, generate_text(rng.randint(3, 9))) for i in range(5, 25)] + [
        (30, generate_prose("long", 60_000)[-90:])
    ]
    items += [
        (None, "two words"),
        (31, None),
        (32, "?!"),
        (5, "ONE"),
        (5, "ONE"),
        (33, generate_prose("twice")[:60]),
    ]
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(rng.randint(0, 40))) for i in range(300)
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = find_contamination(
        input_df,
        with_conflicting_columns(make_documents_df(spark, items, BENCHMARK_SCHEMA)),
        4,
        portion_bytes,
    )
    assert_same_rows(
        result_df.drop("spans"),
        [(doc_id, *reference_overlap(text, items, 4)) for doc_id, text in rows],
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "span_hashes",
        lambda values, starts, ends: np.zeros(len(starts), np.uint64),
    )
    index = decontamination.BenchmarkIndex(["x", "y"], ["red fox", "grey wolf"], 2)
    overlaps = index.overlaps(["a grey fox", "the Grey Wolf"])
    assert (overlaps["items"], overlaps["spans"]) == (
        [[], ["y"]],
        [[], [(1, 3, 4, 13)]],
    )


def test_removes_contaminated_documents_or_spans(spark, odd_documents):
    benchmark_df = make_documents_df(spark, [(1, "Où est la gare?")], BENCHMARK_SCHEMA)
    input_df = make_documents_df(
        spark,
        [(1, "😀 Dis: où est, LA gare? Où est la gare"), (2, "Où est la"), (3, "gare")],
    )
    assert_same_rows(
        cut_contamination(input_df, benchmark_df),
        [(1, "😀 Dis: "), (2, "Où est la"), (3, "gare")],
    )
    assert_same_rows(
        drop_contaminated(input_df.coalesce(1), benchmark_df),
        [(2, "Où est la"), (3, "gare")],
    )
    for decontaminate in (drop_contaminated, cut_contamination):
        assert_same_rows(decontaminate(odd_documents, benchmark_df), odd_documents)


def test_handles_empty_tables(spark, odd_documents, no_documents):
    assert drop_contaminated(
        odd_documents, make_documents_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(make_edge_case_rows())
    assert find_contamination(
        no_documents, make_documents_df(spark, [(1, "word")], BENCHMARK_SCHEMA)
    ).isEmpty()


def test_overlap_report_matches_reference_sql(spark, typical_dir, stated):
    expected = stated(jobs.BENCHMARK_OVERLAP_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, typical_dir), expected)
