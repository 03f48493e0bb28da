"""Test prefix hashes against direct string comparisons."""

import random
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from wavetally.llm import jobs
from wavetally.llm.fingerprints import (
    HASH_PARAMS,
    PrefixHashes,
    longest_common_extension,
    compare_fingerprints,
    fingerprint,
    spans_equal,
)

TEXT_STRATEGY = st.text("ab\0😀", max_size=30)


def reference_fingerprint(text):
    hashes = []
    for prime, base in HASH_PARAMS:
        hash_value = 0
        for character in reversed(text or ""):
            hash_value = (hash_value * base + ord(character) + 1) % prime
        hashes.append(hash_value)
    return f"{len(text or ''):08x}{hashes[0] << 31 | hashes[1]:016x}"


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY),
        min_size=1,
        max_size=6,
    )
)
def test_extensions_match_common_prefix_and_suffix_lengths(cases):
    left, right = (
        PrefixHashes([case[i] + case[i + 1] for case in cases]) for i in (0, 2)
    )
    left_starts, right_starts = (
        np.array([len(case[i]) for case in cases]) for i in (0, 2)
    )
    prefix_lengths = [len(commonprefix([case[1], case[3]])) for case in cases]
    suffix_lengths = [
        len(commonprefix([case[0][::-1], case[2][::-1]])) for case in cases
    ]
    assert left.extensions(left_starts, right, right_starts).tolist() == prefix_lengths
    assert (
        left.extensions(left_starts, right, right_starts, backwards=True).tolist()
        == suffix_lengths
    )


def test_span_expressions_match_string_comparison(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aaaé", k=rng.randint(0, 30))) for _ in range(200)]
    rows = [
        (rng.choice(texts), rng.randint(0, 20), rng.choice(texts), rng.randint(0, 20))
        for _ in texts
    ]
    lengths = [
        len(commonprefix([left[i:], right[j:]])) for left, i, right, j in rows
    ] + [0] * 3
    rows += [(None, 0, "a", 0), ("a", None, "a", 0), ("a", -1, "a", -1)]
    span_args = "left", F.col("i"), "right", F.col("j")
    result_df = make_documents_df(
        spark, rows, "left string, i int, right string, j int"
    ).select(longest_common_extension(*span_args), spans_equal(*span_args, F.lit(3)))
    assert [tuple(row) for row in result_df.collect()] == [
        (length, length >= 3) for length in lengths
    ]


def test_similarity_matches_hand_computed_values(spark):
    expected = {
        ("abcdefgh", "abcXYfgh"): (3, 3, 0.75),
        ("aaaa", "aa"): (2, 0, 0.5),
        ("😀b", "😀b"): (2, 0, 1.0),
        ("abc", None): (0, 0, 0.0),
        (None, ""): (0, 0, 1.0),
    }
    pairs_df = make_documents_df(spark, list(expected), "text string, other string")
    result_df = pairs_df.select(
        compare_fingerprints("text", other="other")["other"].alias("found")
    ).select("found.*")
    assert result_df.collect() == [
        (reference_fingerprint(other), *metrics)
        for (_, other), metrics in expected.items()
    ]


def test_handles_edge_case_rows_and_empty_table(odd_documents, no_documents):
    expected = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(odd_documents.select("doc_id", fingerprint()), expected)
    assert no_documents.select(fingerprint()).collect() == []


def test_fingerprint_report_matches_reference(spark, small_dir):
    expected = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_table_rows(small_dir, "documents")
    ]
    assert_same_rows(jobs.document_fingerprints(spark, small_dir), expected)
