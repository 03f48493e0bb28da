"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations_with_replacement
from unittest.mock import Mock

import pytest
import xxhash

from tests.helpers import assert_same_rows, configured, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from wavetally.llm import jobs
from wavetally.llm.components import connected_components
from wavetally.llm.frames import join_salted
from wavetally.llm.simhash import (
    cells_around,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {frozenset(component) for component in components.values()}


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (2, 4), (3, 8), (4, 16)]
)
def test_grid_bucketing_preserves_connected_components(spark, distance, segment_bits):
    rng = random.Random(3)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    bits = [0, 1, 2, 3, 17, 31, 32, 45, 60, 61, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6))) for _ in range(500)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    input_df = make_documents_df(
        spark,
        [(value,) for value in [*fingerprints, None, *fingerprints]],
        "fingerprint bigint",
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = link_fingerprints(input_df, distance, segment_bits).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_buckets_only_paired_fingerprints_regardless_of_which_bits_differ(
    spark, monkeypatch
):
    rng = random.Random(5)
    flip_masks = [
        1 << a | 1 << b for a, b in combinations_with_replacement(range(64), 2)
    ]
    originals = [rng.getrandbits(64) for _ in flip_masks]
    pairs = {
        frozenset((to_signed_int64(value), to_signed_int64(value ^ mask)))
        for value, mask in zip(originals, flip_masks)
    }
    paired = [value for pair in pairs for value in pair]
    unpaired = [to_signed_int64(rng.getrandbits(64)) for _ in range(2_000)]
    input_df = make_documents_df(
        spark,
        [(value,) for value in [*paired, *unpaired, *unpaired, None, None]],
        "fingerprint bigint",
    )
    cells_spy = Mock(wraps=cells_around)
    monkeypatch.setattr("wavetally.llm.simhash.cells_around", cells_spy)
    assert set(map(frozenset, link_fingerprints(input_df).collect())) == pairs
    assert_same_rows(cells_spy.call_args.args[0], [(value,) for value in paired])


def test_dense_near_duplicate_cluster_does_not_skew_cell_sizes(spark):
    centre = random.Random(4).getrandbits(64)
    cluster = {
        to_signed_int64(centre ^ 1 << a ^ 1 << b ^ 1 << c)
        for a in range(64)
        for b in range(a)
        for c in range(b + 1)
    }
    cells_df = cells_around(
        make_documents_df(spark, [(value,) for value in cluster], "fingerprint bigint"),
        1,
    )
    assert (
        cells_df.groupBy("cell").count().agg({"count": "max"}).first()[0]
        < len(cluster) / 20
    )


def test_connected_components_of_long_path_star_and_self_loops(spark, nothing_is_small):
    edges = (
        [(i, i + 1) for i in range(-150, 150)]
        + [(1000, i) for i in range(1001, 1400)]
        + [(500, 500)] * 2
    )
    result = connected_components(
        make_documents_df(spark, edges, "left bigint, right bigint")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(result) == len(nodes) and len({row.root for row in result}) == 3
    assert reference_components(nodes, result) == reference_components(nodes, edges)


def test_deduplicates_edge_case_rows_and_large_group(spark, nothing_is_small):
    original = generate_prose("original", 3000)
    duplicate_rows = [(i, generate_prose("copied")) for i in range(200, 900)] + [
        (None, generate_prose("copied"))
    ]
    rows = (
        make_edge_case_rows()
        + [(101, original), (100, original + " more"), (102, original.upper())]
        + duplicate_rows
    )
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    min_id_by_fingerprint = {
        reference_simhash(text): doc_id
        for doc_id, text in [*rows, (200, generate_prose("copied")), (-5, None)]
    }
    expected = [
        (
            doc_id,
            to_signed_int64(fingerprint),
            (
                100
                if doc_id in (101, 102)
                else min_id_by_fingerprint[fingerprint] if doc_id != 100 else 100
            ),
        )
        for doc_id, fingerprint in (
            (doc_id, reference_simhash(text)) for doc_id, text in rows
        )
    ]
    assert_same_rows(find_near_duplicate_groups(input_df), expected)

    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    non_blank_rows = {row for row in make_edge_case_rows() if (row[1] or "").strip()}
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [*non_blank_rows, (-5, None), (100, original + " more"), duplicate_rows[0]],
    )


def test_joins_documents_once_and_prefers_non_null_group_id(spark, monkeypatch):
    original = generate_prose("original", 3000)
    variants = (original + " more" * repetitions for repetitions in range(100))
    fingerprint = reference_simhash(original)
    near_duplicate = next(
        text
        for text in variants
        if (reference_simhash(text) ^ fingerprint).bit_count() in (1, 2)
    )
    groups = {
        7: [(None, original), (9, near_duplicate), (7, near_duplicate)],
        None: [(None, generate_prose("alone"))],
        3: [(9, None), (3, "")],
    }
    rows = [
        (doc_id, text, group_id)
        for group_id, members in groups.items()
        for doc_id, text in members * 2
    ]
    join_spy = Mock(wraps=join_salted)
    monkeypatch.setattr("wavetally.llm.simhash.join_salted", join_spy)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, to_signed_int64(reference_simhash(text)), group_id)
            for doc_id, text, group_id in rows
        ],
    )
    assert [call.args[0].count() for call in join_spy.call_args_list] == [2, len(rows)]


def test_empty_table(no_documents):
    assert (
        find_near_duplicate_groups(no_documents).isEmpty()
        and drop_near_duplicates(no_documents).isEmpty()
    )


def test_report(spark, typical_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(typical_dir, "documents")
    }
    distinct_fingerprints = set(fingerprints.values())
    expected = []
    for group in reference_components(
        distinct_fingerprints, find_near_pairs(distinct_fingerprints, 2)
    ):
        member_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert_same_rows(jobs.near_duplicates(spark, typical_dir), expected)
