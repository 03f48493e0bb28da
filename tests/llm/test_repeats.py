"""Test content-defined chunking, and check repeated passages against a brute-force word n-gram search."""

import random
import string
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, configured, read_table_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_prose
from wavetally.llm import jobs
from wavetally.llm.chunking import (
    GEAR_BYTES,
    GEAR_TABLE,
    MAX_CHUNK_BYTES,
    chunk_texts,
    gear_hashes,
)
from wavetally.llm.repeats import MIN_WORDS, remove_repeated_passages

BOUNDARY_MARGIN_BYTES = GEAR_BYTES + 2 * MAX_CHUNK_BYTES


def split_into_chunks(texts, **options):
    chunks = chunk_texts(texts, **options)
    chunks_by_text = [[] for _ in texts]
    for text_index, start, end in zip(
        chunks.owners, chunks.starts, chunks.ends, strict=True
    ):
        chunks_by_text[text_index].append(texts[text_index][start:end])
    return chunks_by_text


def find_ids_with_repeats(rows, ngram_size):
    """Return the IDs of documents containing a word n-gram that occurs more than once in ``rows``."""
    doc_ids_by_ngram = defaultdict(list)
    for doc_id, text in rows:
        words = text.split()
        for i in range(len(words) - ngram_size + 1):
            doc_ids_by_ngram[hash(tuple(words[i : i + ngram_size]))].append(doc_id)
    return {
        doc_id for ids in doc_ids_by_ngram.values() if len(ids) > 1 for doc_id in ids
    }


def test_gear_hashes_match_reference_rolling_hash():
    data = generate_prose("gear").encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text("ab é漢😀\n\0", max_size=300), min_size=1, max_size=5))
def test_chunking_is_lossless_and_independent_of_batching(texts):
    chunks_by_text = split_into_chunks(texts)
    assert ["".join(chunks) for chunks in chunks_by_text] == texts
    assert chunks_by_text == [split_into_chunks([text])[0] for text in texts]
    chunks_by_text = split_into_chunks(texts, every_turn=True)
    assert ["".join(chunks) for chunks in chunks_by_text] == texts
    assert chunks_by_text == [
        split_into_chunks([text], every_turn=True)[0] for text in texts
    ]


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose("shifted", 2000)
    before, after = split_into_chunks([text, f"{text[:5000]}inserted{text[5000:]}"])
    assert max(map(len, before)) <= MAX_CHUNK_BYTES
    assert sum(map(len, set(before) - set(after))) <= BOUNDARY_MARGIN_BYTES


def test_periodic_text_splits_into_identical_chunks():
    (chunks,) = split_into_chunks(["again " * 1000])
    assert len(chunks) < 110 and set(chunks[4:-4]) == {"again " * 10}


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_deduplicates_injected_passages(spark, batch_rows, nothing_is_small):
    rng = random.Random(5)
    passages = [generate_prose(f"passage {i}", 51) for i in range(100)]
    passages.append("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200)))
    passage_by_doc_id = {
        i: passages[i % len(passages)] for i in range(3 * len(passages))
    }
    # The document ID terminates the shared passage; otherwise the following words could match by chance.
    rows = [
        (
            i,
            f"{generate_prose(f'before {i}', i + 1)} {text} {i} {generate_prose(f'after {i}')}",
        )
        for i, text in passage_by_doc_id.items()
    ]
    rows += [
        (
            1000 + i,
            f"{generate_prose(i)}\nAll rights in this line are reserved by its many owners.",
        )
        for i in range(50)
    ]
    rng.shuffle(rows)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result = {
            row.doc_id: row
            for row in remove_repeated_passages(
                make_documents_df(spark, rows)
            ).collect()
        }
    for doc_id, text in rows:
        row = result[doc_id]
        assert len(row.repeated) == (doc_id in passage_by_doc_id)
        assert len(row.removed) == (
            doc_id in passage_by_doc_id and doc_id >= len(passages)
        )
        for start, end in row.repeated + row.removed:
            assert (
                len(text[start:end].encode())
                >= len(passage_by_doc_id[doc_id].encode()) - BOUNDARY_MARGIN_BYTES
            )
            assert text[start:end].strip() in passage_by_doc_id[doc_id]
        assert row.text == (
            text[: row.removed[0].start] + text[row.removed[0].end :]
            if row.removed
            else text
        )


def generate_random_words(rng, count, lengths):
    """Generate ``count`` words of random ASCII letters, with lengths sampled from ``lengths``."""
    return [
        "".join(rng.choices(string.ascii_letters, k=rng.choice(lengths)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("lengths", [[1], [2], [3], [1, 1, 1, 2, 12]])
def test_deduplicates_passages_of_short_words(spark, lengths):
    rng, rows = random.Random(6), []
    for _ in range(200):
        passage = generate_random_words(rng, 51, lengths)
        for _ in range(2):
            prefix, suffix = (
                generate_random_words(rng, rng.randrange(40), lengths) for _ in range(2)
            )
            rows.append((len(rows), " ".join(prefix + passage + suffix)))
    result = sorted(remove_repeated_passages(make_documents_df(spark, rows)).collect())
    for (doc_id, text), row in zip(rows, result, strict=True):
        assert (len(row.repeated), len(row.removed)) == (1, doc_id % 2)
        if row.removed:
            assert len(text.split()) - len(row.text.split()) >= MIN_WORDS
        else:
            assert row.text == text


def test_detects_passages_starting_inside_periodic_text(spark):
    rng, rows = random.Random(7), []
    for word in string.ascii_letters:
        suffix = generate_random_words(rng, 21, [1])
        for repetitions in (30, rng.randrange(31, 100)):
            rows.append((len(rows), " ".join([word] * repetitions + suffix)))
    result = sorted(remove_repeated_passages(make_documents_df(spark, rows)).collect())
    for (doc_id, text), row in zip(rows, result, strict=True):
        assert row.text.endswith(" ".join(text.split()[-21:])) == (doc_id % 2 == 0)


def test_duplicate_documents_and_repeats_within_a_document(spark):
    text = generate_prose("copied")
    passage = generate_prose("refrain", 100)
    rows = [
        (None, text),
        (5, text),
        (4, text),
        (4, text),
        (6, f"{passage} {generate_prose('verse')} {passage}"),
    ]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        [row for row in result if row.doc_id != 6],
        [(None, ""), (5, ""), (4, text), (4, text)],
    )
    (deduplicated_text,) = (row.text for row in result if row.doc_id == 6)
    assert (
        deduplicated_text.startswith(f"{passage} {generate_prose('verse')}")
        and len(deduplicated_text)
        <= len(rows[-1][1]) - len(passage) + BOUNDARY_MARGIN_BYTES
    )


def test_edge_case_rows_are_unchanged(odd_documents):
    assert_same_rows(
        remove_repeated_passages(odd_documents),
        [(*row, [], []) for row in make_edge_case_rows()],
    )


def test_empty_table(no_documents):
    assert remove_repeated_passages(no_documents).isEmpty()


def test_report(spark, typical_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(typical_dir, "documents")
    ]
    report = {
        row.doc_id: row for row in jobs.repeated_passages(spark, typical_dir).collect()
    }
    flagged_ids = {doc_id for doc_id, row in report.items() if row.has_repeat}
    large_vocab_rows = [
        (doc_id, text) for doc_id, text in rows if len(set(text.split())) > 50
    ]
    assert (
        find_ids_with_repeats(large_vocab_rows, 51)
        <= flagged_ids
        <= find_ids_with_repeats(rows, 25)
    )
    assert all(
        len(report[doc_id].text) + report[doc_id].removed_chars == len(text)
        for doc_id, text in rows
    )
