"""Passage-level deduplication across a corpus using digests of content-defined chunks.

Chunks are only a few words long so that they align closely with passage boundaries. Because a single chunk can recur
by chance in any large corpus, duplicates are matched on chains: runs of consecutive chunks that cover ``MIN_WORDS``
words and are hashed together. Chunks that straddle a duplicate passage's boundaries account for at most 144 bytes and
at most 23 words of it: 8 until the gear hash no longer depends on the preceding text, 7 more to the first chunk
boundary, and 8 after the last. A 48-word passage therefore contains a complete chain, however short its words, and is
detected at any position. Words at either end that are not covered by a duplicate chain remain in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.llm.chunking import Chunks, chunk_texts
from wavetally.llm.frames import DOCUMENT_KEY, document_key, join_documents
from wavetally.llm.spans import merge_spans, replace_spans
from wavetally.llm.texts import (
    lengths_to_offsets,
    iter_row_slices,
    span_hashes,
    whole_text,
)
from wavetally.sinks.warehouse import materialise

MIN_WORDS = 25

# For scripts without spaces, a chain is also long enough once it has this many bytes per required word.
_BYTES_PER_WORD = 10

# A chain's duplicate state within its own batch.
_ALONE, _FIRST_OF_SEVERAL, _COPY = range(3)

_CHAINS_SCHEMA = "doc_id bigint, text_key bigint, digest bigint, start int, length int, state tinyint"


def _build_chunk_chains(chunks: Chunks, min_words: int) -> np.ndarray:
    """Return the text index, digest, start and length of the shortest qualifying chain starting at each chunk."""
    word_offsets = lengths_to_offsets(chunks.word_counts)
    byte_offsets = lengths_to_offsets(chunks.byte_counts)
    end_indices = np.minimum(
        np.searchsorted(word_offsets, word_offsets[:-1] + min_words),
        np.searchsorted(byte_offsets, byte_offsets[:-1] + min_words * _BYTES_PER_WORD),
    )
    start_indices = np.flatnonzero(
        end_indices <= np.searchsorted(chunks.owners, chunks.owners, "right")
    )
    end_indices = end_indices[start_indices]
    starts = chunks.starts[start_indices]
    digests = span_hashes(chunks.digests, start_indices, end_indices).view(np.int64)
    return np.stack(
        [
            chunks.owners[start_indices],
            digests,
            starts,
            chunks.ends[end_indices - 1] - starts,
        ]
    )


def _merge_overlapping_duplicates(
    chains: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return chains and states with overlapping duplicates merged, to avoid emitting one row per repetition."""
    text_ids, digests, starts, lengths = chains
    ends = starts + lengths
    is_duplicate = states == _COPY
    is_span_start = np.ones(len(states), bool)
    is_span_start[1:] = ~(
        is_duplicate[1:]
        & is_duplicate[:-1]
        & (text_ids[1:] == text_ids[:-1])
        & (starts[1:] <= ends[:-1])
    )
    lengths = ends[np.roll(is_span_start, -1)] - starts[is_span_start]
    return (
        text_ids[is_span_start],
        digests[is_span_start],
        starts[is_span_start],
        lengths,
        states[is_span_start],
    )


def _build_batch_chains(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the chains of each batch's distinct documents, flagging duplicates within the batch."""
    for batch in batches:
        keys = (
            pa.table(batch)
            .select(DOCUMENT_KEY)
            .append_column("row", [np.arange(len(batch))])
        )
        distinct_keys = keys.group_by(DOCUMENT_KEY).aggregate([("row", "min")])
        distinct_keys = distinct_keys.sort_by(
            [(name, "ascending") for name in DOCUMENT_KEY]
        )
        batch = batch.take(distinct_keys["row_min"].to_numpy())
        slice_chains = []
        for row_slice in iter_row_slices(batch["text"]):
            slice_chains.append(
                _build_chunk_chains(
                    chunk_texts(batch["text"][row_slice].to_pylist(), every_turn=True),
                    min_words,
                )
            )
            slice_chains[-1][0] += row_slice.start
        chains = np.hstack(slice_chains)
        digests = chains[1]
        _, first_indices, counts = np.unique(
            digests, return_index=True, return_counts=True
        )
        states = np.full(len(digests), _COPY, np.int8)
        states[first_indices] = np.where(counts > 1, _FIRST_OF_SEVERAL, _ALONE)
        text_ids, digests, starts, lengths, states = _merge_overlapping_duplicates(
            chains, states
        )
        columns = {
            "digest": digests,
            "start": starts.astype(np.int32),
            "length": lengths.astype(np.int32),
        }
        chain_table = pa.table(
            {
                **{name: batch[name].take(text_ids) for name in DOCUMENT_KEY},
                **columns,
                "state": states,
            }
        )
        yield from chain_table.to_batches(max_chunksize=1 << 16)


def _find_repeated_spans(documents: DataFrame, min_words: int) -> DataFrame:
    """Return the ``repeated`` and ``removed`` spans of each distinct document that contains a repeated passage."""
    texts_df = documents.select(*document_key(), whole_text().alias("text"))
    chains_df = texts_df.mapInArrow(
        partial(_build_batch_chains, min_words=min_words), _CHAINS_SCHEMA
    )

    # Only a batch's first occurrence must be compared across batches. Salt its duplicates to avoid skew: even a
    # passage that appears in every document adds at most one row per batch to the unsalted window partition.
    chains_df = chains_df.withColumn(
        "salt", F.when(F.col("state") == _COPY, F.hash(*DOCUMENT_KEY, "start"))
    )
    window = Window.partitionBy("digest", "length", "salt").orderBy(
        F.asc_nulls_last("doc_id"), "text_key", "start"
    )
    location = F.struct(*DOCUMENT_KEY, "start")
    is_duplicate = (F.col("state") == _COPY) | (F.rank().over(window) > 1)
    has_duplicate = (F.col("state") == _FIRST_OF_SEVERAL) | (
        F.lead(location).over(window) != location
    )
    flagged_df = chains_df.withColumns(
        {"is_copy": is_duplicate, "has_copy": has_duplicate}
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    return (
        flagged_df.filter("is_copy OR has_copy")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(span).alias("repeated"),
            F.collect_set(F.when(F.col("is_copy"), span)).alias("removed"),
        )
        .withColumns(
            {name: merge_spans(F.col(name)) for name in ("repeated", "removed")}
        )
    )


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` with duplicate passages removed, and the spans of those passages.

    ``repeated`` holds the spans (``start``, exclusive ``end``, in code points) that also occur elsewhere in the same
    or another document. ``removed`` holds those that are not the first occurrence, ordered by id (nulls last) and
    then by position.

    Null texts and texts too short to contain a passage are unchanged. Rows with the same id and text are treated as
    one document and get the same result. Other rows that share an id are ordered by text hash.
    """
    joined_df = join_documents(
        documents.select("doc_id", "text"),
        materialise(_find_repeated_spans(documents, min_words)),
        "left",
    )
    span_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("repeated", "removed")
    )
    return joined_df.select(
        "doc_id",
        replace_spans(F.col("row.text"), F.col("removed"), "").alias("text"),
        *span_cols,
    )
