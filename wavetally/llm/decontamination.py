"""Detect and remove benchmark contamination in training documents.

The hashes of all benchmark word n-grams are broadcast as a set. Each task looks up every n-gram in its
documents and verifies matches against the benchmark's words, so hash collisions cannot cause false positives.
Words are runs of digits, ASCII letters in either case and non-ASCII characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.frames import (
    DOCUMENT_KEY,
    broadcast_model,
    document_key,
    expand_struct,
    join_documents,
)
from wavetally.llm.spans import find_gaps, rewrite_documents, total_length
from wavetally.llm.texts import (
    TokenizedTexts,
    count_chars_before,
    lengths_to_offsets,
    span_hashes,
    make_text_udf,
    whole_text,
)
from wavetally.operators.combine import union_all
from wavetally.sinks.warehouse import materialise

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The index uses about 15 times as much memory in each Python worker.
SHARD_BYTES = 8 * 1024 * 1024

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Items are hashed into this many buckets, which are then packed into shards by size.
_NUM_ITEM_BUCKETS = 1 << 16

_OVERLAP_SCHEMA = "n_words int, items array<string>, spans array<struct<first_word:int,end_word:int,start:int,end:int>>"


class BenchmarkIndex:
    """A hash index of the word n-grams in a set of benchmark items."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[str], window_words: int
    ):
        self.item_ids = item_ids
        self.words = TokenizedTexts.of(texts, _SEPARATORS)
        starts, ends = self.words.windows(window_words)
        hashes = span_hashes(self.words.hashes(), starts, ends)
        sort_order = np.argsort(hashes)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self.hash_set = pd.Index(unique_hashes)
        self.offsets = lengths_to_offsets(counts)
        self.firsts = starts[sort_order]
        self.ends = ends[sort_order]
        self.widths = np.unique(ends - starts).tolist()

    def _items_with(self, ngram: bytes, entry: int) -> set[str | None]:
        """Return the ids of items with an exact match for ``ngram`` under this hash set entry."""
        windows = slice(self.offsets[entry], self.offsets[entry + 1])
        starts = self.firsts[windows]
        is_match = [
            candidate == ngram
            for candidate in self.words.phrases(starts, self.ends[windows])
        ]
        return {
            self.item_ids[item - 1]
            for item in np.searchsorted(
                self.words.text_offsets, starts[is_match], "right"
            )
        }

    def _hits(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Yield the text index, start word, end word and item ids of each verified n-gram match."""
        hashes, items_by_ngram = words.hashes(), {}
        for width in self.widths:
            starts = np.arange(len(hashes) - width + 1)
            entries = self.hash_set.get_indexer(
                span_hashes(hashes, starts, starts + width)
            )
            starts = starts[entries >= 0]
            text_indices = np.searchsorted(words.text_offsets, starts, "right") - 1
            within_text = starts + width <= words.text_offsets[text_indices + 1]
            starts = starts[within_text]
            text_indices = text_indices[within_text]
            ngrams = words.phrases(starts, starts + width)
            for text_index, start, ngram in zip(
                text_indices.tolist(), starts.tolist(), ngrams, strict=True
            ):
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = self._items_with(ngram, entries[start])
                if items_by_ngram[ngram]:
                    yield text_index, start, start + width, items_by_ngram[ngram]

    def overlaps(self, texts: Sequence[str]) -> dict[str, Sequence]:
        """Return each text's word count, matching benchmark item ids and matching spans."""
        words = TokenizedTexts.of(texts, _SEPARATORS)
        items = [set() for _ in texts]
        windows = defaultdict(list)
        for text_index, start, end, matches in self._hits(words):
            items[text_index] |= matches
            windows[text_index].append((start, end))
        spans = {
            text_index: _merge_overlapping_windows(
                words, text_index, texts[text_index], matches
            )
            for text_index, matches in windows.items()
        }
        return {
            "n_words": np.diff(words.text_offsets),
            "items": [list(matches - {None}) for matches in items],
            "spans": [spans.get(text_index, []) for text_index in range(len(texts))],
        }


def _merge_overlapping_windows(
    words: TokenizedTexts,
    text_index: int,
    text: str,
    windows: Sequence[tuple[int, int]],
) -> list[tuple[int, ...]]:
    """Merge a text's overlapping windows into spans, with start and end offsets in words and then in code points."""
    starts, ends = np.sort(np.array(windows).T)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    last_word_bytes = words.offsets[ends] - words.offsets[ends - 1] - 1
    byte_offsets = np.stack(
        [words.origins[starts], words.origins[ends - 1] + last_word_bytes]
    )
    char_offsets = count_chars_before(
        np.frombuffer(text.encode(), np.uint8), byte_offsets
    )
    word_offsets = np.stack([starts, ends]) - words.text_offsets[text_index]
    return list(zip(*word_offsets.tolist(), *char_offsets.tolist(), strict=True))


def _shard_benchmark(benchmark: DataFrame, portion_bytes: int) -> list[DataFrame]:
    """Split the distinct items into one or more shards, each holding at most ``portion_bytes`` or a single bucket."""
    items = benchmark.select(
        F.col("item_id").cast("string"), whole_text().alias("text")
    ).distinct()
    items = items.withColumn(
        "group", F.pmod(F.xxhash64("item_id", "text"), F.lit(_NUM_ITEM_BUCKETS))
    )
    bucket_sizes = items.groupBy("group").agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    )
    shard_ends = []
    used_bytes = 0
    previous_bucket = None
    for bucket, size in sorted(bucket_sizes.collect()):
        if used_bytes and used_bytes + size > portion_bytes:
            shard_ends.append(previous_bucket)
            used_bytes = 0
        used_bytes = used_bytes + size
        previous_bucket = bucket
    bounds = zip([-1, *shard_ends], [*shard_ends, _NUM_ITEM_BUCKETS], strict=True)
    return [
        items.where(F.col("group").between(previous_end + 1, end))
        for previous_end, end in bounds
    ]


def _broadcast_index(shard: DataFrame, window_words: int) -> Broadcast:
    items = shard.toArrow()
    index = BenchmarkIndex(
        items["item_id"].to_pylist(), items["text"].to_pylist(), window_words
    )
    return broadcast_model(shard.sparkSession, index)


def _compute_overlap(index: Broadcast, text: str) -> Column:
    return expand_struct(
        make_text_udf(lambda texts: index.value.overlaps(texts), _OVERLAP_SCHEMA)(text)
    )


def _materialize_shard_matches(
    documents: DataFrame, shard: DataFrame, window_words: int
) -> DataFrame:
    """Materialise the matches for one shard, then destroy its broadcast to free executor memory."""
    index = _broadcast_index(shard, window_words)
    matches = materialise(
        documents.select(*document_key(), _compute_overlap(index, "text")).where(
            F.size("spans") > 0
        )
    )
    index.destroy()
    return matches


def _annotate_overlaps(
    documents: DataFrame, benchmark: DataFrame, window_words: int, portion_bytes: int
) -> DataFrame:
    """Return each document as the struct ``row``, with its ``n_words`` and its matching ``items`` and ``spans``.

    A single-shard benchmark needs one scan and no shuffle. Each additional shard needs a separate scan, whose
    matches are joined back to the documents.
    """
    *earlier_shards, last_shard = _shard_benchmark(benchmark, portion_bytes)
    if earlier_shards:
        matches = union_all(
            [
                _materialize_shard_matches(documents, shard, window_words)
                for shard in earlier_shards
            ]
        )
        aggregations = (
            F.flatten(F.collect_set(name)).alias(f"earlier_{name}")
            for name in ("items", "spans")
        )
        rows = join_documents(
            documents,
            materialise(matches.groupBy(*DOCUMENT_KEY).agg(*aggregations)),
            "left",
        )
    else:
        empty_arrays = (
            F.array().alias(f"earlier_{name}") for name in ("items", "spans")
        )
        rows = documents.select(F.struct("*").alias("row"), *empty_arrays)
    items, spans = (
        F.concat(name, F.coalesce(f"earlier_{name}", F.array()))
        for name in ("items", "spans")
    )
    scanned = rows.select(
        "*", _compute_overlap(_broadcast_index(last_shard, window_words), "row.text")
    )
    return scanned.select(
        "row",
        "n_words",
        F.sort_array(F.array_distinct(items)).alias("items"),
        spans.alias("spans"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Measure the overlap between each document's full ``text`` and the ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words of an item, or the entire item if shorter. The result has
    ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a matching n-gram), ``items`` (the distinct ids
    of matching items, sorted as strings) and ``spans`` covering the matched words, as word and code point offsets.

    Null texts in either input have no words. An item with a null id produces matches but is omitted from ``items``.
    Documents with null or duplicate ids are processed like any other row.
    """
    clean_spans = find_gaps(
        F.col("spans.first_word"), F.col("spans.end_word"), F.col("n_words")
    )
    n_hit = F.col("n_words") - total_length(clean_spans)
    return _annotate_overlaps(documents, benchmark, window_words, portion_bytes).select(
        "row.doc_id",
        F.col("n_words").cast("bigint"),
        n_hit.alias("n_hit"),
        "items",
        "spans",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` matches, unchanged. Null texts and duplicates are kept."""
    return (
        _annotate_overlaps(documents, benchmark, window_words, portion_bytes)
        .where(F.size("spans") == 0)
        .select("row.*")
    )


def cut_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text, preserving all rows and columns."""
    return rewrite_documents(
        _annotate_overlaps(documents, benchmark, window_words, portion_bytes), ""
    )
