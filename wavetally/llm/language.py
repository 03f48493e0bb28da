"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced: each slot holds one bit
per language, so ANDing an n-gram's slots gives a bitmask of the languages that contain it. To classify a text, hits
are counted per language and corrected for each filter's expected false positives. The language with the highest
corrected count is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.llm.frames import broadcast_model, expand_struct
from wavetally.llm.texts import (
    build_char_table,
    count_bits_per_segment,
    to_code_points,
    mix_hash64,
    iter_row_slices,
    make_text_udf,
    whole_text,
)
from wavetally.session import create_local_dataframe
from wavetally.sinks.warehouse import materialise

UNDETERMINED = "und"

NGRAM_LENGTHS = (3, 5)

# An n-gram's slot indices are the lowest NUM_PROBES bit fields of its hash, each SLOT_BITS wide.
SLOT_BITS = 20
NUM_PROBES = 2

# Each slot uses one byte per eight languages, so this caps the broadcast filters at 64 MiB.
MAX_LANGUAGES = 512

_SLOT_MASK = (1 << SLOT_BITS) - 1
_NGRAM_HASH_BASE = 0x100000001B3
_WORD_SEPARATOR = ord(" ")


def _hash_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and per-text offsets for each length in ``NGRAM_LENGTHS``.

    Texts are lowercased and padded at both ends, and each run of non-letters is collapsed into one separator.
    A text therefore has a trigram if and only if it contains a letter.
    """
    code_points, offsets = to_code_points([f" {text.lower()} " for text in texts])
    is_letter = np.strings.isalpha(build_char_table(code_points)).take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    symbols = (
        np.where(is_letter, code_points, _WORD_SEPARATOR)
        .take(positions)
        .astype(np.uint64)
    )
    offsets = np.searchsorted(positions, offsets)

    hashes = symbols
    is_valid_start = np.ones(len(symbols), bool)
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = hashes[:-1] * np.uint64(_NGRAM_HASH_BASE) + symbols[length - 1 :]
        is_valid_start[np.maximum(offsets[1:] - length + 1, offsets[:-1])] = False
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(is_valid_start)
            yield mix_hash64(hashes.take(starts)), np.searchsorted(starts, offsets)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters for all languages."""

    languages: tuple[str, ...]  # sorted by amount of training text, descending
    slots: np.ndarray  # one row of bytes per slot, with one bit per language
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: Sequence[str], slots: np.ndarray) -> LanguageFilters:
        """Create the filters, estimating each false-positive rate from the filter's fill ratio."""
        fill_ratios = [
            np.mean(slots[:, lang_index // 8] >> lang_index % 8 & 1)
            for lang_index in range(len(languages))
        ]
        return cls(tuple(languages), slots, np.array(fill_ratios) ** NUM_PROBES)

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of the matching languages for each n-gram hash."""
        probes = (
            (hashes.view(np.int64) >> probe * SLOT_BITS) & _SLOT_MASK
            for probe in range(NUM_PROBES)
        )
        return np.bitwise_and.reduce([self.slots.take(slot, axis=0) for slot in probes])

    def known_grams(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated true n-gram hits per language and its total n-gram count."""
        hits, totals = 0, 0
        for hashes, offsets in _hash_ngrams(texts):
            hits = (
                hits
                + count_bits_per_segment(self.masks(hashes), offsets)[
                    :, : len(self.languages)
                ]
            )
            totals = totals + np.diff(offsets)
        # Solve hits = true_hits + rate * (total - true_hits) for true_hits.
        rates = self.false_positive_rates
        return (
            np.maximum(hits - rates * totals[:, None], 0)
            / np.maximum(1 - rates, np.finfo(float).eps),
            totals,
        )

    def decide(self, texts: Sequence[str]) -> dict[str, Sequence]:
        """Predict each text's language, scored by its share of the corrected hits across all languages."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        hits, ngram_counts = self.known_grams(texts)
        predictions = np.array(self.languages, object)[hits.argmax(axis=1)]
        total_hits = hits.sum(axis=1)
        return {
            "lang_pred": np.where(ngram_counts > 0, predictions, UNDETERMINED),
            "score": hits.max(axis=1) / np.where(total_hits > 0, total_hits, 1),
        }


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_row_slices(texts):
                hashes = np.concatenate(
                    [
                        ngram_hashes
                        for ngram_hashes, _ in _hash_ngrams(
                            texts[row_slice].to_pylist()
                        )
                    ]
                )
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _build_filter_bits(members_df: DataFrame, language_count: int) -> np.ndarray:
    """Build the filter bit array from rows of ``place`` (language index) and ``gram``.

    Bits are aggregated in Spark, so the driver collects at most one row per byte.
    """
    probes = (
        F.shiftright("gram", probe * SLOT_BITS).bitwiseAND(_SLOT_MASK)
        for probe in range(NUM_PROBES)
    )
    slot_bytes = (
        members_df.select(F.explode(F.array(*probes)).alias("slot"), "place")
        .groupBy("slot", F.expr("place div 8").alias("byte"))
        .agg(F.expr("bit_or(shiftleft(1, place % 8))").alias("bits"))
        .toArrow()
    )
    slots = np.zeros((1 << SLOT_BITS, (language_count + 7) // 8), np.uint8)
    slots[slot_bytes["slot"].to_numpy(), slot_bytes["byte"].to_numpy()] = slot_bytes[
        "bits"
    ].to_numpy()
    return slots


def fit_language_filters(
    labelled_df: DataFrame, capacity: int = 200_000, min_frequency_ratio: float = 0.25
) -> LanguageFilters:
    """Fit the filters on the full ``text`` of all rows with a non-null ``lang``.

    An n-gram is added to a language's filter only if its relative frequency is at least ``1 / capacity``, which
    limits each filter to ``capacity`` members. That frequency must also be at least ``min_frequency_ratio`` times
    the n-gram's highest frequency in any language. Otherwise, quotations and label noise would eventually add
    every n-gram to every filter.

    Rows are not deduplicated. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    spark = labelled_df.sparkSession
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), whole_text().alias("text")
    ).dropna()
    partial_counts_df = texts_df.mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts_df = materialise(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = (
        counts_df.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    totals = totals_df.take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values; it should name languages."
        )

    indexed_totals = [(*row, lang_index) for lang_index, row in enumerate(totals)]
    languages_df = F.broadcast(
        create_local_dataframe(
            spark, indexed_totals, "lang string, total bigint, place int"
        )
    )
    frequency = F.col("n") / F.col("total")
    frequent_df = counts_df.join(languages_df, "lang").filter(frequency * capacity >= 1)
    candidates_df = frequent_df.withColumn(
        "top_rate", F.max(frequency).over(Window.partitionBy("gram"))
    )
    members_df = candidates_df.filter(
        frequency >= min_frequency_ratio * F.col("top_rate")
    )
    return LanguageFilters.of(
        [row.lang for row in totals], _build_filter_bits(members_df, len(totals))
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row, based only on its full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language with the most training text. Null and duplicate ids get no special handling.
    """
    broadcast_filters = broadcast_model(documents.sparkSession, filters)
    predict_udf = make_text_udf(
        lambda texts: broadcast_filters.value.decide(texts),
        "lang_pred string, score double",
    )
    return documents.select("doc_id", expand_struct(predict_udf("text")))
