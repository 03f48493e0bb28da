"""Bloom filter cascade: exact membership tests over a known universe of keys, using a few bytes per member.

The first level contains the members. The second contains the first level's false positives from the universe, the
third the members that pass the second, and so on until a level has no false positives (Larisch et al., IEEE S&P 2017).
A key is a member if and only if it passes an odd number of levels before one rejects it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.frames import broadcast_model
from wavetally.llm.texts import lengths_to_offsets, mix_hash64
from wavetally.sinks.warehouse import materialise

# Target ratio of each level's key count to the previous level's. A lower ratio uses more bits but fewer Spark jobs.
FALSE_POSITIVE_RATIO = 1 / 16

_WORD_BITS = 64


def _probe_positions(
    keys: Sequence[str], seed: int, probes: int, word_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and bit mask of every key, once per hash probe."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, keys), repeat(seed)), np.uint64
    )
    for probe in range(probes):
        hashes = mix_hash64(hashes + probe)
        yield (hashes // _WORD_BITS % word_count).view(np.int64), np.uint64(
            1
        ) << hashes % _WORD_BITS


class BloomFilterLevel(NamedTuple):
    """One Bloom filter in the cascade. Each level has its own hash seed, so no two keys collide at every level."""

    seed: int
    probes: int
    words: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        might_contain = np.ones(len(keys), bool)
        for word_indices, bit_masks in _probe_positions(
            keys, self.seed, self.probes, len(self.words)
        ):
            might_contain &= self.words[word_indices] & bit_masks != 0
        return might_contain


def cascade_contains(
    levels: Sequence[BloomFilterLevel], keys: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the keys that are members of the cascade."""
    is_member = np.zeros(len(keys), bool)
    remaining = np.arange(len(keys))
    for level in levels:
        remaining = remaining[level.passes(keys[remaining])]
        is_member[remaining] ^= True
    return is_member


def filter_member_keys(levels: Broadcast, keys: Column | str) -> Column:
    """Filter an array of keys to members of the broadcast cascade. The array and its elements must not be null."""

    @F.arrow_udf("array<string>")
    def filter_members(key_lists: pa.Array) -> pa.Array:
        flat_keys = key_lists.flatten()
        encoded = flat_keys.dictionary_encode()
        is_member = cascade_contains(
            levels.value, encoded.dictionary.to_numpy(zero_copy_only=False)
        )[encoded.indices.to_numpy()]
        offsets = lengths_to_offsets(is_member)[
            lengths_to_offsets(pc.list_value_length(key_lists).to_numpy())
        ]
        return pa.ListArray.from_arrays(offsets, flat_keys.filter(is_member))

    return filter_members(keys)


def bits_per_key(member_count: int, non_member_count: int) -> float:
    """Return the bits per key for about ``FALSE_POSITIVE_RATIO`` false positives per member, at no more than that rate."""
    false_positive_rate = FALSE_POSITIVE_RATIO * min(
        1, max(member_count, 1) / max(non_member_count, 1)
    )
    return -math.log2(false_positive_rate) / math.log(2)


def _build_level(
    members: DataFrame, member_count: int, non_member_count: int, seed: int
) -> BloomFilterLevel:
    """Build one Bloom filter. Bits are set and merged on the executors, so only the final words are collected."""
    bits = bits_per_key(member_count, non_member_count)
    probes = round(bits * math.log(2))
    word_count = math.ceil(bits * member_count / _WORD_BITS)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_indices, bit_masks in _probe_positions(
                batch["key"].to_pylist(), seed, probes, word_count
            ):
                yield pa.record_batch(
                    {"word": word_indices, "bits": bit_masks.view(np.int64)}
                )

    probe_bits = members.mapInArrow(set_bits, "word bigint, bits bigint")
    merged_words = (
        probe_bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(word_count, np.int64)
    words[merged_words["word"].to_numpy()] = merged_words["bits"].to_numpy()
    return BloomFilterLevel(seed, probes, words.view(np.uint64))


def build_cascade(
    member_keys: DataFrame, universe: DataFrame, universe_size: int
) -> list[BloomFilterLevel]:
    """Build a cascade that separates the materialised, distinct ``member_keys`` from all other keys in ``universe``.

    ``member_keys`` has one ``key`` per row, and ``universe`` has a ``keys`` array that may contain duplicates. The
    universe is scanned once, and only keys that pass the first level are shuffled. ``universe_size`` is an upper
    bound on the number of keys in the universe; the cascade's size grows with its logarithm.
    """
    levels = []
    members = member_keys
    member_count = member_keys.count()
    non_members = universe
    non_member_count = universe_size
    while member_count:
        levels.append(
            _build_level(members, member_count, non_member_count, len(levels))
        )
        broadcast_level = broadcast_model(member_keys.sparkSession, levels[-1:])
        positives = non_members.select(
            F.explode_outer(filter_member_keys(broadcast_level, "keys")).alias("key")
        ).dropna()
        false_positives = materialise(
            positives.distinct().join(members, "key", "left_anti")
        )
        broadcast_level.destroy()
        non_members = members.select(F.array("key").alias("keys"))
        non_member_count = member_count
        members = false_positives
        member_count = false_positives.count()
    return levels
