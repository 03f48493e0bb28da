"""Content-defined text chunking with a gear rolling hash.

In every window of ``MAX_CHUNK_BYTES`` positions, and every window of ``WINDOW_WORDS`` word starts, the position with
the minimum gear hash is a cut point. The rule depends only on nearby bytes, so an insertion changes only the chunks
around it. Unlike a mask on the hash, it also bounds the chunk length without forced cuts, which would depend on where
the text starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from wavetally.llm.texts import count_chars_before, lengths_to_offsets, mix_hash64

# Must be a power of two. The average chunk is half this length.
MAX_CHUNK_BYTES = 64

# Must be a power of two. Keeps cuts within a few words of each other where words are very short.
WINDOW_WORDS = 8

# Rolling window size: a byte is shifted out of the 16-bit gear hash after this many further bytes.
GEAR_BYTES = 16

GEAR_TABLE = mix_hash64(mix_hash64(np.arange(1, 257, dtype=np.uint64))).astype(
    np.uint16
)

_POSITION_BITS = 40


class Chunks(NamedTuple):
    """The chunks of a batch of texts, as parallel arrays."""

    owners: np.ndarray  # index of each chunk's source text
    starts: np.ndarray  # code point offsets within that text
    ends: np.ndarray
    byte_counts: np.ndarray
    word_counts: np.ndarray
    digests: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the window on each pass."""
    hashes, width = GEAR_TABLE.take(data), 1
    while width < GEAR_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _rank_cut_candidates(data: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
    """Pack each cut candidate's rank above its position. Word starts rank lowest (best), then character starts."""
    penalties = (~is_word_start).view(np.uint8) + (data & 0xC0 == 0x80)
    ranks = penalties.astype(np.uint32) << GEAR_BYTES | gear_hashes(data)
    return ranks.astype(np.int64) << _POSITION_BITS | np.arange(len(data))


def _find_window_minima(
    candidates: np.ndarray,
    window_size: int,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> np.ndarray:
    """Return the positions of the sliding-window minima in each text. Text bounds are indices into ``candidates``."""
    rolling_min, width = candidates, 1
    while width < window_size:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width *= 2
    stop_indices = np.maximum(text_ends - window_size + 1, 0)
    minima = np.concatenate(
        [
            rolling_min[start:stop]
            for start, stop in zip(text_starts, stop_indices, strict=True)
        ]
    )
    return minima[np.diff(minima, prepend=-1) != 0] % (1 << _POSITION_BITS)


def _thin_periodic_cuts(minima: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the positions of the selected cuts, downsampled where the text is periodic.

    In a run that repeats with a short period, every repetition yields a minimum of the same rank. Keeping only
    every n-th one splits the run into equal chunks close to the maximum length.
    """
    ranks, positions = np.divmod(minima, 1 << _POSITION_BITS)
    text_indices = np.searchsorted(text_starts, positions, "right")
    cut_indices = np.arange(len(positions))
    is_repeat = (np.diff(ranks, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    index_in_run = cut_indices - np.maximum.accumulate(
        np.where(is_repeat, 0, cut_indices)
    )
    periods_per_chunk = np.maximum(MAX_CHUNK_BYTES // np.diff(positions, prepend=0), 1)
    is_run_end = ~np.append(is_repeat, False)[1:]
    return positions[(index_in_run % periods_per_chunk == 0) | is_run_end]


def chunk_texts(texts: Sequence[str], every_turn: bool = False) -> Chunks:
    """Split each full text into chunks, independently of the other texts. An empty text yields no chunks.

    By default, a periodic run yields a few long chunks aligned to its start. Setting ``every_turn`` cuts at every
    repetition instead, which yields more chunks but makes each cut depend only on content within one window.
    """
    padding = b" " * GEAR_BYTES
    encoded = [padding + text.encode() for text in texts]
    buffer = b"".join(encoded)
    offsets = lengths_to_offsets(map(len, encoded))
    data = np.frombuffer(buffer, np.uint8)
    text_starts = offsets[:-1] + GEAR_BYTES
    text_ends = offsets[1:]
    is_blank = data <= ord(" ")
    is_word_start = ~is_blank & np.roll(is_blank, 1)

    candidates = _rank_cut_candidates(data, is_word_start)
    word_starts = np.flatnonzero(is_word_start)
    is_cut = np.zeros(len(data), bool)
    is_cut[_find_window_minima(candidates, MAX_CHUNK_BYTES, text_starts, text_ends)] = (
        True
    )
    is_cut[
        _find_window_minima(
            candidates[word_starts],
            WINDOW_WORDS,
            *np.searchsorted(word_starts, [text_starts, text_ends]),
        )
    ] = True
    cuts = (
        np.flatnonzero(is_cut)
        if every_turn
        else _thin_periodic_cuts(candidates[is_cut], text_starts)
    )
    starts = np.union1d(cuts, text_starts[text_starts < text_ends])

    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    ends = np.minimum(np.append(starts, len(data))[1:], text_ends[text_indices])
    chunks = (
        buffer[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64)
    base_offsets, *bounds = count_chars_before(
        data, np.stack([text_starts[text_indices], starts, ends])
    )
    word_counts = np.add.reduceat(is_word_start, starts, dtype=np.int64)
    return Chunks(
        text_indices,
        bounds[0] - base_offsets,
        bounds[1] - base_offsets,
        ends - starts,
        word_counts,
        digests,
    )
