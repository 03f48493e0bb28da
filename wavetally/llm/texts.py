"""Whole texts as flat NumPy arrays inside a task, a small slice of rows at a time."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The working arrays of a slice this large stay in the processor's caches. A longer text is never cut, so a
# task needs memory in proportion to its longest text.
SLICE_BYTES = 256 * 1024

# What a row counts for beside its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 256

_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE = ord(" ")


def whole_text(text: Column | str = "text") -> Column:
    """The text that the operators see: null is empty, and bytes that are not UTF-8 are U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_row_slices(*columns: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows that hold about ``SLICE_BYTES`` of these text columns each."""
    sizes = _ROW_BYTES + sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(sizes)])
    )


def make_text_udf(
    compute: Callable[..., Mapping[str, Sequence]], fields: str
) -> Callable[..., Column]:
    """Turn ``compute`` into a function from text columns to a struct column with the given ``fields``.

    ``compute`` gets a list of texts per column, one slice at a time, and returns a sequence of values per field.
    """
    result_type = StructType.fromDDL(fields)
    schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def per_slice(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[rows].to_pylist() for column in columns))
            for rows in iter_row_slices(*columns)
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, schema).to_struct_array()
                for result in results
            ]
        )

    return lambda *texts: per_slice(*map(whole_text, texts))


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every position, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and the offsets of the texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        map(len, texts)
    )


def build_char_table(points: np.ndarray) -> np.ndarray:
    """All characters up to the greatest of ``points``, from which to make a table that they index."""
    return np.arange(int(points.max(initial=0)) + 1, dtype="<u4").view("<U1")


def count_chars_before(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """How many code points of the UTF-8 bytes ``data`` lie before each byte position."""
    return positions - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), positions)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """64-bit values mapped one to one, so that every bit of the result depends on all of theirs."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``values[start:end]``, wherever it lies, from one pass over ``values``."""
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    to_origin = powers[len(values) - starts] * np.uint64(
        pow(_HASH_BASE, -len(values), 1 << 64)
    )
    return mix_hash64((sums[ends] - sums[starts]) * to_origin)


def count_bits_per_segment(masks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each bit is set in each piece of ``masks``, which has a row of bytes per item, lowest bit first."""
    pieces = len(offsets) - 1
    bits_of_byte = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bins = offsets_to_segment_ids(offsets) * 256
    histograms = (
        np.bincount(bins + column, minlength=pieces * 256).reshape(pieces, 256)
        for column in masks.T
    )
    return np.hstack([histogram @ bits_of_byte for histogram in histograms])


class TokenizedTexts(NamedTuple):
    """The words of some texts in a row, with A-Z in lower case and one space after each."""

    data: bytes
    offsets: np.ndarray  # of the words in ``data``
    text_offsets: np.ndarray  # of the texts, counted in words
    origins: np.ndarray  # the byte of its own text at which each word begins

    @classmethod
    def of(cls, texts: Sequence[str], separators: bytes) -> TokenizedTexts:
        """Split ``texts`` at the ASCII characters ``separators``, which must include the space."""
        table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        encoded = [text.encode() + b" " for text in texts]
        raw = np.frombuffer(b"".join(encoded).translate(table), np.uint8)
        raw_offsets = lengths_to_offsets(map(len, encoded))
        kept = raw != _SPACE
        edges = np.flatnonzero(np.diff(kept, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        kept[ends] = True
        text_offsets = np.searchsorted(starts, raw_offsets)
        origins = starts - np.repeat(raw_offsets[:-1], np.diff(text_offsets))
        return cls(
            raw[kept].tobytes(),
            lengths_to_offsets(ends - starts + 1),
            text_offsets,
            origins,
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return span_hashes(
            np.frombuffer(self.data, np.uint8), self.offsets[:-1], self.offsets[1:]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First and end word of all runs of ``width`` words. A text with fewer, but not none, is one run."""
        owners = offsets_to_segment_ids(self.text_offsets)
        firsts = np.arange(len(owners))
        text_ends = self.text_offsets[owners + 1]
        fits = (firsts + width <= text_ends) | (firsts == self.text_offsets[owners])
        return firsts[fits], np.minimum(firsts + width, text_ends)[fits]

    def phrases(self, firsts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """These runs of words, joined by spaces."""
        data = self.data
        bounds = zip(
            self.offsets[firsts].tolist(),
            (self.offsets[ends] - 1).tolist(),
            strict=True,
        )
        return (data[start:end] for start, end in bounds)
