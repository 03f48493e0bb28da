"""Language-agnostic line-level text features that require no vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wavetally.llm.texts import (
    build_char_table,
    to_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    span_hashes,
)

_CHAR_CLASSES = _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _EXCLAMATION, _PAUSE, _SYMBOL = (
    range(8)
)

# Prose punctuation. Any other character that is not a letter, digit or whitespace is classified as a symbol.
_PUNCTUATION = {
    _STOP: ".…。",
    _EXCLAMATION: "!?¡¿！？",
    _PAUSE: ",;:'\"()-–—‘’“”„«»，、",
}

FEATURES = (
    "lower_share",
    "upper_share",
    "digit_share",
    "space_share",
    "stop_share",
    "exclamation_share",
    "pause_share",
    "symbol_share",
    "shortness",
    "starts_with_capital",
    "ends_with_stop",
    "ends_with_symbol",
    "words_starting_with_symbol",
    "words_like_the_one_before",
    "repeated_word_triples",
    "same_as_line_before",
)


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch, concatenated across texts."""

    features: np.ndarray  # one row of FEATURES per line, with values from 0 to 1
    lengths: np.ndarray  # in code points, excluding leading and trailing whitespace
    numbers: (
        np.ndarray
    )  # zero-based line numbers within each text, counting blank lines
    text_offsets: np.ndarray


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    characters = build_char_table(code_points)
    class_table = np.full(len(characters), _SYMBOL, np.uint8)
    class_table[np.strings.isalpha(characters)] = _LOWER
    class_table[np.strings.isupper(characters)] = _UPPER
    class_table[np.strings.isdigit(characters)] = _DIGIT
    class_table[np.strings.isspace(characters)] = _SPACE
    for char_class, marks in _PUNCTUATION.items():
        class_table[[ord(mark) for mark in marks if ord(mark) < len(class_table)]] = (
            char_class
        )
    return class_table.take(code_points)


def _equals_previous_in_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(values), bool)
    equals_previous[1:] = (values[1:] == values[:-1]) & (
        group_ids[1:] == group_ids[:-1]
    )
    return equals_previous


def _find_repeated_trigram_lines(
    word_hashes: np.ndarray, word_line_ids: np.ndarray
) -> np.ndarray:
    """Return the line index of each word trigram that already occurred in the same line."""
    starts = np.flatnonzero(word_line_ids[:-2] == word_line_ids[2:])
    keys = np.sort(
        word_line_ids[starts] << 32
        | (span_hashes(word_hashes, starts, starts + 3) >> 32).view(np.int64)
    )
    return keys[1:][keys[1:] == keys[:-1]] >> 32


def extract_line_features(texts: Sequence[str]) -> LineFeatures:
    """Split ``texts`` on line feeds and compute features for each non-blank line."""
    code_points, offsets = to_code_points([text + "\n" for text in texts])
    char_classes = _classify_chars(code_points)
    line_ends = np.flatnonzero(code_points == ord("\n")) + 1
    bins = (
        offsets_to_segment_ids(np.concatenate([[0], line_ends])) * len(_CHAR_CLASSES)
        + char_classes
    )
    class_counts = np.bincount(
        bins, minlength=len(line_ends) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))

    word_boundaries = np.flatnonzero(np.diff(char_classes != _SPACE, prepend=False))
    word_starts = word_boundaries[0::2]
    word_ends = word_boundaries[1::2]
    word_hashes = span_hashes(code_points, word_starts, word_ends)
    nonblank_lines, word_counts = np.unique(
        np.searchsorted(line_ends, word_starts, "right"), return_counts=True
    )
    word_offsets = lengths_to_offsets(word_counts)
    word_line_ids = offsets_to_segment_ids(word_offsets)

    starts = word_starts[word_offsets[:-1]]
    ends = word_ends[word_offsets[1:] - 1]
    text_offsets = np.searchsorted(starts, offsets)
    line_text_ids = offsets_to_segment_ids(text_offsets)

    def compute_word_fraction(line_ids: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids, minlength=len(nonblank_lines)) / word_counts

    features = [
        class_counts[nonblank_lines]
        / class_counts[nonblank_lines].sum(axis=1, keepdims=True),
        1 / word_counts,
        char_classes[starts] == _UPPER,
        char_classes[ends - 1] == _STOP,
        char_classes[ends - 1] == _SYMBOL,
        compute_word_fraction(word_line_ids[char_classes[word_starts] == _SYMBOL]),
        compute_word_fraction(
            word_line_ids[_equals_previous_in_group(word_hashes, word_line_ids)]
        ),
        compute_word_fraction(_find_repeated_trigram_lines(word_hashes, word_line_ids)),
        _equals_previous_in_group(
            span_hashes(word_hashes, word_offsets[:-1], word_offsets[1:]), line_text_ids
        ),
    ]
    line_numbers = (
        nonblank_lines
        - np.searchsorted(line_ends, offsets[:-1], "right")[line_text_ids]
    )
    # The square root spreads out small fractions, which is where prose and low-quality text differ.
    return LineFeatures(
        np.sqrt(np.column_stack(features)), ends - starts, line_numbers, text_offsets
    )
