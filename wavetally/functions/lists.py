"""Helpers for multi-select answers, which arrive as a delimited string of selected options."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
UNSET = "Unset"

# A separator and its surrounding spaces. A run of spaces only matches from its start, which keeps the search linear.
_PADDED_SEPARATOR_PATTERN = f"(?:(?<! ) ++)?{SEPARATOR} *+"


def split_list(
    text: Column | str, separator: str = SEPARATOR, default: str = UNSET
) -> Column:
    """Split on the ``separator`` regex, preserving order, duplicates, whitespace and empty items.

    Null becomes ``[default]``, so the result is never null or empty.
    """
    return F.coalesce(F.split(text, separator), F.lit([default]))


def holds_any(text: Column | str, wanted: Sequence[str]) -> Column:
    """Return whether any item exactly matches a value in ``wanted``; false for null.

    Uses a substring search for delimited items, which is much cheaper than splitting the string.
    """
    delimited = F.concat(F.lit(SEPARATOR), text, F.lit(SEPARATOR))
    matches = (delimited.contains(SEPARATOR + item + SEPARATOR) for item in wanted)
    return F.coalesce(reduce(or_, matches, F.lit(False)), F.lit(False))


def holds_only(text: Column | str, wanted: Sequence[str]) -> Column:
    """Return whether every item is in ``wanted``; false for null. Only strings with a match are split."""
    unmatched_items = F.array_except(
        split_list(text), F.lit(list(wanted)).cast("array<string>")
    )
    return holds_any(text, wanted) & (F.size(unmatched_items) == 0)


def choices(text: Column | str) -> Column:
    """Return the distinct, trimmed selected options, excluding blanks and ``UNSET``. Never null.

    Spaces are trimmed before splitting because a per-item lambda would disable whole-stage code generation.
    """
    text = F.col(text) if isinstance(text, str) else text
    has_padding = text.contains(f"{SEPARATOR} ") | text.contains(f" {SEPARATOR}")
    trimmed = F.trim(
        F.when(
            has_padding, F.regexp_replace(text, _PADDED_SEPARATOR_PATTERN, SEPARATOR)
        ).otherwise(text)
    )
    return F.array_except(split_list(trimmed), F.lit(["", UNSET]))


def canonical_set_label(options: Column | str) -> Column:
    """Sort and join the options into an order-independent label."""
    return F.array_join(F.sort_array(options), SEPARATOR)
