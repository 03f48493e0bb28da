"""Strict parsing of numbers and timestamps from strings. Invalid values become null instead of raising an error.

Spark's casts alone are too lenient here: they trim whitespace and accept ``1d``, ``Infinity`` or a bare year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]{1,18}\z",
    "double": r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def _matches_type_pattern(text: Column, data_type: str) -> Column:
    """Match against the type's regex. Digits, signs and '.' sort before ':', so a comparison rejects most text first."""
    return (text < ":") & text.rlike(_TYPE_PATTERNS[data_type])


def is_integer(text: Column) -> Column:
    """Check for an optional sign followed by up to 18 digits, which always fit in a bigint."""
    return _matches_type_pattern(text, "bigint")


def is_number(text: Column) -> Column:
    """Check for an optional sign, digits with at most one decimal point, and an optional exponent."""
    return _matches_type_pattern(text, "double")


def parse_as(text: Column, target: str) -> Column:
    """Parse text as ``string``, ``bigint``, ``double`` or ``timestamp_ntz``."""
    if target == "string":
        return text
    return F.when(_matches_type_pattern(text, target), text.try_cast(target))


def safe_cast(value: Column, source: str, target: str) -> Column:
    """Cast a column from type ``source`` to type ``target``, returning null for invalid conversions."""
    if source == target:
        return value
    if source == "string":
        return parse_as(value, target)
    if target == "bigint":
        return F.when(value % 1 == 0, value.try_cast(target))
    if target == "timestamp_ntz" and source not in ("timestamp", "date"):
        return F.lit(None).cast(target)
    return value.try_cast(target)
