"""Format values as strings for display and for delimited files."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavetally.functions.lists import SEPARATOR
from wavetally.functions.times import format_timestamp

# Units, thousands, millions, billions and trillions.
MAGNITUDE_SUFFIXES = ("", "K", "M", "B", "T")

_EXACT_INTEGER_LIMIT = 2.0**53


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _power_of_ten(exponent: Column) -> Column:
    return F.pow(F.lit(10.0), F.greatest(exponent, F.lit(0)))


def _round_scaled_half_even(size: Column, exponent: Column) -> Column:
    """Round ``size / 10 ** exponent`` half to even, using the exact binary value of ``size``.

    9.995 is stored slightly below the midpoint and must round down. Splitting off the high 24 bits
    keeps every product exact, so the sign of ``midpoint_diff`` gives the correct rounding direction.
    """
    multiplier = _power_of_ten(-exponent)
    divisor = _power_of_ten(exponent)
    high_part = size.cast("float").cast("double")
    quotient = F.floor(size * multiplier / divisor)
    midpoint_diff = (high_part * multiplier - (quotient + 0.5) * divisor) + (
        size - high_part
    ) * multiplier
    return quotient + F.when(midpoint_diff > 0, 1).when(midpoint_diff < 0, 0).otherwise(
        quotient % 2
    )


def _round_to_three_significant_digits(size: Column) -> Column:
    """Round ``size`` to three significant digits."""
    exponent = F.floor(F.log10(F.greatest(size, F.lit(1e-7)))) - 2
    return _let(
        exponent,
        lambda e: _round_scaled_half_even(size, e)
        * _power_of_ten(e)
        / _power_of_ten(-e),
    )


def _format_with_suffix(size: Column) -> Column:
    magnitude = F.floor(F.log10(F.greatest(size, F.lit(1.0))) / 3)
    millionths = _let(
        size / _power_of_ten(magnitude * 3),
        lambda scaled: _round_scaled_half_even(scaled, F.lit(-6)),
    )
    suffix = F.get(F.lit(list(MAGNITUDE_SUFFIXES)), magnitude.cast("int"))
    return F.concat(
        F.call_function("format_number", millionths / 1e6, F.lit("0.######")), suffix
    )


def usd_label(amount: Column) -> Column:
    """Format a compact USD label with three significant digits, such as ``$62.5K``; null beyond the trillions."""
    abs_amount = F.abs(amount)
    prefix = F.when(amount < 0, "$-").otherwise("$")
    return F.when(
        abs_amount < 1e15,
        F.concat(
            prefix,
            _let(_round_to_three_significant_digits(abs_amount), _format_with_suffix),
        ),
    )


def _format_large_integer(number: Column) -> Column:
    """Format a large double using its shortest round-trip digits, right-padded with zeros to its full length."""
    candidates = [
        F.format_string(f"%.{precision}e", number) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *(F.when(text.cast("double") == number, text) for text in candidates)
    )
    digits = F.translate(F.substring_index(shortest, "e", 1), ".", "")
    length = F.substring_index(shortest, "e", -1).try_cast("int") + F.when(
        number < 0, 2
    ).otherwise(1)
    return F.rpad(digits, length, "0")


def two_decimals(number: Column) -> Column:
    """Format a double's shortest decimal representation to two decimal places, without scientific notation."""
    decimal_text = number.cast("decimal(18, 2)").cast("string")
    return F.when(F.abs(number) < _EXACT_INTEGER_LIMIT, decimal_text).when(
        number.isNotNull(), F.concat(_format_large_integer(number), F.lit(".00"))
    )


def all_decimals(number: Column) -> Column:
    """Format a double in fixed-point notation, trimming trailing zeros but keeping at least one decimal place."""
    padded = F.when(number.isNotNull(), F.format_string("%.40f", number))
    return F.regexp_replace(padded, r"(?<=\.[0-9]{1,40})0+$", "")


def format_value(
    value: Column,
    data_type: str,
    number_format: Callable[[Column], Column] = two_decimals,
) -> Column:
    """Format a value of Spark type ``data_type`` as a string. Nulls are preserved."""
    if data_type == "double":
        return number_format(value)
    if data_type == "boolean":
        return F.when(value, "True").when(~value, "False")
    if data_type.startswith("timestamp"):
        return format_timestamp(value)
    if data_type.startswith("array"):
        return F.array_join(value, SEPARATOR)
    return value.cast("string")


def format_delimited_field(text: Column, separator: str) -> Column:
    """Format a field for a delimited file, quoting it only when required. Null becomes an empty string."""
    needs_quoting = reduce(or_, map(text.contains, (separator, '"', "\r", "\n")))
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.coalesce(F.when(needs_quoting, quoted_text), text, F.lit(""))
