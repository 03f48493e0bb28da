"""Helpers for timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``date_format`` convert through the session time zone and shift timestamps in the
daylight saving gap. They are avoided because fieldwork runs in March, when that gap occurs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp without fractional seconds, such as ``2019-03-04 09:05:00``."""
    return F.substring_index(ts.cast("string"), ".", 1)
