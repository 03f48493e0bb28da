"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``.

Spans may overlap and need not be sorted.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UTF32_BYTES = 4


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a nested lambda references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def find_gaps(starts: Column, ends: Column, length: Column) -> Column:
    """Return the intervals of ``[0, length)`` not covered by any span. The first and last gaps may be empty."""
    # With starts and ends sorted independently, the n-th end precedes the next start exactly when no span is open.
    candidates = F.zip_with(
        F.array_prepend(F.sort_array(ends), 0),
        F.array_append(F.sort_array(starts), length),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return _let(
        candidates,
        lambda gaps: F.filter(
            gaps,
            lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(gaps) - 1),
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def invert_gaps(gaps: Column) -> Column:
        next_gaps = F.slice(gaps, 2, F.size(gaps))
        return F.transform(
            next_gaps,
            lambda gap, i: F.struct(gaps[i].end.alias("start"), gap.start.alias("end")),
        )

    return _let(
        find_gaps(spans["start"], spans["end"], F.array_max(spans["end"])), invert_gaps
    )


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each merged span of code points with ``replacement``. Return ``text`` unchanged if there are no spans."""
    valid_text = F.make_valid_utf8(text)

    # Slicing UTF-8 by code point rescans the text from the start for each substring; UTF-32 has constant-time indexing.
    def join_gaps(encoded: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            data = F.substring(
                encoded,
                gap.start * _UTF32_BYTES + 1,
                (gap.end - gap.start) * _UTF32_BYTES,
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), data), "UTF-32")

        return F.array_join(
            F.transform(
                find_gaps(spans["start"], spans["end"], F.length(valid_text)),
                decode_gap,
            ),
            replacement,
        )

    return F.when(
        F.size(spans) > 0, _let(F.encode(valid_text, "UTF-32"), join_gaps)
    ).otherwise(text)


def rewrite_documents(df: DataFrame, replacement: str) -> DataFrame:
    """Replace ``spans`` in each document and unpack the ``row`` struct, recomputing ``n_chars`` for edited texts."""
    edited = df.select(
        "row",
        "spans",
        replace_spans(F.col("row.text"), F.col("spans"), replacement).alias("text"),
    )
    row = F.col("row").withField("text", F.col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        new_length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("spans") > 0, new_length).otherwise(F.col("row.n_chars")),
        )
    return edited.select(row.alias("row")).select("row.*")
