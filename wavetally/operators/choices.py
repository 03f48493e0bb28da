"""Explode and count multi-select answers stored as delimited strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.lists import choices

LANGUAGES_USED = "development_languages_used"
LANGUAGES_WANTED = "development_languages_wanted"
DATABASES_USED = "databases_used"
DATABASES_WANTED = "databases_wanted"
EDITORS = "development_environments"

# Multi-select columns that make up a respondent's tech stack, keyed by the tag that prefixes their items.
STACK_LISTS = {
    "language": LANGUAGES_USED,
    "database": DATABASES_USED,
    "editor": EDITORS,
}


def optimiser_barrier(**columns: Column) -> Column:
    """Project ``columns`` so that the optimiser cannot inline their expressions into downstream filters."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def _unpivot_lists(
    answers_df: DataFrame, id_cols: Sequence[str], list_cols: Sequence[str]
) -> DataFrame:
    return answers_df.unpivot(
        list(id_cols), list(list_cols), "list_name", "text"
    ).filter("text IS NOT NULL")


def explode_choices(
    answers_df: DataFrame, id_cols: Sequence[str], list_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row, ``list_name`` and ``choice``, retaining ``id_cols``."""
    choice = F.explode(choices("text")).alias("choice")
    return _unpivot_lists(answers_df, id_cols, list_cols).select(
        *id_cols, "list_name", choice
    )


def count_choices(
    answers_df: DataFrame, group_cols: Sequence[str], list_cols: Sequence[str]
) -> DataFrame:
    """Count the ``responses`` that selected each ``choice``, per group and ``list_name``.

    ``answered`` counts each response only under its first choice, so it sums to the number of rows that
    answered the question. Identical answers are aggregated before splitting because most occur many times.
    """
    return (
        _unpivot_lists(answers_df, group_cols, list_cols)
        .groupBy(*group_cols, "list_name", "text")
        .count()
        .select(
            *group_cols,
            "list_name",
            "count",
            F.posexplode(choices("text")).alias("place", "choice"),
        )
        .groupBy(*group_cols, "list_name", "choice")
        .agg(
            F.sum("count").alias("responses"),
            F.expr("sum(if(place = 0, count, 0)) AS answered"),
        )
    )


def count_pairs(
    answers_df: DataFrame,
    group_cols: Sequence[str],
    left_items: Column,
    right_items: Column,
) -> DataFrame:
    """Count co-occurrences of each ``left`` and ``right`` item per group, as ``together``.

    Pairs are generated within each row and aggregated map-side. ``left_rows`` counts a row only under its
    first right item, ``right_rows`` only under its first left item and ``rows`` only under its first pair,
    so they sum to row counts.
    """
    return (
        answers_df.select(
            *group_cols, optimiser_barrier(lefts=left_items, rights=right_items)
        )
        .select(
            *group_cols, "rights", F.posexplode("lefts").alias("left_place", "left")
        )
        .select(
            *group_cols,
            "left_place",
            "left",
            F.posexplode("rights").alias("right_place", "right"),
        )
        .groupBy(*group_cols, "left", "right")
        .agg(
            F.count("*").alias("together"),
            F.expr("count_if(right_place = 0) AS left_rows"),
            F.expr("count_if(left_place = 0) AS right_rows"),
            F.expr("count_if(left_place = 0 AND right_place = 0) AS rows"),
        )
    )


def gained_languages() -> Column:
    """Return the languages that a respondent wants to use but doesn't currently use."""
    return F.array_except(choices(LANGUAGES_WANTED), choices(LANGUAGES_USED))
