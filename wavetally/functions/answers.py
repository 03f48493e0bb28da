"""Recode single-choice answers into categories that are comparable across waves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode_exact(
    answer: Column, categories: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map an answer to its category by exact match, falling back to ``default``. Nulls are preserved."""
    case_expr = F.when(answer.isNull(), None)
    for category, answers in categories.items():
        case_expr = case_expr.when(answer.isin(*answers), category)
    return case_expr.otherwise(default)


def recode_by_substring(
    answer: Column, categories: Mapping[str, Sequence[str]]
) -> Column:
    """Map an answer to the first category with a matching substring, or null if none matches."""
    case_expr = F.when(answer.isNull(), None)
    for category, substrings in categories.items():
        case_expr = case_expr.when(
            reduce(or_, map(answer.contains, substrings)), category
        )
    return case_expr
