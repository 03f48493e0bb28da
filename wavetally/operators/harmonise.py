"""Transform the raw responses of a survey wave into the common fact schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.answers import recode_by_substring, recode_exact
from wavetally.functions.lists import holds_any, holds_only, split_list
from wavetally.functions.names import quoted
from wavetally.functions.parsing import safe_cast
from wavetally.waves import (
    FACT_COLUMNS,
    LIST_COLUMNS,
    OTHER_EXPERIENCE,
    QUESTION_TYPES,
    Wave,
)

Rule = Callable[[Wave, Column], Column]


class MissingColumnsError(ValueError):
    """Raised when a wave's table is missing columns required by the wave definition."""


def _titles(wave: Wave, answer: Column) -> Column:
    return F.replace(answer, F.lit(" ")) if wave.spaceless_titles else answer


def _has_analytics_title(wave: Wave, answer: Column) -> Column:
    return holds_any(_titles(wave, answer), wave.analytics_titles)


def _has_analytics_title_only(wave: Wave, answer: Column) -> Column:
    return holds_only(_titles(wave, answer), wave.analytics_titles)


def _experience_bucket(wave: Wave, answer: Column) -> Column:
    return recode_exact(answer, wave.experience_buckets, OTHER_EXPERIENCE)


def _is_refusal(wave: Wave, answer: Column) -> Column:
    return (
        answer.contains(wave.refusal)
        if wave.refusal_is_fragment
        else answer == wave.refusal
    )


def _education_level(wave: Wave, answer: Column) -> Column:
    level = F.coalesce(recode_by_substring(answer, wave.education_levels), answer)
    return F.when(~_is_refusal(wave, answer), level)


def _education_is_unmapped(wave: Wave, answer: Column) -> Column:
    return (
        ~_is_refusal(wave, answer)
        & recode_by_substring(answer, wave.education_levels).isNull()
    )


def _is_student(wave: Wave, answer: Column) -> Column:
    return F.coalesce(answer.contains(wave.student_marker), F.lit(False))


# Derived column -> (source question, transformation rule). Other questions pass through unchanged.
_RULES: dict[str, tuple[str, Rule]] = {
    "titles": ("titles", _titles),
    "has_analytics_title": ("titles", _has_analytics_title),
    "has_analytics_title_only": ("titles", _has_analytics_title_only),
    "years_professional_experience": ("experience", _experience_bucket),
    "education_level": ("education", _education_level),
    "education_is_unmapped": ("education", _education_is_unmapped),
    "student": ("study_status", _is_student),
}


def _get_rule(name: str) -> tuple[str, Rule]:
    return _RULES.get(name, (name, lambda wave, answer: answer))


def source_column(wave: Wave, name: str) -> str | None:
    """Return the raw source column for the harmonised column ``name``, or None if the wave omits the question."""
    question, _ = _get_rule(name)
    if question not in QUESTION_TYPES and question not in wave.sources:
        raise ValueError(f"There is no harmonised column called {name!r}.")
    return wave.sources.get(question)


def source_columns(wave: Wave, columns: Sequence[str] = FACT_COLUMNS) -> list[str]:
    """Return the distinct raw columns required to compute ``columns``."""
    return list(
        dict.fromkeys(
            filter(
                None, (source_column(wave, name) for name in columns if name != "year")
            )
        )
    )


def with_null_columns(
    responses: DataFrame, columns: Sequence[str], data_type: str = "string"
) -> DataFrame:
    """Add any ``columns`` missing from ``responses`` as null columns of type ``data_type``."""
    return responses.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name in columns
            if name not in responses.columns
        }
    )


@cache
def _harmonised_column(wave: Wave, name: str, stored_type: str | None) -> Column:
    source, (question, rule) = source_column(wave, name), _get_rule(name)
    if source is None:
        return rule(wave, F.lit(None).cast(QUESTION_TYPES[question])).alias(name)
    return rule(
        wave, safe_cast(F.col(quoted(source)), stored_type, wave.layout[source])
    ).alias(name)


def harmonise_answers(
    responses: DataFrame,
    wave: Wave,
    columns: Sequence[str] = FACT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one harmonised row per response (batch or streaming), leaving multi-select answers as strings.

    ``columns`` may include fact columns and any common question, such as ``submitted_at`` or the raw
    ``experience`` answer. Questions absent from the wave are treated as unanswered. Raw columns are cast to the
    types in the wave's schema; values that cannot be cast become null. The ``keep`` columns are appended unchanged.
    """
    stored_types = dict(responses.dtypes)
    missing_columns = [
        name for name in source_columns(wave, columns) if name not in stored_types
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"The {wave.year} responses lack these columns: {', '.join(missing_columns)}"
        )

    def build_column(name: str) -> Column:
        if name == "year":
            return F.lit(wave.year).alias(name)
        return _harmonised_column(
            wave, name, stored_types.get(source_column(wave, name))
        )

    return responses.select(*map(build_column, columns), *keep)


def split_lists(answers: DataFrame) -> DataFrame:
    """Split multi-select answers into arrays. Best applied after any shuffle or filter, as strings are smaller."""
    array_columns = {
        name: split_list(name) for name in answers.columns if name in LIST_COLUMNS
    }
    return answers.withColumns(array_columns) if array_columns else answers


def harmonise(
    responses: DataFrame, wave: Wave, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Return a wave's fact rows by applying :func:`harmonise_answers` and splitting multi-select answers."""
    return split_lists(harmonise_answers(responses, wave, columns))
