"""Source file conventions: archive member names, encoding, null tokens and headers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from wavetally.functions.names import WORD_BOUNDARY
from wavetally.session import register_pickle_by_value

register_pickle_by_value(__name__)

RESPONSES = "responses"
QUESTIONS = "questions"
OTHER = "other"
BROKEN = "broken"


@dataclass(frozen=True)
class FileFormat:
    """File conventions for one publisher. ``{year}`` in a member name is a placeholder for the archive's year."""

    encoding: str = "ISO-8859-2"
    # Values parsed as null, whether quoted or not.
    null_tokens: tuple[str, ...] = (
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "NaN",
        "nan",
        "null",
        "NULL",
        "None",
    )
    # Allow-list of archive members to read.
    questions_member: str = "survey_results_schema.csv"
    responses_members: tuple[str, ...] = (
        "survey_results_public.csv",
        "{year} Survey Results.csv",
        "{year} Survey Responses.csv",
        "{year} Developer Survey Responses.csv",
        "{year} Survey Results/{year} Survey Responses.csv",
    )

    def member_kinds(self, year: int) -> dict[str, str]:
        """Map each allowed member name for ``year`` to its kind."""
        kinds = {
            name.format(year=f"{year:04d}"): RESPONSES
            for name in self.responses_members
        }
        return {**kinds, self.questions_member: QUESTIONS}


DEFAULT_FORMAT = FileFormat()


def column_names(header: Sequence[str]) -> list[str]:
    """Normalise a header to unique snake_case column names.

    Blank fields are named by position. Duplicate names get the first available suffix: ``.1``, ``.2`` and so on.
    """
    names: dict[str, None] = {}
    suffix_counts: Counter[str] = Counter()
    for ordinal, raw_name in enumerate(header):
        is_blank = not raw_name or "Unnamed" in raw_name
        name = base_name = (
            f"col_{ordinal}_unnamed"
            if is_blank
            else re.sub(WORD_BOUNDARY, "_", raw_name).lower()
        )
        while name in names:
            suffix_counts[base_name] += 1
            name = f"{base_name}.{suffix_counts[base_name]}"
        names[name] = None
    return list(names)
