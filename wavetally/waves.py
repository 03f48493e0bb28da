"""Source schemas for each survey year and their mappings to the common fact table schema.

This module is purely declarative. To add a year, define a new :class:`Wave`; no job needs to change.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

FACT_TABLE = "fct_all_responses"

FACT_TYPES = {
    "year": "int",
    "respondent": "bigint",
    "country": "string",
    "company_size": "string",
    "titles": "array<string>",
    "years_professional_experience": "string",
    "annual_salary_usd": "double",
    "education_level": "string",
    "employment_status": "string",
    "development_environments": "array<string>",
    "development_languages_used": "array<string>",
    "development_languages_wanted": "array<string>",
    "databases_used": "array<string>",
    "databases_wanted": "array<string>",
    "student": "boolean",
    "has_analytics_title": "boolean",
    "has_analytics_title_only": "boolean",
}
FACT_COLUMNS = tuple(FACT_TYPES)
SALARY = "annual_salary_usd"
LIST_COLUMNS = tuple(
    name for name, dtype in FACT_TYPES.items() if dtype.startswith("array")
)

# The survey tool adds these to every response; rows in a wave that match on both are exact duplicates.
STAMP_COLUMNS = ("respondent", "submitted_at")
FORM_KEY = ("year", *STAMP_COLUMNS)

# Respondent IDs are unique only within a year. The ID is first because Spark sorts fastest on high-cardinality columns.
RESPONDENT_KEY = ("respondent", "year")

FIRST_YEAR = 2017
EXPERIENCE_BUCKETS = ("0-2 years", "3-5 years", "6-10 years", "10+ years")
OTHER_EXPERIENCE = EXPERIENCE_BUCKETS[-1]
ADVANCED_DEGREES = ("Masters", "Advanced")
HOME_COUNTRY = "United States"


@dataclass(frozen=True, eq=False)
class Wave:
    """Schema and harmonisation rules for one survey year.

    Attributes:
        layout: Raw column names and types, in form order.
        sources: Source column for each question shared across waves. Questions that were not asked are omitted.
        experience_buckets: Exact-match answers for each bucket. Any other answer maps to ``OTHER_EXPERIENCE``.
        education_levels: Substrings that identify each level. The first matching level is used.
        refusal: The education answer that is treated as missing.
        refusal_is_fragment: Whether ``refusal`` is matched as a substring rather than exactly.
        student_marker: Substring of the study status that identifies a student.
        analytics_titles: Job titles classified as analytics.
        spaceless_titles: Whether spaces are removed from the titles before they are split.
    """

    year: int
    layout: Mapping[str, str]
    sources: Mapping[str, str]
    experience_buckets: Mapping[str, tuple[str, ...]]
    education_levels: Mapping[str, tuple[str, ...]]
    refusal: str
    refusal_is_fragment: bool
    student_marker: str
    analytics_titles: tuple[str, ...] = ()
    spaceless_titles: bool = False


def responses_table(year: int) -> str:
    """Return the name of the responses table for ``year``."""
    return f"survey_{year}_responses"


def questions_table(year: int) -> str:
    """Return the name of the question text table for ``year``."""
    return f"survey_{year}_questions"


def _build_layout(column_names: str, numbers: tuple[str, ...]) -> dict[str, str]:
    """Build a schema of ``STAMP_COLUMNS`` followed by the answer columns: double if in ``numbers``, else string."""
    answer_types = {
        name: "double" if name in numbers else "string" for name in column_names.split()
    }
    return {"respondent": "bigint", "submitted_at": "timestamp_ntz", **answer_types}


# The answer labels below are the ones printed on each year's form.

WAVE_2017 = Wave(
    year=2017,
    layout=_build_layout(
        """professional program_hobby country employment_status formal_education home_remote company_size
        years_coded_job developer_type other_title job_satisfaction have_worked_language want_work_language
        have_worked_database want_work_database i_d_e salary col_19_unnamed""",
        numbers=("salary",),
    ),
    sources={
        "respondent": "respondent",
        "submitted_at": "submitted_at",
        "country": "country",
        "company_size": "company_size",
        "titles": "developer_type",
        "written_title": "other_title",
        "experience": "years_coded_job",
        "annual_salary_usd": "salary",
        "education": "formal_education",
        "employment_status": "employment_status",
        "development_environments": "i_d_e",
        "development_languages_used": "have_worked_language",
        "development_languages_wanted": "want_work_language",
        "databases_used": "have_worked_database",
        "databases_wanted": "want_work_database",
        "study_status": "professional",
    },
    experience_buckets={
        "0-2 years": ("Less than a year", "1 to 2 years"),
        "3-5 years": ("2 to 3 years", "3 to 4 years", "4 to 5 years"),
        "6-10 years": (
            "5 to 6 years",
            "6 to 7 years",
            "7 to 8 years",
            "8 to 9 years",
            "9 to 10 years",
        ),
    },
    education_levels={
        "None": ("never completed",),
        "Primary": ("Primary",),
        "High School": ("Secondary",),
        "College": ("Bachelor",),
        "Some college": ("Some college",),
        "Masters": ("Master",),
        "Advanced": ("Doctoral", "Professional"),
    },
    refusal="I prefer not to answer",
    refusal_is_fragment=False,
    student_marker="Student",
    analytics_titles=("Datascientist", "Machinelearningspecialist"),
    spaceless_titles=True,
)

WAVE_2018 = Wave(
    year=2018,
    layout=_build_layout(
        """hobby country student employment formal_education company_size dev_type other_title years_coding_prof
        job_satisfaction converted_salary language_worked_with language_desire_next_year database_worked_with
        database_desire_next_year i_d_e operating_system age feedback""",
        numbers=("converted_salary",),
    ),
    sources={
        **WAVE_2017.sources,
        "titles": "dev_type",
        "experience": "years_coding_prof",
        "annual_salary_usd": "converted_salary",
        "employment_status": "employment",
        "development_languages_used": "language_worked_with",
        "development_languages_wanted": "language_desire_next_year",
        "databases_used": "database_worked_with",
        "databases_wanted": "database_desire_next_year",
        "study_status": "student",
    },
    experience_buckets={
        "0-2 years": ("0-2 years",),
        "3-5 years": ("3-5 years",),
        "6-10 years": ("6-8 years", "9-11 years"),
    },
    education_levels={
        **WAVE_2017.education_levels,
        "Some college": ("Some college", "Associate"),
        "Advanced": ("Doctoral", "Professional", "doctoral"),
    },
    refusal="prefer not to answer",
    refusal_is_fragment=True,
    student_marker="Yes",
    analytics_titles=(
        "Data or business analyst",
        "Data scientist or machine learning specialist",
    ),
)

WAVE_2019 = replace(
    WAVE_2018,
    year=2019,
    layout=_build_layout(
        """consent hobbyist employment country student ed_level org_size dev_type dev_type_other years_code_pro
        job_sat converted_comp work_week_hrs work_remote language_worked_with language_desire_next_year
        database_worked_with database_desire_next_year dev_environ op_sys age feedback""",
        numbers=("converted_comp", "work_week_hrs", "age"),
    ),
    sources={
        **WAVE_2018.sources,
        "company_size": "org_size",
        "written_title": "dev_type_other",
        "experience": "years_code_pro",
        "annual_salary_usd": "converted_comp",
        "education": "ed_level",
        "development_environments": "dev_environ",
    },
    # The published figures depend on the leading space in ' 8', which makes a plain '8' fall through to
    # '10+ years'. WAVE_2019_CORRECTED fixes this.
    experience_buckets={
        "0-2 years": ("Less than 1 year", "1", "2"),
        "3-5 years": ("3", "4", "5"),
        "6-10 years": ("6", "7", " 8", "9", "10"),
    },
    analytics_titles=(*WAVE_2018.analytics_titles, "Engineer, data"),
)

WAVE_2019_CORRECTED = replace(
    WAVE_2019,
    experience_buckets={
        **WAVE_2019.experience_buckets,
        "6-10 years": ("6", "7", "8", " 8", "9", "10"),
    },
)

# 2020 reuses the 2019 form. Its analytics titles have not been defined yet.
WAVE_2020 = replace(WAVE_2019, year=2020, analytics_titles=())

# Years before FIRST_YEAR share a short form without STAMP_COLUMNS. Its source columns are the verbatim headers.
_EARLY_SOURCES = {
    "country": "Where do you live?",
    "company_size": "Size of Employer",
    "titles": "Your role, roughly",
    "experience": "Years in the trade",
    "development_languages_used": "Tools you know",
    "annual_salary_usd": "Pay_USD",
}
EARLY_WAVE = replace(
    WAVE_2017,
    year=FIRST_YEAR - 1,
    layout={
        header: "double" if question == SALARY else "string"
        for question, header in _EARLY_SOURCES.items()
    },
    sources=_EARLY_SOURCES,
    analytics_titles=(),
)

WAVES = (WAVE_2017, WAVE_2018, WAVE_2019)
CORRECTED_WAVES = (WAVE_2017, WAVE_2018, WAVE_2019_CORRECTED)
QUESTION_TYPES = {
    question: WAVE_2017.layout[source] for question, source in WAVE_2017.sources.items()
}
COMMON_QUESTIONS = tuple(QUESTION_TYPES)

NAMED_WAVES = {
    **{str(wave.year): wave for wave in (*WAVES, WAVE_2020)},
    "2019-corrected": WAVE_2019_CORRECTED,
}
