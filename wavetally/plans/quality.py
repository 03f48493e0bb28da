"""Data quality checks that a survey wave should pass before its metrics are published."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.lists import holds_any
from wavetally.functions.names import quoted
from wavetally.functions.shares import share
from wavetally.operators.combine import lookup_join, union_by_year, with_group_totals
from wavetally.operators.harmonise import split_lists
from wavetally.operators.profile import column_positions, row_to_string_array
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_answers, read_facts, read_responses
from wavetally.waves import (
    FACT_COLUMNS,
    LIST_COLUMNS,
    OTHER_EXPERIENCE,
    RESPONDENT_KEY,
    STAMP_COLUMNS,
)

SINGLE_CHOICE_QUESTIONS = (
    "country",
    "company_size",
    "employment_status",
    "education",
    "experience",
    "study_status",
)


def _row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    return {
        "no_country": F.col("country").isNull() | (F.col("country") == ""),
        "salary_not_positive": F.col("annual_salary_usd") <= 0,
        "empty_list_piece": reduce(
            or_, (holds_any(name, [""]) for name in LIST_COLUMNS)
        ),
    }


def _failure_counts() -> dict[str, Column]:
    """Return an expression per check that counts how many of a form's identical ``copies`` fail it."""
    copies = F.col("copies")
    return {
        "exact_copy": copies - 1,
        "resubmission": F.expr("bigint(submitted_at < last_sent)"),
        **{
            name: F.when(condition, copies) for name, condition in _row_checks().items()
        },
    }


def _with_submission_range(forms: DataFrame) -> DataFrame:
    """Add each respondent's ``first_sent`` and ``last_sent`` times, which are null if they have only one row."""
    submission_ranges = (
        forms.groupBy(*RESPONDENT_KEY)
        .agg(
            F.count("*").alias("rows_sent"),
            F.min("submitted_at").alias("first_sent"),
            F.max("submitted_at").alias("last_sent"),
        )
        .filter("rows_sent > 1")
    )
    return lookup_join(
        forms, submission_ranges, RESPONDENT_KEY, row_count="rows_sent", how="left"
    )


def _find_invalid_forms(answers: DataFrame) -> DataFrame:
    """Return one row per form and failed ``check_name``. Valid rows are filtered out before counting duplicates."""
    failure_counts = _failure_counts()
    return (
        _with_submission_range(answers)
        .filter(reduce(or_, _row_checks().values(), F.col("last_sent").isNotNull()))
        .groupBy(*answers.columns, "last_sent")
        .agg(F.count("*").alias("copies"))
        .withColumns(failure_counts)
        .unpivot(answers.columns, list(failure_counts), "check_name", "failing")
        .filter("failing > 0")
        .transform(split_lists)
    )


def fact_quality_checks(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the number of failing rows per year and check to ``quality_checks``.

    Failing rows are written to ``quality_quarantine`` with the check name. Duplicates are stored once per
    form, and ``failing`` is the number of rows that each quarantined row represents.
    """
    tables = Warehouse(spark, warehouse)
    answers = read_answers(spark, data_dir, *FACT_COLUMNS, "submitted_at")
    quarantine = tables.replace("quality_quarantine", _find_invalid_forms(answers))
    failures = quarantine.groupBy("year", "check_name").agg(
        F.sum("failing").alias("failing")
    )
    results = (
        answers.groupBy("year")
        .agg(F.count("*").alias("total_rows"))
        .withColumn("check_name", F.explode(F.lit(list(_failure_counts()))))
        .join(failures, ["year", "check_name"], "left")
        .fillna({"failing": 0})
        .withColumn("passed", F.col("failing") == 0)
    )
    return tables.replace("quality_checks", results)


def unmapped_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw answers that fall through to the default branch of the education and experience mappings.

    An education answer is flagged when no rule matches it. An experience answer is flagged when it is
    mapped to ten years or more but contains no number, or its first number is below ten.
    """
    facts = read_facts(
        spark,
        data_dir,
        "year",
        "education",
        "education_is_unmapped",
        "experience",
        "years_professional_experience",
    )
    is_ten_or_more = F.col("experience").rlike(r"\A[^0-9]*+0*+[1-9][0-9]")
    unmapped_columns = {
        "education": F.when(F.col("education_is_unmapped"), F.col("education")),
        "experience": F.when(
            (F.col("years_professional_experience") == OTHER_EXPERIENCE)
            & ~is_ten_or_more,
            F.col("experience"),
        ),
    }
    mapped_to = F.when(F.col("question") == "experience", OTHER_EXPERIENCE).otherwise(
        F.col("answer")
    )
    return (
        facts.withColumns(unmapped_columns)
        .unpivot("year", list(unmapped_columns), "question", "answer")
        .dropna()
        .groupBy("year", "question", "answer", mapped_to.alias("mapped_to"))
        .agg(F.count("*").alias("responses"))
    )


def duplicate_answer_sets(
    spark: SparkSession, data_dir: str, min_answers: int = 10
) -> DataFrame:
    """Find identical forms submitted under different respondent IDs, a sign of ballot stuffing.

    Only forms with at least ``min_answers`` answers are considered. They are first grouped by hash to keep the
    shuffle small. The few that share a hash with another respondent are then compared by their exact answers.
    """

    def hash_eligible_forms(responses: DataFrame) -> DataFrame:
        answers = responses.drop(*STAMP_COLUMNS)
        answer_count = F.expr(
            " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in answers.columns)
        )
        digest = F.xxhash64(*map(quoted, answers.columns)).alias("digest")
        return responses.filter(answer_count >= min_answers).select(
            "respondent", digest, row_to_string_array(answers).alias("texts")
        )

    forms = union_by_year(read_responses(spark, data_dir), hash_eligible_forms)
    join_keys = ["year", "digest"]
    digest_counts = forms.groupBy(*join_keys).agg(
        F.count("*").alias("forms"),
        (F.min("respondent") < F.max("respondent")).alias("is_shared"),
    )
    return (
        lookup_join(
            forms, digest_counts.filter("forms > 1"), join_keys, "forms", sparse=True
        )
        .filter("is_shared")
        .groupBy("year", "texts", "respondent")
        .count()
        .groupBy("year", "texts")
        .agg(
            F.min("respondent").alias("first_respondent"),
            F.max("respondent").alias("last_respondent"),
            F.count("*").alias("respondents"),
            F.sum("count").alias("responses"),
        )
        .filter("respondents > 1")
        .drop("texts")
    )


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each question's answer changes on resubmission, a sign that the question is unclear.

    Compares the first and latest forms of all ``resubmitters``. ``agreement`` is the share who ``kept``
    their answer among those who answered both times.
    """
    waves = read_responses(spark, data_dir)
    forms = union_by_year(
        waves,
        lambda responses: responses.select(
            *STAMP_COLUMNS, row_to_string_array(responses).alias("texts")
        ),
    )

    def get_answers_at(time_column: str) -> Column:
        return F.any_value(
            F.when(F.col("submitted_at") == F.col(time_column), F.col("texts")),
            ignoreNulls=True,
        )

    before = F.col("before")
    after = F.get("latest", "ordinal")
    return (
        _with_submission_range(forms)
        .filter("first_sent < last_sent AND submitted_at IN (first_sent, last_sent)")
        .groupBy(*RESPONDENT_KEY)
        .agg(
            get_answers_at("first_sent").alias("first"),
            get_answers_at("last_sent").alias("latest"),
        )
        .select("year", "latest", F.posexplode("first").alias("ordinal", "before"))
        .groupBy("year", "ordinal")
        .agg(
            F.count("*").alias("resubmitters"),
            F.count_if(before == after).alias("kept"),
            F.count_if(before != after).alias("changed"),
            F.count_if(before.isNull() & after.isNotNull()).alias("added"),
            F.count_if(before.isNotNull() & after.isNull()).alias("withdrawn"),
        )
        .join(F.broadcast(column_positions(spark, waves)), ["year", "ordinal"])
        .filter(~F.col("column_name").isin(*STAMP_COLUMNS))
        .select(
            "year",
            "column_name",
            "resubmitters",
            "kept",
            "changed",
            "added",
            "withdrawn",
        )
        .withColumn("agreement", share("kept", F.col("kept") + F.col("changed")))
    )


def answer_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers that differ only in case, accents or whitespace, and pair each with the most frequent spelling.

    All analyses match answers exactly, so each variant either forms a separate group or is missed by a mapping.
    """
    normalised_answer = F.trim(F.regexp_replace("answer", r"(?U)\s+", " "))
    counts = (
        read_answers(spark, data_dir, "year", *SINGLE_CHOICE_QUESTIONS)
        .unpivot("year", None, "question", "answer")
        .dropna()
        .groupBy("year", "question", "answer")
        .agg(F.count("*").alias("responses"))
        .withColumn("wording", F.collate(normalised_answer, "UNICODE_CI_AI"))
    )
    canonical_answer = F.min_by(
        "answer", F.struct(-F.col("responses"), "answer")
    ).alias("usual_answer")
    canonical_count = F.max("responses").alias("usual_responses")
    spellings = with_group_totals(
        counts, ["year", "question", "wording"], canonical_answer, canonical_count
    )
    return spellings.filter("answer <> usual_answer").drop("wording")
