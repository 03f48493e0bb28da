"""The six standard analyses: who works in analytics, and how they differ from other developers.

Each operates on fact rows, so it runs on either the stored fact table or the raw waves. When given a warehouse,
a job reads the fact table stored there, so its results include added waves and corrections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.shares import rounded_percent, share
from wavetally.operators.quantiles import LOWER_MEDIAN, order_statistics
from wavetally.plans.facts import read_current_facts
from wavetally.waves import ADVANCED_DEGREES, HOME_COUNTRY

# Up to and including this year, the survey didn't ask students for their job titles.
LAST_YEAR_WITHOUT_STUDENT_TITLES = 2017


def _has_analytics_title() -> Column:
    return F.col("has_analytics_title")


def count_titles(facts: DataFrame) -> DataFrame:
    """Return yearly counts and percentages of respondents with an analytics title, alone or with other titles."""
    counts = {
        "analytics_titles": F.count_if(_has_analytics_title()),
        "analytics_and_other_titles": F.count_if(_has_analytics_title())
        - F.count_if("has_analytics_title_only"),
        "analytics_titles_only": F.count_if("has_analytics_title_only"),
    }
    return facts.groupBy("year").agg(
        F.count("*").alias("total_respondents"),
        *(count.alias(name) for name, count in counts.items()),
        *(
            rounded_percent(count, F.count("*")).alias(f"percent_{name}")
            for name, count in counts.items()
        ),
    )


def median_salaries(facts: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Compute the lower median salary in one country per year, with and without an analytics title."""
    country_facts = facts.filter(F.col("country") == country)
    medians = order_statistics(
        country_facts,
        ["year", "has_analytics_title"],
        "annual_salary_usd",
        {"median": LOWER_MEDIAN},
    )
    return medians.groupBy("year").agg(
        F.max(F.when(_has_analytics_title(), F.col("median"))).alias(
            "with_analytics_roles"
        ),
        F.max(F.when(~_has_analytics_title(), F.col("median"))).alias(
            "without_analytics_roles"
        ),
    )


def advanced_degree_shares(facts: DataFrame) -> DataFrame:
    """Compute the fraction with a master's or higher degree per year, with and without an analytics title."""
    has_advanced_degree = F.col("education_level").isin(*ADVANCED_DEGREES)

    def compute_degree_share(in_cohort: Column) -> Column:
        return share(F.count_if(in_cohort & has_advanced_degree), F.count_if(in_cohort))

    return facts.groupBy("year").agg(
        compute_degree_share(_has_analytics_title()).alias(
            "percent_analytics_with_advanced_degrees"
        ),
        compute_degree_share(~_has_analytics_title()).alias(
            "percent_without_analytics_with_advanced_degrees"
        ),
    )


def count_employment(facts: DataFrame) -> DataFrame:
    """Count respondents per year and employment status. The null status group has a count of 0."""
    return facts.groupBy("year", "employment_status").agg(
        F.count("employment_status").alias("respondants")
    )


def student_title_shares(facts: DataFrame) -> DataFrame:
    """Compute the fractions of students with and without an analytics title, ordered by year."""
    return (
        facts.filter(
            F.col("student") & (F.col("year") > LAST_YEAR_WITHOUT_STUDENT_TITLES)
        )
        .groupBy("year")
        .agg(
            share(F.count_if(_has_analytics_title()), F.count("*")).alias(
                "students_with_analytics_titles"
            ),
            share(F.count_if(~_has_analytics_title()), F.count("*")).alias(
                "students_without_analytics_titles"
            ),
        )
        .orderBy("year")
    )


def count_experience(facts: DataFrame) -> DataFrame:
    """Count respondents per experience bucket with and without an analytics title, latest year first."""
    return (
        facts.filter(F.col("years_professional_experience").isNotNull())
        .groupBy("year", "years_professional_experience")
        .agg(
            F.count_if(_has_analytics_title()).alias("with_analytics_title"),
            F.count_if(~_has_analytics_title()).alias("without_analytics_title"),
        )
        .orderBy(F.desc("year"), "years_professional_experience")
    )


def analytics_titles_per_year(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report how many respondents hold an analytics title each year, alone or with other titles."""
    columns = "year", "has_analytics_title", "has_analytics_title_only"
    return count_titles(read_current_facts(spark, data_dir, warehouse, *columns))


def analytics_salary_per_year(
    spark: SparkSession,
    data_dir: str,
    country: str = HOME_COUNTRY,
    warehouse: str | None = None,
) -> DataFrame:
    """Report the median salary in one country each year, with and without an analytics title."""
    columns = "year", "country", "has_analytics_title", "annual_salary_usd"
    return median_salaries(
        read_current_facts(spark, data_dir, warehouse, *columns), country
    )


def analytics_titles_by_education_level(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report the share of respondents with an advanced degree each year, with and without an analytics title."""
    columns = "year", "has_analytics_title", "education_level"
    return advanced_degree_shares(
        read_current_facts(spark, data_dir, warehouse, *columns)
    )


def employment_status_per_year(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report respondent counts per year and employment status."""
    return count_employment(
        read_current_facts(spark, data_dir, warehouse, "year", "employment_status")
    )


def students_with_analytics_titles_per_year(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report the share of students with and without an analytics title, for the years in which they were asked."""
    return student_title_shares(
        read_current_facts(
            spark, data_dir, warehouse, "year", "student", "has_analytics_title"
        )
    )


def years_experience_per_type_of_role(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report respondent counts per year and experience bucket, with and without an analytics title."""
    columns = "year", "years_professional_experience", "has_analytics_title"
    return count_experience(read_current_facts(spark, data_dir, warehouse, *columns))
