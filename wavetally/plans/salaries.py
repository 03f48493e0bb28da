"""Salary distributions by country and other respondent attributes.

Zero, negative and implausible salaries are included unless a job says otherwise, as order statistics are
robust to outliers. Exact percentiles are always observed salaries and are never interpolated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.lists import choices
from wavetally.functions.resampling import resampled_median_position
from wavetally.functions.shares import share
from wavetally.operators.choices import DATABASES_USED, LANGUAGES_USED
from wavetally.operators.combine import lookup_join
from wavetally.operators.quantiles import (
    LOWER_MEDIAN,
    cumulative_counts,
    order_statistics,
    percentile,
)
from wavetally.session import checkpoint
from wavetally.sources.tables import read_answers
from wavetally.waves import HOME_COUNTRY, SALARY

MARKET = ("year", "country")

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000

# Common errors in reporting an annual salary, mapped to their correction factors. Assumes 50 paid weeks a year.
PERIOD_MISTAKES = {
    "given_in_thousands": 1000.0,
    "monthly_taken_as_yearly": 12.0,
    "yearly_taken_as_monthly": 1 / 12,
    "yearly_taken_as_weekly": 1 / 50,
}


def _read_salary_responses(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the responses with a non-null country and salary."""
    return read_answers(spark, data_dir, *MARKET, SALARY, *columns).dropna(
        subset=["country", SALARY]
    )


def salary_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary percentiles per country and year, with and without an analytics title."""
    positions = {f"p{percent}": percentile(percent) for percent in (10, 25, 50, 75, 90)}
    salaries = _read_salary_responses(spark, data_dir, "has_analytics_title")
    return order_statistics(
        salaries, [*MARKET, "has_analytics_title"], SALARY, positions, size="salaries"
    )


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per country, by year and across all years, using mergeable sketches."""
    percents = (10, 50, 90)
    estimates = F.percentile_approx(
        SALARY, [percent / 100 for percent in percents], SKETCH_ACCURACY
    )
    return (
        _read_salary_responses(spark, data_dir, "has_analytics_title")
        .withColumn(
            "wave", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("wave", "country", "has_analytics_title")
        .agg(
            F.count("*").alias("salaries"),
            *(
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def salary_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median salary for users of each language and database, along with their country's median."""
    list_columns = (LANGUAGES_USED, DATABASES_USED)
    # Also add every row to a group with a null list and choice, to compute the country median in the same pass.
    groups = F.array(
        F.expr(
            "named_struct('list_name', string(NULL), 'options', array(string(NULL)))"
        ),
        *(
            F.struct(F.lit(name).alias("list_name"), choices(name).alias("options"))
            for name in list_columns
        ),
    )
    exploded = (
        _read_salary_responses(spark, data_dir, *list_columns)
        .select(*MARKET, SALARY, F.inline(groups))
        .withColumn("choice", F.explode("options"))
    )
    medians = checkpoint(
        order_statistics(
            exploded,
            [*MARKET, "list_name", "choice"],
            SALARY,
            {"median_salary": LOWER_MEDIAN},
            "salaries",
        )
    )
    country_medians = medians.filter("list_name IS NULL").select(
        *MARKET, F.col("median_salary").alias("country_median")
    )
    return medians.filter("list_name IS NOT NULL").join(country_medians, list(MARKET))


def salary_gap_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median analytics and non-analytics salaries, stratified by year, country, experience and education."""
    attributes = ("years_professional_experience", "education_level")
    salaries = _read_salary_responses(
        spark, data_dir, *attributes, "has_analytics_title"
    ).dropna(subset=list(attributes))
    stratum_keys = [*MARKET, *attributes]
    medians = order_statistics(
        salaries,
        [*stratum_keys, "has_analytics_title"],
        SALARY,
        {"median": LOWER_MEDIAN},
        "count",
    )
    cohorts = {
        "with": F.col("has_analytics_title"),
        "without": ~F.col("has_analytics_title"),
    }
    return (
        medians.groupBy(*stratum_keys)
        .agg(
            *(
                F.max(F.when(condition, F.col(metric))).alias(f"{cohort}_{metric}")
                for metric in ("count", "median")
                for cohort, condition in cohorts.items()
            )
        )
        .dropna(subset=["with_count", "without_count"])
        .withColumn("gap", F.col("with_median") - F.col("without_median"))
    )


def salary_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each response's salary within its country and year. Ties get the same rank."""
    salaries = _read_salary_responses(spark, data_dir, "respondent")
    ranks = cumulative_counts(salaries, MARKET, SALARY).select(
        *MARKET,
        SALARY,
        "count",
        (F.col("size") - F.col("at_or_below") + 1).alias("place"),
        share("at_or_below", "size").alias("share_at_or_below"),
    )
    return lookup_join(salaries, ranks, [SALARY, *MARKET], row_count="count").select(
        "year", "respondent", "country", SALARY, "place", "share_at_or_below"
    )


def salary_outliers(
    spark: SparkSession, data_dir: str, min_salaries: int = 20, reach: float = 1.5
) -> DataFrame:
    """Find salaries more than ``reach`` interquartile ranges outside the quartiles of their country and year."""
    salaries = _read_salary_responses(spark, data_dir, "respondent")
    margin = reach * (F.col("q3") - F.col("q1"))
    fences = (
        order_statistics(
            salaries, MARKET, SALARY, {"q1": percentile(25), "q3": percentile(75)}
        )
        .filter(F.col("size") >= min_salaries)
        .withColumns(
            {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
        )
    )
    side = F.when(F.col(SALARY) < F.col("low_fence"), "low").when(
        F.col(SALARY) > F.col("high_fence"), "high"
    )
    return (
        lookup_join(salaries, fences, MARKET, row_count="size")
        .select(
            "year",
            "respondent",
            "country",
            SALARY,
            side.alias("side"),
            "low_fence",
            "high_fence",
        )
        .filter(F.col("side").isNotNull())
    )


def salary_period_mistakes(
    spark: SparkSession, data_dir: str, min_salaries: int = 20
) -> DataFrame:
    """Find salaries that were probably reported for the wrong pay period, and suggest a corrected amount.

    A ``mistake`` is inferred if correcting it brings the salary to between half and twice the median for the same
    year, country and experience. These rows can be corrected, whereas an outlier rule could only drop them.
    """
    peer_keys = [*MARKET, "years_professional_experience"]
    salaries = _read_salary_responses(
        spark, data_dir, "respondent", "years_professional_experience"
    ).filter(F.col(SALARY) > 0)
    medians = order_statistics(
        salaries, peer_keys, SALARY, {"peer_median": LOWER_MEDIAN}
    ).filter(F.col("size") >= min_salaries)
    peer_median = F.col("peer_median")

    def try_correction(mistake: str, factor: float) -> Column:
        corrected_salary = F.col(SALARY) * factor
        correction = F.struct(
            F.lit(mistake).alias("mistake"), corrected_salary.alias("meant_salary")
        )
        return F.when(
            corrected_salary.between(peer_median / 2, peer_median * 2), correction
        )

    return (
        lookup_join(salaries, medians, peer_keys, row_count="size")
        .withColumn(
            "repair",
            F.coalesce(
                *(try_correction(*mistake) for mistake in PERIOD_MISTAKES.items())
            ),
        )
        .filter("repair IS NOT NULL")
        .select("year", "respondent", "country", SALARY, "peer_median", "repair.*")
    )


def bootstrap_salary_medians(
    spark: SparkSession,
    data_dir: str,
    country: str = HOME_COUNTRY,
    resamples: int = 4_000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for a country's median salaries to see if the analytics gap is significant."""
    salaries = _read_salary_responses(spark, data_dir, "has_analytics_title").filter(
        F.col("country") == country
    )
    positions = {
        "median_salary": LOWER_MEDIAN,
        "low": resampled_median_position(0.025, resamples, seed),
        "high": resampled_median_position(0.975, resamples, seed),
    }
    return order_statistics(
        salaries, ["year", "has_analytics_title"], SALARY, positions, size="salaries"
    )
