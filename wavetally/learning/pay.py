"""Salary regression and imputation of missing salaries."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.learning.features import (
    BACKGROUND_COLUMNS,
    UNLIMITED_ITERATIONS,
    fit_vocabulary,
    read_examples,
    report_metrics,
    traits,
)
from wavetally.operators.combine import lookup_join
from wavetally.operators.fixed_effects import fit_fixed_effects
from wavetally.session import checkpoint
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_facts
from wavetally.waves import ADVANCED_DEGREES, EXPERIENCE_BUCKETS, FORM_KEY, SALARY

# Salaries outside this range are assumed to be for the wrong pay period, or joke responses.
VALID_SALARY_RANGE = (1_000.0, 1_000_000.0)

PAY_PREDICTORS = (*BACKGROUND_COLUMNS, "country", "has_analytics_title")

# Convergence tolerance: training stops when the gradient is this small relative to the loss.
TOLERANCE = 1e-2


def salary_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly analytics pay premium, controlling for country, experience, education and student status.

    A coefficient is a difference in log salary: 0.1 means about 10% more. Experience is relative to the
    lowest bucket. A year with collinear terms has null coefficients.
    """
    experience = "years_professional_experience"
    facts = read_facts(
        spark,
        data_dir,
        "year",
        "country",
        SALARY,
        experience,
        "education_level",
        "student",
        "has_analytics_title",
    )
    terms = {
        "analytics": F.col("has_analytics_title"),
        "student": F.col("student"),
        "advanced_degree": F.col("education_level").isin(*ADVANCED_DEGREES),
        **{bucket: F.col(experience) == bucket for bucket in EXPERIENCE_BUCKETS[1:]},
    }
    valid_facts = facts.dropna(subset=["country", experience]).filter(
        F.col(SALARY).between(*VALID_SALARY_RANGE)
    )
    return fit_fixed_effects(
        valid_facts, "year", "country", terms, F.log(SALARY)
    ).withColumnRenamed("rows", "responses")


def _with_log_salary_prediction(forms: DataFrame, train_count: int) -> DataFrame:
    """Add the ``prediction`` of a ridge regression trained on the ``train_count`` forms where ``teaches`` is true.

    Forms are first grouped by all predictors. The model is fitted on the group means and scores each group once.
    """
    train_label = F.when(F.col("teaches"), F.col("log_salary"))
    profiles = forms.groupBy(*PAY_PREDICTORS).agg(
        F.avg(train_label).alias("label"),
        F.count(train_label).alias("examples"),
        F.count("*").alias("forms"),
    )
    profiles = checkpoint(profiles.select("*", traits(PAY_PREDICTORS, [])))
    vectors = fit_vocabulary(profiles.filter("examples > 0")).transform(profiles)
    ridge = LinearRegression(
        weightCol="examples",
        solver="l-bfgs",
        regParam=0.5 / train_count,
        maxIter=UNLIMITED_ITERATIONS,
        tol=TOLERANCE,
    )
    predictions = ridge.fit(vectors.filter("examples > 0")).transform(vectors)
    return lookup_join(
        forms,
        predictions.select(*PAY_PREDICTORS, "forms", "prediction"),
        PAY_PREDICTORS,
        "forms",
    )


def impute_salaries(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict each form's salary from its other answers, and impute missing or out-of-range values.

    ``salary_model_quality`` stores the mean absolute error in log salary on the holdout set, for both
    the model and a baseline that always predicts the median.
    """
    min_salary, max_salary = VALID_SALARY_RANGE
    salary = F.when(F.col(SALARY).between(min_salary, max_salary), F.col(SALARY))
    forms = checkpoint(
        read_examples(spark, data_dir, SALARY, *PAY_PREDICTORS)
    ).withColumns(
        {
            "salary": salary,
            "log_salary": F.log(salary),
            "teaches": salary.isNotNull() & ~F.col("held_out"),
        }
    )
    train_count, median = (
        forms.filter("teaches")
        .agg(F.count("*"), F.percentile_approx("log_salary", 0.5))
        .first()
    )
    scored = _with_log_salary_prediction(forms, train_count) if train_count else forms
    estimate = (
        F.exp("prediction")
        if train_count
        else F.lit(math.sqrt(min_salary * max_salary))
    )
    predictions = scored.withColumn(
        "predicted_salary",
        F.least(F.greatest(estimate, F.lit(min_salary)), F.lit(max_salary)),
    )
    metrics = predictions.filter("salary IS NOT NULL AND held_out").agg(
        F.count("*").alias("held_out_forms"),
        F.avg(F.abs(F.log("predicted_salary") - F.col("log_salary"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.lit(median) - F.col("log_salary"))).alias("baseline_error"),
    )
    report_metrics(Warehouse(spark, warehouse), "salary_model_quality", metrics)
    return predictions.select(
        *FORM_KEY,
        "held_out",
        "predicted_salary",
        F.coalesce("salary", "predicted_salary").alias("filled_salary"),
        F.isnull("salary").alias("imputed"),
    )
