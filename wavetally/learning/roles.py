"""Identify analytics respondents who did not select an analytics title."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavetally.functions.lists import choices
from wavetally.functions.shares import share
from wavetally.learning.features import (
    BACKGROUND_COLUMNS,
    UNLIMITED_ITERATIONS,
    fit_vocabulary,
    read_examples,
    report_metrics,
    traits,
)
from wavetally.operators.choices import STACK_LISTS, count_choices
from wavetally.operators.combine import (
    broadcast_if_small,
    join_groups,
    with_wave_totals,
)
from wavetally.operators.text_coding import classify_texts, normalise_text, trigrams
from wavetally.session import checkpoint
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_answers
from wavetally.waves import FORM_KEY, WAVES

# Convergence tolerance: training stops when the gradient is this small relative to the loss.
TOLERANCE = 1e-3

# A title is assumed to come from another wave's form if its share of selections is this many times greater there.
RARE_TITLE_RATIO = 20


def _with_predicted_probability(forms: DataFrame) -> DataFrame:
    """Add a logistic regression ``score``, or the smoothed base rate if the training set has fewer than two classes."""
    train_filter = "label IS NOT NULL AND NOT held_out"
    train_count, positive_count = (
        forms.filter(train_filter).agg(F.count("*"), F.count_if("label")).first()
    )
    if positive_count in (0, train_count):
        return forms.withColumn(
            "score", F.lit((positive_count + 0.5) / (train_count + 1))
        )
    vectors = (
        fit_vocabulary(forms.filter(train_filter))
        .transform(forms)
        .withColumn("target", F.col("label").cast("double"))
    )
    estimator = LogisticRegression(
        labelCol="target",
        regParam=10 / train_count,
        maxIter=UNLIMITED_ITERATIONS,
        tol=TOLERANCE,
    )
    return (
        estimator.fit(vectors.filter(train_filter))
        .transform(vectors)
        .withColumn("score", vector_to_array("probability")[1])
    )


def _compute_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration metrics, with scores grouped into 10,001 bins."""
    score_bins = scored.groupBy(F.round("score", 4).alias("step")).agg(
        F.count_if("label").alias("hits"),
        F.count_if(~F.col("label")).alias("misses"),
        F.sum("score").alias("scores"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - F.col("misses") / 2
    total_count = F.sum("hits") + F.sum("misses")
    return score_bins.withColumn("outscored", negatives_below).agg(
        F.zeroifnull(total_count).alias("held_out_forms"),
        share(
            share(F.expr("sum(hits * outscored)"), F.sum("hits")), F.sum("misses")
        ).alias("area_under_roc"),
        share(F.sum("scores"), total_count).alias("mean_score"),
        share(F.sum("hits"), total_count).alias("true_share"),
    )


def predict_analytics_title(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict the probability of an analytics title from tools and background, including for forms with no title.

    ``title_model_quality`` stores ROC AUC and calibration metrics on the holdout set.
    """
    tool_columns = list(STACK_LISTS.values())
    label = F.when(F.size(choices("titles")) > 0, F.col("has_analytics_title"))
    examples = read_examples(
        spark,
        data_dir,
        "titles",
        "has_analytics_title",
        *BACKGROUND_COLUMNS,
        *tool_columns,
    )
    forms = checkpoint(
        examples.select(
            *FORM_KEY,
            label.alias("label"),
            "held_out",
            traits(BACKGROUND_COLUMNS, tool_columns),
        )
    )
    scored = _with_predicted_probability(forms)
    metrics = _compute_ranking_metrics(scored.filter("label IS NOT NULL AND held_out"))
    report_metrics(Warehouse(spark, warehouse), "title_model_quality", metrics)
    return scored.select(*FORM_KEY, "label", "held_out", "score")


def _is_analytics_title(title: Column) -> Column:
    return reduce(
        or_,
        (
            (F.col("year") == wave.year) & title.isin(*wave.analytics_titles)
            for wave in WAVES
        ),
    )


def _get_canonical_titles(answers: DataFrame) -> DataFrame:
    """Return each year's titles, with no minimum count, as normalised text (``letters``) and a canonical ``label``.

    The label is the spelling that the wave declares as an analytics title, or else the most common one.
    """
    is_declared = _is_analytics_title(F.col("choice")).alias("is_declared")
    titles = (
        count_choices(answers, ["year"], ["titles"])
        .groupBy("year", normalise_text(F.col("choice")).alias("letters"))
        .agg(
            F.max(F.struct(is_declared, "responses", "choice")).alias("usual"),
            F.sum("responses").alias("responses"),
        )
    )
    wave_share = F.col("responses") / F.col("ticks")
    return (
        with_wave_totals(titles, F.sum("responses").alias("ticks"))
        .withColumn("top_share", F.max(wave_share).over(Window.partitionBy("letters")))
        .filter(
            F.col("usual.is_declared")
            | (wave_share * RARE_TITLE_RATIO > F.col("top_share"))
        )
        .select("year", "letters", F.col("usual.choice").alias("label"))
    )


def code_write_in_titles(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.25
) -> DataFrame:
    """Map each year's write-in job titles to its predefined titles, so write-in analytics roles are counted.

    Many respondents who write in a title also select predefined ones, and those forms are the training
    examples. Texts are compared by character trigrams to tolerate typos and extra words. Returns one row per
    year and ``written_title``. ``coded_title`` is null below ``min_confidence``, and ``added_analytics``
    counts the responses that have an analytics title only because of this mapping.
    """
    answers = read_answers(
        spark,
        data_dir,
        "year",
        "respondent",
        "titles",
        "written_title",
        "has_analytics_title",
    )
    canonical_titles = checkpoint(_get_canonical_titles(answers))
    write_ins = checkpoint(
        answers.filter("trim(written_title) <> ''").withColumnRenamed(
            "written_title", "text"
        )
    )
    cooccurrences = (
        write_ins.withColumn("choice", F.explode(choices("titles")))
        .withColumn("letters", normalise_text(F.col("choice")))
        .transform(
            join_groups, broadcast_if_small(canonical_titles), ["year", "letters"]
        )
        .groupBy("year", "text", "label")
        .agg(F.count_distinct("respondent").alias("weight"))
    )
    examples = cooccurrences.unionByName(
        canonical_titles.selectExpr("year", "label", "label AS text", "1L AS weight")
    )
    texts = write_ins.groupBy("year", "text").agg(
        F.count("*").alias("responses"),
        F.count_if(~F.col("has_analytics_title")).alias("uncounted"),
    )
    coded_title = F.when(F.col("confidence") >= min_confidence, F.col("label"))
    is_analytics = _is_analytics_title(coded_title)
    return texts.join(
        classify_texts(texts, examples, "year", trigrams), ["year", "text"], "left"
    ).select(
        "year",
        F.col("text").alias("written_title"),
        coded_title.alias("coded_title"),
        F.zeroifnull("confidence").alias("confidence"),
        F.coalesce(is_analytics, F.lit(False)).alias("is_analytics"),
        "responses",
        F.when(is_analytics, F.col("uncounted")).otherwise(0).alias("added_analytics"),
    )
