"""Classify short texts by the terms they share with labelled examples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.operators.choices import optimiser_barrier
from wavetally.operators.combine import join_groups, with_group_totals
from wavetally.session import checkpoint

# Pseudocount added to the denominators, so a term seen in a single example carries little weight.
_CONFIDENCE_SMOOTHING = 1.0

# A term is informative for a label if it closes at least this fraction of the gap between the label's prior
# and 1. This limits each term to at most ten labels, regardless of label cardinality.
MIN_LIFT = 0.1


def words(text: Column) -> Column:
    """Tokenise a text into distinct lower-case words and numbers."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def normalise_text(text: Column) -> Column:
    """Lower-case a text and strip non-alphanumeric characters, so formatting variants compare equal."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")


def trigrams(text: Column) -> Column:
    """Return distinct character trigrams for typo-tolerant matching, ignoring case, whitespace and punctuation."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.concat(F.lit("^"), normalise_text(text), F.lit("$")), F.lit("(?=(...))")
        )
    )


def _compute_term_lifts(
    examples: DataFrame, group_col: str, tokenise: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``labels`` each ``term`` predicts, each with its ``lift``. Uninformative terms are dropped."""
    examples = checkpoint(examples)
    weight_sum = F.sum("weight").alias("weight")
    priors = with_group_totals(
        examples.groupBy(group_col, "label").agg(weight_sum),
        [group_col],
        F.sum("weight").alias("all"),
    )
    priors = priors.select(
        group_col,
        "label",
        (F.col("weight") / (F.col("all") + _CONFIDENCE_SMOOTHING)).alias("usual"),
    )
    term_weights = (
        examples.withColumn("term", F.explode(tokenise(F.col("text"))))
        .groupBy(group_col, "term", "label")
        .agg(weight_sum)
    )
    lift = F.expr(
        f"(weight - usual * total) / (1 - usual) / (total + {_CONFIDENCE_SMOOTHING})"
    )
    return (
        with_group_totals(
            term_weights, [group_col, "term"], F.sum("weight").alias("total")
        )
        .transform(join_groups, priors, [group_col, "label"])
        .filter(lift >= MIN_LIFT)
        .groupBy(group_col, "term")
        .agg(F.collect_list(F.struct("label", lift.alias("lift"))).alias("labels"))
    )


def classify_texts(
    texts: DataFrame,
    examples: DataFrame,
    group_col: str,
    tokenise: Callable[[Column], Column],
) -> DataFrame:
    """Predict a ``label`` and ``confidence`` for each ``text`` that has an informative term within its group.

    ``examples`` has a ``text``, a ``label`` and the ``weight`` of that pair. A term votes for a label with its
    squared lift over the label's prior, so terms common to all labels don't vote. ``confidence`` is the top
    label's share of the votes, multiplied by the fraction of the text's terms that are informative.
    """
    votes = (
        texts.select(
            group_col, "text", optimiser_barrier(terms=tokenise(F.col("text")))
        )
        .select(
            group_col,
            "text",
            F.size("terms").alias("terms"),
            F.explode("terms").alias("term"),
        )
        .transform(
            join_groups,
            _compute_term_lifts(examples, group_col, tokenise),
            [group_col, "term"],
        )
        .select(
            group_col,
            "text",
            (1 / (F.col("terms") * F.size("labels"))).alias("telling"),
            F.inline("labels"),
        )
        .groupBy(group_col, "text", "label")
        .agg(F.sum(F.pow("lift", 2)).alias("votes"), F.sum("telling").alias("telling"))
    )
    return votes.groupBy(group_col, "text").agg(
        F.min(F.struct(-F.round("votes", 9), "label"))["label"].alias("label"),
        F.round(F.max("votes") / F.sum("votes") * F.sum("telling"), 6).alias(
            "confidence"
        ),
    )
