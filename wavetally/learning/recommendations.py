"""Recommend languages to learn next, using association rules from used languages to wanted languages.

A rule scores a candidate by its share of the new languages wanted by one language's users. A candidate's total is the
sum of its rules over every language a respondent uses, with no minimum support or confidence. Ties are broken by
popularity, and short lists are padded with the most wanted languages. Recommendations are computed once per distinct
set of used languages, by a join with the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.lists import SEPARATOR, choices, canonical_set_label
from wavetally.functions.shares import share
from wavetally.learning.features import read_examples, report_metrics
from wavetally.operators.choices import (
    LANGUAGES_USED,
    LANGUAGES_WANTED,
    count_pairs,
    gained_languages,
)
from wavetally.operators.combine import (
    broadcast_if_small,
    lookup_join,
    with_group_totals,
)
from wavetally.operators.ordering import top_per_group
from wavetally.session import checkpoint, run_steps_concurrently
from wavetally.sinks.warehouse import Warehouse
from wavetally.waves import FORM_KEY

# Sentinel added to every set of used languages. Its rules rank candidates by overall popularity.
_WILDCARD_LANGUAGE = ""

# Smoothing term added to each rule's denominator, so a rare language cannot produce a strong rule.
_SMOOTHING_COUNT = 10


def _used_languages_with_wildcard() -> Column:
    return F.array_append(F.split("used", SEPARATOR), _WILDCARD_LANGUAGE)


def _fit_association_rules(train_forms: DataFrame) -> DataFrame:
    """Return all rules as ``language``, ``candidate``, ``score`` and ``popularity`` (forms wanting the candidate).

    Scores are scaled by 1e6 and stored as integers, so totals and rankings don't depend on summation order.
    """
    pairs = count_pairs(
        train_forms, [], _used_languages_with_wildcard(), F.col("gains")
    )
    pairs = pairs.selectExpr("left AS language", "right AS candidate", "together")
    score = F.floor(1e6 * F.col("together") / (F.col("wishes") + _SMOOTHING_COUNT))
    rules = with_group_totals(pairs, ["language"], F.sum("together").alias("wishes"))
    is_wildcard = F.col("language") == _WILDCARD_LANGUAGE
    rules = with_group_totals(
        rules,
        ["candidate"],
        F.max(F.when(is_wildcard, F.col("together"))).alias("popularity"),
    )
    return rules.select(
        "language",
        "candidate",
        "popularity",
        F.when(~is_wildcard, score).alias("score"),
    )


def _recommend_languages(
    language_sets: DataFrame, rules: DataFrame, count: int
) -> DataFrame:
    """Return the top unused languages per ``used`` set, ranked by score (``advice``) and popularity (``baseline``)."""
    candidates = (
        language_sets.withColumn("languages", _used_languages_with_wildcard())
        .withColumn("language", F.explode("languages"))
        .join(broadcast_if_small(rules), "language")
        .filter(
            f"(place IS NULL OR place < size(languages) + {count}) AND NOT array_contains(languages, candidate)"
        )
    )
    scored = candidates.groupBy(*language_sets.columns, "candidate").agg(
        F.zeroifnull(F.sum("score")).alias("score"),
        F.max("popularity").alias("popularity"),
    )
    sort_keys = {
        "advice": F.struct(-F.col("score"), -F.col("popularity"), "candidate"),
        "baseline": F.struct(-F.col("popularity"), "candidate"),
    }
    rankings = {
        name: F.sort_array(F.collect_list(key))["candidate"]
        for name, key in sort_keys.items()
    }
    return scored.groupBy(*language_sets.columns).agg(
        *(F.slice(rankings[name], 1, count).alias(name) for name in sort_keys)
    )


def recommend_languages(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, count: int = 3
) -> DataFrame:
    """Recommend the top ``count`` new languages for every form that lists at least one used language.

    ``language_model_quality`` stores the hit rate (how often a held-out form wanted one of them), for both
    the model and a baseline that recommends the most wanted languages.
    """
    languages = read_examples(spark, data_dir, LANGUAGES_USED, LANGUAGES_WANTED).select(
        *FORM_KEY,
        "held_out",
        canonical_set_label(choices(LANGUAGES_USED)).alias("used"),
        gained_languages().alias("gains"),
    )
    forms = checkpoint(languages).filter("used <> ''")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rules, language_sets = run_steps_concurrently(
        spark,
        lambda: _fit_association_rules(forms.filter("NOT held_out")),
        lambda: checkpoint(forms.groupBy("used").agg(F.count("*").alias("forms"))),
    )
    # Only the wildcard rules are ranked (``place``) and truncated. This is safe because they don't affect scores, and
    # a set's ``count`` most wanted unused languages rank within ``count`` plus the number of languages in the set.
    max_rank = (
        language_sets.agg(
            F.zeroifnull(F.max(F.size(_used_languages_with_wildcard())))
        ).first()[0]
        + count
    )
    is_wildcard = F.col("language") == _WILDCARD_LANGUAGE
    most_wanted = top_per_group(
        rules.filter(is_wildcard),
        ["language"],
        [F.desc("popularity"), "candidate"],
        max_rank,
    )
    pruned_rules = checkpoint(
        rules.filter(~is_wildcard).unionByName(most_wanted, allowMissingColumns=True)
    )
    # The join fans each set out to one row per matching rule, so use more partitions than the input size suggests.
    recommendations = lookup_join(
        forms,
        _recommend_languages(
            language_sets.repartition(num_partitions, "used"), pruned_rules, count
        ),
        ["used"],
        "forms",
        "left",
    )

    def hit_rate(column_name: str) -> Column:
        return share(F.count_if(F.arrays_overlap("gains", column_name)), F.count("*"))

    metrics = recommendations.filter("held_out AND size(gains) > 0").agg(
        F.count("*").alias("held_out_forms"),
        hit_rate("advice").alias("hit_rate"),
        hit_rate("baseline").alias("baseline_hit_rate"),
    )
    report_metrics(Warehouse(spark, warehouse), "language_model_quality", metrics)
    return recommendations.select(
        "*", F.posexplode("advice").alias("position", "language_name")
    ).select(
        *FORM_KEY, (F.col("position") + 1).alias("place"), "held_out", "language_name"
    )
