"""Survey methodology: stratified follow-up sampling and weighting waves to a common distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavetally.functions.lists import UNSET
from wavetally.functions.shares import Z_95, share
from wavetally.operators.combine import join_groups, with_wave_totals
from wavetally.operators.ordering import latest_per_key, top_per_group
from wavetally.operators.raking import rake
from wavetally.session import checkpoint
from wavetally.sources.tables import read_facts
from wavetally.waves import FORM_KEY, RESPONDENT_KEY

RAKED_ATTRIBUTES = ("country", "years_professional_experience", "education_level")


def stratified_respondent_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a random sample of respondents from each country and year, with their sampling weights.

    Each respondent is assigned the country on their latest form. Each stratum is ordered by a seeded hash,
    so the sample is deterministic regardless of partitioning or task retries.
    """
    stratum_keys = ["year", "country"]
    forms = read_facts(spark, data_dir, *FORM_KEY, "country")
    respondents = latest_per_key(forms, RESPONDENT_KEY, ["submitted_at"])
    sort_hash = F.xxhash64(F.lit(seed), "year", "respondent")
    sample = top_per_group(
        respondents, stratum_keys, [sort_hash, "respondent"], per_stratum
    )
    stratum_sizes = respondents.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return join_groups(sample, stratum_sizes, stratum_keys).select(
        "year", "respondent", "country", "stratum_size", weight.alias("weight")
    )


def _pooled_targets(cells: DataFrame) -> DataFrame:
    """Compute targets per year, ``attribute`` and ``value``: the pooled distribution scaled to the year's row count."""
    marginals = (
        cells.unpivot(
            ["year", "responses"], list(RAKED_ATTRIBUTES), "attribute", "value"
        )
        .groupBy("year", "attribute", "value")
        .agg(F.sum("responses").alias("responses"))
        .withColumn(
            "pooled", F.sum("responses").over(Window.partitionBy("attribute", "value"))
        )
    )
    scale = F.sum("responses") / F.sum("pooled")
    return with_wave_totals(
        marginals, scale.alias("scale"), question="attribute"
    ).select(
        "year", "attribute", "value", (F.col("pooled") * F.col("scale")).alias("target")
    )


def rake_wave_weights(
    spark: SparkSession, data_dir: str, sweeps: int = 20
) -> DataFrame:
    """Compute raking weights that give every wave the same distribution of country, experience and education.

    This keeps weighted trends from merely reflecting changes in sample composition. Rows that match on all
    three attributes share a weight, so the fit runs on aggregated counts.
    """
    cells = checkpoint(
        read_facts(spark, data_dir, "year", *RAKED_ATTRIBUTES, "has_analytics_title")
        .fillna(UNSET, list(RAKED_ATTRIBUTES))
        .groupBy("year", *RAKED_ATTRIBUTES)
        .agg(
            F.count("*").alias("responses"),
            F.count_if("has_analytics_title").alias("analytics_titles"),
        )
    )
    targets, joined = _pooled_targets(cells), cells
    for name in RAKED_ATTRIBUTES:
        attribute_targets = targets.filter(F.col("attribute") == name)
        joined = joined.join(
            attribute_targets.selectExpr(
                "year", f"value AS {name}", f"target AS {name}_target"
            ),
            ["year", name],
        )
    return rake(joined, "year", RAKED_ATTRIBUTES, "responses", sweeps).select(
        *cells.columns, "weight"
    )


def weighted_analytics_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wave's share of analytics titles, both unweighted and raked to a common distribution.

    Unequal weights reduce precision. ``effective_responses`` is Kish's effective sample size (the size of an
    equally precise unweighted sample), and ``margin`` is the corresponding 95% margin of error.
    """
    weight = F.col("weight")
    weighted_share = F.col("weighted_share")
    total_weight = F.sum(weight * F.col("responses"))
    return (
        rake_wave_weights(spark, data_dir)
        .groupBy("year")
        .agg(
            F.sum("responses").alias("responses"),
            share(F.sum("analytics_titles"), F.sum("responses")).alias("share"),
            share(F.sum(weight * F.col("analytics_titles")), total_weight).alias(
                "weighted_share"
            ),
            share(total_weight**2, F.sum(weight**2 * F.col("responses"))).alias(
                "effective_responses"
            ),
        )
        .withColumn(
            "margin",
            Z_95
            * F.sqrt(
                weighted_share * (1 - weighted_share) / F.col("effective_responses")
            ),
        )
    )
