"""Analyses of the languages, databases and editors that respondents use and want to use."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavetally.functions.lists import choices, canonical_set_label
from wavetally.functions.shares import share
from wavetally.operators.choices import (
    DATABASES_USED,
    DATABASES_WANTED,
    EDITORS,
    LANGUAGES_USED,
    LANGUAGES_WANTED,
    STACK_LISTS,
    optimiser_barrier,
    count_choices,
    count_pairs,
)
from wavetally.operators.combine import (
    join_groups,
    lookup_join,
    sketch_merge_key,
    with_group_totals,
    with_wave_totals,
)
from wavetally.operators.itemsets import find_frequent_itemsets
from wavetally.operators.random_walk import stationary_scores
from wavetally.session import checkpoint
from wavetally.sources.tables import read_answers

TECHNOLOGY_LISTS = (
    EDITORS,
    LANGUAGES_USED,
    LANGUAGES_WANTED,
    DATABASES_USED,
    DATABASES_WANTED,
)
FAMILIES = {
    "language": (LANGUAGES_USED, LANGUAGES_WANTED),
    "database": (DATABASES_USED, DATABASES_WANTED),
}


def technology_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank used and wanted technologies per year, including the previous year's share. Ties get the same rank."""
    group_keys = ["year", "list_name"]
    answers = read_answers(spark, data_dir, "year", *TECHNOLOGY_LISTS)
    counts = checkpoint(count_choices(answers, ["year"], TECHNOLOGY_LISTS))
    # Rank distinct counts rather than choices: n selections yield at most sqrt(2n) distinct counts.
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("responses"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = (
        counts.groupBy(*group_keys, "responses")
        .agg(F.count("*").alias("ties"), F.sum("answered").alias("answered"))
        .select(
            *group_keys,
            "responses",
            "ties",
            share("responses", F.sum("answered").over(total_window)).alias("share"),
            (F.sum("ties").over(rank_window) - F.col("ties") + 1)
            .cast("int")
            .alias("place"),
        )
    )
    prev_year_window = (
        Window.partitionBy("list_name", "choice").orderBy("year").rangeBetween(-1, -1)
    )
    return lookup_join(counts, ranks, [*group_keys, "responses"], "ties").select(
        *group_keys,
        "choice",
        "responses",
        "share",
        "place",
        F.max("share").over(prev_year_window).alias("previous_share"),
    )


def technology_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who want to keep, drop or adopt each language and database.

    Only rows that answered both the used and the wanted question of a technology family are included.
    """
    answers = read_answers(
        spark,
        data_dir,
        "year",
        *(name for columns in FAMILIES.values() for name in columns),
    )
    families = F.array(
        *(
            F.struct(
                F.lit(family).alias("family"),
                choices(used).alias("used"),
                choices(wanted).alias("wanted"),
            )
            for family, (used, wanted) in FAMILIES.items()
        )
    )
    is_used = F.array_contains("used", F.col("choice"))
    is_wanted = F.array_contains("wanted", F.col("choice"))
    return (
        answers.select("year", F.inline(families))
        .filter("size(used) > 0 AND size(wanted) > 0")
        .withColumn("choice", F.explode(F.array_union("used", "wanted")))
        .groupBy("year", "family", "choice")
        .agg(
            F.count_if(is_used).alias("users"),
            F.count_if(is_used & is_wanted).alias("kept"),
            F.count_if(~is_wanted).alias("dropped"),
            F.count_if(~is_used).alias("newcomers"),
        )
        .withColumn("kept_share", share("kept", "users"))
    )


def language_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from dropped to newly wanted languages, with each one's share of its source's total."""
    languages = read_answers(
        spark, data_dir, "year", LANGUAGES_USED, LANGUAGES_WANTED
    ).select(
        "year",
        optimiser_barrier(
            used=choices(LANGUAGES_USED), wanted=choices(LANGUAGES_WANTED)
        ),
    )
    dropped = F.array_except("used", "wanted")
    added = F.array_except("wanted", "used")
    transitions = count_pairs(languages, ["year"], dropped, added).selectExpr(
        "year", "left AS from_language", "right AS to_language", "together AS responses"
    )
    return (
        with_group_totals(
            transitions,
            ["year", "from_language"],
            F.sum("responses").alias("moves_out"),
        )
        .withColumn("share", share("responses", "moves_out"))
        .drop("moves_out")
    )


def language_attraction_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, steps: int = 30
) -> DataFrame:
    """Compute PageRank per year over the graph of language transitions that respondents want to make."""
    edges = language_migration(spark, data_dir).selectExpr(
        "year", "from_language AS source", "to_language AS target", "share"
    )
    return stationary_scores(edges, "year", damping, steps).withColumnRenamed(
        "node", "language_name"
    )


def language_database_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count language and database co-occurrences. A ``lift`` above 1 means more than expected by chance."""
    answers = read_answers(spark, data_dir, "year", LANGUAGES_USED, DATABASES_USED)
    pairs = checkpoint(
        count_pairs(answers, ["year"], choices(LANGUAGES_USED), choices(DATABASES_USED))
    )
    language_totals = pairs.groupBy("year", "left").agg(
        F.sum("left_rows").alias("language_users")
    )
    database_totals = pairs.groupBy("year", "right").agg(
        F.sum("right_rows").alias("database_users")
    )
    year_totals = pairs.groupBy("year").agg(F.sum("rows").alias("counted"))
    return (
        pairs.transform(join_groups, language_totals, ["year", "left"])
        .transform(join_groups, database_totals, ["year", "right"])
        .join(F.broadcast(year_totals), "year")
        .selectExpr(
            "year",
            "left AS language_name",
            "right AS database_name",
            "together",
            "language_users",
            "database_users",
            "double(together) * counted / (double(language_users) * database_users) AS lift",
        )
    )


def analytics_tool_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tool's usage share between respondents with and without an analytics title."""
    list_columns = list(STACK_LISTS.values())
    answers = read_answers(
        spark, data_dir, "year", "has_analytics_title", *list_columns
    )
    cohorts = {
        "with_analytics": F.col("has_analytics_title"),
        "without_analytics": ~F.col("has_analytics_title"),
    }
    counts = (
        count_choices(answers, ["year", "has_analytics_title"], list_columns)
        .groupBy("year", "list_name", "choice")
        .agg(
            *(
                F.sum(F.when(condition, F.col(metric)).otherwise(0)).alias(
                    f"{cohort}_{metric}"
                )
                for cohort, condition in cohorts.items()
                for metric in ("responses", "answered")
            )
        )
    )
    totals = (F.sum(f"{cohort}_answered").alias(f"{cohort}_rows") for cohort in cohorts)
    shares = (
        share(f"{cohort}_responses", f"{cohort}_rows").alias(f"share_{cohort}")
        for cohort in cohorts
    )
    return (
        with_wave_totals(counts, *totals, question="list_name")
        .select("year", "list_name", "choice", *shares)
        .withColumn("ratio", share("share_with_analytics", "share_without_analytics"))
    )


def frequent_stacks(
    spark: SparkSession, data_dir: str, min_percent: int = 2, min_rows: int = 10
) -> DataFrame:
    """Find each year's frequent itemsets, of any size, among the languages, databases and editors used."""
    answers = read_answers(spark, data_dir, "year", *STACK_LISTS.values())
    return find_frequent_itemsets(answers, STACK_LISTS, min_percent, min_rows).select(
        "year",
        canonical_set_label("items").alias("stack"),
        F.size("items").alias("item_count"),
        "responses",
    )


def approx_common_language_sets(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Estimate the most frequent exact language sets per year, using a sketch to avoid counting every rare set.

    Each task maintains a fixed-size frequent-items sketch whose count error is at most ``min_share / 5``
    of the year's rows. Returns the sets with an estimated share of at least ``min_share``.
    """
    # The sketch's count error is below 3.5 * total rows / max_tracked.
    max_tracked = math.ceil(5 * 3.5 / min_share)
    top_k = math.ceil(1.25 / min_share)
    language_set = F.nullif(canonical_set_label(choices(LANGUAGES_USED)), F.lit(""))
    sketch = F.expr(f"approx_top_k_accumulate(language_set, {max_tracked})")
    top_sets = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k + 1})"
    )
    return (
        read_answers(spark, data_dir, "year", LANGUAGES_USED)
        .select("year", language_set.alias("language_set"))
        .groupBy("year", sketch_merge_key())
        .agg(sketch.alias("sketch"), F.count("language_set").alias("total"))
        .groupBy("year")
        .agg(top_sets.alias("common"), F.sum("total").alias("total"))
        .select("year", "total", F.inline("common").alias("language_set", "responses"))
        .filter(
            F.col("language_set").isNotNull()
            & (F.col("responses") >= F.col("total") * min_share)
        )
        .select("year", "language_set", "responses", "total")
    )
