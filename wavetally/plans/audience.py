"""Respondent demographics: composition, drift between waves and associations between attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.lists import choices, canonical_set_label
from wavetally.functions.shares import share, wilson_interval
from wavetally.operators.choices import optimiser_barrier
from wavetally.operators.combine import join_groups, with_wave_totals
from wavetally.operators.quantiles import LOWER_MEDIAN, order_statistics
from wavetally.session import checkpoint
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_answers, read_facts
from wavetally.waves import SALARY

SLICE_ATTRIBUTES = ("country", "years_professional_experience", "education_level")
DRIFT_ATTRIBUTES = (*SLICE_ATTRIBUTES, "company_size", "employment_status")
ASSOCIATED_ATTRIBUTES = tuple(
    sorted((*DRIFT_ATTRIBUTES, "has_analytics_title", "student"))
)

_PAIR = ["year", "first_attribute", "second_attribute"]


def analytics_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the analytics title share per country and year, with a 95% Wilson interval suited to small samples."""
    lower_bound, upper_bound = wilson_interval(
        F.col("analytics_titles"), F.col("responses")
    )
    return (
        read_facts(spark, data_dir, "year", "country", "has_analytics_title")
        .filter(F.col("country").isNotNull())
        .groupBy("year", "country")
        .agg(
            F.count("*").alias("responses"),
            F.count_if("has_analytics_title").alias("analytics_titles"),
        )
        .withColumns(
            {
                "share": share("analytics_titles", "responses"),
                "low": lower_bound,
                "high": upper_bound,
            }
        )
    )


def analytics_change_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in analytics title share into mix and rate effects per country.

    ``rate_effect`` comes from the change in a country's own rate. ``mix_effect`` comes from the change in its share
    of respondents, and is positive if an above-average country grew or a below-average one shrank. A year's effects
    sum to the change in the overall share (Kitagawa decomposition). Null countries form their own group.
    """
    # Emit each count twice: for its own year and as the next year's "before" value.
    stack_expr = """stack(2, year, responses, titled, 0L, 0L, year + 1, 0L, 0L, responses, titled)
        AS (year, responses_now, titled_now, responses_before, titled_before)"""
    count_cols = ("responses_now", "titled_now", "responses_before", "titled_before")
    yoy_counts = (
        read_facts(spark, data_dir, "year", "country", "has_analytics_title")
        .groupBy("year", "country")
        .agg(
            F.count("*").alias("responses"),
            F.count_if("has_analytics_title").alias("titled"),
        )
        .selectExpr("country", stack_expr)
        .groupBy("year", "country")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    periods = ("now", "before")
    curr_weight, prev_weight = (
        share(f"responses_{period}", f"all_responses_{period}") for period in periods
    )
    curr_rate, prev_rate = (
        share(f"titled_{period}", f"responses_{period}") for period in periods
    )
    mean_rate = F.coalesce((curr_rate + prev_rate) / 2, curr_rate, prev_rate)
    overall_rate = (
        sum(
            share(f"all_titled_{period}", f"all_responses_{period}")
            for period in periods
        )
        / 2
    )
    return (
        with_wave_totals(
            yoy_counts, *(F.sum(name).alias(f"all_{name}") for name in count_cols)
        )
        .filter("all_responses_now > 0 AND all_responses_before > 0")
        .select(
            "year",
            "country",
            prev_rate.alias("previous_share"),
            curr_rate.alias("share"),
            ((curr_weight - prev_weight) * (mean_rate - overall_rate)).alias(
                "mix_effect"
            ),
            (
                F.zeroifnull(curr_rate - prev_rate) * (curr_weight + prev_weight) / 2
            ).alias("rate_effect"),
        )
    )


def title_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per year and combination of job titles, in total and with an analytics title."""
    counts = (
        read_answers(spark, data_dir, "year", "titles", "has_analytics_title")
        .groupBy("year", "titles")
        .agg(
            F.count("*").alias("responses"),
            F.count_if("has_analytics_title").alias("analytics_titles"),
        )
        .select("*", optimiser_barrier(held=choices("titles")))
        .filter("size(held) > 0")
        .groupBy(
            "year",
            canonical_set_label("held").alias("combination"),
            F.size("held").alias("title_count"),
        )
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("analytics_titles").alias("analytics_titles"),
        )
    )
    return (
        with_wave_totals(counts, F.sum("responses").alias("with_titles"))
        .withColumn("share", share("responses", "with_titles"))
        .drop("with_titles")
    )


def respondent_cube(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write ``respondent_cube``: counts and exact median salaries, cubed by country, experience and education.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with country as the most significant bit. Rows are counted
    per salary bucket first; individual salaries are shuffled only for the bucket that contains a slice's median.
    """
    facts = read_facts(
        spark, data_dir, "year", *SLICE_ATTRIBUTES, SALARY, "has_analytics_title"
    )
    counts = {
        "responses": F.lit(1),
        "analytics_titles": F.when(F.col("has_analytics_title"), 1).otherwise(0),
    }
    median = {"median_salary": LOWER_MEDIAN}
    cube = order_statistics(
        facts.withColumns(counts),
        ["year"],
        SALARY,
        median,
        size="salaries",
        sums=list(counts),
        cube=SLICE_ATTRIBUTES,
    )
    return Warehouse(spark, warehouse).replace("respondent_cube", cube)


def answer_drift_between_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each harmonised attribute's drift between consecutive waves as total variation distance (0 to 1).

    A spike suggests a change in question wording or in the respondent population.
    """
    counts = (
        read_facts(spark, data_dir, "year", *DRIFT_ATTRIBUTES)
        .unpivot("year", list(DRIFT_ATTRIBUTES), "attribute", "value")
        .groupBy("year", "attribute", "value")
        .count()
    )
    shares = with_wave_totals(
        counts, F.sum("count").alias("total"), question="attribute"
    )
    # Emit each share twice: for its own year and as the next year's "before" value.
    yoy_shares = (
        shares.withColumn("share", share("count", "total"))
        .selectExpr(
            "attribute",
            "value",
            "stack(2, year, share, 0D, year + 1, 0D, share) AS (year, now, before)",
        )
        .groupBy("year", "attribute", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    return (
        yoy_shares.groupBy("year", "attribute")
        .agg(
            F.least(F.sum(F.abs(F.col("now") - F.col("before"))) / 2, F.lit(1.0)).alias(
                "distance"
            ),
            F.count_if(F.col("before") == 0).alias("new_values"),
            F.count_if(F.col("now") == 0).alias("lost_values"),
            (F.least(F.sum("now"), F.sum("before")) > 0).alias("has_both_years"),
        )
        .filter("has_both_years")
        .drop("has_both_years")
    )


def _cross_tabulate(facts: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build a contingency table per year and attribute pair: ``observed`` counts by ``first`` and ``second`` value.

    Rows are pre-aggregated on all attributes, so only the aggregated counts are exploded into pairs.
    """
    attribute_names = F.lit(list(attributes))
    return (
        facts.groupBy("year", *attributes)
        .count()
        .select(
            "year",
            "count",
            F.array(*(F.col(name).cast("string") for name in attributes)).alias(
                "values"
            ),
        )
        .select("*", F.posexplode("values").alias("first_attribute", "first"))
        .select("*", F.posexplode("values").alias("second_attribute", "second"))
        .filter("first_attribute < second_attribute")
        .groupBy(*_PAIR, "first", "second")
        .agg(F.sum("count").alias("observed"))
        .withColumns(
            {
                pos_col: F.get(attribute_names, pos_col)
                for pos_col in ("first_attribute", "second_attribute")
            }
        )
    )


def question_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramér's V (``strength``) for each pair of harmonised questions.

    The contingency table omits empty cells. Their contribution to chi-square is the sum of their expected counts,
    which equals the total minus the expected counts of the non-empty cells.
    """
    facts = read_facts(spark, data_dir, "year", *ASSOCIATED_ATTRIBUTES)
    cells = checkpoint(_cross_tabulate(facts, ASSOCIATED_ATTRIBUTES))
    non_null_cells = cells.dropna()

    def compute_marginals(axis: str) -> DataFrame:
        return non_null_cells.groupBy(*_PAIR, axis).agg(
            F.sum("observed").cast("decimal(18, 0)").alias(f"{axis}_total")
        )

    # One row per year and pair of attributes, which makes it safe to broadcast.
    sample_sizes = cells.groupBy(*_PAIR).agg(
        F.expr("sum(if(first IS NULL OR second IS NULL, 0, observed)) AS responses")
    )
    expected = F.col("product").cast("double") / F.col("responses")
    pair_stats = (
        non_null_cells.transform(
            join_groups, compute_marginals("first"), [*_PAIR, "first"]
        )
        .transform(join_groups, compute_marginals("second"), [*_PAIR, "second"])
        .join(F.broadcast(sample_sizes), _PAIR)
        .withColumn("product", F.col("first_total") * F.col("second_total"))
        .groupBy(*_PAIR)
        .agg(
            F.sum(F.pow(F.col("observed") - expected, 2) / expected).alias(
                "from_observed"
            ),
            F.sum("product").alias("products"),
            F.least(F.count_distinct("first"), F.count_distinct("second")).alias(
                "levels"
            ),
        )
    )
    response_count = F.col("responses").cast("decimal(18, 0)")
    empty_cell_term = (response_count * response_count - F.col("products")).cast(
        "double"
    ) / F.col("responses")
    chi_square = F.when(F.col("levels") > 1, F.col("from_observed") + empty_cell_term)
    return sample_sizes.join(pair_stats, _PAIR, "left").select(
        *_PAIR,
        "responses",
        chi_square.alias("chi_square"),
        F.sqrt(share(chi_square, F.col("responses") * (F.col("levels") - 1))).alias(
            "strength"
        ),
    )
