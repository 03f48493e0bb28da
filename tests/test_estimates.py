"""Test that sketch, sampling and bootstrap estimates are within their error bounds of the exact results."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.brute_force import clean_choices
from tests.helpers import (
    assert_same_rows,
    configured,
    make_response,
    run_reference_sql,
    write_data_folder,
)
from wavetally.operators.choices import LANGUAGES_USED
from wavetally.plans.metadata import approx_metadata_uniques
from wavetally.plans.salaries import approx_salary_percentiles, bootstrap_salary_medians
from wavetally.plans.sampling import stratified_respondent_sample
from wavetally.plans.technology import approx_common_language_sets
from wavetally.sources.tables import table_path
from wavetally.waves import HOME_COUNTRY, SALARY, WAVES, responses_table


def _get_salaries_by_group(folder, get_group_keys):
    """Return sorted salaries by group, where ``get_group_keys`` lists the groups a fact row belongs to."""
    groups = defaultdict(list)
    for row in run_reference_sql(folder, "fct_all_responses"):
        if row["country"] is not None and row[SALARY] is not None:
            for group in get_group_keys(row):
                groups[group].append(row[SALARY])
    return {group: sorted(salaries) for group, salaries in groups.items()}


def _slice_by_rank(salaries, min_rank, max_rank):
    """Return the salaries from rank ``floor(min_rank)`` to ``ceil(max_rank)``, 1-based and inclusive."""
    return salaries[max(math.floor(min_rank), 1) - 1 : math.ceil(max_rank)]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = {
        (row.year, row.column_name): row
        for row in approx_metadata_uniques(spark, data_dir).collect()
    }
    assert len(estimates) == sum(len(wave.layout) for wave in WAVES)
    for wave in WAVES:
        for name, values in (
            pq.read_table(table_path(data_dir, responses_table(wave.year)))
            .to_pydict()
            .items()
        ):
            exact_count = len(set(values) - {None})
            estimate = estimates[wave.year, name]
            assert estimate.nulls == (
                values.count(None) / len(values) if values else None
            )
            assert abs(estimate.uniques - exact_count) <= 0.05 * exact_count


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    groups = _get_salaries_by_group(
        data_dir,
        lambda row: [
            (wave, row["country"], row["has_analytics_title"])
            for wave in (str(row["year"]), "all")
        ],
    )
    estimates = approx_salary_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*group, len(salaries)) for group, salaries in groups.items()],
    )
    for row in estimates:
        assert row.p10 <= row.p50 <= row.p90
        for percent in (10, 50, 90):
            allowed = _slice_by_rank(
                groups[row[:3]],
                (percent - 1) * row.salaries / 100,
                (percent + 1) * row.salaries / 100,
            )
            assert row[f"p{percent}"] in allowed


def _check_frequent_sets(spark, folder):
    exact_counts = defaultdict(Counter)
    for row in run_reference_sql(folder, "fct_all_responses"):
        if languages_used := clean_choices(row[LANGUAGES_USED]):
            exact_counts[row["year"]][";".join(sorted(languages_used))] += 1
    estimates = {
        (row.year, row.language_set): row
        for row in approx_common_language_sets(spark, folder).collect()
    }
    for (year, languages), row in estimates.items():
        assert row.total == exact_counts[year].total()
        assert (
            exact_counts[year][languages]
            >= 0.001 * row.total
            >= abs(row.responses - exact_counts[year][languages])
        )
    for year, counts in exact_counts.items():
        min_count = 0.002 * counts.total()
        assert all(
            (year, languages) in estimates
            for languages, count in counts.items()
            if count >= min_count
        )


def test_common_language_sets_are_within_error_bounds(spark, data_dir):
    _check_frequent_sets(spark, data_dir)


def test_common_language_sets_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    answers = [f"Rare {i}" for i in range(60_000)]
    answers += [
        f"Go;{frequency}" for frequency in range(20, 200) for _ in range(frequency)
    ]
    random.Random(1).shuffle(answers)
    _check_frequent_sets(
        spark,
        write_data_folder(
            tmp_path,
            [make_response(development_languages_used=answer) for answer in answers],
        ),
    )


def test_bootstrap_intervals_are_within_theoretical_bounds(spark, data_dir):
    groups = _get_salaries_by_group(
        data_dir,
        lambda row: (
            [(row["year"], row["has_analytics_title"])]
            if row["country"] == HOME_COUNTRY
            else []
        ),
    )
    intervals = bootstrap_salary_medians(spark, data_dir).collect()
    assert {row[:2] for row in intervals} == set(groups)
    for row in intervals:
        salaries = groups[row[:2]]
        median_rank = len(salaries) / 2
        sqrt_n = math.sqrt(len(salaries))
        assert (row.salaries, row.median_salary) == (
            len(salaries),
            statistics.median_low(salaries),
        )
        assert salaries[0] <= row.low <= row.high <= salaries[-1]
        if len(salaries) >= 100:
            assert row.low in _slice_by_rank(
                salaries, median_rank - 1.5 * sqrt_n, median_rank - 0.5 * sqrt_n
            )
            assert row.high in _slice_by_rank(
                salaries, median_rank + 0.5 * sqrt_n, median_rank + 1.5 * sqrt_n
            )


def test_bootstrap_matches_explicit_resampling(spark, tmp_path):
    salaries = np.arange(1.0, 401.0)
    folder = write_data_folder(
        tmp_path,
        [
            make_response(country=HOME_COUNTRY, annual_salary_usd=salary)
            for salary in salaries
        ],
    )
    medians = np.sort(
        np.random.default_rng(0).choice(salaries, (10_000, len(salaries)))
    )[:, 199]
    row = bootstrap_salary_medians(spark, folder).first()
    assert [row.low, row.high] == pytest.approx(
        np.quantile(medians, [0.025, 0.975]), abs=2
    )


def test_stratified_sample_is_complete_deterministic_and_unbiased(spark, data_dir):
    strata = defaultdict(list)
    sampled_ids = defaultdict(list)
    for row in run_reference_sql(data_dir, "upsert_latest_responses"):
        strata[row["year"], row["country"]].append(row["respondent"])
    sample = stratified_respondent_sample(spark, data_dir).collect()
    for row in sample:
        stratum_size = len(strata[row.year, row.country])
        assert (row.stratum_size, row.weight) == (
            stratum_size,
            stratum_size / min(stratum_size, 50),
        )
        sampled_ids[row.year, row.country].append(row.respondent)
    below_median = []
    for stratum, members in strata.items():
        assert (
            len(sampled_ids[stratum])
            == len(set(sampled_ids[stratum]) & set(members))
            == min(len(members), 50)
        )
        if len(members) > 100:
            below_median += [
                respondent < statistics.median(members)
                for respondent in sampled_ids[stratum]
            ]
    assert abs(sum(below_median) - len(below_median) / 2) <= 2 * math.sqrt(
        len(below_median)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(stratified_respondent_sample(spark, data_dir), sample)
