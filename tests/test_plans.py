"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    configured,
    make_download,
    make_response,
    run_reference_sql,
    write_data_folder,
)
from wavetally.jobs import JOBS
from wavetally.operators import quantiles
from wavetally.operators.combine import fits_broadcast, lookup_join, with_group_totals

SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_titles_report_prunes_columns_and_aggregates_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(JOBS["analytics_titles_per_year"](spark, small_dir))
    assert re.findall(r"ReadSchema: struct<(.*):string>", plan) == [
        "developer_type",
        "dev_type",
        "dev_type",
    ]
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_count" in plan


def test_filters_are_pushed_down_to_scans(spark, small_dir, plan_of):
    assert (
        plan_of(JOBS["analytics_salary_per_year"](spark, small_dir)).count(
            "EqualTo(country,United States)"
        )
        == 3
    )
    assert "survey_2017" not in plan_of(
        JOBS["students_with_analytics_titles_per_year"](spark, small_dir)
    )
    single_year_df = JOBS["fct_all_responses"](spark, small_dir).filter("year = 2018")
    assert re.search(r"PartitionFilters: .*= 2018", plan_of(single_year_df))


def test_archive_bytes_are_extracted_without_a_shuffle(spark, small_dir, plan_of):
    assert ") Exchange" not in plan_of(JOBS["archive_headers"](spark, small_dir))
    assert "file_bytes" not in plan_of(JOBS["archive_name_params"](spark, small_dir))


@pytest.mark.parametrize(
    ("job", "limits"), [("answer_frequencies", 1), ("stratified_respondent_sample", 2)]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, small_dir, plan_of, job, limits
):
    assert (
        len(
            re.findall(
                r"row_number\(\), \d+, Partial", plan_of(JOBS[job](spark, small_dir))
            )
        )
        >= limits
    )


def test_cube_rolls_up_within_partitions_except_for_skewed_countries(
    spark, tmp_path, plan_of, monkeypatch
):
    # Synthetic skew: half of the responses share one country, and each has a distinct education value.
    responses = [
        make_response(
            country=f"Small {n}" if n % 2 else "Large",
            education=f"School {n}",
            annual_salary_usd=500.0 * n,
        )
        for n in range(200)
    ]
    input_dir = write_data_folder(tmp_path, responses)
    monkeypatch.setattr(quantiles, "_bands", Mock(wraps=quantiles._bands))
    assert_same_rows(
        JOBS["respondent_cube"](spark, input_dir),
        run_reference_sql(input_dir, "respondent_cube"),
    )
    colocated_df, skewed_df = (
        quantiles._bands(*call.args) for call in list(quantiles._bands.call_args_list)
    )
    plan_above_generate, _, _ = plan_of(colocated_df).partition("Generate")
    assert "Window" in plan_above_generate and "Exchange" not in plan_above_generate
    assert {row.country for row in skewed_df.collect()} == {"Large", None}


def test_unneeded_quantile_bands_are_filtered_before_shuffle_join(
    spark, plan_of, nothing_is_small
):
    df = spark.range(1_000).selectExpr("id % 7 AS name", "double(id) AS value")
    medians_df = quantiles.order_statistics(
        df, ["name"], "value", {"median": quantiles.LOWER_MEDIAN}
    )
    plan_above_scan, _, _ = plan_of(medians_df).partition("Range")
    assert re.findall("Exchange|LeftSemi", plan_above_scan)[-1] == "LeftSemi"


def test_fits_broadcast_measures_bytes_not_rows(spark, monkeypatch):
    monkeypatch.setattr("wavetally.operators.combine.BROADCAST_LIMIT_BYTES", 10_000)
    assert fits_broadcast(spark.range(100).selectExpr("id", "string(NULL) AS text"))
    assert not fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(
        spark.range(1).selectExpr("array(repeat('x', 10000)) AS texts")
    )


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, 0, id) AS key"
    )


def test_group_totals_use_skew_join_for_hot_key(
    spark, nothing_is_small, plan_of, skewed_rows
):
    with configured(spark, SKEW_JOIN_CONF):
        joined_df = with_group_totals(skewed_rows, ["key"], F.count("*").alias("count"))
        assert sum(row["count"] == 10_000 for row in joined_df.collect()) == 10_000
        assert "skew=true" in plan_of(joined_df)


def test_lookup_join_does_not_shuffle_duplicate_hot_key_rows(
    nothing_is_small, skewed_rows
):
    df = skewed_rows.drop("payload")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "count").withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = Counter((row["count"], row.task) for row in joined_df.collect())
    assert rows_per_task.total() == 30_000
    assert [size for (count, _), size in rows_per_task.items() if count == 10_000] == [
        1_250
    ] * 8


def test_archive_revisions_use_skew_join_for_hot_file_name(
    spark, tmp_path, nothing_is_small, plan_of
):
    downloads = [
        make_download(n, "hot.zip" if n % 3 == 0 else f"{n}.zip", b"")
        for n in range(30_000)
    ]
    with configured(spark, SKEW_JOIN_CONF):
        revisions_df = JOBS["archive_revisions"](
            spark, write_data_folder(tmp_path, downloads=downloads)
        )
        assert max(row.version for row in revisions_df.collect()) == 10_000
        assert "skew=true" in plan_of(revisions_df)
