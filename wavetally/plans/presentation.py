"""Present analysis results as chart-ready datasets and delimited text."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally import filesystem
from wavetally.functions.formats import all_decimals, usd_label
from wavetally.functions.names import quoted
from wavetally.operators.charts import Chart, build_chart_points
from wavetally.operators.combine import union_all
from wavetally.plans import analyses
from wavetally.plans.facts import (
    backfill_facts,
    read_current_facts,
    harmonise_new_wave,
    store_waves,
    read_stored_facts,
)
from wavetally.plans.metadata import METADATA_TABLE, load_metadata
from wavetally.plans.own_analyses import CustomAnalyses
from wavetally.session import checkpoint, run_concurrently, create_local_dataframe
from wavetally.sinks.delimited import header_line, indexed_lines, write_delimited
from wavetally.sinks.publish import publish
from wavetally.sinks.warehouse import Warehouse
from wavetally.sources.tables import read_facts, table_path
from wavetally.waves import EXPERIENCE_BUCKETS, FACT_TABLE, WAVE_2019_CORRECTED, WAVES

log = logging.getLogger(__name__)

# Tables that an analysis can read.
INPUT_TABLES = (FACT_TABLE, METADATA_TABLE)

POINT_SCHEMA = "chart string, x string, series string, position int, value double, base double, y_max double"

EXAMPLES_DIR = str(Path(__file__).parents[1] / "examples")


@dataclass(frozen=True)
class Analysis:
    """A query over ``table`` and its sort order. Prefix a column name with ``-`` to sort descending."""

    query: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ("year",)
    table: str = FACT_TABLE

    def sort_keys(self, result: DataFrame) -> list[Column]:
        """Return sort expressions for the ``order`` columns present in ``result``."""
        names = (
            name for name in self.order if name.removeprefix("-") in result.columns
        )
        return [
            F.desc(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
            for name in names
        ]


ANALYSES = {
    "analytics_titles_per_year": Analysis(analyses.count_titles),
    "analytics_salary_per_year": Analysis(analyses.median_salaries),
    "analytics_titles_by_education_level": Analysis(analyses.advanced_degree_shares),
    "employment_status_per_year": Analysis(
        analyses.count_employment, ("year", "employment_status")
    ),
    "students_with_analytics_titles_per_year": Analysis(analyses.student_title_shares),
    "years_experience_per_type_of_role": Analysis(
        analyses.count_experience, ("-year", "years_professional_experience")
    ),
    "metadata": Analysis(
        lambda metadata: metadata, ("year", "ordinal", "column_name"), METADATA_TABLE
    ),
}

# Published charts and their captions, keyed by analysis name.
CHARTS = {
    "analytics_titles_per_year": Chart(
        title="Respondents with an analytics title",
        y_title="Percent of respondents",
        series={
            "percent_analytics_and_other_titles": "Analytics and other roles",
            "percent_analytics_titles_only": "Analytics roles only",
        },
        stacked=True,
    ),
    "analytics_salary_per_year": Chart(
        title="Median annual salary in the United States",
        y_title="US dollars",
        series={
            "with_analytics_roles": "Analytics roles",
            "without_analytics_roles": "Other developers",
        },
        label=usd_label,
    ),
    "analytics_titles_by_education_level": Chart(
        title="Developers with an advanced degree",
        y_title="Share of respondents",
        series={
            "percent_without_analytics_with_advanced_degrees": "Without analytics roles",
            "percent_analytics_with_advanced_degrees": "With analytics roles",
        },
    ),
}

EXPERIENCE_CHART = Chart(
    title="Years of professional experience",
    y_title="Respondents",
    series={bucket: bucket for bucket in EXPERIENCE_BUCKETS},
    stacked=True,
)


def _store_chart(
    tables: Warehouse,
    name: str,
    result: DataFrame,
    chart: Chart,
    publish_dir: str | None,
) -> DataFrame:
    """Write and publish a chart's dataset, sorted by x and including captions, and return its points."""
    captions = {
        "title": chart.title,
        "x_title": chart.x_title,
        "y_title": chart.y_title,
    }
    points = build_chart_points(
        result.withColumn("chart", F.lit(name)), chart, ["chart"]
    )
    chart_df = points.withColumns(
        {column: F.lit(text) for column, text in captions.items()}
    )
    stored = tables.replace(f"charts/{name}", chart_df.orderBy(chart.x, "position"))
    if publish(stored, table_path(publish_dir or f"{tables.root}/published", name)):
        log.info("Published %s.", name)
    return stored.drop("previous_value", *captions)


def render_charts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Write each chart's dataset to ``charts/<analysis>`` and publish those that are new or changed.

    Uses the stored fact table if the warehouse has one. No images are rendered: each dataset is sorted
    by year ascending and includes the chart's captions. ``publish_dir`` defaults to the ``published``
    directory in the warehouse.
    """
    tables = Warehouse(spark, warehouse)
    facts = read_current_facts(spark, data_dir, warehouse)

    def render_chart(name: str) -> DataFrame:
        return _store_chart(
            tables, name, ANALYSES[name].query(facts), CHARTS[name], publish_dir
        )

    return union_all(run_concurrently(spark, render_chart, CHARTS))


def chart_experience_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked chart data for the four experience buckets by year, with one panel per country."""
    bucket = F.col("years_professional_experience")
    bucket_counts = (
        read_facts(spark, data_dir, "country", "year", "years_professional_experience")
        .dropna()
        .groupBy("country", "year")
        .agg(*(F.count_if(bucket == name).alias(name) for name in EXPERIENCE_BUCKETS))
    )
    return build_chart_points(bucket_counts, EXPERIENCE_CHART, ["country"]).drop(
        "label"
    )


def _ensure_input_table(data_dir: str, tables: Warehouse, table: str) -> DataFrame:
    """Return the stored fact or metadata table, backfilling missing data without overwriting existing data."""
    if table == FACT_TABLE:
        return backfill_facts(data_dir, tables)
    return (
        tables.read(table)
        if tables.has(table)
        else load_metadata(tables.spark, data_dir, tables.root)
    )


def _run_analysis(data_dir: str, tables: Warehouse, name: str) -> DataFrame:
    """Run a built-in or custom analysis and return its rows in the order it defines."""
    read_table = partial(_ensure_input_table, data_dir, tables)
    custom_analyses = CustomAnalyses(tables)
    if analysis := ANALYSES.get(name):
        result = analysis.query(read_table(analysis.table))
        return result.orderBy(*analysis.sort_keys(result))
    if name not in custom_analyses.names():
        raise ValueError(
            f"There is no analysis called {name!r}. Choose from: {', '.join([*ANALYSES, *custom_analyses.names()])}."
        )
    return custom_analyses.run(name, INPUT_TABLES, read_table)


def view_analysis(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    name: str = "years_experience_per_type_of_role",
) -> DataFrame:
    """Run a built-in or custom analysis by name and return pipe-delimited lines with a header and a row index."""
    result = _run_analysis(data_dir, Warehouse(spark, warehouse), name)
    lines = indexed_lines(result, result.columns, [], all_decimals)
    header = header_line(spark, result.columns).selectExpr("0L AS line_no", "line")
    return header.union(lines.selectExpr("row_index + 1 AS line_no", "line"))


def _store_definitions(tables: Warehouse, definitions_dir: Path) -> list[str]:
    """Save the queries and chart specs from ``definitions_dir`` and return the affected analysis names."""
    custom_analyses = CustomAnalyses(tables)
    statements = {
        path.stem: path.read_text(encoding="utf-8")
        for path in definitions_dir.glob("*.sql")
    }
    chart_specs = [
        json.loads(path.read_text(encoding="utf-8"))
        for path in definitions_dir.glob("*.json")
    ]
    if not statements and not chart_specs:
        raise ValueError(f"{definitions_dir} holds no .sql or .json file.")
    if conflicting_names := statements.keys() & ANALYSES:
        raise ValueError(
            f"These names belong to standing analyses: {', '.join(sorted(conflicting_names))}."
        )
    for spec in chart_specs:
        if spec.get("analysis") not in (
            *statements,
            *custom_analyses.names(),
            *ANALYSES,
        ):
            raise ValueError(
                f"There is no analysis called {spec.get('analysis')!r} to chart."
            )
        custom_analyses.store_chart(spec)
    for name, statement in statements.items():
        custom_analyses.store(name, statement)
    return sorted({*statements, *(spec["analysis"] for spec in chart_specs)})


def store_analyses(
    spark: SparkSession, definitions_dir: str, warehouse: str
) -> DataFrame:
    """Save custom analyses to the warehouse so that later runs can view and chart them by name.

    In the local directory ``definitions_dir``, each NAME.sql is a Spark SQL query over fct_all_responses and metadata.
    Each .json file is a chart spec that sets the analysis, style (lines or stacked), x column and series.
    """
    names = _store_definitions(Warehouse(spark, warehouse), Path(definitions_dir))
    return create_local_dataframe(spark, [(name,) for name in names], "analysis string")


def _store_custom_chart(
    tables: Warehouse,
    name: str,
    result: DataFrame,
    chart: Chart,
    publish_dir: str | None,
) -> DataFrame:
    """Write a chart with any x column and return its points in a common schema: x as string, values as double."""
    chart.check_columns(result)
    series = {
        f"series_{position}": legend
        for position, legend in enumerate(chart.series.values())
    }
    values = (F.col(quoted(column)).cast("double") for column in chart.series)
    normalised_df = result.select(quoted(chart.x), *values).toDF("x", *series)
    points = _store_chart(
        tables, name, normalised_df, replace(chart, x="x", series=series), publish_dir
    )
    return points.withColumn("x", F.col("x").cast("string")).drop("label")


def chart_analysis(
    spark: SparkSession,
    data_dir: str,
    name: str,
    warehouse: str | None = None,
    publish_dir: str | None = None,
) -> DataFrame:
    """Write chart data for the named analysis to ``charts/<name>`` and publish it if it changed."""
    tables = Warehouse(spark, warehouse)
    result = _run_analysis(data_dir, tables, name)
    chart = CustomAnalyses(tables).chart(name) or CHARTS.get(name)
    if chart is None:
        raise ValueError(
            f"No chart is declared for {name!r}; store_analyses takes one."
        )
    return _store_custom_chart(tables, name, result, chart, publish_dir)


def publish_own_analyses(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    definitions_dir: str = EXAMPLES_DIR,
    publish_dir: str | None = None,
) -> DataFrame:
    """Save a directory of custom analyses, run them on the stored tables and return their chart data.

    See ``store_analyses`` for the directory layout; the default directory contains two examples. Each result is
    also written as pipe-delimited text to ``views/<name>``.
    """
    tables = Warehouse(spark, warehouse)
    names = _store_definitions(tables, Path(definitions_dir))
    run_concurrently(
        spark, partial(_ensure_input_table, data_dir, tables), INPUT_TABLES
    )

    def publish_analysis(name: str) -> DataFrame:
        result = checkpoint(_run_analysis(data_dir, tables, name))
        chart = CustomAnalyses(tables).chart(name)
        write_delimited(
            result, result.columns, [], f"{tables.root}/views/{name}", all_decimals
        )
        return (
            _store_custom_chart(tables, name, result, chart, publish_dir)
            if chart
            else create_local_dataframe(spark, [], POINT_SCHEMA)
        )

    return union_all(run_concurrently(spark, publish_analysis, names))


def publish_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the six built-in analyses using only the stored fact table and write each result to ``report/<analysis>``.

    Returns all results in long format, with one row per analysis, year, category and measure.
    """
    tables = Warehouse(spark, warehouse)
    if not filesystem.exists(spark, tables.path(FACT_TABLE)):
        raise ValueError(
            f"{warehouse} has no fact table; run fct_all_responses or refresh_from_archives first."
        )
    facts = read_stored_facts(tables)

    def write_and_unpivot(name: str) -> DataFrame:
        result = tables.replace(f"report/{name}", ANALYSES[name].query(facts))
        _, *dimensions = ANALYSES[name].order
        measures = [
            F.col(column).cast("double")
            for column in result.columns
            if column not in ("year", *dimensions)
        ]
        category = F.coalesce(*dimensions, F.lit(None).cast("string"))
        wide_df = result.select(
            F.lit(name).alias("analysis"), "year", category.alias("category"), *measures
        )
        return wide_df.unpivot(
            ["analysis", "year", "category"], None, "measure", "value"
        )

    names = [
        name for name, analysis in ANALYSES.items() if analysis.table == FACT_TABLE
    ]
    return union_all(run_concurrently(spark, write_and_unpivot, names))


def report_from_stored_facts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the built-in waves, add 2020, correct 2019, and publish the report for all stored years."""
    tables = Warehouse(spark, warehouse)
    store_waves(data_dir, tables, WAVES)
    harmonise_new_wave(spark, data_dir, tables.root)
    store_waves(data_dir, tables, [WAVE_2019_CORRECTED])
    return publish_report(spark, tables.root)
