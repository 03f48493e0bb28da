"""Column profiling for wide tables.

Multiple distinct counts in one aggregation make Spark expand every row into one full-width copy per
column. Unpivoting the table to narrow (column, value) rows first keeps the work linear in the number
of cells and partitions it by value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.formats import format_value
from wavetally.functions.names import quoted
from wavetally.functions.shares import share
from wavetally.operators.combine import sketch_merge_key, union_by_year
from wavetally.operators.ordering import first_rows
from wavetally.session import create_local_dataframe

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def row_to_string_array(table: DataFrame) -> Column:
    """Convert a row to an array of strings, preserving value equality. Adding zero normalises -0.0 to 0.0."""
    value_exprs = (
        f"{quoted(name)} + 0.0D" if dtype == "double" else quoted(name)
        for name, dtype in table.dtypes
    )
    return F.expr(f"array({', '.join(f'string({expr})' for expr in value_exprs)})")


def column_positions(spark: SparkSession, tables: Mapping[int, DataFrame]) -> DataFrame:
    """Return the ``year``, ``ordinal`` and ``column_name`` of every column."""
    columns = [
        (year, *column)
        for year, table in tables.items()
        for column in enumerate(table.columns)
    ]
    return create_local_dataframe(
        spark, columns, "year int, ordinal int, column_name string"
    ).coalesce(1)


def _map_columns(columns: Sequence[str], template: str) -> Column:
    """Build an array by applying the SQL ``template`` to each column."""
    return F.expr(
        f"array({', '.join(template.format(quoted(name)) for name in columns)})"
    )


def _column_name_from_ordinal(columns: Sequence[str]) -> Column:
    return F.get(F.lit(list(columns)), "ordinal").alias("column_name")


def text_cells(table: DataFrame) -> DataFrame:
    """Unpivot the string columns to ``column_name`` and ``answer``, dropping nulls."""
    string_cols = [quoted(name) for name, dtype in table.dtypes if dtype == "string"]
    return table.unpivot([], string_cols, "column_name", "answer").dropna()


def exact_profile(tables: Mapping[int, DataFrame]) -> DataFrame:
    """Compute the null rate (``nulls``) and exact distinct count (``uniques``) per non-empty ``year`` and ``ordinal``."""

    def explode_cells(table: DataFrame) -> DataFrame:
        return table.select(
            F.posexplode(row_to_string_array(table)).alias("ordinal", "value")
        )

    null_count = F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0))
    return (
        union_by_year(tables, explode_cells)
        .groupBy("year", "ordinal", "value")
        .count()
        .groupBy("year", "ordinal")
        .agg(
            share(null_count, F.sum("count")).alias("nulls"),
            F.count("value").alias("uniques"),
        )
    )


def sketched_profile(table: DataFrame) -> DataFrame:
    """Compute the exact null rate (``nulls``) per ``column_name`` and estimate ``uniques`` from per-task HLL sketches."""
    # Hash first so that one sketch type supports every data type, including empty strings, which it would otherwise skip.
    quoted_cols = map(quoted, table.columns)
    hashed_df = table.selectExpr(
        *(f"nvl2({name}, xxhash64({name}), NULL) AS {name}" for name in quoted_cols)
    )
    partial_sketches_df = hashed_df.groupBy(sketch_merge_key()).agg(
        F.count("*").alias("row_count"),
        _map_columns(table.columns, "count({})").alias("filled"),
        _map_columns(table.columns, f"hll_sketch_agg({{}}, {SKETCH_PRECISION})").alias(
            "sketches"
        ),
    )
    merge_sql = ", ".join(
        f"named_struct('filled', sum(filled[{i}]), 'uniques', hll_sketch_estimate(hll_union_agg(sketches[{i}])))"
        for i in range(len(table.columns))
    )
    summary_df = partial_sketches_df.agg(
        F.sum("row_count").alias("row_count"), F.expr(f"array({merge_sql}) AS columns")
    )
    return summary_df.select(
        "row_count", F.posexplode("columns").alias("ordinal", "column")
    ).select(
        _column_name_from_ordinal(table.columns),
        share(F.col("row_count") - F.col("column.filled"), "row_count").alias("nulls"),
        "column.uniques",
    )


def example_values(
    table: DataFrame, columns: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` values per ``ordinal`` of ``columns`` as strings, in ``response_1`` and so on."""
    dtypes = dict(table.dtypes)
    formatted_values = F.array(
        *(
            (
                quoted(name)
                if dtypes[name] == "string"
                else format_value(F.col(quoted(name)), dtypes[name])
            )
            for name in columns
        )
    )
    cells_df = first_rows(table, order_by, limit).select(
        "row_index", F.posexplode(formatted_values).alias("ordinal", "value")
    )
    return cells_df.groupBy("ordinal").agg(
        *(
            F.max(F.when(F.col("row_index") == i, F.col("value"))).alias(
                f"response_{i + 1}"
            )
            for i in range(limit)
        )
    )


def count_missing(
    table: DataFrame, group_cols: Sequence[str], question_cols: Sequence[str]
) -> DataFrame:
    """Count the total ``responses`` and ``missing`` values per group and ``column_name``.

    The table is aggregated in wide format, so only the small result is unpivoted. Supports streaming DataFrames.
    """
    non_null_counts = _map_columns(question_cols, "count({})")
    counts_df = table.groupBy(*group_cols).agg(
        F.count("*").alias("responses"), non_null_counts.alias("filled")
    )
    return counts_df.select(
        *group_cols, "responses", F.posexplode("filled").alias("ordinal", "answered")
    ).select(
        *group_cols,
        _column_name_from_ordinal(question_cols),
        "responses",
        (F.col("responses") - F.col("answered")).alias("missing"),
    )
