"""Infer column types from all values rather than from a sample, as readers usually do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.parsing import is_integer, is_number


def infer_types(values_df: DataFrame) -> DataFrame:
    """Count non-null, integer and numeric values per ``year`` and ``column_name``, and infer the narrowest type.

    An all-null column defaults to ``double``. ``ordinal`` is the column's average position in the archives that
    contain it. Summing ``records`` over a year's columns gives that year's record count.
    """
    value = F.col("value")
    non_null_count = F.col("filled")
    inferred_type = (
        F.when(non_null_count == 0, "double")
        .when(F.col("integers") == non_null_count, "bigint")
        .when(F.col("numbers") == non_null_count, "double")
        .otherwise("string")
    )
    return (
        values_df.groupBy("year", "column_name")
        .agg(
            F.count(value).alias("filled"),
            F.count_if(is_integer(value)).alias("integers"),
            F.count_if(is_number(value)).alias("numbers"),
            F.avg("ordinal").alias("ordinal"),
            F.count_if("starts_record").alias("records"),
        )
        .withColumn("inferred_type", inferred_type)
    )
