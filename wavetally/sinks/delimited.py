"""Write delimited text with a header and a leading row index.

Spark's CSV writer cannot produce this format: it has no index, rejects arrays and quotes empty strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.formats import (
    format_value,
    format_delimited_field,
    two_decimals,
)
from wavetally.functions.names import quoted
from wavetally.operators.ordering import with_row_index

FIELD_SEPARATOR = "|"


def _format_line(fields: Iterable[Column]) -> Column:
    return F.concat_ws(
        FIELD_SEPARATOR,
        *(format_delimited_field(field, FIELD_SEPARATOR) for field in fields),
    )


def header_line(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return the header as a single ``line``: an empty field for the index, then the column names."""
    return spark.range(1, numPartitions=1).select(
        _format_line(map(F.lit, ["", *columns])).alias("line")
    )


def indexed_lines(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    number_format: Callable[[Column], Column] = two_decimals,
) -> DataFrame:
    """Return each row's ``row_index`` and a delimited ``line`` of that index followed by ``columns``.

    Rows are indexed after sorting by ``order_by``. If it is empty, the existing order is preserved.
    """
    dtypes = dict(df.dtypes)
    formatted_cols = {
        f"_text_{i}": format_value(F.col(quoted(name)), dtypes[name], number_format)
        for i, name in enumerate(columns)
    }
    sorted_df = df.orderBy(*order_by) if order_by else df
    lines = sorted_df.withColumns(formatted_cols).select(
        _format_line(map(F.col, formatted_cols)).alias("text")
    )
    indexed_line = F.concat("row_index", F.lit(FIELD_SEPARATOR), "text")
    return with_row_index(lines).select("row_index", indexed_line.alias("line"))


def write_delimited(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    output_dir: str,
    number_format: Callable[[Column], Column] = two_decimals,
) -> DataFrame:
    """Overwrite ``output_dir`` with UTF-8 part files that, concatenated in name order, form the header and all lines."""
    lines = indexed_lines(df, columns, order_by, number_format)
    header_line(df.sparkSession, columns).union(lines.select("line")).write.mode(
        "overwrite"
    ).text(output_dir)
    return lines
