"""Reshape a result table into chart data: series, stacking, axis range and labels."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.names import quoted
from wavetally.operators.combine import with_group_totals

# The y axis runs from 0 to this multiple of the highest point, which leaves room for a legend.
Y_AXIS_HEADROOM = 1.5


@dataclass(frozen=True)
class Chart:
    """Specification for a stacked bar chart or line chart.

    ``series`` maps result columns to legend entries, in drawing order. ``label`` formats a
    value as its data label.
    """

    title: str
    y_title: str
    series: Mapping[str, str]
    stacked: bool = False
    label: Callable[[Column], Column] | None = None
    x: str = "year"
    x_title: str = "Year"

    def check_columns(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if ``df`` is missing a column required by the chart."""
        for name in (self.x, *self.series):
            if name not in df.columns:
                raise ValueError(
                    f"There is no column called {name!r}. Choose from: {', '.join(df.columns)}."
                )


def build_chart_points(
    df: DataFrame, chart: Chart, panel_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``df`` to one row per panel, x value and series. Each panel is a separate plot with its own ``y_max``.

    In a stacked chart, ``base`` is the bottom of a bar: the sum of the series below it. Null values are preserved
    but do not contribute to sums or axis ranges.
    """
    chart.check_columns(df)
    values = [F.col(quoted(name)) for name in chart.series]
    previous_values = [F.lit(0), *map(F.zeroifnull, values)]
    bases = (
        list(accumulate(previous_values))
        if chart.stacked
        else [F.lit(0)] * len(previous_values)
    )
    max_value = F.array_max(F.array(*values))
    height = F.when(max_value.isNotNull(), bases[-1]) if chart.stacked else max_value
    points = (
        F.struct(
            F.lit(legend).alias("series"),
            F.lit(position).alias("position"),
            values[position].alias("value"),
            previous_values[position].alias("previous_value"),
            bases[position].alias("base"),
        )
        for position, legend in enumerate(chart.series.values())
    )
    with_y_max = with_group_totals(
        df, panel_cols, (F.max(height) * Y_AXIS_HEADROOM).alias("_y_max")
    )
    unpivoted = with_y_max.select(
        *panel_cols,
        quoted(chart.x),
        F.inline(F.array(*points)),
        F.col("_y_max").alias("y_max"),
    )
    label = chart.label(F.col("value")) if chart.label else F.lit(None).cast("string")
    return unpivoted.withColumns(
        {"base": F.col("base").cast(unpivoted.schema["value"].dataType), "label": label}
    )
