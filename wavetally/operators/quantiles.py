"""Exact order statistics for groups of any size.

Spark's ``percentile_disc`` builds each group's value-to-count map in the memory of one task, and a
ranking window sorts each group in one task. This module never shuffles an entire group to one task:

1. Values are counted map-side in narrow logarithmic bands (histogram bins). Only a group's band totals
   go to a single task, and the number of bands is bounded for doubles.
2. The totals identify the bands that contain the target ranks. A second scan keeps only those bands.
3. Their rows are aggregated map-side to counts per distinct value, so a frequent value costs one row.
4. A band with too many distinct values is split into narrower bands, repeatedly if necessary. Only the
   counts of small bands are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.operators.combine import (
    broadcast_if_small,
    fits_broadcast,
    bloom_filter_join,
    join_groups,
    union_all,
)
from wavetally.session import checkpoint

# Maps a group's size to the one-based target rank in ascending order.
Position = Callable[[Column], Column]

# A band has a relative width of 1%: around $100,000 that is 100,000 distinct amounts in cents.
_BANDS_PER_LOG_UNIT = 100

# Maximum distinct values a task sorts per band. Larger bands are split into _PARTS_PER_SPLIT equal-width sub-bands.
MAX_BAND_VALUES = 100_000
_PARTS_PER_SPLIT = 1024

# Upper bound on the average number of band count rows a task generates when expanding a cube.
_EXPANDED_ROWS_PER_TASK = 100_000


def _with_band(rows: DataFrame, value_col: str) -> DataFrame:
    return rows.withColumn(
        "_band",
        F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT),
    )


def _bands(
    rows: DataFrame, group: Sequence[str], count: Column, sums: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative row counts ``_before`` and ``_through`` each band, plus its group's ``size`` and ``sums``."""
    band_window = Window.partitionBy(*group).orderBy("_band")
    running_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        rows.groupBy(*group, "_band")
        .agg(count.alias("_rows"), *(F.sum(name).alias(name) for name in sums))
        .select(
            *group,
            "_band",
            (F.sum("_rows").over(running_window) - F.col("_rows")).alias("_before"),
            F.sum("_rows").over(running_window).alias("_through"),
            F.sum("_rows").over(group_window).alias("size"),
            *(F.sum(name).over(group_window).alias(f"_total_{name}") for name in sums),
        )
    )


def _with_subtotals(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each row once per grouping set of ``columns``. Each column appends a bit to ``rolled_up``: 1 if excluded."""
    for name in columns:
        rows = rows.withColumn(
            "rolled_up", F.expr("explode(array(2 * rolled_up, 2 * rolled_up + 1))")
        )
        rows = rows.withColumn(name, F.when(F.col("rolled_up") % 2 == 0, F.col(name)))
    return rows


def _cube_bands(
    rows: DataFrame,
    group: Sequence[str],
    cube: Sequence[str],
    count: Column,
    sums: Sequence[str],
) -> DataFrame:
    """Compute :func:`_bands` for every grouping set of ``cube`` by expanding band counts instead of raw values.

    Counts are partitioned by the first dimension, so rolling up the others and ranking the bands needs no further
    shuffle. Hot keys, which exceed the average partition size, are not repartitioned; there are fewer of them than partitions.
    """
    first_dim, *other_dims = cube
    partition_cols = [*group, first_dim]
    grouping_cols = [*group, "rolled_up", *cube]
    counts = checkpoint(
        _with_subtotals(rows, [first_dim])
        .groupBy(*grouping_cols, "_band")
        .agg(count.alias("_rows"), *(F.sum(name).alias(name) for name in sums))
    )
    total_rows = counts.count()
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions,
        math.ceil(total_rows * 2 ** len(other_dims) / _EXPANDED_ROWS_PER_TASK),
    )
    hot_keys_df = F.broadcast(
        counts.groupBy(*partition_cols)
        .count()
        .filter(F.col("count") > total_rows / num_partitions)
    )
    cold_df = join_groups(counts, hot_keys_df, partition_cols, "left_anti").repartition(
        num_partitions, *partition_cols
    )
    hot_df = join_groups(counts, hot_keys_df, partition_cols, "left_semi")
    return union_all(
        _bands(_with_subtotals(df, other_dims), grouping_cols, F.sum("_rows"), sums)
        for df in (cold_df, hot_df)
    )


def _split_large_bands(
    counts: DataFrame, group: Sequence[str], value_col: str, is_wanted: Column
) -> DataFrame:
    """Repeatedly split oversized bands in the per-value ``counts``, keeping the sub-bands that match ``is_wanted``."""
    band_keys, completed_dfs = [*group, "_band"], []
    counts = counts.withColumn("_band", F.col("_band").cast("string"))
    while True:
        counts = checkpoint(counts)
        band_stats_df = counts.groupBy(*band_keys).agg(
            F.count("*"), F.min(value_col), F.max(value_col)
        )
        oversized_df = checkpoint(
            band_stats_df.toDF(*band_keys, "_values", "_low", "_high").filter(
                F.col("_values") > MAX_BAND_VALUES
            )
        )
        if oversized_df.isEmpty():
            return union_all([*completed_dfs, counts])
        oversized_df = broadcast_if_small(oversized_df)
        completed_dfs.append(join_groups(counts, oversized_df, band_keys, "left_anti"))

        sub_band = F.floor(
            (F.col(value_col) - F.col("_low"))
            / (F.col("_high") - F.col("_low"))
            * _PARTS_PER_SPLIT
        )
        split_df = join_groups(counts, oversized_df, band_keys).withColumn(
            "_part", sub_band
        )
        sub_bands_df = split_df.groupBy(*band_keys, "_part").agg(
            F.sum("count").alias("_rows")
        )
        sub_bands_df = sub_bands_df.withColumn(
            "_so_far",
            F.sum("_rows").over(Window.partitionBy(*band_keys).orderBy("_part")),
        )
        sub_band_exprs = {
            "_band": F.concat_ws("/", "_band", "_part"),
            "_before": F.expr("_before + _so_far - _rows"),
            "_through": F.expr("_before + _so_far"),
        }
        joined_df = join_groups(
            split_df,
            broadcast_if_small(checkpoint(sub_bands_df)),
            [*band_keys, "_part"],
        )
        counts = (
            joined_df.withColumns(sub_band_exprs)
            .filter(is_wanted)
            .select(*counts.columns)
        )


def _with_running_count(
    counts: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    band_running_count = F.sum("count").over(
        Window.partitionBy(*group, "_band").orderBy(value_col)
    )
    return counts.withColumn("at_or_below", F.col("_before") + band_running_count)


def percentile(percent: int) -> Position:
    """Return the rank function ``ceil(percent * n / 100)`` of a discrete percentile, which is always an observed value."""
    return lambda size: F.greatest(
        F.call_function("div", size * percent + 99, F.lit(100)), F.lit(1)
    )


LOWER_MEDIAN = percentile(50)


def cumulative_counts(
    rows: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``count``, cumulative count (``at_or_below``) and group ``size`` per group and distinct non-null value."""
    counts = _with_band(
        rows.filter(F.col(value_col).isNotNull()).groupBy(*group, value_col).count(),
        value_col,
    )
    joined_df = join_groups(
        counts, _bands(counts, group, F.sum("count")), [*group, "_band"]
    )
    split_df = _split_large_bands(joined_df, group, value_col, is_wanted=F.lit(True))
    return _with_running_count(split_df, group, value_col).select(
        *group, value_col, "count", "at_or_below", "size"
    )


def order_statistics(
    rows: DataFrame,
    group: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    size: str = "size",
    weight: str | None = None,
    sums: Sequence[str] = (),
    cube: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with its non-null count and the value at each named position.

    An all-null group has size 0 and null statistics. ``weight`` names an optional frequency weight
    column. The columns in ``sums`` are also summed per group. ``rows`` is read twice.

    With ``cube``, statistics are computed for every grouping set of those columns. An excluded column is null and has its
    bit set in ``rolled_up``. The first column has the highest bit; put the highest-cardinality one first for best performance.
    """
    banded_df = _with_band(rows, value_col)
    count = F.sum(F.nvl2(value_col, weight, F.lit(0))) if weight else F.count(value_col)
    if cube:
        banded_df = banded_df.withColumn("rolled_up", F.lit(0))
        bands_df = _cube_bands(banded_df, group, cube, count, sums)
        banded_df = _with_subtotals(banded_df, cube)
        group = [*group, "rolled_up", *cube]
    else:
        bands_df = _bands(banded_df, group, count, sums)
    target_ranks = {
        name: F.col("_targets")[index] for index, name in enumerate(positions)
    }
    contains_target = F.exists(
        "_targets", lambda rank: (F.col("_before") < rank) & (rank <= F.col("_through"))
    )
    target_bands_df = checkpoint(
        bands_df.withColumn(
            "_targets",
            F.array(*(rank_fn(F.col("size")) for rank_fn in positions.values())),
        ).filter(contains_target | (F.col("size") == 0))
    )
    band_keys = [*group, "_band"]
    non_null_df = banded_df.filter(F.col(value_col).isNotNull())
    if fits_broadcast(target_bands_df):
        candidates_df = join_groups(
            non_null_df, F.broadcast(target_bands_df), band_keys
        )
        counts = candidates_df.groupBy(*target_bands_df.columns, value_col).agg(
            count.alias("count")
        )
    else:
        counts = bloom_filter_join(
            non_null_df.groupBy(*band_keys, value_col).agg(count.alias("count")),
            target_bands_df,
            band_keys,
        )
    counts = counts.unionByName(
        target_bands_df.filter(F.col("size") == 0), allowMissingColumns=True
    )
    if not target_bands_df.filter(
        F.col("_through") - F.col("_before") > MAX_BAND_VALUES
    ).isEmpty():
        counts = _split_large_bands(counts, group, value_col, contains_target)
    stat_exprs = (
        F.min(F.when(F.col("at_or_below") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    )
    total_exprs = (F.max(f"_total_{name}").alias(name) for name in sums)
    cumulative_df = _with_running_count(counts.repartition(*group), group, value_col)
    return cumulative_df.groupBy(*group).agg(
        *total_exprs, F.max("size").alias(size), *stat_exprs
    )
