"""Unions, joins and per-group aggregates that tolerate data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.session import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, which also bounds the number of hot keys.
MAX_HOT_KEYS = 100_000

# Bloom filter size in 64-bit words. At one row per word, the filter stays within the broadcast limit.
BLOOM_WORDS = 1 << 21

# Bloom filter capacity. At this many keys, half the bits are set and the false positive rate is 50%.
BLOOM_KEYS = 44 * BLOOM_WORDS

# Maximum fan-in of a sketch merge task, for scans of up to MERGE_GROUPS ** 2 input splits.
MERGE_GROUPS = 1024

# Spark stores these types inline, in the eight-byte slot that a row reserves for each field.
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp_ntz")
_FIELD_BYTES = 8


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def union_by_year(
    tables: Mapping[int, DataFrame],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Union yearly tables with a leading ``year`` column, optionally applying ``transform`` to align their schemas."""
    aligned_tables = {
        year: transform(table) if transform else table for year, table in tables.items()
    }
    return union_all(
        table.select(F.lit(year).alias("year"), "*")
        for year, table in aligned_tables.items()
    )


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``.

    Use this whenever ``right`` is aggregated by these keys. A plain join would reuse the aggregation's
    shuffle, preventing adaptive query execution (AQE) from splitting a skewed partition.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row, for any number of groups.

    A window would shuffle an entire group to one task. This aggregates map-side and joins the totals
    back, so AQE can split skewed partitions. ``df`` is computed only once.
    """
    df = checkpoint(df)
    return join_groups(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def with_wave_totals(
    df: DataFrame, *agg_exprs: Column, question: str | None = None
) -> DataFrame:
    """Add aggregates like :func:`with_group_totals`, grouped by ``year`` and an optional ``question`` column.

    The group count is bounded by the number of survey questions regardless of row count, so the totals are broadcast.
    """
    df = checkpoint(df)
    keys = ["year", question] if question else ["year"]
    return join_groups(df, F.broadcast(df.groupBy(*keys).agg(*agg_exprs)), keys)


def sketch_merge_key() -> Column:
    """Return a grouping key for a two-stage sketch merge, so that no single task merges every sketch."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast limit. ``df`` should be cheap to scan."""
    size_exprs = [
        f"nvl(octet_length(string({name})), 0L)"
        for name, dtype in df.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    row_bytes = " + ".join([str(_FIELD_BYTES * (len(df.columns) + 1)), *size_exprs])
    return (df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a stored or checkpointed ``df`` is small enough, otherwise a sort-merge join.

    Measuring the size up front avoids shuffling the large side. If hot keys are possible, use :func:`lookup_join`.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_count: str,
    how: str = "inner",
    sparse: bool = False,
) -> DataFrame:
    """Inner or left join to ``lookup_df``, which has one row per key and the key's frequency in ``row_count``.

    A small lookup table is broadcast in full. For a large one, only the hot keys are broadcast, so their rows are
    never shuffled; ``df`` is then read twice. AQE would miss this skew because it measures bytes, and identical
    rows compress to almost nothing. ``lookup_df`` must include every high-frequency key.

    Set ``sparse`` if rows are large and mostly unmatched; :func:`bloom_filter_join` then avoids shuffling those rows.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return join_groups(df, F.broadcast(lookup_df), keys, how)
    total_rows = lookup_df.agg(F.zeroifnull(F.sum(row_count))).first()[0]
    hot_keys_df = F.broadcast(
        lookup_df.filter(F.col(row_count) > total_rows / MAX_HOT_KEYS)
    )
    cold_df = join_groups(df, hot_keys_df, keys, "left_anti")
    joined_df = (
        bloom_filter_join(cold_df, lookup_df, keys, how)
        if sparse
        else join_groups(cold_df, lookup_df.hint("merge"), keys, how)
    )
    return join_groups(df, hot_keys_df, keys).unionByName(joined_df)


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup_df`` and rows whose keys definitely are not."""
    keys_sql = ", ".join(keys)
    word_index = F.expr(f"pmod(xxhash64({keys_sql}), {BLOOM_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash({keys_sql}), 64))")
    bloom_df = F.broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join large rows to a stored ``lookup_df`` that is too big to broadcast (inner, left, left_semi or left_anti).

    A Bloom filter keeps most unmatched rows out of the shuffle; join types that return them read ``df`` twice.
    The filter is skipped if the number of keys exceeds its capacity. The join is null-safe, and both sides
    must have the same key types.
    """
    if lookup_df.count() > BLOOM_KEYS:
        return join_groups(df, lookup_df.hint("merge"), keys, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, lookup_df, keys)
    joined_df = join_groups(candidates_df, lookup_df.hint("merge"), keys, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan with far fewer partitions than cores, to parallelise expensive per-row work.

    Larger scans are returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )
