"""Top-N selection, deduplication and row numbering without shuffling an entire table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.session import checkpoint
from wavetally.waves import RESPONDENT_KEY

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    Spark rewrites the filter as a window group limit that runs before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``limit`` rows per group.
    """
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Each task shuffles one row per key."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def deduplicate_forms(forms_df: DataFrame) -> DataFrame:
    """Deduplicate by respondent and submission time. Duplicates are dropped map-side first to keep the shuffle small."""
    return latest_per_key(forms_df, [*RESPONDENT_KEY, "submitted_at"], ["submitted_at"])


def first_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    index_col: str = "row_index",
) -> DataFrame:
    """Return the first ``limit`` rows, indexed from 0. The limit is applied before the window."""
    head_df = df.orderBy(*order_by).limit(limit)
    return head_df.withColumn(
        index_col, (F.row_number().over(Window.orderBy(*order_by)) - 1).cast("bigint")
    )


def with_row_index(sorted_df: DataFrame, index_col: str = "row_index") -> DataFrame:
    """Add a consecutive zero-based index to the result of an ``orderBy``, preserving its partitioning.

    A row's index is its offset within its partition plus the row counts of all preceding partitions, so only
    one row per partition is collected and broadcast. The sort is checkpointed first so that executor loss
    cannot change the indices.
    """
    with_ids_df = checkpoint(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    with_ids_df = with_ids_df.withColumn("_part", F.shiftright("_id", _ROW_OFFSET_BITS))
    partition_counts_df = with_ids_df.groupBy("_part").count()
    offsets_df = partition_counts_df.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias(
            "_offset"
        ),
    )
    row_offset = F.col("_id").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return (
        with_ids_df.join(F.broadcast(offsets_df), "_part")
        .withColumn(index_col, F.col("_offset") + row_offset)
        .drop("_id", "_part", "_offset")
    )
