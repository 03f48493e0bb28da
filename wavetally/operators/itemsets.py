"""Level-wise frequent itemset mining of multi-select choices, using bitmaps.

FP-growth shuffles every response containing a popular item to one task and holds them all in one tree.
This implementation never shuffles responses. They are packed once into blocks with one bitmap per frequent
item. At each level, every block counts the support of the one-item extensions of the current frequent
itemsets, and Spark sums the counts. Tasks stay balanced and use bounded memory regardless of item skew.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.lists import SEPARATOR
from wavetally.operators.choices import count_choices
from wavetally.operators.combine import union_all
from wavetally.session import (
    checkpoint,
    run_steps_concurrently,
    register_pickle_by_value,
    create_local_dataframe,
)

register_pickle_by_value(__name__)

FORMS_PER_BLOCK = 1 << 20
SETS_PER_REQUEST = 4096
REQUESTS_PER_BROADCAST = 128

_WORD_BITS = 64

# Frequent items by year. An itemset's ``ids`` are indices into that year's list.
Items = Mapping[int, list[str]]


def _build_bitmaps(
    batch: pa.RecordBatch, tags: Sequence[str], items: Sequence[str]
) -> np.ndarray:
    """Build one row of 64-bit words per item, with a bit set for each response that contains it."""
    infrequent_id = len(items)
    membership = np.zeros(
        (len(items) + 1, math.ceil(len(batch) / _WORD_BITS) * _WORD_BITS), bool
    )
    for tag in tags:
        tag_items = [
            item.removeprefix(f"{tag}:") if item.startswith(f"{tag}:") else None
            for item in items
        ]
        choice_lists = pc.split_pattern(batch[tag], SEPARATOR)
        ids = pc.index_in(
            pc.utf8_trim(choice_lists.flatten(), " "), pa.array(tag_items, pa.string())
        )
        membership[
            ids.fill_null(infrequent_id).to_numpy(),
            pc.list_parent_indices(choice_lists).to_numpy(),
        ] = True
    return np.packbits(membership[:infrequent_id], axis=1).view(np.uint64)


def _pack_bitmap_blocks(
    batches: Iterable[pa.RecordBatch], tags: Sequence[str], items: Items
) -> Iterator[pa.RecordBatch]:
    def build_block(year: int, chunks: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "year": pa.array([year], pa.int32()),
                "bitmaps": [np.hstack(chunks).tobytes()],
            }
        )

    buffers = defaultdict(list)
    for batch in batches:
        for year in items.keys() & pc.unique(batch["year"]).to_pylist():
            buffers[year].append(
                _build_bitmaps(
                    batch.filter(pc.equal(batch["year"], year)), tags, items[year]
                )
            )
            if (
                sum(chunk.shape[1] for chunk in buffers[year]) * _WORD_BITS
                >= FORMS_PER_BLOCK
            ):
                yield build_block(year, buffers.pop(year))
    yield from (build_block(year, chunks) for year, chunks in buffers.items())


def _count_extensions(
    batches: Iterable[pa.RecordBatch], items: Items
) -> Iterator[pa.RecordBatch]:
    """Count the per-block support of each requested itemset extended by each item with a higher ID."""
    for batch in batches:
        for year, block, itemsets in zip(
            batch["year"], batch["bitmaps"], batch["sets"], strict=True
        ):
            bitmaps = np.frombuffer(block.as_buffer(), np.uint64).reshape(
                len(items[year.as_py()]), -1
            )
            counts = [
                np.bitwise_count(
                    bitmaps[ids[-1] + 1 :] & np.bitwise_and.reduce(bitmaps[ids])
                ).sum(1, np.int64)
                for ids in itemsets.as_py()
            ]
            yield pa.record_batch(
                {
                    "year": pa.repeat(year, len(counts)),
                    "ids": itemsets.values,
                    "counts": counts,
                }
            )


def _compute_extension_support(
    blocks_df: DataFrame, requests_df: DataFrame, items: Items
) -> DataFrame:
    """Count the ``responses`` containing each one-item extension of the itemsets in a batch of requests."""
    return (
        blocks_df.join(F.broadcast(requests_df), "year")
        .mapInArrow(
            partial(_count_extensions, items=items),
            "year int, ids array<int>, counts array<bigint>",
        )
        .select("year", "ids", F.posexplode("counts").alias("step", "responses"))
        .groupBy("year", "ids", "step")
        .agg(F.sum("responses").alias("responses"))
        .selectExpr(
            "year",
            "array_append(ids, element_at(ids, -1) + step + 1) AS ids",
            "responses",
        )
    )


def _next_frequent_itemsets(
    blocks_df: DataFrame,
    itemsets_df: DataFrame,
    itemset_count: int,
    items: Items,
    is_frequent: Column,
) -> DataFrame:
    """Return the frequent itemsets that are one item larger than those in ``itemsets_df``.

    Itemsets are broadcast in batches of bounded size. Each batch is counted and checkpointed before the next is
    planned, so only one broadcast is live at a time. Each batch scans the blocks once.
    """
    request_count = math.ceil(itemset_count / SETS_PER_REQUEST)
    bucketed_df = itemsets_df.withColumn(
        "request", F.pmod(F.xxhash64("ids"), F.lit(request_count))
    )
    frequent_dfs = []
    for start in range(0, request_count, REQUESTS_PER_BROADCAST):
        batch_df = bucketed_df.filter(
            F.col("request").between(start, start + REQUESTS_PER_BROADCAST - 1)
        )
        requests_df = batch_df.groupBy("year", "request").agg(
            F.collect_list("ids").alias("sets")
        )
        frequent_dfs.append(
            checkpoint(
                _compute_extension_support(blocks_df, requests_df, items).filter(
                    is_frequent
                )
            )
        )
    return union_all(frequent_dfs)


def _lookup_by_year(values_by_year: Mapping[int, object], dtype: str) -> Column:
    cases = (
        F.when(F.col("year") == year, F.lit(value))
        for year, value in values_by_year.items()
    )
    return F.coalesce(*cases, F.lit(None).cast(dtype))


def find_frequent_itemsets(
    answers_df: DataFrame,
    cols_by_tag: Mapping[str, str],
    min_percent: int,
    min_rows: int,
) -> DataFrame:
    """Find each set of ``items`` per ``year`` whose support (``responses``) meets both ``min_percent`` and ``min_rows``.

    ``cols_by_tag`` maps tags to multi-select columns, and items are formatted as ``tag:choice``. Only frequent single
    items are collected to the driver: per year, at most ``100 / min_percent`` times the mean choices per response.
    """
    if min_percent < 1:
        raise ValueError("min_percent must be at least 1.")
    spark = answers_df.sparkSession
    tags = list(cols_by_tag)
    responses_df = answers_df.select(
        "year", *(F.col(name).alias(tag) for tag, name in cols_by_tag.items())
    )
    item_counts_df, year_counts = run_steps_concurrently(
        spark,
        lambda: checkpoint(count_choices(responses_df, ["year"], tags)),
        responses_df.groupBy("year").count().collect,
    )
    min_support = {
        year: max(min_rows, (row_count * min_percent + 99) // 100)
        for year, row_count in year_counts
    }
    is_frequent = F.col("responses") >= _lookup_by_year(min_support, "bigint")

    items, singletons = defaultdict(list), []
    for row in sorted(item_counts_df.filter(is_frequent).collect()):
        singletons.append((row.year, [len(items[row.year])], row.responses))
        items[row.year].append(f"{row.list_name}:{row.choice}")

    blocks_df = checkpoint(
        responses_df.mapInArrow(
            partial(_pack_bitmap_blocks, tags=tags, items=items),
            "year int, bitmaps binary",
        )
    )
    levels = [
        create_local_dataframe(
            spark, singletons, "year int, ids array<int>, responses bigint"
        )
    ]
    itemset_count = len(singletons)
    while itemset_count:
        levels.append(
            _next_frequent_itemsets(
                blocks_df, levels[-1], itemset_count, items, is_frequent
            )
        )
        itemset_count = levels[-1].count()
    item_names = _lookup_by_year(items, "array<string>")
    return union_all(levels).select(
        "year",
        F.transform("ids", lambda item_id: F.get(item_names, item_id)).alias("items"),
        "responses",
    )
