"""Mix sources to target weights by upsampling or downsampling their documents.

Each source's sampling rate is its target size divided by its word count. A document is emitted ``floor(rate)``
times, plus once more if a normalised hash of its id and text is below the fractional part of the rate. Only the
per-source table is shuffled, so sources can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.operators.combine import lookup_join
from wavetally.operators.ordering import with_row_index
from wavetally.sinks.warehouse import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SEEDS = range(16)

_DOUBLE_BITS = 53


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


def sampling_key() -> Column:
    """Hash the id and text into a sampling key, so documents with null or duplicate ids are sampled independently."""
    return F.xxhash64("doc_id", "text").alias("lot")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lot`` (sampling key) and ``size`` (word count) for each row.

    The result is materialised so that words are counted only once.
    """
    return materialise(
        documents.select("doc_id", "source", sampling_key(), word_count().alias("size"))
    )


def compute_source_sizes(document_sizes: DataFrame) -> DataFrame:
    """Aggregate ``n_documents`` and ``source_size`` by ``source``, including the null source and duplicate rows."""
    aggregations = F.count("*").alias("n_documents"), F.zeroifnull(F.sum("size")).alias(
        "source_size"
    )
    return document_sizes.groupBy("source").agg(*aggregations)


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources sorted by code point, nulls last."""
    indexed_df = with_row_index(sources.orderBy(F.asc_nulls_last("source")), "place")
    weight_array = F.lit([float(weight) for weight in weights])
    return indexed_df.withColumn(
        "weight", weight_array[F.col("place") % len(weights)]
    ).drop("place")


def compute_sampling_rates(
    sources: DataFrame, budget_share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` size and the sampling ``rate`` needed to reach it.

    ``sources`` is the output of :func:`compute_source_sizes` plus a ``weight`` column. A budget of ``budget_share``
    times the total size is allocated by weight. Each target is capped at ``max_rate`` times its source's size, and
    the excess is redistributed until no target exceeds its cap or all sources are capped.
    Sources with no words or without a positive weight get a target and rate of 0.
    """
    sources = materialise(sources)
    weight = F.greatest("weight", F.lit(0.0))
    max_target = F.col("source_size") * float(max_rate)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_target
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, max_target))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(weight * words_per_weight, max_target)
    return sources.withColumns(
        {"target": target, "rate": F.zeroifnull(F.try_divide(target, "source_size"))}
    )


def _sample_copy_count() -> Column:
    """Stochastically round ``rate`` to a copy count, using a deterministic hash of ``seed`` and ``lot``."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("seed", "lot"), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )
    return F.floor("rate") + (uniform < F.col("rate") % 1).cast("int")


def with_best_seed(
    rates: DataFrame, document_sizes: DataFrame, seeds: Sequence[int] = SEEDS
) -> DataFrame:
    """For each source in ``rates``, add the ``seed`` from ``seeds`` whose sampled size is closest to the target.

    With a single seed, a source of a few dozen documents can miss its target by 50%. Ties go to the smallest seed.
    """
    joined_df = lookup_join(
        document_sizes.select("lot", "source", "size"), rates, ["source"], "n_documents"
    )
    trials_df = joined_df.withColumn("seed", F.explode(F.lit(list(seeds))))
    sample_sizes_df = trials_df.groupBy(*rates.columns, "seed").agg(
        F.sum(F.col("size") * _sample_copy_count()).alias("taken")
    )
    best_trial = F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "seed"))
    return sample_sizes_df.groupBy(*rates.columns).agg(best_trial["seed"].alias("seed"))


def with_copy_counts(
    documents: DataFrame, rates: DataFrame, sampling_key_col: Column
) -> DataFrame:
    """Return each document as a ``row`` struct, with its source's ``rates`` and the number of ``copies`` to emit.

    ``sampling_key_col`` provides each row's :func:`sampling_key`. Sampling depends only on that key and the source's
    ``rate`` and ``seed``, so it is deterministic across reruns and task retries. Rows with the same id and text
    (null-safe) share the same random draw. Sources missing from ``rates`` get zero copies.
    """
    packed_df = documents.select(
        F.struct("*").alias("row"), "source", sampling_key_col.alias("lot")
    )
    joined_df = lookup_join(packed_df, rates, ["source"], "n_documents", "left")
    return joined_df.withColumn(
        "copies", F.zeroifnull(_sample_copy_count()).cast("int")
    )


def mix_documents(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per sampled copy with all document columns, adding or replacing a zero-based ``copy_no``."""
    sampled_df = with_copy_counts(documents, rates, sampling_key()).filter("copies > 0")
    copies_df = sampled_df.select(
        "row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy_no")
    )
    return copies_df.select(
        F.col("row").withField("copy_no", F.col("copy_no")).alias("row")
    ).select("row.*")
