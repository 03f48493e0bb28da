"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.operators.combine import fits_broadcast, bloom_filter_join, join_groups

# Composite key that identifies documents even with duplicate or null ids. Rows with the same key are duplicates.
DOCUMENT_KEY = ("doc_id", "text_key")

# Each salt is sized for at most 1 / MAX_SALTED_KEYS of the rows, so fewer than this many keys can need salting.
MAX_SALTED_KEYS = 50_000
MIN_ROWS_PER_SALT = 256


class _PickleByValue:
    """Pickles as ``value`` along with its class definitions, which a plain broadcast would pickle by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a ``model`` of bounded size without requiring this package to be installed on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns. Unlike ``.*``, a later filter cannot make Spark evaluate it twice."""
    return F.inline(F.array(struct))


def document_key() -> list[Column]:
    """Return the column expressions that compute a document's ``DOCUMENT_KEY``."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    ]


def join_texts(
    texts: DataFrame, annotations_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join materialised annotations to rows containing full texts, shuffling as few texts as possible.

    Annotations measured to be small enough are broadcast to avoid a shuffle. Otherwise, a Bloom filter limits the
    shuffle mostly to texts that have a match.
    """
    if fits_broadcast(annotations_df):
        return join_groups(texts, F.broadcast(annotations_df), keys, how)
    return bloom_filter_join(texts, annotations_df, keys, how)


def join_documents(
    documents: DataFrame, annotations_df: DataFrame, how: str
) -> DataFrame:
    """Join materialised annotations, one per ``DOCUMENT_KEY``, to the documents, each nested in a ``row`` struct."""
    return join_texts(
        documents.select(F.struct("*").alias("row"), *document_key()),
        annotations_df,
        DOCUMENT_KEY,
        how,
    )


def join_salted(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join materialised ``rows`` to a ``table`` with one row per ``key``, salting to handle skew.

    Rows with a hot key are hashed by ``spread_by`` across as many salts as needed, and the matching ``table`` row
    is replicated for each salt. Only the hot keys are broadcast, so ``key`` should be a number or a digest.
    """
    rows_per_salt = max(MIN_ROWS_PER_SALT, rows.count() / MAX_SALTED_KEYS)
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = F.broadcast(
        salt_counts.filter(F.col(key).isNotNull() & (F.col("_salts") > 1))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
