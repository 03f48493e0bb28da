"""Cluster respondents into segments by the tools they use.

K-means can converge to a poor local optimum, with two centroids in one true cluster and none in another.
Restarts would fix that at the cost of many more passes over the data. Instead it runs once with extra
centroids, and the closest clusters are merged afterwards using only their centroids and sizes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.shares import share
from wavetally.learning.features import (
    UNLIMITED_ITERATIONS,
    Vocabulary,
    fit_vocabulary,
    read_examples,
    traits,
)
from wavetally.operators.choices import STACK_LISTS, optimiser_barrier
from wavetally.operators.ordering import top_per_group
from wavetally.session import checkpoint, create_local_dataframe
from wavetally.sinks.warehouse import Warehouse
from wavetally.waves import FORM_KEY

CLUSTERS_PER_SEGMENT = 3

# K-means stops when no centroid moves further than this. Distinct tool stacks are at least distance 1 apart.
TOLERANCE = 0.05

PROFILE_SCHEMA = "segment int, segment_size bigint, place int, list_name string, choice string, share double"


def merge_clusters(
    centroids: np.ndarray, sizes: np.ndarray, segments: int
) -> np.ndarray:
    """Return each cluster's segment using Ward linkage: repeatedly merge the pair that adds the least variance."""

    def ward_cost(pair: tuple[list[int], list[int]]) -> float:
        first, second = (
            np.average(centroids[group], axis=0, weights=sizes[group]) for group in pair
        )
        return np.square(first - second).sum() / sum(
            1 / sizes[group].sum() for group in pair
        )

    centroids = centroids[:, centroids.any(axis=0)]
    groups = [[cluster] for cluster in np.flatnonzero(sizes)]
    while len(groups) > segments:
        target, source = min(combinations(groups, 2), key=ward_cost)
        groups.remove(source)
        target.extend(source)
    cluster_to_segment = np.zeros(len(sizes), int)
    for segment, group in enumerate(
        sorted(groups, key=lambda group: -sizes[group].sum())
    ):
        cluster_to_segment[group] = segment
    return cluster_to_segment


def _fit_clusters(vectors: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means with extra centroids on the distinct ``vectors``, each weighted by its ``forms`` count."""
    # Unlike the block solver, the row solver handles having fewer distinct forms than centroids.
    return KMeans(
        k=segments * CLUSTERS_PER_SEGMENT,
        seed=seed,
        solver="row",
        maxIter=UNLIMITED_ITERATIONS,
        tol=TOLERANCE,
        weightCol="forms",
        predictionCol="cluster",
    ).fit(vectors)


def _active_feature_indices() -> Column:
    """Return the non-zero indices of the sparse ``features`` vector."""
    return F.unwrap_udt("features")["indices"]


def _count_features_by_cluster(clustered: DataFrame) -> DataFrame:
    """Per cluster and feature index (``trait``), count the ``responses`` with it and the ``forms`` where it is first."""
    exploded = clustered.select(
        "cluster",
        "forms",
        F.posexplode(_active_feature_indices()).alias("position", "trait"),
    )
    return exploded.groupBy("cluster", "trait").agg(
        F.sum("forms").alias("responses"),
        F.sum(F.when(F.col("position") == 0, F.col("forms"))).alias("forms"),
    )


def _segment_labels(
    model: KMeansModel, counts: DataFrame, segments: int
) -> dict[str, Column]:
    """Return columns mapping each ``cluster`` to its ``segment`` (numbered by descending size) and ``segment_size``."""
    centroids = np.array(model.clusterCenters())
    size_by_cluster = dict(counts.groupBy("cluster").sum("forms").collect())
    sizes = np.array(
        [size_by_cluster.get(cluster, 0) for cluster in range(len(centroids))]
    )
    cluster_to_segment = merge_clusters(centroids, sizes, segments)
    segment_sizes = [
        int(sizes[cluster_to_segment == segment].sum())
        for segment in cluster_to_segment
    ]
    return {
        "segment": F.get(F.lit(cluster_to_segment.tolist()), "cluster"),
        "segment_size": F.get(F.lit(segment_sizes), "cluster").cast("bigint"),
    }


def _build_segment_profiles(
    counts: DataFrame, vocabulary: Vocabulary, top: int
) -> DataFrame:
    """Return each segment's size and ``top`` choices, with the share of its forms that selected each one."""
    feature_rows = [
        (index, *name.split("=", 1))
        for index, name in enumerate(vocabulary.names.to_pylist())
    ]
    feature_names = create_local_dataframe(
        counts.sparkSession, feature_rows, "trait int, list_name string, choice string"
    )
    totals = counts.groupBy("segment", "segment_size", "trait").agg(
        F.sum("responses").alias("responses")
    )
    choice_totals = totals.join(feature_names, "trait")
    return top_per_group(
        choice_totals, ["segment"], [F.desc("responses"), "list_name", "choice"], top
    ).select(
        "segment",
        "segment_size",
        "place",
        "list_name",
        "choice",
        share("responses", "segment_size").alias("share"),
    )


def respondent_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    segments: int = 6,
    top: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster the forms of all waves by the languages, databases and editors they use.

    ``segment_profiles`` stores each segment's size and its ``top`` most common choices.
    """
    tables = Warehouse(spark, warehouse)
    tool_columns = list(STACK_LISTS.values())
    forms = checkpoint(
        read_examples(spark, data_dir, *tool_columns).select(*FORM_KEY, *tool_columns)
    )
    tokenized = forms.select(optimiser_barrier(traits=traits([], tool_columns))).filter(
        F.size("traits") > 0
    )
    stacks = checkpoint(tokenized.groupBy("traits").agg(F.count("*").alias("forms")))
    if stacks.isEmpty():
        tables.replace(
            "segment_profiles", create_local_dataframe(spark, [], PROFILE_SCHEMA)
        )
        return forms.limit(0).selectExpr(*FORM_KEY, "0 AS item_count", "0 AS segment")

    vocabulary = fit_vocabulary(stacks)
    # K-means scans its input several times, so build the vectors once and checkpoint them without the token strings.
    vectors = checkpoint(vocabulary.transform(stacks).drop("traits"))
    model = _fit_clusters(vectors, segments, seed)
    counts = checkpoint(_count_features_by_cluster(model.transform(vectors)))
    labels = _segment_labels(model, counts, segments)
    tables.replace(
        "segment_profiles",
        _build_segment_profiles(counts.withColumns(labels), vocabulary, top),
    )

    encoded = forms.select(
        *FORM_KEY, optimiser_barrier(features=vocabulary.features_of(tool_columns))
    )
    clustered = model.transform(
        encoded.withColumn("item_count", F.size(_active_feature_indices())).filter(
            "item_count > 0"
        )
    )
    return clustered.withColumns(labels).select(*FORM_KEY, "item_count", "segment")
