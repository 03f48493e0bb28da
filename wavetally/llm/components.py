"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.sinks.warehouse import materialise


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Rank nodes randomly and map each ``node`` to a ``root``, the lowest-ranked of itself and its neighbours."""
    ranks = [F.xxhash64(F.lit(seed), endpoint) for endpoint in ("left", "right")]
    min_endpoint = F.when(ranks[0] < ranks[1], F.col("left")).otherwise(F.col("right"))
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        min_endpoint.alias("root"),
        F.least(*ranks).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("root", "rank").alias("root"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("left", "right"):
        edges = (
            edges.join(leaders.toDF(endpoint, "root"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("root", endpoint)
        )
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``left``, ``right``: integers) to ``root``, its component's representative node.

    Each iteration merges every node into a leader, which shrinks any graph by a constant factor on average.
    The number of iterations is therefore logarithmic, and each is cheaper than the last. Neighbours are only
    aggregated, and both join inputs are materialised, so adaptive query execution can split skewed high-degree nodes.
    """
    edges, levels = materialise(edges), []
    while not edges.isEmpty():
        levels.append(materialise(_select_leaders(edges, len(levels))))
        edges = materialise(_contract_edges(edges, levels[-1]))
    roots = levels.pop() if levels else edges.toDF("node", "root")
    for leaders in reversed(levels):
        joined = leaders.join(roots.toDF("root", "final_root"), "root", "left")
        roots = materialise(
            joined.select("node", F.coalesce("final_root", "root").alias("root"))
        )
    return roots
