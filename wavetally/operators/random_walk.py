"""PageRank on weighted graphs, with one graph per value of a grouping column.

Teleport mass and the mass of dangling nodes are redistributed uniformly. That mass is held by one virtual node per
graph, the *pool*, whose id is null. Each iteration is then a single sparse matrix-vector product: one join and one
sum with map-side aggregation, with no intermediate per-graph total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.operators.combine import (
    broadcast_if_small,
    join_groups,
    with_group_totals,
)
from wavetally.session import checkpoint
from wavetally.sinks.warehouse import materialise

STEPS_PER_CHECKPOINT = 5


def _build_nodes(edges: DataFrame, graph_col: str, damping: float) -> DataFrame:
    """Return each node (``target``), its uniform probability (``even``) and its teleport probability (``pooled``)."""
    nodes = (
        edges.selectExpr(
            graph_col, "stack(2, source, true, target, false) AS (target, leaves)"
        )
        .groupBy(graph_col, "target")
        .agg(F.when(F.bool_or("leaves"), 1 - damping).otherwise(1.0).alias("pooled"))
    )
    return with_group_totals(nodes, [graph_col], (1 / F.count("*")).alias("even"))


def _build_transitions(edges: DataFrame, graph_col: str, damping: float) -> DataFrame:
    """Build the sparse transition matrix as ``source``, ``target`` and ``weight`` rows, including the pool node."""
    nodes = checkpoint(_build_nodes(edges, graph_col, damping))
    damped_edges = edges.select(
        graph_col, "source", "target", (damping * F.col("share")).alias("weight")
    )
    teleport_edges = nodes.selectExpr(
        graph_col, "NULL AS source", "target", "even AS weight"
    )
    return (
        join_groups(damped_edges.union(teleport_edges), nodes, [graph_col, "target"])
        .selectExpr(
            graph_col,
            "source",
            "stack(2, target, weight, NULL, weight * pooled) AS (target, weight)",
        )
        .groupBy(graph_col, "source", "target")
        .agg(F.sum("weight").alias("weight"))
    )


def stationary_scores(
    edges: DataFrame, graph_col: str, damping: float, num_iterations: int
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` by power iteration from a uniform distribution.

    ``edges`` must have a non-null ``source`` and ``target``, and the edge's transition probability in ``share``.
    The mass of dangling nodes is redistributed uniformly. Scores sum to 1 within each graph.
    """
    transitions = materialise(_build_transitions(checkpoint(edges), graph_col, damping))
    # The pool's outgoing weights are the uniform initial distribution.
    scores = transitions.filter("source IS NULL").selectExpr(
        graph_col, "target AS source", "weight AS score"
    )
    transitions = broadcast_if_small(transitions)
    for iteration in range(1, num_iterations + 1):
        contribs = join_groups(scores, transitions, [graph_col, "source"]).groupBy(
            graph_col, F.col("target").alias("source")
        )
        scores = contribs.agg(F.expr("sum(score * weight) AS score"))
        if iteration % STEPS_PER_CHECKPOINT == 0:
            scores = materialise(scores)
    return scores.filter("source IS NOT NULL").withColumnRenamed("source", "node")
