"""Raking (iterative proportional fitting): compute weights that match the target marginals of several attributes.

A raked weight is the product of one factor per attribute. The cells are therefore never rewritten: each step
recomputes only one attribute's factor table, from a sum that is aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.operators.combine import fits_broadcast
from wavetally.sinks.warehouse import materialise


def _with_weights(
    cells_df: DataFrame, group_col: str, factor_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each attribute's factors to ``cells_df`` and add their product as ``weight``."""
    for attribute, factor_df in factor_dfs.items():
        cells_df = cells_df.join(factor_df, [group_col, attribute])
    return cells_df.selectExpr(
        "*",
        " * ".join(["1D", *(f"{attribute}_factor" for attribute in factor_dfs)])
        + " AS weight",
    )


def _materialise_factors(factor_df: DataFrame, can_broadcast: bool) -> DataFrame:
    """Materialise ``factor_df`` for joining: in memory if it will be broadcast anyway, otherwise as a table."""
    if can_broadcast:
        return F.broadcast(
            factor_df.sparkSession.createDataFrame(
                factor_df.toArrow(), factor_df.schema
            )
        )
    return materialise(factor_df).hint("merge")


def rake(
    cells_df: DataFrame,
    group_col: str,
    attributes: Sequence[str],
    size_col: str,
    iterations: int,
) -> DataFrame:
    """Add each cell's per-row ``weight``, fitted within each group.

    A cell represents ``size_col`` rows with identical, non-null attribute values. ``<attribute>_target`` holds
    the target marginal total for each of those values. Each iteration rescales to every attribute in turn.
    """
    cells_df = materialise(cells_df)
    factor_dfs = {}
    can_broadcast = {}
    for attribute in list(attributes) * iterations:
        factor_dfs.pop(attribute, None)
        factor_expr = F.expr(
            f"max({attribute}_target) / sum(weight * {size_col}) AS {attribute}_factor"
        )
        factor_df = (
            _with_weights(cells_df, group_col, factor_dfs)
            .groupBy(group_col, attribute)
            .agg(factor_expr)
        )
        # An attribute's factor table is the same size in every iteration, so measure it only once.
        if attribute not in can_broadcast:
            can_broadcast[attribute] = fits_broadcast(factor_df)
        factor_dfs[attribute] = _materialise_factors(
            factor_df, can_broadcast[attribute]
        )
    helper_cols = (
        f"{attribute}_{suffix}"
        for attribute in attributes
        for suffix in ("target", "factor")
    )
    return _with_weights(cells_df, group_col, factor_dfs).drop(*helper_cols)
