"""Fixed-effects least squares on binary terms, with one intercept per unit for any number of units.

The intercepts are never estimated. Demeaning within each unit gives the same coefficients and needs
only sums, so Spark reduces each model to its normal equations: one row per pair of terms.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _is_singular(matrix: np.ndarray) -> bool:
    """Return whether a positive semi-definite integer matrix is singular, using exact Gaussian elimination."""
    submatrix = np.vectorize(Fraction)(matrix)
    while submatrix.size and submatrix[0, 0]:
        submatrix = (
            submatrix[1:, 1:]
            - np.outer(submatrix[1:, 0], submatrix[0, 1:]) / submatrix[0, 0]
        )
    return bool(submatrix.size)


def _normal_equations(
    df: DataFrame,
    model_col: str,
    unit_col: str,
    terms: Sequence[Column],
    outcome: Column,
) -> DataFrame:
    """Compute each model's within-unit ``scatter`` of terms ``i`` and ``j``, and ``moment`` of ``i`` with the outcome.

    ``whole_scatter`` scales each unit's contribution by its size, which makes it an integer and preserves the rank.
    """
    indicators = {
        f"x{index}": F.when(term, 1).otherwise(0) for index, term in enumerate(terms)
    }
    cells_df = (
        df.withColumns(indicators)
        .groupBy(model_col, unit_col, *indicators)
        .agg(F.count("*").alias("n"), F.sum(outcome).alias("y"))
    )
    sum_exprs = {
        "n": "n",
        "y": "y",
        "xi": "n * xi",
        "xj": "n * xj",
        "xi_xj": "n * xi * xj",
        "xi_y": "xi * y",
    }
    unit_sums_df = (
        cells_df.select("*", F.posexplode(F.array(*indicators)).alias("i", "xi"))
        .select("*", F.posexplode(F.array(*indicators)).alias("j", "xj"))
        .groupBy(model_col, unit_col, "i", "j")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()))
    )
    integer_scatter = F.expr(
        "CAST(n AS decimal(18)) * xi_xj - CAST(xi AS decimal(18)) * xj"
    )
    return unit_sums_df.groupBy(model_col, "i", "j").agg(
        F.sum("n").alias("rows"),
        F.sum(integer_scatter.cast("double") / F.col("n")).alias("scatter"),
        F.sum(integer_scatter).alias("whole_scatter"),
        F.sum(F.expr("xi_y - xi * y / n")).alias("moment"),
    )


def fit_fixed_effects(
    df: DataFrame,
    model_col: str,
    unit_col: str,
    terms: Mapping[str, Column],
    outcome: Column,
) -> DataFrame:
    """Fit one model per ``model_col`` value, returning each boolean ``term``, its ``coefficient`` and the ``rows`` count.

    Coefficients are null if the model has no unique solution. Singularity is checked on the integer
    equations because rounding errors grow with the data and would mask it.
    """
    term_names = list(terms)

    def solve(equations_pdf: pd.DataFrame) -> pd.DataFrame:
        def to_matrix(value_col: str) -> np.ndarray:
            return equations_pdf.pivot(
                index="i", columns="j", values=value_col
            ).to_numpy()

        has_unique_solution = not _is_singular(to_matrix("whole_scatter"))
        coefficients = (
            np.linalg.solve(to_matrix("scatter"), to_matrix("moment")[:, 0])
            if has_unique_solution
            else None
        )
        first_row = equations_pdf.iloc[0]
        return pd.DataFrame(
            {
                model_col: first_row[model_col],
                "term": term_names,
                "coefficient": coefficients,
                "rows": first_row["rows"],
            }
        )

    schema = f"{model_col} {dict(df.dtypes)[model_col]}, term string, coefficient double, rows bigint"
    return (
        _normal_equations(df, model_col, unit_col, list(terms.values()), outcome)
        .groupBy(model_col)
        .applyInPandas(solve, schema)
    )
