"""Bootstrap a median without materialising the resamples.

Resampling n rows with replacement is equivalent to drawing n uniform positions in the sorted data, and
the median is the value at the k-th smallest position. The k-th order statistic of n uniform draws follows
Beta(k, n - k + 1), so one Beta draw gives one resample's median exactly, with no per-row cost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def resampled_median_position(
    quantile: float, num_resamples: int, seed: int
) -> Callable[[Column], Column]:
    """Return a UDF that maps a group's size to the position of the given quantile of its bootstrap lower medians."""

    def compute_position(size: int) -> int:
        if size == 0:
            return 1
        median_rank = (size + 1) // 2
        draws = np.random.default_rng([seed, size]).beta(
            median_rank, size - median_rank + 1, num_resamples
        )
        return int(
            np.quantile(
                np.ceil(draws * size).clip(1, size), quantile, method="inverted_cdf"
            )
        )

    def compute_positions(sizes: pd.Series) -> pd.Series:
        return sizes.map({size: compute_position(int(size)) for size in sizes.unique()})

    return F.pandas_udf(compute_positions, LongType())
