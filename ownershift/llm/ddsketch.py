"""DataFrame-based DDSketch (Masson et al., VLDB 2019) for quantiles with bounded relative error.

A sketch consists of the ``(bucket, n)`` rows for one key, with geometrically growing buckets.
Sketches merge by summing ``n``, so merges are distributed across buckets and order-independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ZERO_BUCKET = -(2**31)


def _gamma(relative_error: float) -> float:
    return (1 + relative_error) / (1 - relative_error)


def bucket_index(value: Column, relative_error: float) -> Column:
    """Return the bucket index of a non-negative value."""
    bucket = F.ceil(F.ln(value) / math.log(_gamma(relative_error)))
    return F.when(value > 0, bucket).otherwise(_ZERO_BUCKET).alias("bucket")


def estimate_quantiles(
    sketches: DataFrame,
    group_cols: Sequence[str],
    relative_error: float,
    **quantiles: float,
) -> DataFrame:
    """Return each group's ``total`` count and named quantiles, which are null if the count is 0."""
    window = Window.partitionBy(*group_cols)
    gamma = _gamma(relative_error)
    cumulative_counts = sketches.withColumns(
        {
            "so_far": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )

    def estimate_quantile(q: float) -> Column:
        reaches_rank = (F.col("n") > 0) & (F.col("so_far") >= q * F.col("total"))
        return (
            2 * F.pow(gamma, F.min(F.when(reaches_rank, F.col("bucket")))) / (gamma + 1)
        )

    quantile_cols = (estimate_quantile(q).alias(name) for name, q in quantiles.items())
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("total"), *quantile_cols
    )
