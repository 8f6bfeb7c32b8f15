"""Approximate aggregates: distinct counts and quantiles from mergeable
sketches, which Spark combines map-side before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Relative standard deviation of the distinct-count sketch; 1% keeps the
#: estimate within 5% with overwhelming probability.
DISTINCT_RSD = 0.01

#: Accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: str | Column, probs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(c, probs, accuracy)
