"""Mergeable quantile sketches for non-negative values, represented as DataFrames.

A sketch counts values in buckets of geometrically increasing width (DDSketch), so the relative error of a quantile is
at most ``RELATIVE_ACCURACY``. Values from 1e-9 to 1e9 need 2,100 buckets, regardless of row count. Merging sums the
counts, so the result is independent of row order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.01

_GAMMA = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
_ZERO_BUCKET = -(2**31)


def build_sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of each group's non-null values, as rows of ``bucket`` and ``count``."""
    bucket = F.when(F.col(value_col) > 0, F.ceil(F.log(_GAMMA, value_col))).when(
        F.col(value_col) <= 0, _ZERO_BUCKET
    )
    return (
        df.groupBy(*group_cols, bucket.alias("bucket"))
        .count()
        .filter("bucket IS NOT NULL")
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or separate batches of data into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each group's ``count`` and, per ``name=q``, the smallest value with cumulative frequency >= ``q``."""
    window = Window.partitionBy(*group_cols)
    cumulative = sketches.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )
    midpoint = F.pow(_GAMMA, "bucket") * 2 / (1 + _GAMMA)
    aggs = {
        name: F.min(F.when(F.col("reached") >= q * F.col("total"), midpoint))
        for name, q in quantiles.items()
    }
    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *(aggs[name].alias(name) for name in quantiles)
    )
