"""Outlier detection using the interquartile range (IQR): values over a multiple of ``q3 - q1`` beyond the quartiles."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from featuretable.functions.expressions import column
from featuretable.operators.combine import join_group_statistics
from featuretable.operators.dedupe import keep_last
from featuretable.operators.quantiles import max_group_size, compute_named_quantiles
from featuretable.operators.rollup import drop_null_keys
from featuretable.operators.scale import sample_stddev
from featuretable.operators.schema import columns_of_type
from featuretable.runtime import broadcast_if_small, materialize, measure_size

IQR_MULTIPLIER = 1.5
FENCE_COLUMNS = ("lower_fence", "upper_fence")

# Prevents floating-point error from flagging a value that lies exactly on a fence.
_TOLERANCE = 1e-9


def _within_fences(value: Column) -> Column:
    return value.between(
        F.col("lower_fence") - _TOLERANCE, F.col("upper_fence") + _TOLERANCE
    )


def with_fences(
    quartiles_df: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence``, computed from the ``q1`` and ``q3`` columns."""
    margin_sql = f"{float(multiplier)!r}D * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*", f"q1 - {margin_sql} AS lower_fence", f"q3 + {margin_sql} AS upper_fence"
    )


def iqr_fences(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
    **options,
) -> DataFrame:
    """Compute the quartiles and fences of each group. ``options`` are passed to ``compute_quantiles``."""
    return with_fences(
        compute_named_quantiles(df, value, {"q1": 0.25, "q3": 0.75}, by, **options),
        multiplier,
    )


def iqr_filter(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Drop outliers one column at a time, computing each column's quartiles from the remaining rows.

    The result depends on column order. Rows with a null in a checked column are dropped; non-numeric columns are skipped.
    """
    numeric_cols = columns_of_type(df, NumericType)
    row_count = df.count()
    for name in (name for name in columns if name in numeric_cols):
        lower, upper = (
            iqr_fences(df, name, multiplier=multiplier, group_rows=row_count)
            .select(*FENCE_COLUMNS)
            .first()
        )
        if lower is None:
            return df.filter(F.lit(False))
        df = df.filter(column(name).between(lower - _TOLERANCE, upper + _TOLERANCE))
    return df


def find_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    group_rows: int | None = None,
) -> DataFrame:
    """Return the rows whose value is outside their group's exact fences, with the fence columns added."""
    fences_df = iqr_fences(df, value, by, multiplier, group_rows=group_rows).select(
        *by, *FENCE_COLUMNS
    )
    return join_group_statistics(df, fences_df, by).filter(
        ~_within_fences(column(value))
    )


def trim_until_stable(
    df: DataFrame, value: str, by: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Iteratively remove each group's outliers until none remain, then summarize the retained values.

    Returns one row per group with ``rounds`` (the iterations that removed rows), ``start_count``, ``kept_count``, the
    final fences, ``kept_mean`` and ``kept_std``. Groups that have converged are skipped in later iterations.
    """
    values_df = materialize(
        drop_null_keys(df, [*by, value]).select(*by, column(value).alias("_value"))
    )
    group_rows = max_group_size(values_df, by)
    summary_aggs = [
        F.count("*").alias("kept_count"),
        F.avg("_value").alias("kept_mean"),
        sample_stddev("_value").alias("kept_std"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
    ]
    min_value = F.col("_least")
    max_value = F.col("_greatest")
    # A group's remaining values form a contiguous range, so filtering on its min and max reapplies all earlier removals.
    is_inlier = F.col("_value").between(min_value, max_value) & _within_fences(
        F.col("_value")
    )
    remaining_df = values_df
    history_df = None
    fence_bytes = None
    for iteration in count():
        fences_df = iqr_fences(
            remaining_df,
            "_value",
            by,
            multiplier,
            group_rows=group_rows,
            also=summary_aggs,
        )
        fences_df = fences_df.withColumn("rounds", F.lit(iteration))
        history_df = materialize(
            fences_df if history_df is None else history_df.unionByName(fences_df)
        )
        unconverged_df = history_df.filter(
            (F.col("rounds") == iteration)
            & ~(_within_fences(min_value) & _within_fences(max_value))
        )
        if unconverged_df.isEmpty():
            break
        fence_bytes = fence_bytes or measure_size(unconverged_df).bytes
        joined_df = values_df.join(
            broadcast_if_small(unconverged_df, fence_bytes), list(by)
        )
        remaining_df = joined_df.filter(is_inlier).select(*values_df.columns)
    final_df = keep_last(history_df, by, ["rounds"], start_count=F.max("kept_count"))
    return final_df.select(
        *by,
        "rounds",
        "start_count",
        "kept_count",
        *FENCE_COLUMNS,
        "kept_mean",
        "kept_std",
    )
