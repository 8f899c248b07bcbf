"""Centering and scaling of numeric columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from featuretable.functions.expressions import column, quoted
from featuretable.functions.numbers import zscore
from featuretable.operators.combine import join_group_statistics
from featuretable.operators.folds import list_folds
from featuretable.operators.quantiles import compute_medians
from featuretable.operators.rollup import drop_null_keys
from featuretable.operators.schema import select_available
from featuretable.runtime import broadcast_if_small, map_concurrently


def sample_stddev(name: str) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 (no rounding error) for constant values."""
    quoted_name = quoted(name)
    return F.expr(
        f"IF(count({quoted_name}) > 1 AND min({quoted_name}) = max({quoted_name}), 0D, stddev_samp({quoted_name}))"
    )


def group_moments(
    df: DataFrame, value: str, by: Sequence[str], prefix: str
) -> DataFrame:
    """Compute ``<prefix>_count``, ``<prefix>_mean`` and ``<prefix>_std`` (sample stddev) per non-null group."""
    return (
        drop_null_keys(df, [*by, value])
        .groupBy(*by)
        .agg(
            F.count("*").alias(f"{prefix}_count"),
            F.avg(quoted(value)).alias(f"{prefix}_mean"),
            sample_stddev(value).alias(f"{prefix}_std"),
        )
    )


def zscore_by_peers(
    df: DataFrame, value: str, peer_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a z-score of ``value`` per entry in ``peer_groups``, which maps output names to grouping columns.

    The z-score is null for rows with a null group key and for groups with fewer than two distinct values.
    """

    def compute_peer_moments(output_col: str) -> DataFrame:
        return broadcast_if_small(
            group_moments(df, value, peer_groups[output_col], "_peer")
        )

    scored_df = df
    score = zscore(column(value), F.col("_peer_mean"), F.col("_peer_std"))
    for output_col, moments_df in map_concurrently(
        df.sparkSession, compute_peer_moments, peer_groups
    ).items():
        joined_df = scored_df.join(moments_df, list(peer_groups[output_col]), "left")
        scored_df = select_available(
            joined_df.withColumn(output_col, score), [*scored_df.columns, output_col]
        )
    return scored_df


def _compute_scaling_params(
    df: DataFrame, exprs: Iterable[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute a ``_scaling`` array per group with each SQL expression's center and divisor (1 for a constant).

    The expressions are unpivoted before aggregation, so the generated code stays small regardless of their number.
    """
    long_df = df.selectExpr(
        *by,
        f"posexplode(CAST(array({', '.join(exprs)}) AS ARRAY<DOUBLE>)) AS (_position, _x)",
    )
    params_df = long_df.groupBy(*by, "_position").agg(
        F.expr("IF(min(_x) = max(_x), min(_x), avg(_x)) AS centre"),
        F.expr("IF(min(_x) = max(_x), 1D, stddev_pop(_x)) AS divisor"),
    )
    sorted_params_sql = (
        "sort_array(collect_list(struct(_position, array(centre, divisor) AS pair)))"
    )
    return params_df.groupBy(*by).agg(F.expr(f"{sorted_params_sql}.pair AS _scaling"))


def _apply_scaling(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(
                f"try_divide({expr} - get(_scaling, {index})[0], get(_scaling, {index})[1])"
            )
            for index, (name, expr) in enumerate(exprs.items())
        }
    )


def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardize each column to mean 0 and population stddev 1. Constant columns become 0; nulls are preserved."""
    exprs = {name: quoted(name) for name in columns}
    return _apply_scaling(
        join_group_statistics(df, _compute_scaling_params(df, exprs.values())), exprs
    ).drop("_scaling")


def scale_out_of_fold(df: DataFrame, columns: Sequence[str], fold: str) -> DataFrame:
    """Median-impute and scale each fold using statistics from the other folds to prevent data leakage.

    ``fold`` must not be null. The result is null for a column that has no values in the other folds.
    """
    folds = list_folds(df, fold)
    other_folds = F.array_remove(
        F.lit(folds).cast(ArrayType(df.schema[fold].dataType)), F.col(fold)
    )
    training_df = df.select(F.explode(other_folds).alias(fold), *map(quoted, columns))

    imputed_exprs = {
        name: f"coalesce({quoted(name)}, _medians[{index}])"
        for index, name in enumerate(columns)
    }
    medians_df = broadcast_if_small(
        compute_medians(training_df, columns, [fold], group_rows=df.count())
    )
    params_df = _compute_scaling_params(
        training_df.join(medians_df, fold), imputed_exprs.values(), [fold]
    )
    joined_df = join_group_statistics(
        df.join(medians_df, fold, "left"), params_df, [fold]
    )
    return select_available(_apply_scaling(joined_df, imputed_exprs), df.columns)


def center_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``<column>_centered``, the value minus its group median. It is null for rows with a null group key."""
    joined_df = join_group_statistics(
        df, compute_medians(df, columns, by, group_rows=df.count()), by
    )
    centered_exprs = (
        f"{quoted(name)} - _medians[{i}] AS {quoted(name + '_centered')}"
        for i, name in enumerate(columns)
    )
    return joined_df.selectExpr(*map(quoted, df.columns), *centered_exprs)
