"""Conversion of a mixed-type table with missing values into a numeric training matrix."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from featuretable.functions.expressions import quoted
from featuretable.operators.encode import one_hot
from featuretable.operators.impute import impute_by_type
from featuretable.operators.outliers import iqr_filter
from featuretable.operators.scale import standard_scale
from featuretable.operators.schema import select_available, split_columns_by_type
from featuretable.runtime import materialize


def build_training_matrix(
    df: DataFrame, keys: Sequence[str], flags: Collection[str] = ()
) -> DataFrame:
    """Impute missing values, drop outliers, scale numeric columns and one-hot encode string columns.

    ``keys`` pass through unchanged, and all-null columns are dropped. The numeric columns named in ``flags`` are
    excluded from outlier detection, since every row with a rare flag would count as an outlier.
    """
    input_df = materialize(df)
    features = [name for name in input_df.columns if name not in keys]
    row_count, *non_null_counts = input_df.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in features)
    ).first()
    non_empty_columns = [
        name for name, count in zip(features, non_null_counts) if count
    ]
    complete_columns = [
        name for name, count in zip(features, non_null_counts) if count == row_count
    ]

    imputed_df = impute_by_type(
        select_available(input_df, [*keys, *non_empty_columns]),
        exclude=[*keys, *complete_columns],
    )
    numeric_columns, string_columns = split_columns_by_type(imputed_df, exclude=keys)
    inliers_df = materialize(
        iqr_filter(imputed_df, [name for name in numeric_columns if name not in flags])
    )
    return one_hot(standard_scale(inliers_df, numeric_columns), string_columns)
