"""Missing-value flags and imputation. Observed values are never changed, and an all-null column stays null."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featuretable.functions.expressions import literal, quoted
from featuretable.operators.combine import join_group_statistics
from featuretable.operators.quantiles import compute_medians
from featuretable.operators.schema import (
    columns_of_type,
    select_available,
    split_columns_by_type,
)
from featuretable.runtime import TableSize, measure_size

UNKNOWN = "Unknown"

_BYTES_PER_MEDIAN = 8


def flag_name(name: str) -> str:
    """Return the name of the missing-value flag column for ``name``."""
    return f"{name}_was_missing"


def add_missing_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a 0/1 flag per column, so that models and users can distinguish imputed values from observed ones."""
    return df.selectExpr(
        "*",
        *(
            f"int({quoted(name)} IS NULL) AS {quoted(flag_name(name))}"
            for name in columns
        ),
    )


def unpivot_flagged_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot flagged columns into ``feature``, ``value`` and ``was_missing`` rows, retaining ``id_columns``."""
    struct_exprs = (
        f"struct({literal(name)} AS feature, {quoted(name)} AS value, {quoted(flag_name(name))} AS was_missing)"
        for name in columns
    )
    return df.selectExpr(*id_columns, f"inline(array({', '.join(struct_exprs)}))")


def _fill_medians(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    accuracy: int | None,
    group_rows: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    if not columns:
        return df
    joined_df = join_group_statistics(
        df,
        compute_medians(df, columns, by, accuracy=accuracy, group_rows=group_rows),
        by,
        max_bytes,
    )
    imputed_columns = {
        name: F.expr(f"coalesce({quoted(name)}, _medians[{position}])")
        for position, name in enumerate(columns)
    }
    return select_available(joined_df.withColumns(imputed_columns), df.columns)


def impute_median(
    df: DataFrame, columns: Sequence[str], accuracy: int | None = None
) -> DataFrame:
    """Fill nulls with the column's median, which is exact unless ``accuracy`` is given. Columns become doubles."""
    return _fill_medians(df, columns, (), accuracy)


def impute_group_median(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    accuracy: int | None = None,
    size: TableSize | None = None,
) -> DataFrame:
    """Fill nulls with the group median, then fill any remaining nulls with the median of the imputed column.

    Rows with a null in ``by`` belong to no group. If ``by`` is empty, only the second step applies. ``size`` is an
    optional precomputed size of the ``by`` columns, or an upper bound on it.
    """
    row_count = max_bytes = None
    if not accuracy:
        row_count, key_bytes = size or measure_size(select_available(df, by))
        max_bytes = key_bytes + row_count * len(columns) * _BYTES_PER_MEDIAN
    group_imputed_df = (
        _fill_medians(df, columns, by, accuracy, row_count, max_bytes) if by else df
    )
    return _fill_medians(group_imputed_df, columns, (), accuracy, row_count)


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's most frequent value, choosing the smallest on ties.

    Values are counted with a distributed aggregation, because Spark's ``mode`` would hold all of them in one task.
    """
    if not columns:
        return df
    quoted_names = [quoted(name) for name in columns]
    counts_df = df.groupingSets([[name] for name in quoted_names], *quoted_names).agg(
        F.count("*").alias("_uses")
    )
    mode_exprs = (
        f"min_by({name}, IF({name} IS NULL, NULL, struct(-_uses, {name}))) AS {name}"
        for name in quoted_names
    )
    joined_df = join_group_statistics(
        df,
        counts_df.selectExpr(*mode_exprs).toDF(
            *(f"_mode_{i}" for i in range(len(quoted_names)))
        ),
    )
    imputed_columns = {
        name: F.coalesce(quoted(name), f"_mode_{position}")
        for position, name in enumerate(columns)
    }
    return select_available(joined_df.withColumns(imputed_columns), df.columns)


def impute_by_type(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Impute numeric columns with their median and all other columns with their mode."""
    numeric_columns, other_columns = split_columns_by_type(df, exclude)
    return impute_mode(impute_median(df, numeric_columns), other_columns)


def fill_unknown(
    df: DataFrame, exclude: Sequence[str] = (), label: str = UNKNOWN
) -> DataFrame:
    """Fill nulls in string columns with ``label``, treating missing values as a separate category."""
    return df.fillna(
        label,
        [
            quoted(name)
            for name in columns_of_type(df, StringType)
            if name not in exclude
        ],
    )
