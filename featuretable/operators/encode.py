"""Categorical feature encoding."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.expressions import column, literal, quoted, string_array_sql
from featuretable.operators.combine import create_values_df, union_all
from featuretable.runtime import (
    MAX_LOOKUP_ROWS,
    TableSize,
    broadcast_if_small,
    collect_lookup,
    measure_size,
)

OTHER_LABEL = "Other"


def _with_level_counts(
    df: DataFrame,
    columns: Sequence[str],
    derive_columns: Callable[[str, Column], dict[str, Column]],
    max_bytes: int | None,
) -> DataFrame:
    """Add the columns returned by ``derive_columns``, which receives each column's name and its level's row count."""
    result_df = df
    for name in columns:
        counts_df = df.groupBy(column(name).alias("_level")).agg(
            F.count("*").alias("_uses")
        )
        joined_df = result_df.join(
            broadcast_if_small(counts_df, max_bytes),
            column(name) == F.col("_level"),
            "left",
        )
        result_df = joined_df.withColumns(derive_columns(name, F.col("_uses"))).drop(
            "_level", "_uses"
        )
    return result_df


def bucket_rare(
    df: DataFrame,
    columns: Sequence[str],
    min_count: int = 50,
    label: str = OTHER_LABEL,
    max_bytes: int | None = None,
) -> DataFrame:
    """Replace levels that occur in fewer than ``min_count`` rows with ``label``. Nulls are preserved.

    ``max_bytes`` is an upper bound on the size of a column's levels; passing it avoids measuring the size.
    """

    def replace_rare(name: str, level_count: Column) -> dict[str, Column]:
        return {name: F.when(level_count < min_count, label).otherwise(column(name))}

    return _with_level_counts(df, columns, replace_rare, max_bytes)


def frequency_encode(
    df: DataFrame, columns: Sequence[str], max_bytes: int | None = None
) -> DataFrame:
    """Add ``<column>_freq``, the number of rows with the same level, or 0 for null.

    See :func:`bucket_rare` for ``max_bytes``.
    """
    return _with_level_counts(
        df,
        columns,
        lambda name, level_count: {f"{name}_freq": F.zeroifnull(level_count)},
        max_bytes,
    )


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``level`` and row count (``uses``) per level of the string columns, including null."""
    unpivoted_df = df.select(*map(quoted, columns)).unpivot(
        [], None, "column_name", "level"
    )
    return unpivoted_df.groupBy("column_name", "level").agg(F.count("*").alias("uses"))


def bucket_and_frequency_encode(
    df: DataFrame,
    columns: Sequence[str],
    min_count: int,
    null_label: str,
    size: TableSize | None = None,
) -> DataFrame:
    """Apply :func:`bucket_rare`, label nulls and :func:`frequency_encode` string columns, counting levels only once.

    ``size`` is an optional precomputed size of these columns, or an upper bound on it.
    """
    if not columns:
        return df
    label = (
        F.when(F.isnull("level"), null_label)
        .when(F.col("uses") < min_count, OTHER_LABEL)
        .otherwise(F.col("level"))
    )
    labeled_df = count_levels(df, columns).withColumn("label", label)
    frequencies_df = labeled_df.groupBy("column_name", "label").agg(
        F.sum("uses").alias("_uses")
    )
    levels_df = labeled_df.join(frequencies_df.hint("merge"), ["column_name", "label"])
    lookup_df = levels_df.selectExpr(
        "array(column_name, level) AS _level", "label AS _label", "_uses"
    )
    # In the worst case every value is distinct, and the lookup stores each one twice along with a count.
    lookup_df = broadcast_if_small(
        lookup_df, 4 * (size or measure_size(df.select(*map(quoted, columns)))).bytes
    )
    for name in columns:
        joined_df = df.join(
            lookup_df, F.array(F.lit(name), column(name)) == F.col("_level"), "left"
        )
        df = joined_df.withColumns(
            {name: F.col("_label"), f"{name}_freq": F.col("_uses")}
        ).drop(*lookup_df.columns)
    return df


def sweep_rare_cutoffs(
    df: DataFrame, columns: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Count the levels and rows that :func:`bucket_rare` would keep and bucket, for each column and cutoff."""
    histogram_df = (
        count_levels(df, columns)
        .groupBy("column_name", F.isnull("level").alias("is_null"), "uses")
        .count()
    )
    column_names_df = create_values_df(df.sparkSession, "column_name", columns)
    sweep_df = union_all([histogram_df, column_names_df]).withColumn(
        "min_count", F.explode(F.lit(list(cutoffs)))
    )
    is_kept = "NOT is_null AND uses >= min_count"
    is_bucketed = "NOT is_null AND uses < min_count"

    def sum_where(value_sql: str, condition: str) -> Column:
        return F.expr(f"coalesce(sum({value_sql}) FILTER (WHERE {condition}), 0)")

    return sweep_df.groupBy("column_name", "min_count").agg(
        sum_where("count", is_kept).alias("levels_kept"),
        sum_where("count", is_bucketed).alias("levels_bucketed"),
        sum_where("count * uses", is_kept).alias("rows_kept"),
        sum_where("count * uses", is_bucketed).alias("rows_bucketed"),
        sum_where("count * uses", "is_null").alias("rows_null"),
    )


def one_hot(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LOOKUP_ROWS
) -> DataFrame:
    """Replace string columns with 0/1 indicators named ``<column>_<level>``.

    Each column's first level in sort order is dropped to keep the indicators linearly independent; that level and
    null are encoded as all zeros. Because levels become columns, exceeding ``max_levels`` raises an error; use
    ``sparse_one_hot`` for high-cardinality columns.
    """
    if not columns:
        return df
    level_rows = collect_lookup(
        count_levels(df, columns).filter("level IS NOT NULL"),
        "levels to one-hot encode",
        max_levels,
    )
    passthrough_columns = [name for name in df.columns if name not in columns]
    levels = {
        name: sorted(row.level for row in level_rows if row.column_name == name)
        for name in columns
    }
    indicators = [(name, level) for name in columns for level in levels[name][1:]]
    indicator_exprs = (
        f"int({quoted(name)} <=> {literal(level)})" for name, level in indicators
    )
    encoded_df = df.selectExpr(*map(quoted, passthrough_columns), *indicator_exprs)
    return encoded_df.toDF(
        *passthrough_columns, *(f"{name}_{level}" for name, level in indicators)
    )


def to_long(wide_df: DataFrame, keys: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot a wide feature table into ``feature`` and ``value`` rows, so the schema does not depend on the data."""
    # Reference columns by position, because levels that differ only in case produce ambiguous column names.
    features_by_alias = {
        f"_{position}": name
        for position, name in enumerate(wide_df.columns)
        if name not in keys
    }
    aliased_df = wide_df.toDF(
        *(
            name if name in keys else f"_{position}"
            for position, name in enumerate(wide_df.columns)
        )
    )
    values_sql = f"CAST(array({', '.join(features_by_alias)}) AS ARRAY<{value_type}>)"
    exploded_df = aliased_df.selectExpr(
        *keys, f"posexplode({values_sql}) AS (_position, value)"
    )
    return exploded_df.selectExpr(
        *keys,
        f"{string_array_sql(features_by_alias.values())}[_position] AS feature",
        "value",
    )
