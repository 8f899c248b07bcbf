"""High-cardinality one-hot encoding: levels are stored in a lookup table and rows are encoded as sparse vectors."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuretable.functions.expressions import column, quoted, string_array_sql
from featuretable.operators.combine import union_all
from featuretable.operators.numbering import add_row_positions
from featuretable.runtime import broadcast_if_small, materialize

_LEVEL_KEY = ["column_name", "level"]


def _cells(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into one row per non-null cell, with the keys, ``column_name`` and ``level``."""
    levels_sql = f"CAST(array({', '.join(f'string({quoted(name)})' for name in columns)}) AS ARRAY<STRING>)"
    unpivot_sql = f"inline(arrays_zip({string_array_sql(columns)}, {levels_sql})) AS (column_name, level)"
    return df.selectExpr(*map(quoted, keys), unpivot_sql).filter("level IS NOT NULL")


def _baseline_levels(levels_df: DataFrame) -> DataFrame:
    return materialize(
        levels_df.groupBy("column_name").agg(F.min("level").alias("level"))
    )


def _index_levels(
    levels_df: DataFrame,
    baselines_df: DataFrame,
    columns: Sequence[str],
    start_index: int = 0,
) -> DataFrame:
    column_position = F.array_position(
        F.expr(string_array_sql(columns)), F.col("column_name")
    )
    non_baseline_df = levels_df.join(
        broadcast_if_small(baselines_df), _LEVEL_KEY, "anti"
    ).withColumn("place", column_position)
    return add_row_positions(non_baseline_df, ["place", "level"]).selectExpr(
        *_LEVEL_KEY, f"int({start_index} + position) AS feature_index"
    )


def level_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a zero-based ``feature_index`` to each ``column_name`` and ``level``, by column, then code-point order.

    Nulls are ignored, and each column's first level is dropped to keep the indicators linearly independent.
    """
    levels_df = materialize(_cells(df, [], columns).distinct())
    return _index_levels(levels_df, _baseline_levels(levels_df), columns)


def index_new_levels(
    df: DataFrame, columns: Sequence[str], known_levels_df: DataFrame
) -> DataFrame:
    """Index the levels missing from ``known_levels_df``, this function's earlier results, continuing its numbering.

    The first level of a new column is its baseline and has a null index. It is included so that it stays the baseline
    even if a level that sorts before it arrives later. Other levels are ordered as in :func:`level_dictionary`.
    """
    new_levels_df = materialize(
        _cells(df, [], columns).distinct().join(known_levels_df, _LEVEL_KEY, "anti")
    )
    baselines_df = _baseline_levels(new_levels_df).join(
        known_levels_df.select("column_name").distinct(), "column_name", "anti"
    )
    start_index = known_levels_df.filter("feature_index IS NOT NULL").count()
    return union_all(
        [_index_levels(new_levels_df, baselines_df, columns, start_index), baselines_df]
    )


def active_features(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], dictionary_df: DataFrame
) -> DataFrame:
    """Return ``keys`` and the dictionary columns for each nonzero indicator. Null and unknown levels are skipped.

    The dictionary may be fitted on other data, so that new data is encoded with the features a model was trained on.
    """
    matched_df = _cells(df, keys, columns).join(
        broadcast_if_small(dictionary_df), _LEVEL_KEY
    )
    return matched_df.select(*map(column, keys), *dictionary_df.columns)


def _indicator_vector(indices: Column, size: int) -> Column:
    """Build a Spark ML vector with ones at the sorted ``indices``. Only JSON can create this type without a Python UDF."""
    ones = F.array_repeat(F.lit(1.0), F.size(indices))
    fields = {"type": F.lit(0), "size": F.lit(size), "indices": indices, "values": ones}
    vector_struct = F.struct(
        F.struct(*(value.alias(name) for name, value in fields.items())).alias("vector")
    )
    return F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]


def sparse_one_hot(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], dictionary_df: DataFrame
) -> DataFrame:
    """Return one row per distinct key with its :func:`active_features`, if any, as the sparse vector ``features``."""
    keys_df = df.select(*map(column, keys))
    entries_df = union_all(
        [keys_df, active_features(df, keys, columns, dictionary_df).drop(*_LEVEL_KEY)]
    )
    vector = _indicator_vector(
        F.sort_array(F.collect_set("feature_index")), dictionary_df.count()
    )
    return entries_df.groupBy(*map(column, keys)).agg(vector.alias("features"))
