"""Join, union and lookup helpers."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretable.functions.expressions import (
    column,
    is_in_list,
    quoted,
    string_array_sql,
)
from featuretable.runtime import MAX_LOOKUP_ROWS, broadcast_if_small

# Distinct lookup strings: either a small collection inlined in the query plan or a single-column DataFrame to join.
LookupValues = Collection[str] | DataFrame


def create_values_df(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame from a few strings, preserving order, e.g. the required rows of a report."""
    return spark.range(0, 1, numPartitions=1).selectExpr(
        f"explode({string_array_sql(values)}) AS {quoted(column_name)}"
    )


def to_lookup_values(values_df: DataFrame) -> LookupValues:
    """Convert a single-column DataFrame to the cheapest lookup form: a sorted list if small, else a DataFrame."""
    rows = values_df.dropna().take(MAX_LOOKUP_ROWS + 1)
    return (
        sorted(row[0] for row in rows)
        if len(rows) <= MAX_LOOKUP_ROWS
        else broadcast_if_small(values_df.distinct())
    )


def flag_membership(
    df: DataFrame, input_col: str, lookup: LookupValues, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true where ``input_col`` exactly matches a value in ``lookup``, false or null otherwise."""
    if not isinstance(lookup, DataFrame):
        return df.withColumn(flag_col, is_in_list(input_col, lookup))
    return df.join(
        lookup.toDF(flag_col), column(input_col) == F.col(flag_col), "left"
    ).withColumn(flag_col, F.isnotnull(flag_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Duplicate rows are preserved."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fingerprint_tables(*dfs: DataFrame) -> str:
    """Compute a short digest to detect lookup table changes between runs. The inputs must have no duplicate rows."""
    hashes_df = union_all(
        df.selectExpr("xxhash64(to_json(struct(*))) AS hash") for df in dfs
    )
    return str(hashes_df.agg(F.bit_xor("hash")).first()[0])


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames, recording each row's source name in ``source_col``."""
    return union_all(
        df.withColumn(source_col, F.lit(name)) for name, df in dfs_by_source.items()
    )


def join_onto_spine(
    spine_df: DataFrame, dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join DataFrames that have one row per join key onto the spine. Null keys never match."""
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), dfs, spine_df)


def join_group_statistics(
    df: DataFrame,
    stats_df: DataFrame,
    by: Sequence[str] = (),
    max_bytes: int | None = None,
) -> DataFrame:
    """Join per-group statistics onto each row; rows without a matching group get nulls.

    Joining a small aggregate back avoids shuffling the rows, whereas a window would send each entire group to one
    task. Without ``by``, ``stats_df`` is a single row whose values are added as literals. ``max_bytes`` is an upper
    bound on the size of ``stats_df``; passing it avoids measuring the size.
    """
    if by:
        return df.join(broadcast_if_small(stats_df, max_bytes), list(by), "left")
    field_values = zip(stats_df.schema, stats_df.first())
    return df.withColumns(
        {field.name: F.lit(value).cast(field.dataType) for field, value in field_values}
    )
